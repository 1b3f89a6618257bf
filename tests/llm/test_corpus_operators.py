"""Corpus operators against brute-force versions on small tables that hold odd rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ordermart.llm import (exact_dedup, language, line_dedup, mixing, near_dedup, packing, quality_classifier,
                           quality_rules, statistics)
from ordermart.llm.components import connected_components
from ordermart.llm.texts import window_hashes, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# The extra columns have names that the operators use for their own columns.
SCHEMA = "doc_id long, text string, source string, lang string, kept string, n long, value string"


def corpus(spark, texts):
    """Documents with made-up texts, numbered from 0."""
    rows = [(i, t, f"s{i % 3}", None, "x", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentence(seed: int, words: int) -> list[str]:
    """Made-up words, equal for equal seeds."""
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list("abcdeéfgh"), 5)) for _ in range(words)]


@pytest.fixture(scope="module")
def varied():
    """Made-up texts: near and exact copies at many distances, shared lines, empty and very long ones."""
    shared = "This line is a notice that very many documents hold, word for word."
    texts = [None, "", " \n\t", "one", "two words", "ONE", "\n\n", "é" * 50, "#" * 60]
    base = sentence(1, 120)
    for edits in range(0, 24):
        changed = list(base)
        for k in range(edits):
            changed[(k * 37 + edits) % 120] = f"edit{edits}x{k}"
        texts.append(" ".join(changed))
    texts += [" ".join(base), " ".join(base).upper(), "  ".join(base) + "\n"]
    texts += [f"{' '.join(sentence(100 + k, 30))}\n {shared} \n{shared.upper()}" for k in range(12)]
    texts += [" ".join(sentence(7, 30000)), "Repeat this passage of words now. " * 9]
    return texts


def test_word_hashes_depend_on_the_word_only():
    text = "b a  ab\tba\n" + "x" * 3_000_000 + " ab" + " long" * 300_000
    words, hashes = WORD.findall(text), word_hashes(text.encode())
    assert len(words) == len(hashes)
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    assert len(word_hashes(b" \n")) == 0
    assert len(window_hashes(word_hashes(b"a b"), 5)) == 1


def test_line_dedup_matches_brute_force(spark, varied):
    docs = corpus(spark, varied)
    held, lines = collections.defaultdict(set), {}
    for i, text in enumerate(varied):
        lines[i] = [(x, x.strip(" \t\n\x0b\x0c\r").translate(LOWER)) for x in (text or "").split("\n")]
        for _, key in lines[i]:
            held[key].add(i)
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(found) == len(varied)
    assert sum(r["n_dropped"] for r in found.values()) == 22
    for i, parts in lines.items():
        kept = [x for x, key in parts if len(key) < 40 or len(held[key]) < 5 or max(held[key]) == i]
        assert (found[i]["n_lines"], found[i]["n_dropped"]) == (len(parts), len(parts) - len(kept))
        assert found[i]["text"] == (None if varied[i] is None else "\n".join(kept))
        assert found[i]["value"] is None and found[i]["kept"] == "x"


def test_line_index_is_minimal_and_exact():
    keys = np.random.default_rng(0).integers(-2**63, 2**63 - 1, 50_000)
    index = line_dedup.LineIndex(keys, np.arange(50_000), keys // 3)
    assert len(index.fingerprints) == len(keys)
    known, keeper = index.keeper_of(keys)
    assert known.all() and (keeper == keys // 3).all()
    assert not index.keeper_of(np.random.default_rng(1).integers(-2**63, 2**63 - 1, 50_000))[0].any()


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, varied, words, percent):
    sets = []
    for text in varied:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    component = list(range(len(varied)))
    for a, b in itertools.combinations(range(len(varied)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = near_dedup.find_near_duplicates(corpus(spark, varied), words, percent).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found) == [
        (i, len(s), component[i], component[i] == i) for i, s in enumerate(sets)]


def test_a_family_of_chained_copies_is_one_group(spark):
    """Each made-up text is similar to the next one only, so no single comparison links them all."""
    words = sentence(3, 400)
    texts = [" ".join(words[k * 6:k * 6 + 150]) for k in range(30)]
    found = near_dedup.find_near_duplicates(corpus(spark, texts), 3, 85).collect()
    assert {r["component_id"] for r in found} == {0}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(20, 60)] + [(5, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(20, 60)]}


def test_exact_copies(spark, varied):
    texts = varied + varied[:20] + ["a  b", "a\tb", "a b ", " a b"]
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    found = {r["doc_id"]: r for r in exact_dedup.find_copies(corpus(spark, texts)).collect()}
    for i, text in enumerate(normal):
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["text_sha256"]) == (
            normal.index(text), normal.count(text), hashlib.sha256(text.encode()).hexdigest())
        assert found[i]["kept"] == (normal.index(text) == i)


def test_digest_index_adds_removes_and_grows(spark):
    def digests(ids):
        return spark.createDataFrame([(i, hashlib.sha256(str(i % 900).encode()).hexdigest()) for i in ids],
                                     "doc_id long, digest string")

    def copies(index):
        return {r["digest"]: r["copies"] for r in index.select(F.explode("entries").alias("e")).select("e.*").collect()}

    first = exact_dedup.update_index(digests(range(1000)), shards=2).checkpoint()
    assert collections.Counter(copies(first).values()) == {1: 800, 2: 100}
    after = exact_dedup.update_index(digests(range(5000, 5010)), 2, removed=digests(range(500)), index=first)
    left = copies(after)
    gone = {hashlib.sha256(str(i).encode()).hexdigest() for i in range(100, 500)} - set(left)
    assert len(gone) == 400 - len({i % 900 for i in range(5000, 5010)} & set(range(100, 500)))


def test_cuckoo_filter_forgets_deleted_digests():
    live = exact_dedup.LiveDigests()
    digests = [hashlib.sha256(bytes([k % 256, k // 256])).hexdigest() for k in range(5000)]
    for d in digests:
        live.add(d, 1, 1)
    assert live.size == 5000 and all(map(live.filter.holds, digests))
    for d in digests[:4000]:
        live.remove(d, 1)
    assert live.size == 1000 and all(map(live.filter.holds, digests[4000:]))
    assert sum(map(live.filter.holds, digests[:4000])) < 40


def test_statistics_match_brute_force(spark, varied):
    found = {r["doc_id"]: r for r in statistics.document_statistics(corpus(spark, varied)).collect()}
    for i, text in enumerate(varied):
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = collections.Counter(runs)
        inside = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert tuple(found[i][c] for c in statistics.COUNTS[:5]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def labelled_corpus(spark):
    """Made-up documents: every fourth is a shouted or symbol-laden one with label 0."""
    texts = []
    for k in range(400):
        words = sentence(k, 60)
        texts.append(" ".join(words) if k % 4 else " ".join(w.upper() + "!!" if k % 8 else w + "$$$" for w in words))
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 400)] + [(1, None), (2, 7)],
                                   "doc_id long, quality int")
    return corpus(spark, [*texts, None, "", "x " * 50_000]), labels


def test_quality_models_tell_unseen_documents_apart(spark):
    docs, labels = labelled_corpus(spark)
    scored = {r["doc_id"]: r for r in quality_classifier.score_quality(docs, labels.where("doc_id < 200")).collect()}
    assert len(scored) == 403 and all(0 <= r["score"] <= 1 for r in scored.values())
    assert all(scored[k]["predicted"] == (k % 4 > 0) for k in range(200, 400))
    judged = {r["doc_id"]: r for r in quality_rules.judge_quality(docs, labels.where("doc_id < 200")).collect()}
    assert all(judged[k]["kept"] == (k % 4 > 0) for k in range(200, 400))
    assert judged[400]["base_failed"] and judged[401]["base_failed"] and judged[402]["base_failed"]


def test_quality_models_without_labels_keep_documents(spark, varied):
    docs, none = corpus(spark, varied), spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality_classifier.score_quality(docs, none).collect()} == {0.5}
    assert quality_rules.judge_quality(docs, none).where("rule > 0").count() == 0


def test_languages(spark):
    """Made-up languages that differ in their letters."""
    def speak(seed, letters):
        draw = np.random.default_rng(seed)
        return " ".join("".join(draw.choice(list(letters), 6)) for _ in range(20))
    kinds = {"aa": "abcdeè", "bb": "abcdfö", "cc": "стабве"}
    rows = [(k, speak(k, kinds[lang]), lang) for k, lang in zip(range(90), itertools.cycle(kinds))]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 + 3!", "bb"), (92, "ÈÈ", None)],
                                 "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify_language(docs, docs.where("doc_id < 45 or doc_id > 89")).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows)
    assert found[90]["lang_pred"] == found[91]["lang_pred"] == "und" and found[92]["lang_pred"] == "aa"
    nothing = language.identify_language(docs, docs.where("false")).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def test_mixing_meets_the_weights(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 10 < 7, 'big', if(id % 10 = 9, null, 'small')) as source",
                                          "'t' as text", "1 as copy")
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 2, "absent": 5, "*": 1})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes == pytest.approx({"big": 5000, "small": 10_000, None: 5000}, rel=0.05)
    times = np.array([r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()])
    assert 4000 - len(times) == pytest.approx(4000 * np.exp(-2.5), rel=0.15)  # the Poisson share of zeros
    assert times.var() + times.mean() ** 2 == pytest.approx(8.75 / (1 - np.exp(-2.5)), rel=0.1)
    ids = [r["doc_id"] for r in mixed.collect()]
    assert ids != sorted(ids)
    assert mixing.mix_sources(docs, {"big": 1}).select("source").distinct().collect()[0][0] == "big"
    assert mixing.mix_sources(docs.limit(0), {"big": 1}).count() == 0
    many = mixing.mix_sources(docs.where("doc_id = 0 or source = 'small'"), {"big": 1, "small": 1}, epochs=1)
    assert many.where("source = 'big'").count() == pytest.approx(2000, rel=0.1)


def test_best_fit_never_overfills_and_fills_well():
    lengths = np.random.default_rng(5).integers(1, 900, 4000)
    filled = np.bincount(packing.best_fit(lengths, 1000), lengths)
    assert filled.max() <= 1000 and len(filled) <= 1.01 * -(-lengths.sum() // 1000)


@pytest.mark.parametrize("most", [3, 1000])
def test_new_words_are_tokenized_together(tmp_path, most):
    alphabet = Tokenizer(models.BPE({c: k for k, c in enumerate("abcdefé")}, []))  # a word has as many ids as letters
    alphabet.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    alphabet.save(str(tmp_path / "letters.json"))
    words, calls = packing.WordIds(str(tmp_path / "letters.json"), most), []

    class Counted:
        def encode(self, text, **options):
            calls.append(text)
            return alphabet.encode(text, **options)
    words.tokenizer = Counted()
    for text in ["abc é  fade\nabc b", "", "b bé é", "cab"]:
        assert list(np.frombuffer(words.of_text(text.encode()), "<u4")) == alphabet.encode(text).ids
    assert most == 3 or len(calls) == 3


def test_packing_round_trip(spark, varied, tmp_path):
    words = sorted({w for t in varied for w in WORD.findall(t or "")})
    tokenizer = Tokenizer(models.WordLevel({w: k + 2 for k, w in enumerate(words)}, unk_token=words[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    path = str(tmp_path / "words.json")
    tokenizer.save(path)
    rows = packing.pack_documents(corpus(spark, varied), path, length=256).collect()
    expected = {}
    for i, text in enumerate(varied):
        ids = np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = ids[at:at + 256]
            expected[i, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    assert len(rows) == len(expected)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = list(itertools.accumulate((n for _, n in sorted(places)), initial=0))
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    together = packing.best_fit(np.array([n for _, n, _ in expected.values()]), 256)  # all pieces in one task
    assert len(sequences) <= together.max() + 2


def test_empty_tables(spark, varied):
    none = corpus(spark, varied).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert near_dedup.find_near_duplicates(none).count() == 0
    assert exact_dedup.find_copies(none).count() == 0
    assert quality_classifier.score_quality(none, labels).count() == 0
    assert quality_rules.judge_quality(none, labels).count() == 0


def test_repeated_rows_and_missing_ids(spark, varied):
    docs = corpus(spark, varied)
    docs = docs.unionAll(docs).unionAll(docs.withColumn("doc_id", F.lit(None).cast("long")))
    n = 3 * len(varied)
    assert line_dedup.drop_repeated_lines(docs).count() == n
    near = near_dedup.find_near_duplicates(docs)
    assert near.count() == n and near.where("doc_id is null and not kept").count() == 0
    assert exact_dedup.find_copies(docs).count() == n
    assert mixing.mix_sources(docs, {"*": 1}).where("copy < 0").count() == 0
