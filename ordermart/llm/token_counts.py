"""Token counts of whole texts under a sentencepiece BPE vocabulary.

Texts fall into pre-tokens that no piece of the vocabulary joins: spaces with the
word after them.  All pre-tokens that a worker hasn't met are merged together, as
one ragged array: in every step each of them applies its pair of lowest rank, until
no pair is left.  What survives are the tokens.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T
from sentencepiece import SentencePieceProcessor

from ordermart.llm.texts import small_batches

SPACE = "▁"            # stands for a space inside pieces
BLOCK_BYTES = 1 << 20       # so much text is split into pre-tokens at a time
KNOWN_WORDS = 200_000       # pre-tokens whose counts a worker remembers, in about 30 MB
NEVER = np.iinfo(np.int32).max
BORDER = re.compile(rb"[^ ] ")


class Vocabulary:
    """The mergeable pairs of a BPE model, and the token counts of pre-tokens met so far.

    For models that leave texts as they are and join nothing before a space or across a
    line feed; others raise ValueError.
    """

    def __init__(self, path: str, most: int = KNOWN_WORDS):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        ids = {model.id_to_piece(i): i for i in range(size)
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        sample = " ﬁ  x\n①"
        if (model.normalize(sample) != SPACE + sample.replace(" ", SPACE) or not any(map(model.is_byte, range(size)))
                or any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in ids)):
            raise ValueError(f"{path} changes texts, lacks bytes or joins text before a space or a line feed")
        order = {s: k for k, s in enumerate(sorted({model.get_score(i) for i in ids.values()}, reverse=True))}
        self.size, self.most, self.known = size + 5, most, {b"": 0}
        # A character is its piece, or a number above all pieces that tells how many bytes stand for it.
        points = np.arange(0x110000)
        self.letters = (size + 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        pairs = sorted((ids[p[:k]] * self.size + ids[p[k:]], order[model.get_score(i)], i)
                       for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        # Runs of spaces merge from the left if all rank alike, so that long ones can be cut into whole pieces.
        runs = {p: order[model.get_score(i)] for p, i in ids.items() if len(p) > 1 and not p.strip(SPACE)}
        longest = max(map(len, runs), default=0)
        equal = longest and len(set(runs.values())) == 1 and max(runs.values()) == len(order) - 1
        cut = rb" {%d}(?= {%d})|" % (longest, longest) if equal else b""
        self.pre_tokens = re.compile(cut + rb" *[^ \n]+| +").findall

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; NEVER for pairs that form no piece."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        return np.where(found, self.ranks[at], NEVER), self.merged[at]

    def _lengths(self, words: list[bytes]) -> np.ndarray:
        """Tokens per pre-token: every step applies the lowest-ranking pair of each at once."""
        texts = [w.decode("utf-8", "replace").replace(" ", SPACE) for w in words]
        symbols = self.letters[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        counts = np.zeros(len(texts), np.int64)

        def pairs_at(at: np.ndarray, made: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
            """The pairs that begin at the given places, with ``made`` as their first symbols if given."""
            after = np.minimum(at + 1, len(symbols) - 1)
            ranks, merged = self._rank(symbols[at] if made is None else made, symbols[after])
            ranks[(after == at) | (word[after] != word[at])] = NEVER
            return ranks, merged

        ranks, merged = pairs_at(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NEVER
            if done.any():  # these words have no pair left
                held = np.repeat(done, sizes)
                tokens = np.maximum(symbols[held] - (self.size - 5), 1)  # unknown characters count their bytes
                counts += np.bincount(word[held], tokens, len(counts)).astype(np.int64)
                symbols, word, ranks, merged = (x[~held] for x in (symbols, word, ranks, merged))
                continue
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            if len(hits) > len(starts):
                hits = hits[self._together(hits, symbols, word, ranks, merged, pairs_at)]
            symbols[hits] = merged[hits]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            symbols, word, ranks, merged = (x[kept] for x in (symbols, word, ranks, merged))
            hits -= np.arange(len(hits))
            for changed in (hits, hits[hits > 0] - 1):
                ranks[changed], merged[changed] = pairs_at(changed)
        return counts

    def _together(self, hits, symbols, word, ranks, merged, pairs_at) -> np.ndarray:
        """Which of the equally low pairs merge in this step, if a word has several.

        All that don't overlap, unless one of them would form a pair that goes before
        the others: such a word merges only its leftmost pair.
        """
        run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, np.arange(len(hits)), 0))
        chosen = (np.arange(len(hits)) - run) % 2 == 0
        at = hits[chosen]
        before, made = np.maximum(at - 1, 0), merged[at]
        left = np.where(np.diff(at, prepend=-9) == 2, np.roll(made, 1), symbols[before])
        on_left = np.where((before < at) & (word[before] == word[at]), self._rank(left, made)[0], NEVER)
        sooner = np.minimum(on_left, pairs_at(at + 1, made)[0]) <= ranks[at]
        chosen[chosen] = (np.diff(word[at], prepend=-1) != 0) | ~np.isin(word[at], word[at][sooner])
        return chosen

    def count(self, texts: list[bytes]) -> list[int]:
        """Tokens of each text."""
        totals = [0] * len(texts)
        for row, words in self._split(texts):
            new = set().union(*words) - self.known.keys()
            if new:
                if len(self.known) + len(new) > self.most:
                    self.known = {b"": 0}
                    new = set().union(*words)
                new = list(new)
                self.known.update(zip(new, self._lengths(new).tolist()))
            for k, found in enumerate(words, row):
                totals[k] += sum(map(self.known.__getitem__, found))
        return totals

    def _split(self, texts: list[bytes]) -> Iterator[tuple[int, list[list[bytes]]]]:
        """Pre-tokens of consecutive texts, about BLOCK_BYTES at a time, with the number of the first text.

        A line feed is always one token of its own, counted as an empty line's end: it is
        given as the pre-token that holds nothing else.
        """
        first, words, size = 0, [], 0
        for row, text in enumerate(texts):
            text = b" " + text.replace(SPACE.encode(), b" ") if text else b""
            start = 0
            while True:
                border = BORDER.search(text, start + BLOCK_BYTES) if len(text) - start > BLOCK_BYTES else None
                end = border.end() - 1 if border else len(text)
                block = text[start:end]
                words.append(self.pre_tokens(block) + [b"\n"] * block.count(b"\n"))
                size += len(block)
                if size >= BLOCK_BYTES or end < len(text):
                    yield first, words
                    first, words, size = row + (end == len(text)), [], 0
                if end == len(text):
                    break
                start = end
        if words:
            yield first, words


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per worker process, shared by its tasks."""
    return Vocabulary(path)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row's whole text.

    ``model`` is the path of a sentencepiece BPE model.  Counts are those of its library,
    without begin or end tokens; names of special tokens inside a text are plain text.
    Null and empty texts have no tokens; repeated rows and null ids stay; other columns
    are left out; an empty table gives an empty result.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array(vocabulary(model).count(texts), pa.int64())], names=schema.names)

    counted = docs.select("doc_id", docs["text"].cast("binary")).mapInArrow(run, schema)
    return counted.withColumn("over_limit", counted["n_tokens"] > limit)
