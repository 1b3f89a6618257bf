"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ordermart.llm.texts import map_texts

GRAM_SIZES = (1, 2, 3)
BUCKETS = 1 << 16
BLOCK_CHARS = 1 << 20
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the lower-cased character n-grams, a block of text at a time.

    Every run of other characters than letters counts as one space; a text
    without letters yields nothing.
    """
    for at in range(0, len(text), BLOCK_CHARS):
        block = f" {text[at:at + BLOCK_CHARS].lower()} "
        codes = np.frombuffer(block.encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 32)[letter | np.append(True, letter[:-1])]
        grams = np.zeros(len(codes), np.uint32)
        for n in range(1, max(GRAM_SIZES) + 1):
            # Extend each gram by its next character; the last ones have none.
            grams = (grams[:len(codes) - n + 1] + codes[n - 1:]) * np.uint32(0x9E3779B1)
            grams ^= grams >> np.uint32(15)
            if n in GRAM_SIZES:
                yield grams % BUCKETS


def count_grams(labelled: DataFrame, max_per_language: int) -> pd.DataFrame:
    """``lang``, ``gram`` and ``n`` over a hash-drawn sample of about ``max_per_language`` texts each.

    A language with fewer texts is used whole.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return pd.DataFrame({"lang": [], "gram": [], "n": []})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max_per_language / n)])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for grams in gram_buckets(text):
                    total += np.bincount(grams, minlength=BUCKETS)
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": used, "n": total[used]})

    return (labelled.where(drawn).select("lang", "text").repartition(8)
            .mapInPandas(count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def identify_language(docs: DataFrame, labelled: DataFrame, max_per_language: int = 2_000) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    ``labelled`` (doc_id, text, lang) are the texts to learn from; about
    ``max_per_language`` of each language are used, whole.  Only the text is
    scored.  Null texts and texts without a letter are ``und`` with score 0, as
    are all texts when nothing could be learned.
    """
    counts = count_grams(labelled, max_per_language)
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["gram"].astype(int), np.searchsorted(languages, counts["lang"])] += counts["n"].to_numpy(float)
    table = np.log(table / table.sum(axis=0)).astype(np.float32) if languages else table
    model = docs.sparkSession.sparkContext.broadcast(table)

    def score(text: bytes | None) -> tuple[str, float]:
        total, seen = np.zeros(len(languages)), False
        for grams in gram_buckets((text or b"").decode("utf-8", "replace")) if languages else ():
            total += model.value[grams].sum(axis=0, dtype=np.float64)
            seen = True
        if not seen:
            return UNKNOWN, 0.0
        best = int(total.argmax())
        return languages[best], float(1 / np.exp(total - total[best]).sum())

    return map_texts(docs, "lang_pred string, score double", score)
