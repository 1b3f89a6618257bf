"""Plain statistics of whole texts, the input of the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from ordermart.llm.texts import SPACES, map_texts, window_hashes, word_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_digits", "n_marks", "n_distinct_words", "n_top_word", "longest_word"]
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "line_words": ("n_words", "n_lines"),
}
FEATURES = ["n_words", "longest_word", *SHARES]
REPEAT_WINDOW = 5
SYMBOLS = list(b"#*$%&|<>")
MARKS = list(b"!?;:=_~^@/\\{}[]()\"'")


def _repeated_words(words: np.ndarray) -> int:
    """Words inside runs of five words that occur twice or more, the first occurrence included."""
    if len(words) < REPEAT_WINDOW:
        return 0
    _, which, times = np.unique(window_hashes(words, REPEAT_WINDOW),
                                return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(inside[:-1])))


def describe(text: bytes | None) -> tuple[int, ...]:
    """The counts of one text, in the order of COUNTS; null counts as empty."""
    text = text or b""
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = word_hashes(text)
    _, times = np.unique(words, return_counts=True)
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    chars = len(text) - int(of[0x80:0xC0].sum()) - int(of[list(SPACES)].sum())
    return (len(words), chars, int(of[SYMBOLS].sum()), len(lines) - len(set(lines)),
            _repeated_words(words), len(lines), int(of[65:91].sum()), int(of[48:58].sum()),
            int(of[MARKS].sum()), len(times), int(times.max(initial=0)),
            max(map(len, text.split()), default=0))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts and the shares derived from them, one row per row of ``docs``.

    Empty and null texts have zero counts; a share of nothing is 0.
    """
    counts = map_texts(docs, ", ".join(f"{c} long" for c in COUNTS), describe)
    return counts.withColumns({
        name: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
        for name, (a, b) in SHARES.items()})


def labelled_sample(statistics: DataFrame, labels: DataFrame, max_rows: int):
    """At most ``max_rows`` labelled rows for fitting a model, as a pandas frame with a ``quality`` column.

    Rows are taken in the order of a hash of their id, so the same rows are drawn
    however the tables are stored.  Labels other than 0 and 1 are left out.  Hashes
    above the share needed are left out first, so that no more than the sample is sent.
    """
    marks = labels.where("quality in (0, 1)").select("doc_id", "quality")
    rows = statistics.select("doc_id").join(marks, "doc_id").count()
    if rows > 2 * max_rows:  # a tenth more than needed, as hashes don't fall evenly
        marks = marks.where(F.xxhash64("doc_id") < int(1.1 * max_rows / rows * 2**64) - 2**63)
    return (statistics.select("doc_id", *FEATURES).join(marks, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "quality", *FEATURES).limit(max_rows).toPandas())
