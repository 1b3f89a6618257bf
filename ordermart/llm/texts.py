"""Words, shingles and their hashes, computed on the UTF-8 bytes of whole texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))
BLOCK_BYTES = 1 << 20  # a long text is hashed in blocks of whole words, to bound memory
BATCH_ROWS = 500         # so many texts at a time are Python objects
BASE = 0x9E3779B97F4A7C13


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1), modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 14), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:n]


def _blocks(data: bytes) -> Iterator[bytes]:
    """Cut after a space, so that no word is split; a word longer than a block stays whole."""
    start = 0
    while len(data) - start > BLOCK_BYTES:
        cut = max(data.rfind(c, start, start + BLOCK_BYTES) for c in SPACES)
        if cut < 0:
            later = [at for c in SPACES if (at := data.find(c, start + BLOCK_BYTES)) >= 0]
            cut = min(later, default=len(data) - 1)
        yield data[start:cut + 1]
        start = cut + 1
    yield data[start:]


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word, in text order."""
    found = []
    for block in _blocks(data):
        codes = np.frombuffer(block, np.uint8)
        edges = np.flatnonzero(np.diff(~IS_SPACE[codes], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        # A word's polynomial is a difference of prefix sums, shifted back to position 0.
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(BYTE_CODES[codes] * _powers_of(BASE, len(codes)), out=sums[1:])
        back = _powers_of(pow(BASE, -1, 1 << 64), len(codes) + 1)
        found.append(mix((sums[ends] - sums[starts]) * back[starts]))
    return found[0] if len(found) == 1 else np.concatenate(found)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one run, no word gives no run."""
    if not len(words):
        return words
    used = min(size, len(words))
    n = len(words) - used + 1
    total = np.full(n, used, np.uint64)
    for k in range(used):
        total = (total + words[k:k + n]) * np.uint64(BASE)
        total ^= total >> np.uint64(29)
    return mix(total)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most BATCH_ROWS, and the unused memory given back at the end."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)
    pa.default_memory_pool().release_unused()


def map_texts(docs: DataFrame, columns: str, describe: Callable[[bytes | None], tuple],
              keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Apply ``describe`` to every whole text; returns the key columns and those named in ``columns``.

    ``describe`` gets UTF-8 bytes or None and returns one value per column of the DDL string ``columns``.
    """
    made = T.StructType.fromDDL(columns)
    schema = T.StructType([docs.schema[k] for k in keys] + made.fields)
    kinds = [to_arrow_type(f.dataType) for f in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = zip(*(describe(x) for x in batch.column(len(keys)).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                batch.columns[:len(keys)] + [pa.array(v, k) for v, k in zip(values, kinds)],
                names=schema.names)

    return docs.select(*keys, F.col(text).cast("binary").alias("text")).mapInArrow(run, schema)
