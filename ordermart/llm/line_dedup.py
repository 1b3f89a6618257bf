"""Line deduplication with a sharded minimal perfect hash over frequent lines.

Lines are compared by a 64-bit hash of their normalised bytes.  The lines found
in enough documents are indexed in shards; each shard is a minimal perfect hash
with arrays of fingerprints, counts and the document that keeps the line.
Documents probe those arrays with their line hashes, so line texts are never
joined or shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart.llm.texts import BASE, SPACES, map_texts, mix, small_batches

SHARD_LINES = 500_000   # line occurrences that probe one shard
HOT_LINES = 10_000      # at most so many of the most frequent lines are sent to every task


class LineIndex:
    """Minimal perfect hash over distinct 64-bit keys, with one slot per key in each array.

    Each level gives the keys left over by the one before a bit table of twice
    their number; keys that are alone at their bit are placed, and a key's slot
    is the number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        rest, self.sizes, tables = keys.view(np.uint64), [], []
        while len(rest):
            size = -(-2 * len(rest) // 64) * 64
            at = self._places(rest, len(self.sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            self.sizes.append(size)
            tables.append(alone)
            rest = rest[~alone[at]]
        bits = np.packbits(np.concatenate(tables), bitorder="little") if tables else np.zeros(0, np.uint8)
        self.words = bits.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        slots = self._slots(keys.view(np.uint64))
        self.fingerprints, self.counts, self.keepers = (np.empty(len(keys), x.dtype) for x in (keys, counts, keepers))
        for to, values in ((self.fingerprints, keys), (self.counts, counts), (self.keepers, keepers)):
            to[slots] = values

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * BASE % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each indexed key; -1 or any slot for other keys."""
        slots, open_, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = first + self._places(keys[open_], level, size)
            word, bit = self.words[at // 64], (at % 64).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[open_[hit]] = (self.before[at // 64] + below)[hit]
            open_, first = open_[~hit], first + size
        return slots

    def keeper_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are indexed, and the documents that keep these lines."""
        if not len(self.fingerprints):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        slots = self._slots(keys.view(np.uint64))
        return (slots >= 0) & (self.fingerprints[slots] == keys), self.keepers[slots]


def line_key(line: bytes, min_chars: int) -> int | None:
    """Signed hash of the stripped line with A-Z in lower case; None for lines too short to count."""
    key = line.strip(SPACES).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    value = xxhash.xxh3_64_intdigest(key)
    return value - (1 << 64) if value >> 63 else value


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    index = LineIndex(*(rows[c].to_numpy(np.int64) for c in ("line", "n", "keeper")))
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "index": [pickle.dumps(index)]})


def _probe_shard(lines: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    if not len(lines) or not len(shard):
        return lines.iloc[:0][["doc_id", "line"]]
    known, keeper = pickle.loads(shard["index"].iloc[0]).keeper_of(lines["line"].to_numpy(np.int64))
    return lines[known & (keeper != lines["doc_id"].to_numpy())][["doc_id", "line"]]


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Remove lines of at least ``min_chars`` characters that ``min_documents`` documents hold.

    Only the largest ``doc_id`` that holds such a line keeps it, each time it
    occurs there.  Returns the rows of ``docs`` with ``text`` cleaned and the
    columns ``n_lines`` and ``n_dropped`` added (or replaced).  Lines end at \\n
    and are compared without outer white space and A-Z case.  A null text stays
    null and counts as one empty line.  Each row counts as a document; rows
    without a ``doc_id`` are not counted and keep all lines.
    """
    def keys_of(text: bytes | None) -> tuple[list[int]]:
        return (list({key for x in (text or b"").split(b"\n") if (key := line_key(x, min_chars)) is not None}),)

    named = docs.where("doc_id is not null").select("doc_id", "text")
    lines = map_texts(named, "lines array<long>", keys_of).where(F.size("lines") > 0).checkpoint()
    held = lines.select("doc_id", F.explode("lines").alias("line"))
    repeated = (held.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                .where(F.col("n") >= min_documents).checkpoint())

    occurrences = lines.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
    # More than one occurrence in HOT_LINES: there can't be more such lines than that.
    is_hot = F.col("n") * HOT_LINES > occurrences
    hot_rows = repeated.where(is_hot).toPandas()
    hot = LineIndex(*(hot_rows[c].to_numpy(np.int64) for c in ("line", "n", "keeper")))
    shards = 1 + occurrences // SHARD_LINES
    shard = F.pmod("line", F.lit(shards)).alias("shard")
    index = (repeated.where(~is_hot).select(shard, "line", "n", "keeper")
             .groupBy("shard").applyInPandas(_build_shard, "shard long, index binary"))

    def without_hot(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[~hot.keeper_of(frame["line"].to_numpy(np.int64))[0]]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    probes = held.select(shard, "doc_id", "line").mapInPandas(
        without_hot, f"shard long, doc_id {id_type}, line long")
    dropped = (probes.groupBy("shard").cogroup(index.groupBy("shard"))
               .applyInPandas(_probe_shard, f"doc_id {id_type}, line long")
               .groupBy("doc_id").agg(F.collect_set("line").alias("__dropped")))

    kept_columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    marked = docs.select(*kept_columns).join(dropped, "doc_id", "left").select(*kept_columns, "__dropped")
    schema = T.StructType([docs.schema[c] for c in kept_columns]).add("n_lines", "long").add("n_dropped", "long")
    arrow = to_arrow_schema(schema)

    def clean(doc_id: int | None, text: str | None, dropped: list[int] | None) -> tuple[str | None, int, int]:
        if text is None:
            return None, 1, 0
        parts = text.encode().split(b"\n")
        keys = [line_key(x, min_chars) if doc_id is not None else None for x in parts]
        long_ones = np.array([k for k in keys if k is not None], np.int64)
        known, keeper = hot.keeper_of(long_ones)
        out = {*(dropped or ()), *long_ones[known & (keeper != doc_id)].tolist()}
        kept = [x for x, key in zip(parts, keys) if key is None or key not in out]
        return b"\n".join(kept).decode("utf-8", "replace"), len(parts), len(parts) - len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "__dropped")))
            made = dict(zip(("text", "n_lines", "n_dropped"), zip(*(clean(*x) for x in rows))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[f.name], f.type) if f.name in made else batch.column(f.name) for f in arrow],
                schema=arrow)

    return marked.mapInArrow(run, schema)
