"""Exact deduplication with a cuckoo-filter index of live text digests.

The index has one row per shard: a cuckoo filter over the digests of the texts
now in the corpus, and the stored entries (digest, kept document, number of
copies) in buckets.  A digest the filter doesn't know is new; a hit is compared
with the entries of its bucket.  Texts can be added and removed at any time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SHARD_ROWS = 200_000
SLOTS = 4
MAX_MOVES = 200
ENTRIES = "array<struct<digest:string, keep_id:bigint, copies:bigint>>"
CHANGES = "shard int, digest string, keep_id long, copies long"


class CuckooFilter:
    """Set of fingerprints in buckets of four slots; each has two possible buckets."""

    def __init__(self, buckets: int, slots: np.ndarray | None = None):
        self.mask = buckets - 1
        self.slots = np.zeros((buckets, SLOTS), np.uint16).tolist() if slots is None else slots.reshape(-1, SLOTS).tolist()

    def places(self, digest: str) -> tuple[int, int, int]:
        """The fingerprint (never 0) and both buckets of a hexadecimal digest."""
        fingerprint = int(digest[:4], 16) or 1
        first = int(digest[4:12], 16) & self.mask
        return fingerprint, first, self.other(first, fingerprint)

    def other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995)) & self.mask

    def holds(self, digest: str) -> bool:
        fingerprint, a, b = self.places(digest)
        return fingerprint in self.slots[a] or fingerprint in self.slots[b]

    def insert(self, digest: str) -> bool:
        """False if no slot could be freed; the filter then has to be built anew, larger."""
        fingerprint, a, b = self.places(digest)
        for bucket in (a, b):
            if 0 in self.slots[bucket]:
                self.slots[bucket][self.slots[bucket].index(0)] = fingerprint
                return True
        for move in range(MAX_MOVES):
            row = self.slots[b]
            row[move % SLOTS], fingerprint = fingerprint, row[move % SLOTS]
            b = self.other(b, fingerprint)
            if 0 in self.slots[b]:
                self.slots[b][self.slots[b].index(0)] = fingerprint
                return True
        return False

    def delete(self, digest: str) -> None:
        fingerprint, a, b = self.places(digest)
        row = self.slots[a if fingerprint in self.slots[a] else b]
        row[row.index(fingerprint)] = 0


class LiveDigests:
    """One shard: the filter, and the stored entries bucketed by fingerprint and bucket pair."""

    def __init__(self, entries=(), slots: bytes | None = None):
        self.size, self.stored = 0, {}
        self.filter = CuckooFilter(64) if not slots else CuckooFilter(len(slots) // 2 // SLOTS, np.frombuffer(slots, np.uint16))
        for digest, keep_id, copies in entries:
            if slots:
                self._bucket(digest)[digest] = [keep_id, copies]
                self.size += 1
            else:
                self.add(digest, keep_id, copies)

    def _bucket(self, digest: str) -> dict:
        return self.stored.setdefault(digest[:6], {})

    def _resize(self) -> None:
        """Build a filter of twice the size from the stored keys, until all fit."""
        buckets = 2 * (self.filter.mask + 1)
        while True:
            self.filter = CuckooFilter(buckets)
            if all(self.filter.insert(d) for bucket in self.stored.values() for d in bucket):
                return
            buckets *= 2

    def add(self, digest: str, keep_id: int | None, copies: int) -> None:
        bucket = self._bucket(digest)
        if self.filter.holds(digest) and digest in bucket:
            entry = bucket[digest]
            entry[0] = min((x for x in (entry[0], keep_id) if x is not None), default=None)
            entry[1] += copies
            return
        bucket[digest] = [keep_id, copies]
        self.size += 1
        if not self.filter.insert(digest):
            self._resize()

    def remove(self, digest: str, copies: int) -> None:
        """Forget copies of a text; with its last copy, the digest leaves the filter."""
        bucket = self._bucket(digest)
        if self.filter.holds(digest) and digest in bucket:
            bucket[digest][1] -= copies
            if bucket[digest][1] <= 0:
                del bucket[digest]
                self.filter.delete(digest)
                self.size -= 1

    def entries(self) -> list[dict]:
        return [{"digest": d, "keep_id": keep, "copies": n}
                for bucket in self.stored.values() for d, (keep, n) in bucket.items()]


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space replaced by one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies within one partition, so that a text with many copies stays a few rows."""
    live: dict[int, LiveDigests] = {}
    for batch in batches:
        for shard, digest, doc_id, copies in zip(*(c.to_pylist() for c in batch.columns)):
            live.setdefault(shard, LiveDigests()).add(digest, doc_id, copies)
    for shard, one in live.items():
        rows = one.entries()
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard] * len(rows), pa.int32()), pa.array([r["digest"] for r in rows], pa.string())]
            + [pa.array([r[c] for r in rows], pa.int64()) for c in ("keep_id", "copies")],
            names=["shard", "digest", "keep_id", "copies"])


def _update_shard(key: tuple, changes: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    live = LiveDigests()
    if len(index):
        live = LiveDigests(((e["digest"], e["keep_id"], e["copies"]) for e in index["entries"].iloc[0]),
                           index["filter"].iloc[0])
    for digest, keep_id, copies in zip(changes["digest"], changes["keep_id"], changes["copies"].tolist()):
        if copies > 0:
            live.add(digest, None if pd.isna(keep_id) else int(keep_id), copies)
    for digest, copies in zip(changes["digest"], changes["copies"].tolist()):
        if copies < 0:
            live.remove(digest, -copies)
    return pd.DataFrame({"shard": [key[0]], "filter": [np.array(live.filter.slots, np.uint16).tobytes()],
                         "entries": [live.entries()]})


def update_index(digests: DataFrame, shards: int, removed: DataFrame | None = None,
                 index: DataFrame | None = None) -> DataFrame:
    """Add ``digests`` (doc_id, digest) to an index and take ``removed`` ones out again.

    Returns ``shard``, ``filter`` and ``entries``; without ``index`` a new one.  An
    index keeps its number of ``shards``.  Removing a text not in the index changes
    nothing; a group keeps its ``keep_id`` while any copy lives.
    """
    spark = digests.sparkSession
    shard = F.conv(F.substring("digest", 13, 7), 16, 10).cast("int") % shards

    def changes(rows: DataFrame, sign: int) -> DataFrame:
        collapsed = rows.select(shard.alias("shard"), "digest", F.col("doc_id").cast("long"), F.lit(1).cast("long")
                                .alias("copies")).mapInArrow(_collapse, CHANGES)
        return collapsed.withColumn("copies", F.col("copies") * sign)

    all_changes = changes(digests, 1)
    if removed is not None:
        all_changes = all_changes.unionAll(changes(removed, -1))
    schema = f"shard int, filter binary, entries {ENTRIES}"
    index = spark.createDataFrame([], schema) if index is None else index
    return all_changes.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_update_shard, schema)


def find_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    Texts are equal if only the length and kind of their white space runs differ;
    null counts as empty.  The row with the smallest ``doc_id`` stays.  Rows
    without a ``doc_id`` are counted but stay only if the whole group has none.
    """
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest")).checkpoint()
    index = update_index(digests, 1 + digests.count() // SHARD_ROWS)
    groups = index.select(F.explode("entries").alias("e")).select("e.*").where("copies > 1")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))
