"""Surrogate keys: dense, increasing integers for new members, never changing existing keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.session import materialize

# monotonically_increasing_id() keeps the row index in its low 33 bits.
_ROW_BITS = 33


def max_key(existing: DataFrame, key_col: str) -> Column:
    """Scalar: the largest existing key, 0 when there is none."""
    return F.coalesce(existing.select(F.max(key_col)).scalar(), F.lit(0).cast(T.LongType()))


def in_shares(key_col: str, shares: int = 2) -> list[Column]:
    """Conditions that split rows by a hash of a key into about equal shares, rows without key in one of them."""
    return [F.pmod(F.xxhash64(key_col), F.lit(shares)) == k for k in range(shares)]


def number_rows(rows: DataFrame, order_by: list[str | Column], start: Column | int,
                key_col: str) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ... in ``order_by`` order, computed without a single-task sort.

    Rows are range-partitioned on the order and numbered within each
    partition; a per-partition count (one row per partition) turns into
    offsets.  The numbered rows are materialised, so counts and rows agree even if a
    task is re-run.
    """
    ranged = (rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast(T.LongType()), _ROW_BITS)))
    numbered = materialize(ranged)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total before each partition is its offset.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    start = start if isinstance(start, Column) else F.lit(start)
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(key_col, (start + F.col("_offset") + F.col("_local") + 1).cast(T.LongType()))
            .drop("_part", "_local", "_offset"))


def assign_keys(existing: DataFrame, new_members: DataFrame, natural_key: list[str],
                key_col: str) -> DataFrame:
    """Keys for members absent from ``existing``: distinct and above its largest key, in natural-key order."""
    fresh = new_members.select(*natural_key).distinct().join(
        existing.select(*natural_key), natural_key, "left_anti")
    return number_rows(fresh, natural_key, max_key(existing, key_col), key_col)
