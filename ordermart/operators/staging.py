"""The staging history: staged batches, their arrival sequence, and what refreshes processed.

Arrival order of feed rows is (received_at, source_file, line_no); rows equal
in all three are identical copies.  A row counts as processed once a
successful warehouse refresh started at or after its arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.conform import clean_fields
from ordermart.schemas import LINEAGE_COLUMNS, ORDER_COLUMNS, REFRESH_JOB

ARRIVAL = ["received_at", "source_file", "line_no"]


def arrival_key() -> Column:
    """A sortable struct of the arrival order."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def with_arrival_sequence(rows: DataFrame, name: str = "seq") -> DataFrame:
    """Add a bigint that strictly increases with arrival order.

    Rows are range-partitioned on the arrival key and sorted within each
    partition, so the partition-prefixed row id grows with the key across the
    whole data set without funnelling rows through one task.  Identical copies
    share a partition and take adjacent values.  The values depend on the
    partitioning, so write (or checkpoint) the result before reusing it.
    """
    return (rows.repartitionByRange(*ARRIVAL)
            .sortWithinPartitions(*ARRIVAL)
            .withColumn(name, F.monotonically_increasing_id()))


def stage_orders(feed: DataFrame, batch_id: int, now: dt.datetime) -> DataFrame:
    """Every received row with cleaned values, lineage, batch id, sequence and pending state."""
    # Cleaned after the rows are in order: to find the ranges, Spark works out what is sorted a second time.
    ordered = with_arrival_sequence(feed.select(*ORDER_COLUMNS, *LINEAGE_COLUMNS))
    return (clean_fields(ordered)
            .select(*ORDER_COLUMNS, *LINEAGE_COLUMNS,
                    F.lit(batch_id).cast(T.LongType()).alias("batch_id"),
                    "seq",
                    F.lit(now).cast(T.TimestampNTZType()).alias("load_timestamp"),
                    F.lit(0).alias("is_processed")))


def first_rows_per_order(feed: DataFrame, staged_ids: DataFrame | None = None) -> DataFrame:
    """The first arriving cleaned row of each order id not yet staged; rows without id all stay.

    ``row_number() == 1`` over an id window plans as a per-partition group
    limit before the shuffle, so repeated ids shrink map-side.
    """
    cleaned = clean_fields(feed).select(*ORDER_COLUMNS, *LINEAGE_COLUMNS)
    first = F.row_number().over(Window.partitionBy("order_id").orderBy(*ARRIVAL))
    with_id = cleaned.where(F.col("order_id").isNotNull())
    firsts = with_id.withColumn("_n", first).where(F.col("_n") == 1).drop("_n")
    if staged_ids is not None:
        firsts = firsts.join(staged_ids.select("order_id").distinct(), "order_id", "left_anti")
    without_id = cleaned.where(F.col("order_id").isNull())
    return firsts.select(*ORDER_COLUMNS, *LINEAGE_COLUMNS).unionByName(without_id)


def stage_new_orders(feed: DataFrame, batch_id: int, now: dt.datetime,
                     staged_ids: DataFrame | None = None) -> DataFrame:
    """The documented staging load: only order ids not staged before, first arrival winning."""
    firsts = first_rows_per_order(feed, staged_ids)
    return (with_arrival_sequence(firsts)
            .select(*ORDER_COLUMNS, *LINEAGE_COLUMNS,
                    F.lit(batch_id).cast(T.LongType()).alias("batch_id"), "seq",
                    F.lit(now).cast(T.TimestampNTZType()).alias("load_timestamp"),
                    F.lit(0).alias("is_processed")))


def successful_refreshes(job_log: DataFrame) -> DataFrame:
    return job_log.where((F.col("job_name") == REFRESH_JOB) & (F.col("status") == "SUCCESS"))


def last_refresh_start(job_log: DataFrame) -> Column:
    """Scalar: start time of the latest successful refresh (NULL if there is none)."""
    return successful_refreshes(job_log).select(F.max("start_time")).scalar()


def pending_orders(feed: DataFrame, job_log: DataFrame) -> DataFrame:
    """Feed rows no successful refresh started at or after; rows are returned unchanged.

    The newest successful start is a scalar subquery evaluated once, so the
    feed is filtered in its scan stage without a join.
    """
    latest = last_refresh_start(job_log)
    return feed.where(latest.isNull() | (F.col("received_at") > latest))


def pending_count(feed: DataFrame, job_log: DataFrame) -> DataFrame:
    """Number of pending feed rows, repeats each counted."""
    return pending_orders(feed, job_log).agg(F.count(F.lit(1)).alias("pending_rows"))


PENDING_ORDERS_SQL = """
SELECT * FROM order_feed
WHERE NOT EXISTS (SELECT 1 FROM job_log j WHERE j.job_name = 'sp_run_full_etl' AND j.status = 'SUCCESS'
                  AND j.start_time >= order_feed.received_at)
"""

PENDING_COUNT_SQL = f"SELECT count(*) AS pending_rows FROM ({PENDING_ORDERS_SQL}) t"


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery (source_file, received_at) with its row count."""
    return feed.groupBy("source_file", "received_at").agg(F.count(F.lit(1)).alias("row_count"))


def first_run_at_or_after(files: DataFrame, runs: DataFrame) -> DataFrame:
    """For each delivery, the earliest run starting at or after its arrival (ties: smallest job id).

    Both sides are bucketed by day.  A delivery first looks among the runs of
    its own day (an equi-join on the day with a time condition inside it);
    failing that it takes the first run of the next day that has runs, found
    on day-level rows only, so no step orders all deliveries or all runs in
    one task.
    """
    run = F.struct(F.col("start_time"), F.col("job_id"))
    by_day = runs.select(F.to_date("start_time").alias("day"), run.alias("run"))
    keyed = files.withColumn("day", F.to_date("received_at"))
    same_day = (keyed.join(by_day, "day")
                .where(F.col("run.start_time") >= F.col("received_at"))
                .groupBy("source_file", "received_at").agg(F.min("run").alias("same_day")))
    first_of_day = by_day.groupBy("day").agg(F.min("run").alias("first"))
    days = (keyed.select("day").distinct().select("day", F.lit(1).alias("kind"),
                                                  F.lit(None).alias("first"))
            .unionByName(first_of_day.select("day", F.lit(0).alias("kind"), "first")))
    # Day-level rows only: at most one per calendar day on each side.
    later = Window.orderBy("day", "kind").rowsBetween(1, Window.unboundedFollowing)
    next_day = (days.withColumn("next", F.first("first", ignorenulls=True).over(later))
                .where(F.col("kind") == 1).select("day", "next"))
    return (keyed.join(same_day, ["source_file", "received_at"], "left")
            .join(next_day, "day", "left")
            .withColumn("run", F.coalesce("same_day", "next"))
            .drop("day", "same_day", "next"))


def mark_processed(feed: DataFrame, job_log: DataFrame) -> DataFrame:
    """Each delivery with the earliest successful refresh that started at or after its arrival."""
    matched = first_run_at_or_after(deliveries(feed), successful_refreshes(job_log))
    job = F.col("run.job_id")
    return matched.select("source_file", "received_at", "row_count", job.alias("processed_by_job_id"),
                          job.isNotNull().cast(T.IntegerType()).alias("is_processed"))


MARK_PROCESSED_SQL = """
WITH d AS (SELECT source_file, received_at, count(*) AS row_count FROM order_feed GROUP BY ALL),
j AS (SELECT job_id, start_time FROM job_log WHERE job_name = 'sp_run_full_etl' AND status = 'SUCCESS')
SELECT d.source_file, d.received_at, d.row_count,
       (SELECT j.job_id FROM j WHERE j.start_time >= d.received_at ORDER BY j.start_time, j.job_id LIMIT 1)
         AS processed_by_job_id,
       CASE WHEN (SELECT count(*) FROM j WHERE j.start_time >= d.received_at) > 0 THEN 1 ELSE 0 END
         AS is_processed
FROM d
"""
