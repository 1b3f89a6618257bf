"""The job audit log: runs open as STARTED and close as SUCCESS or FAILED.

Parquet files cannot be updated in place, so every change is an appended
event row; the log's state is the newest event of each job id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas as S
from ordermart.session import path_exists, small_frame

EVENTS = T.StructType(S.JOB_LOG.fields + [T.StructField("event_no", T.IntegerType(), False)])
LOG_COLUMNS = [f.name for f in S.JOB_LOG.fields]


def fold_events(events: DataFrame) -> DataFrame:
    """Current state of each job: the values of its newest event."""
    latest = F.max_by(F.struct(*[c for c in LOG_COLUMNS if c != "job_id"]), "event_no")
    return (events.groupBy("job_id").agg(latest.alias("s"))
            .select("job_id", *[F.col(f"s.{c}").alias(c) for c in LOG_COLUMNS if c != "job_id"]))


def events_of(log: DataFrame) -> DataFrame:
    """The events that produce a given log: an opening event per job, and a closing one if it ended."""
    opened = log.select("job_id", "job_name", F.lit("STARTED").alias("status"),
                        F.lit(0).alias("rows_processed"), "start_time",
                        F.lit(None).cast(T.TimestampNTZType()).alias("end_time"),
                        F.lit(None).cast(T.StringType()).alias("error_message"), "source_file",
                        F.lit(0).alias("event_no"))
    closed = log.where(F.col("status") != "STARTED").select(*LOG_COLUMNS, F.lit(1).alias("event_no"))
    return opened.unionByName(closed)


def job_history(log: DataFrame) -> DataFrame:
    """Every job with its whole-second duration (truncated, negative if it ended before it started), newest first."""
    duration = F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))
    return (log.select("job_id", "job_name", "status", "rows_processed", "start_time", "end_time",
                       duration.alias("duration_seconds"), "error_message", "source_file")
            .orderBy(F.desc("job_id")))


JOB_HISTORY_SQL = """
SELECT job_id, job_name, status, rows_processed, start_time, end_time,
       CASE WHEN epoch_us(end_time) >= epoch_us(start_time)
            THEN (epoch_us(end_time) - epoch_us(start_time)) // 1000000
            ELSE -((epoch_us(start_time) - epoch_us(end_time)) // 1000000) END AS duration_seconds,
       error_message, source_file
FROM job_log ORDER BY job_id DESC
"""


# Folding the events of a log gives the log back.
LOG_JOB_RUNS_SQL = """
SELECT job_id, job_name, status, rows_processed, start_time, end_time, error_message, source_file
FROM job_log
"""


@dataclass
class JobLog:
    """An append-only job log kept as Parquet event files under ``path``."""

    spark: SparkSession
    path: str

    def events(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], EVENTS)
        return self.spark.read.schema(EVENTS).parquet(self.path)

    def state(self) -> DataFrame:
        return fold_events(self.events())

    def append(self, events: DataFrame) -> None:
        (events.select(*[F.col(f.name).cast(f.dataType) for f in EVENTS.fields])
         .coalesce(1).write.mode("append").parquet(self.path))

    def next_job_id(self) -> int:
        top = self.events().agg(F.max("job_id")).first()[0]
        return (top or 0) + 1

    def start(self, job_name: str, now: dt.datetime, source_file: str | None = None) -> int:
        job_id = self.next_job_id()
        row = (job_id, job_name, "STARTED", 0, now, None, None, source_file, 0)
        self.append(small_frame(self.spark, [row], EVENTS))
        return job_id

    def finish(self, job_id: int, job_name: str, started: dt.datetime, now: dt.datetime, *,
               rows: int = 0, error: str | None = None, source_file: str | None = None) -> None:
        status = "FAILED" if error is not None else "SUCCESS"
        row = (job_id, job_name, status, int(rows), started, now, error, source_file, 1)
        self.append(small_frame(self.spark, [row], EVENTS))

    def record_all(self, runs: DataFrame, started: dt.datetime, now: dt.datetime) -> None:
        """Log runs that are over from a table: ``job_name``, ``source_file``, ``rows_processed``, ``error_message``.

        ``turn`` numbers them from 0 in the order of their job ids.
        """
        status = F.when(F.col("error_message").isNull(), "SUCCESS").otherwise("FAILED")
        log = runs.select((F.col("turn") + self.next_job_id()).alias("job_id"), "job_name", status.alias("status"), "rows_processed",
                          F.lit(started).cast("timestamp_ntz").alias("start_time"),
                          F.lit(now).cast("timestamp_ntz").alias("end_time"), "error_message", "source_file")
        self.append(events_of(log))

    def record(self, runs: list[tuple[str, str, int, str | None]], started: dt.datetime, now: dt.datetime) -> None:
        """Log runs that are over, as (job name, source file, rows, error), in one write."""
        first = self.next_job_id()
        events = [event for job_id, (name, source, rows, error) in enumerate(runs, first) for event in (
            (job_id, name, "STARTED", 0, started, None, None, source, 0),
            (job_id, name, "SUCCESS" if error is None else "FAILED", int(rows), started, now, error, source, 1))]
        if events:
            self.append(small_frame(self.spark, events, EVENTS))
