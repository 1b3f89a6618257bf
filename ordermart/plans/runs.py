"""End-to-end runs over a warehouse store, from CSV drops to the warehouse, and exports."""

from __future__ import annotations

import datetime as dt
import functools
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas as S
from ordermart.functions.dates import build_calendar
from ordermart.operators.conform import is_accepted, is_dimension_source, with_reasons
from ordermart.operators.keys import max_key
from ordermart.plans.audit import JobLog
from ordermart.plans.refresh import pending_batches, refresh, stage_batch
from ordermart.plans.store import PARKED, WarehouseStore
from ordermart.sources.csv_drops import parse_drops

log = logging.getLogger(__name__)

RUN_SUMMARY = T.StructType([T.StructField(n, T.LongType()) for n in [
    "files_read", "rows_extracted", "malformed_records", "rows_staged", "orders_inserted",
    "orders_updated", "rows_rejected"]])


@dataclass
class RunSummary:
    files_read: int = 0
    rows_extracted: int = 0
    malformed_records: int = 0
    rows_staged: int = 0
    orders_inserted: int = 0
    orders_updated: int = 0
    rows_rejected: int = 0
    seconds: float = 0.0

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(int(getattr(self, f.name)) for f in RUN_SUMMARY.fields)],
                                     RUN_SUMMARY)


def drop_rows(parsed: DataFrame) -> DataFrame:
    """Well-formed parsed drop records as feed rows: the file is the source, the record its line."""
    return (parsed.where("well_formed")
            .select(*S.ORDER_COLUMNS, F.col("file_name").alias("source_file"),
                    F.col("record_no").alias("line_no"),
                    F.col("received_at").cast(T.TimestampNTZType()).alias("received_at")))


def csv_to_warehouse(store: WarehouseStore, files: DataFrame, now: dt.datetime,
                     job_log: JobLog | None = None, quarantine: str | None = None) -> RunSummary:
    """Read the drops, stage their records as one batch, and refresh the warehouse if anything is pending."""
    began = time.monotonic()
    parsed = parse_drops(files).checkpoint()
    totals = parsed.agg(F.count_if("well_formed").alias("good"),
                        F.count_if(~F.col("well_formed")).alias("bad")).first()
    summary = RunSummary(files_read=files.count(), rows_extracted=int(totals.good or 0),
                         malformed_records=int(totals.bad or 0))
    if quarantine:
        (parsed.where(~F.col("well_formed"))
         .select("file_name", "record_no", "field_count", "header_count", "raw_record")
         .write.mode("overwrite").parquet(quarantine))
    rows = drop_rows(parsed)
    batch_id = store.next_batch_id()
    summary.rows_staged = stage_batch(store, rows, batch_id, now, job_log)
    pending = pending_batches(store) if summary.rows_staged else []
    if not pending:
        summary.seconds = time.monotonic() - began
        return summary
    result = refresh(store, now, job_log, batch_ids=pending)
    summary.orders_inserted = result.orders_unknown
    summary.orders_updated = result.orders_updated
    summary.rows_rejected = result.rows_rejected
    summary.seconds = time.monotonic() - began
    log.info("CSV drops to warehouse took %.1f s", summary.seconds)
    return summary


def load_summary(before: DataFrame, after: DataFrame, key: str, compared: list[str],
                 target: str) -> DataFrame:
    """Rows a load inserted, updated (some compared column changed, NULLs equal) or left unchanged."""
    b = before.select(key, F.struct(*compared).alias("old"))
    a = after.select(key, F.struct(*compared).alias("new"))
    joined = a.join(b, key, "full_outer")
    return joined.agg(
        F.count_if(F.col("old").isNull()).alias("inserted"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()
                   & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()
                   & F.col("old").eqNullSafe(F.col("new"))).alias("unchanged"),
    ).select(F.lit(target).alias("target"), "inserted", "updated", "unchanged")


def load_report(store: WarehouseStore, run_id: int, batch_id: int, summary: RunSummary, now: dt.datetime) -> DataFrame:
    """What became of a batch's rows in each step of the run that loaded it at ``now``.

    ``rows_in`` and ``rows_skipped`` count rows of the batch, ``inserted`` and ``updated`` rows of the
    step's table; a known member that the batch names counts as updated even if its values stay.
    """
    before, after = [WarehouseStore(store.spark, store.root, store.order_parts, until=r).read() for r in (run_id - 1, run_id)]
    rows = with_reasons(store.read_staging([batch_id]), store.state.calendar)
    parked = store.read_changes(PARKED, T.StructType([T.StructField("source_order_id", T.StringType())]))
    rows = rows.join(parked.withColumn("parked", F.lit(True)), F.col("t_order_id") == F.col("source_order_id"), "left")

    def used(*names: str):
        return functools.reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names], is_dimension_source())
    uses = {"customers": used("customer_email", "customer_name"), "restaurants": used("restaurant_name", "restaurant_city"),
            "food_items": used("food_item", "category"), "orders": is_accepted() & F.col("parked").isNull()}
    skipped = rows.agg(F.count("*").alias("rows"), *[F.count_if(~u).alias(step) for step, u in uses.items()]).first()
    report = [("stage", summary.rows_extracted + summary.malformed_records, summary.malformed_records, summary.rows_staged, 0)]
    for step, old, new, stamp in [("customers", before.customers, after.customers, "updated_at"),
                                  ("restaurants", before.restaurants, after.restaurants, "updated_at"),
                                  ("food_items", before.food_items, after.food_items, None),
                                  ("orders", before.facts, after.facts, "load_timestamp")]:
        touched = F.count_if(F.col(stamp) == F.lit(now).cast("timestamp_ntz")) if stamp else F.lit(0)
        total, stamped = new.agg(F.count("*"), touched).first()
        inserted = total - old.count()
        report.append((step, skipped.rows, skipped[step], inserted, max(stamped - inserted, 0)))
    return store.spark.createDataFrame(report, "step string, rows_in bigint, rows_skipped bigint, inserted bigint, updated bigint")


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of a table that are new, gone or different, whole, with ``change`` and ``changed_columns``.

    Rows pair up by ``key``, a number.  Every column counts; removed rows come as they were.
    Rows with keys above all of the old table are new: they need not be looked for there.
    """
    old, new = [df.select(key, F.struct(*before.columns).alias(n)) for df, n in ((before, "old"), (after, "new"))]
    added = F.col(key) > max_key(before, key)
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in before.columns]))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").otherwise("updated")
    paired = old.join(new.where(F.coalesce(~added, F.lit(True))), key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return (paired.unionByName(new.where(added).withColumn("old", F.lit(None).cast(old.schema["old"].dataType)))
            .select(F.coalesce("new", "old").alias("row"), change.alias("change"),
                    F.when(change == "updated", differs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .select("row.*", "change", "changed_columns"))


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The table after ``table_changes``: what a consumer does to its earlier export."""
    kept = table.join(changes.select(key), key, "left_anti").select(*table.columns)
    return kept.unionByName(changes.where("change <> 'removed'").select(*table.columns))


# Columns whose change counts as an update, per table (keys and audit times excluded).
SUMMARY_COLUMNS = {
    S.CUSTOMERS: ("customer_key", ["customer_name", "customer_email", "customer_phone"]),
    S.RESTAURANTS: ("restaurant_key", ["restaurant_name", "restaurant_city"]),
    S.FOOD_ITEMS: ("food_item_key", ["food_item", "category"]),
    S.FACTS: ("order_key", ["source_order_id", "order_date_key", "delivery_date_key", "quantity",
                            "unit_price", "total_amount", "order_status", "payment_method",
                            "delivery_address", "driver_name", "rating"]),
}


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create (or reset) the staging, job-log, calendar, dimension and fact tables; list and read them back."""
    tables = {
        "stg_orders": spark.createDataFrame([], S.STAGING),
        "etl_job_log": spark.createDataFrame([], S.JOB_LOG),
        "dim_date": build_calendar(spark),
        S.CUSTOMERS: spark.createDataFrame([], S.CUSTOMER_DIM),
        S.RESTAURANTS: spark.createDataFrame([], S.RESTAURANT_DIM),
        S.FOOD_ITEMS: spark.createDataFrame([], S.FOOD_ITEM_DIM),
        S.FACTS: spark.createDataFrame([], S.ORDER_FACT),
    }
    rows = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        back = spark.read.schema(df.schema).parquet(path)
        rows.append((name, path, back.schema.simpleString(), back.count()))
    return spark.createDataFrame(rows, "table_name string, path string, table_schema string, row_count bigint")


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
                  fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Write the star tables to ``folder`` in ``fmt``, replacing an earlier export; read back and count."""
    rows = []
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)
        back = spark.read.format(fmt).options(**(options or {})).schema(df.schema).load(path)
        rows.append((name, back.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")

