"""Runnable jobs: each reads the order tables of a folder and returns its result DataFrame.

A folder holds one Parquet table per name (``order_feed``, ``feed_files``,
``job_log``, ``customer_dim``, ``restaurant_dim``, ``food_item_dim``,
``order_facts``).  Every job here takes ``(spark, folder)`` and is lazy unless
its purpose is to write (staging, loads, exports, streams); those write under
the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import CALENDAR_START, build_calendar
from ordermart.operators.keys import in_shares
from ordermart.operators import conform, dashboard, measures, published, quality, reports, staging, warehouse
from ordermart.sources import csv_drops
from ordermart import schemas
from ordermart.plans import audit, deliveries, runs
from ordermart.plans import refresh as refreshes
from ordermart.plans.audit import JobLog
from ordermart.plans.refresh import refresh, stage_batch
from ordermart.plans.store import WarehouseStore
from ordermart.session import materialize, prepare_session, work_dir
from ordermart.sources.tables import (empty_warehouse, read_feed, read_feed_files, read_job_log, read_table,
                                      read_warehouse)

log = logging.getLogger(__name__)


def job(fn):
    """Mark a (spark, folder) job: the session gets its runtime settings before the plan is built."""
    @functools.wraps(fn)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        prepare_session(spark)
        return fn(spark, folder)
    return run


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows as a new table below the checkpoint folder and read them back."""
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    log.info("wrote %s", path)
    return spark.read.schema(rows.schema).parquet(path)


# Warehouse reports -----------------------------------------------------------

@job
def revenue_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return reports.revenue_by_restaurant(wh.facts, wh.restaurants)


@job
def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return reports.revenue_by_category(wh.facts, wh.food_items)


@job
def daily_order_trend(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return reports.daily_order_trend(wh.facts, build_calendar(spark))


@job
def payment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_breakdown(read_warehouse(spark, folder).facts)


@job
def driver_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.driver_performance(read_warehouse(spark, folder).facts)


@job
def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return reports.top_customers(wh.facts, wh.customers)


@job
def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_breakdown(read_warehouse(spark, folder).facts)


@job
def customer_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return reports.customer_leaderboard(wh.facts, wh.customers)


@job
def orders_by_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return reports.orders_by_category(wh.facts, wh.food_items)


@job
def revenue_by_restaurant_sliced(spark: SparkSession, folder: str) -> DataFrame:
    """The restaurant report under the summer slicer (June to August) for delivered orders."""
    wh = read_warehouse(spark, folder)
    return reports.revenue_by_restaurant_in_months(wh.facts, wh.restaurants, [6, 7, 8])


@job
def cancellation_rate_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return reports.cancellation_rate_by_restaurant(wh.facts, wh.restaurants)


# BI model and measures -------------------------------------------------------

@job
def star_view(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return measures.star_view(wh.facts, wh.customers, wh.restaurants, wh.food_items,
                              build_calendar(spark))


@job
def report_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The November report page of every restaurant city."""
    return measures.report_pages(star_view(spark, folder), month=11)


@job
def slice_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of January and February in Marrowgate that were delivered or cancelled."""
    wh = read_warehouse(spark, folder)
    return measures.slice_orders(wh.facts, wh.restaurants, months=["January", "February"],
                                 cities=["Marrowgate"], statuses=["Delivered", "Cancelled"])


@job
def avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return measures.avg_order_value(read_warehouse(spark, folder).facts)


@job
def avg_order_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.avg_order_value_by_month(read_warehouse(spark, folder).facts)


@job
def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return measures.cancellation_rate(read_warehouse(spark, folder).facts)


@job
def mom_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    return measures.mom_revenue_change(read_warehouse(spark, folder).facts)


@job
def mom_revenue_change_by_city(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return measures.mom_revenue_change_by_city(wh.facts, wh.restaurants)


@job
def warehouse_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return measures.warehouse_counts(wh.facts, wh.customers, wh.restaurants)


# Dashboard figures over the raw feed -------------------------------------------

@job
def order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.order_kpis(read_feed(spark, folder))


@job
def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.monthly_revenue(read_feed(spark, folder))


@job
def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.status_counts(read_feed(spark, folder))


@job
def gross_revenue_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.gross_revenue_by_restaurant(read_feed(spark, folder))


@job
def gross_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.gross_revenue_by_category(read_feed(spark, folder))


@job
def restaurant_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.restaurant_ratings(read_feed(spark, folder))


@job
def orders_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.orders_by_city(read_feed(spark, folder))


@job
def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.recent_orders(read_feed(spark, folder))


# Conforming ------------------------------------------------------------------

@job
def clean_fields(spark: SparkSession, folder: str) -> DataFrame:
    return conform.clean_fields(read_feed(spark, folder))


@job
def normalize_keys(spark: SparkSession, folder: str) -> DataFrame:
    return conform.normalize_keys(read_feed(spark, folder))


@job
def type_orders(spark: SparkSession, folder: str) -> DataFrame:
    return conform.type_orders(read_feed(spark, folder))


@job
def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its verdict; the rejected ones are also written to a quarantine table."""
    rows = conform.split_rejects(read_feed(spark, folder)).checkpoint()
    _written(rows.where("not accepted"), "quarantine")
    return rows


@job
def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    return conform.reject_counts(read_feed(spark, folder))


# Data quality ------------------------------------------------------------------

@job
def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality suite over the whole feed, written as a table of its own per run."""
    return _written(quality.dq_report(read_feed(spark, folder)), "dq-report")


@job
def dq_report_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_report_by_delivery(read_feed(spark, folder))


def _feed_rule(rule: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return quality.dq_rule(read_feed(spark, folder), rule)
    run.__name__ = f"dq_{rule}"
    run.__doc__ = f"The feed rule '{rule}' over every order row."
    return job(run)


dq_id_present = _feed_rule("id_present")
dq_id_numeric = _feed_rule("id_numeric")
dq_email = _feed_rule("email")
dq_total_positive = _feed_rule("total_positive")
dq_price_positive = _feed_rule("price_positive")
dq_quantity = _feed_rule("quantity")
dq_total_matches = _feed_rule("total_matches")
dq_status = _feed_rule("status")
dq_rating = _feed_rule("rating")
dq_cancelled_no_driver = _feed_rule("cancelled_no_driver")
dq_delivered_complete = _feed_rule("delivered_complete")


@job
def dq_id_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_id_unique(read_feed(spark, folder))


@job
def dq_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_row_count(read_feed(spark, folder))


@job
def dq_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_constraints(read_feed(spark, folder))


@job
def dq_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return quality.dq_foreign_keys(wh.facts, wh.customers, wh.restaurants, wh.food_items)



# Staging -----------------------------------------------------------------------

# Clock of the sample runs: every staged row and loaded member carries this time.
RUN_TIME = dt.datetime(2026, 3, 1, 0, 0, 0)


@job
def pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staging.pending_orders(read_feed(spark, folder), read_job_log(spark, folder))


@job
def pending_count(spark: SparkSession, folder: str) -> DataFrame:
    return staging.pending_count(read_feed(spark, folder), read_job_log(spark, folder))


@job
def mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of deliveries with the refresh that processed each, as written."""
    return _written(staging.mark_processed(read_feed(spark, folder), read_job_log(spark, folder)),
                    "processed-deliveries")


# CSV drops ---------------------------------------------------------------------

@job
def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """The well-formed records of all drops; the malformed ones are written to a quarantine table."""
    files = read_feed_files(spark, folder)
    _written(csv_drops.malformed_records(files), "malformed-records")
    return csv_drops.read_order_files(files)


@job
def dq_columns(spark: SparkSession, folder: str) -> DataFrame:
    return csv_drops.header_check(read_feed_files(spark, folder))


# Warehouse loads ---------------------------------------------------------------

@job
def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return warehouse.new_customer_keys(wh.customers, read_feed(spark, folder))


@job
def load_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension as written, with its inserted and updated rows in the log."""
    wh = read_warehouse(spark, folder)
    after = _written(warehouse.load_dim_customers(wh.customers, read_feed(spark, folder), RUN_TIME), "customers")
    key, compared = runs.SUMMARY_COLUMNS[schemas.CUSTOMERS]
    counts = runs.load_summary(wh.customers, after, key, compared, schemas.CUSTOMERS).first()
    log.info("customers: %s inserted, %s updated", counts.inserted, counts.updated)
    return after


@job
def customer_updates(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return warehouse.customer_updates(wh.customers, read_feed(spark, folder))


@job
def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """All names and phones of every customer, with their periods."""
    return warehouse.customer_history(read_warehouse(spark, folder).customers, read_feed(spark, folder))


@job
def load_dim_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return _written(warehouse.load_dim_restaurants(wh.restaurants, read_feed(spark, folder), RUN_TIME), "restaurants")


@job
def load_dim_food_items(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return _written(warehouse.load_dim_food_items(wh.food_items, read_feed(spark, folder), RUN_TIME), "food-items")


@job
def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return warehouse.resolve_feed_keys(read_feed(spark, folder), wh.customers, wh.restaurants,
                                       wh.food_items)


@job
def load_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """New fact rows, keyed against the dimensions as the same run's dimension loads leave them."""
    wh = read_warehouse(spark, folder)
    feed = materialize(conform.with_reasons(read_feed(spark, folder)))  # checked once for all loads
    customers = materialize(warehouse.load_dim_customers(wh.customers, feed, RUN_TIME))
    restaurants = materialize(warehouse.load_dim_restaurants(wh.restaurants, feed, RUN_TIME))
    food_items = materialize(warehouse.load_dim_food_items(wh.food_items, feed, RUN_TIME))
    return warehouse.load_fact_orders(wh.facts, feed, customers, restaurants, food_items, RUN_TIME)


@job
def merge_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_warehouse(spark, folder)
    return warehouse.merge_order_updates(wh.facts, read_feed(spark, folder), RUN_TIME)


# Runs that write: each works in a fresh folder under the session's checkpoint root --

def _store_from(spark: SparkSession, folder: str, purpose: str,
                calendar: tuple[dt.date, dt.date] | None = None) -> tuple[WarehouseStore, JobLog]:
    """A new store holding the folder's warehouse as its first run, with an empty job log."""
    root = work_dir(spark, purpose)
    store = WarehouseStore(spark, root)
    store.initialize(read_warehouse(spark, folder), RUN_TIME, calendar)
    return store, JobLog(spark, f"{root}/job_events")


@job
def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the whole feed as batch 1 and return the staged rows as written."""
    root = work_dir(spark, "stage-orders")
    store, log = WarehouseStore(spark, root), JobLog(spark, f"{root}/job_events")
    count = stage_batch(store, read_feed(spark, folder), 1, RUN_TIME, log)
    if count == 0:
        return spark.createDataFrame([], schemas.STAGING)
    return store.read_staging([1])


@job
def stage_new_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage only the first arriving row of each order id (and every row without id) into empty staging."""
    root = work_dir(spark, "stage-new-orders")
    store = WarehouseStore(spark, root)
    feed = read_feed(spark, folder)
    count = store.write_staging(1, staging.stage_new_orders(feed, 1, RUN_TIME))
    log.info("staged %s rows, skipped %s with an id already staged", count, feed.count() - count)
    return store.read_staging([1])


@job
def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole feed as one batch into the folder's warehouse; the fact as committed."""
    store, log = _store_from(spark, folder, "refresh")
    stage_batch(store, read_feed(spark, folder), 1, RUN_TIME, log)
    refresh(store, RUN_TIME, log)
    return store.read_facts()


@job
def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What the warehouse, refreshed with the whole feed, holds otherwise than the newest order news."""
    store, log = _store_from(spark, folder, "reconcile")
    feed = read_feed(spark, folder)
    stage_batch(store, feed, 1, RUN_TIME, log)
    refresh(store, RUN_TIME, log)
    after = store.read()
    return warehouse.reconcile_orders(after.facts, after.customers, feed)


@job
def csv_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """CSV drops to the warehouse in one run; the run summary."""
    store, log = _store_from(spark, folder, "csv-to-warehouse")
    summary = runs.csv_to_warehouse(store, read_feed_files(spark, folder), RUN_TIME, log,
                                    quarantine=f"{store.root}/malformed")
    return summary.frame(spark)


@job
def incremental_load_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivered file as its own refresh, in arrival order; what each inserted and updated."""
    store, log = _store_from(spark, folder, "load-by-file")
    return deliveries.load_by_delivery(store, read_feed(spark, folder), RUN_TIME, log).drop("rows_added", "run_id")


# Loads that can be checked, corrected and followed -----------------------------------

FIRST_LOAD_CALENDAR = (dt.date(2025, 12, 1), dt.date(2026, 12, 31))


def _csv_load(store: WarehouseStore, log: JobLog, spark: SparkSession, folder: str) -> runs.RunSummary:
    return runs.csv_to_warehouse(store, read_table(spark, folder, schemas.DROPS), RUN_TIME, log, quarantine=f"{store.root}/malformed")


@job
def first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from nothing out of CSV drops, for December 2025 and 2026; its orders with all names."""
    root = work_dir(spark, "first-load")
    store, log = WarehouseStore(spark, root), JobLog(spark, f"{root}/job_events")
    store.initialize(empty_warehouse(spark), RUN_TIME, FIRST_LOAD_CALENDAR)
    _csv_load(store, log, spark, folder)
    wh = store.read()
    return warehouse.named_orders(wh.facts, wh.customers, wh.restaurants, wh.food_items)


@job
def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV drops of 2026 into the folder's warehouse; what became of the rows in each step."""
    store, log = _store_from(spark, folder, "load-report", (CALENDAR_START, dt.date(2026, 12, 31)))
    summary = _csv_load(store, log, spark, folder)
    return runs.load_report(store, store.state.last_run, 1, summary, RUN_TIME)


@job
def extend_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV drops of 2026 on a calendar that ends with 2025, extend it by a year, and list the orders this changes."""
    store, log = _store_from(spark, folder, "extend-calendar")
    _csv_load(store, log, spark, folder)
    before = store.read_facts()
    refreshes.extend_calendar(store, dt.date(2026, 12, 31), RUN_TIME, log)
    changes = warehouse.changed_orders(before, store.read_facts())
    return changes.select("source_order_id", "change", "new.order_date_key", "new.order_status", "new.total_amount")


@job
def withdraw_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole feed, take back the delivery with most rejected rows, and list the orders this changes."""
    store, log = _store_from(spark, folder, "withdraw")
    feed = read_feed(spark, folder)
    stage_batch(store, feed, 1, RUN_TIME, log)
    refresh(store, RUN_TIME, log)
    before = store.read_facts()
    deliveries.withdraw_delivery(store, *deliveries.worst_delivery(feed), RUN_TIME, log)
    changes = warehouse.changed_orders(before, store.read_facts())
    return changes.select("source_order_id", (F.col("change") == "removed").alias("removed"),
                          F.col("old.order_status").alias("old_status"), F.col("new.order_status").alias("new_status"),
                          F.col("old.total_amount").alias("old_total"), F.col("new.total_amount").alias("new_total"))


@job
def backfill_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deliveries without a successful staging job after all others; the orders that they change."""
    store, log = _store_from(spark, folder, "backfill")
    feed = read_feed(spark, folder)
    staged = read_job_log(spark, folder).where("job_name = 'load_staging' and status = 'SUCCESS'").select("source_file").distinct()
    stage_batch(store, feed.join(staged, "source_file", "left_semi"), 1, RUN_TIME, log)
    refresh(store, RUN_TIME, log)
    before = store.read_facts()
    deliveries.load_by_delivery(store, feed.join(staged, "source_file", "left_anti"), RUN_TIME, log)
    after = store.read_facts()
    return materialize(*[warehouse.changed_orders(before.where(share), after.where(share)).select("source_order_id", "change", "changed_columns")
                         for share in in_shares("source_order_id")])


@job
def guarded_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed by delivery, holding back those that are too short or have too many rejected rows."""
    store, log = _store_from(spark, folder, "guarded-load")
    return deliveries.guarded_load(store, read_feed(spark, folder), RUN_TIME, log)


@job
def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed by delivery; which published sales figures each delivery changes, from what to what."""
    store, log = _store_from(spark, folder, "report-changes")
    opening = store.read_facts()
    loaded = deliveries.load_by_delivery(store, read_feed(spark, folder), RUN_TIME, log)
    wh, calendar = store.read(), build_calendar(spark, *store.state.calendar)
    published.current_reports(wh.facts, wh.restaurants, wh.food_items, calendar).write.partitionBy("report").parquet(
        store.path("reports", f"run={store.state.last_run}"))
    changes = published.report_changes(opening, store.read_versions(), wh.restaurants, wh.food_items, calendar)
    return changes.join(loaded.select("run_id", "source_file", "received_at"), "run_id").select(
        "source_file", "received_at", *published.LABEL, "orders_before", "orders_after", "revenue_before", "revenue_after")


@job
def export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse with the whole feed and export only the rows that changed, table by table."""
    before = read_warehouse(spark, folder)
    store, log = _store_from(spark, folder, "export-changes")
    stage_batch(store, read_feed(spark, folder), 1, RUN_TIME, log)
    refresh(store, RUN_TIME, log)
    after, listed = store.read(), []
    for name, old, new, key, *natural in [
            (schemas.CUSTOMERS, before.customers, after.customers, "customer_key", "customer_email"),
            (schemas.RESTAURANTS, before.restaurants, after.restaurants, "restaurant_key", "restaurant_name", "restaurant_city"),
            (schemas.FOOD_ITEMS, before.food_items, after.food_items, "food_item_key", "food_item", "category"),
            (schemas.FACTS, before.facts, after.facts, "order_key", "source_order_id")]:
        changes = _written(runs.table_changes(old, new, key), f"changed-{name}")
        listed.append(changes.select(F.lit(name).alias("table_name"), F.col(natural[0]).alias("key_1"),
                                     (F.col(natural[1]) if natural[1:] else F.lit(None).cast("string")).alias("key_2"),
                                     "change", "changed_columns"))
    return functools.reduce(DataFrame.unionByName, listed)


@job
def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted, updated and unchanged rows of each table after one refresh over the whole feed."""
    before = read_warehouse(spark, folder)
    store, log = _store_from(spark, folder, "load-summary")
    stage_batch(store, read_feed(spark, folder), 1, RUN_TIME, log)
    refresh(store, RUN_TIME, log)
    after = store.read()
    parts = []
    for name, old, new in [(schemas.CUSTOMERS, before.customers, after.customers),
                           (schemas.RESTAURANTS, before.restaurants, after.restaurants),
                           (schemas.FOOD_ITEMS, before.food_items, after.food_items),
                           (schemas.FACTS, before.facts, after.facts)]:
        key, compared = runs.SUMMARY_COLUMNS[name]
        parts.append(runs.load_summary(old, new, key, compared, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@job
def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the seven tables empty (the calendar filled) in a fresh folder; list them with schema and rows."""
    return runs.create_tables(spark, work_dir(spark, "tables"))


@job
def export_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star tables and calendar as Parquet to a folder, then read them back and count."""
    wh = read_warehouse(spark, folder)
    tables = {schemas.CUSTOMERS: wh.customers, schemas.RESTAURANTS: wh.restaurants,
              schemas.FOOD_ITEMS: wh.food_items, schemas.FACTS: wh.facts,
              "dim_date": build_calendar(spark)}
    return runs.export_tables(spark, tables, work_dir(spark, "export"))


@job
def log_job_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Record every run of the job log as opening and closing events, then fold them back into the log."""
    log = JobLog(spark, work_dir(spark, "job-events"))
    log.append(audit.events_of(read_job_log(spark, folder)))
    return log.state()


@job
def job_history(spark: SparkSession, folder: str) -> DataFrame:
    return audit.job_history(read_job_log(spark, folder))


@job
def warehouse_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL, unique-key, range and value-set checks of the warehouse tables and the job log."""
    wh = read_warehouse(spark, folder)
    tables = {schemas.CUSTOMERS: wh.customers, schemas.RESTAURANTS: wh.restaurants,
              schemas.FOOD_ITEMS: wh.food_items, schemas.FACTS: wh.facts,
              schemas.JOBS: read_job_log(spark, folder)}
    return quality.warehouse_constraints(tables)


# Added reports ----------------------------------------------------------------

@job
def restaurant_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per restaurant branch and month with the change from the month before."""
    wh = read_warehouse(spark, folder)
    return reports.restaurant_rating_trend(wh.facts, wh.restaurants)


@job
def late_arrivals_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, how many order rows are dated more than a week before the file arrived."""
    return quality.late_arrivals_by_delivery(read_feed(spark, folder))


@job
def delivery_times_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from order to delivery per restaurant city, over delivered orders of the feed."""
    return warehouse.delivery_times_by_city(read_feed(spark, folder))


@job
def customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-order month who order again in each later month, with the share."""
    return measures.customer_retention_by_cohort(read_warehouse(spark, folder).facts)
