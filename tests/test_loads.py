"""Loads that write: staging, refresh atomicity, replays, CSV drops and the per-delivery loop."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from ordermart import jobs, schemas
from ordermart.functions.text import clean
from ordermart.plans import runs
from ordermart.plans.audit import JobLog
from ordermart.plans.store import WarehouseStore
from ordermart.session import work_dir
from ordermart.sources.tables import read_feed, read_warehouse
from tests.oracle import normalized, spark_rows

NOW = dt.datetime(2026, 3, 1)


def _store(spark, folder, purpose):
    root = work_dir(spark, purpose)
    store = WarehouseStore(spark, root)
    store.initialize(read_warehouse(spark, folder), NOW)
    return store, JobLog(spark, f"{root}/job_events")


def test_stage_orders_sequence_follows_arrival(spark, small):
    staged = jobs.stage_orders(spark, small)
    rows = staged.orderBy("seq").collect()
    assert len(rows) == read_feed(spark, small).count()
    keys = [(r.received_at, r.source_file, r.line_no) for r in rows]
    assert keys == sorted(keys)
    assert len({r.seq for r in rows}) == len(rows)
    assert {r.batch_id for r in rows} == {1} and {r.is_processed for r in rows} == {0}


def test_stage_new_orders_keeps_first_arrival_per_id(spark, odd):
    got = [(r.order_id, r.source_file, r.line_no, r.received_at)
           for r in jobs.stage_new_orders(spark, odd).collect()]
    cleaned = read_feed(spark, odd).select(
        clean("order_id").alias("id"), "source_file", "line_no", "received_at").collect()
    first: dict = {}
    blank = []
    for r in sorted(cleaned, key=lambda r: (r.received_at, r.source_file, r.line_no)):
        if not r.id:
            blank.append((None, r.source_file, r.line_no, r.received_at))
        elif r.id not in first:
            first[r.id] = (r.id, r.source_file, r.line_no, r.received_at)
    want = sorted(list(first.values()) + blank, key=str)
    assert sorted(got, key=str) == want


def _python_csv(files):
    want, bad = [], 0
    for f in files:
        body = f["body"][1:] if f["body"].startswith("\ufeff") else f["body"]
        rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        if not rows:
            continue
        header, data = rows[0], rows[1:]
        for i, r in enumerate(data, 1):
            if len(r) != len(header):
                bad += 1
                continue
            d = dict(zip(header, r))
            want.append((f["file_name"], i, *[d.get(c) for c in schemas.ORDER_COLUMNS]))
    return sorted(want, key=str), bad


def test_quality_by_delivery_sums_to_whole_feed(spark, odd):
    by_file = jobs.dq_report_by_file(spark, odd)
    whole = {r.rule: r.checked for r in jobs.dq_report(spark, odd).collect()}
    sums = {r.rule: r.s for r in by_file.groupBy("rule").agg(F.sum("checked").alias("s")).collect()}
    for rule in whole:
        if rule not in ("row_count", "id_unique"):
            assert sums[rule] == whole[rule], rule


def test_pending_backlog_is_rows_after_last_successful_refresh(spark, medium):
    pending = jobs.pending_count(spark, medium).first().pending_rows
    processed = jobs.mark_processed(spark, medium)
    unprocessed = processed.where("is_processed = 0").agg(F.sum("row_count")).first()[0] or 0
    assert pending == unprocessed


def test_calendar_weeks(spark):
    from ordermart.functions.dates import build_calendar
    days = {r.full_date.isoformat(): r for r in build_calendar(spark).collect()}
    assert len(days) == 731
    assert days["2024-01-01"].week_num == 0 and days["2024-01-06"].week_num == 0
    assert days["2024-01-07"].week_num == 1 and days["2024-02-29"].week_num == 8
    assert days["2024-12-31"].week_num == 52 and days["2025-12-31"].week_num == 52
    assert days["2024-01-06"].day_of_week == "Saturday" and days["2024-01-06"].is_weekend == 1


LAZY_JOBS = ["revenue_by_restaurant", "revenue_by_category", "daily_order_trend", "star_view",
             "mom_revenue_change_by_city", "order_kpis", "recent_orders", "dq_report",
             "dq_report_by_file", "split_rejects", "resolve_keys", "merge_order_updates",
             "mark_processed", "read_order_files", "customer_updates",
             "restaurant_rating_trend", "late_arrivals_by_delivery", "delivery_times_by_city",
             "customer_retention_by_cohort", "warehouse_constraints"]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plans_have_no_python_udf_or_cartesian_product(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_export_reads_back_equal_to_its_sources(spark, odd):
    from ordermart.functions.dates import build_calendar
    wh = read_warehouse(spark, odd)
    tables = {schemas.CUSTOMERS: wh.customers, schemas.FACTS: wh.facts, "dim_date": build_calendar(spark)}
    folder = work_dir(spark, "export-test")
    for fmt in ["parquet", "json"]:
        counts = {r.table_name: r.row_count for r in runs.export_tables(spark, tables, folder, fmt).collect()}
        for name, df in tables.items():
            back = spark.read.format(fmt).schema(df.schema).load(f"{folder}/{name}")
            assert counts[name] == df.count()
            assert normalized(spark_rows(back), False) == normalized(spark_rows(df), False)
