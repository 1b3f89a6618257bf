"""Loads by delivery and corrections against a replay: the reference SQL, run on the feed as it should have been."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart import jobs, schemas as S
from ordermart.operators import conform, warehouse as W
from ordermart.plans.audit import JobLog
from ordermart.session import work_dir
from ordermart.sources.tables import read_feed, read_warehouse
from ordermart.plans.runs import apply_changes, table_changes
from ordermart.plans.store import WarehouseStore
from tests.oracle import duck, normalized, spark_rows

NOW = dt.datetime(2026, 3, 1)
FIXED = ["order_date_key", "delivery_date_key", "quantity", "unit_price", "total_amount", "order_status",
         "payment_method", "delivery_address", "driver_name", "rating"]


class Replay:
    """Facts by order id that one refresh gives for some rows of a feed; members by name, known ones by key."""

    def __init__(self, folder: str, feed: str | None = None):
        self.con = duck(folder)
        source = f"read_parquet('{feed}/*.parquet')" if feed else "order_feed"
        self.con.execute(f"CREATE TABLE rows AS SELECT * FROM {source}")

    def facts(self, where: str = "true", calendar: tuple[str, str] = ("2024-01-01", "2025-12-31")) -> dict:
        self.con.execute(f"CREATE OR REPLACE VIEW order_feed AS SELECT * FROM rows WHERE {where}")
        for name, sql in {"f": W.REFRESH_WAREHOUSE_SQL, "c": W.LOAD_DIM_CUSTOMERS_SQL, "r": W.LOAD_DIM_RESTAURANTS_SQL,
                          "i": W.LOAD_DIM_FOOD_ITEMS_SQL}.items():
            sql = sql.replace("'2024-01-01'", f"'{calendar[0]}'").replace("'2025-12-31'", f"'{calendar[1]}'")
            self.con.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS {sql}")

        def member(key: str, table: str, *names: str) -> str:
            text = " || '|' || ".join(f"lower(strip_accents({n}))" for n in names)
            return (f"CASE WHEN {key} <= (SELECT coalesce(max({key}), 0) FROM {table}) THEN CAST({key} AS VARCHAR) "
                    f"ELSE {text} END")
        rows = self.con.execute(f"""SELECT source_order_id, customer_email, {member('restaurant_key', 'restaurant_dim',
            'restaurant_name', 'restaurant_city')}, {member('food_item_key', 'food_item_dim', 'food_item', 'category')},
            {', '.join(FIXED)} FROM f JOIN c USING (customer_key) JOIN r USING (restaurant_key) JOIN i USING (food_item_key)""")
        return {r[0]: r[1:] for r in rows.fetchall()}


COLUMNS = ["customer_key", "restaurant_key", "food_item_key", *FIXED]


def differences(before: dict, after: dict) -> dict:
    """Change and changed columns of every order that differs."""
    found = {k: ("inserted", []) for k in after.keys() - before.keys()} | {k: ("removed", []) for k in before.keys() - after.keys()}
    for k in before.keys() & after.keys():
        changed = [c for c, a, b in zip(COLUMNS, before[k], after[k]) if a != b]
        if changed:
            found[k] = ("updated", sorted(changed, key=S.FACT_COLUMNS.index))
    return found


def test_backfill_equals_a_load_in_time(spark, odd):
    found = {r[0]: tuple(r)[1:] for r in jobs.backfill_deliveries(spark, odd).collect()}
    replay = Replay(odd)
    before = replay.facts("source_file IN (SELECT source_file FROM job_log WHERE job_name = 'load_staging' AND status = 'SUCCESS')")
    assert found == differences(before, replay.facts())
    assert {change for change, _ in found.values()} >= {"inserted", "updated"}


def test_load_report_adds_up(spark, odd):
    steps = {r.step: r for r in jobs.load_report(spark, odd).collect()}
    assert list(steps) == ["stage", "customers", "restaurants", "food_items", "orders"]
    assert {steps[s].rows_in for s in list(steps)[1:]} == {steps["stage"].inserted}
    assert steps["stage"].rows_in == steps["stage"].inserted + steps["stage"].rows_skipped
    assert all(r.inserted > 0 for r in steps.values()) and steps["orders"].updated > 0 == steps["food_items"].updated


def few_deliveries(spark, odd, count: int):
    """The feed's first deliveries; the second one names a customer of the first."""
    feed = read_feed(spark, odd)
    first = feed.select("received_at", "source_file").distinct().orderBy("received_at", "source_file").limit(count)
    return feed.join(first, ["received_at", "source_file"])


def opened_store(spark, odd) -> tuple[WarehouseStore, JobLog]:
    store = WarehouseStore(spark, work_dir(spark, "deliveries"))
    store.initialize(read_warehouse(spark, odd), NOW)
    return store, JobLog(spark, f"{store.root}/job_events")


def test_held_deliveries_reach_no_table(spark, odd):
    found = jobs.guarded_load(spark, odd).orderBy("received_at", "source_file").collect()
    replay, published = Replay(odd), ["false"]
    reasons = {(r.received_at, r.source_file): r for r in conform.split_rejects(read_feed(spark, odd)).groupBy(
        "received_at", "source_file").agg(F.count("*").alias("n"), F.count_if(~F.col("accepted")).alias("bad")).collect()}
    for r in found:
        seen = reasons[r.received_at, r.source_file]
        assert r.failed_checks == ["row_count"] * (seen.n < 20) + ["rejected"] * (seen.bad * 50 > seen.n)
        assert r.published == (not r.failed_checks)
        if r.published:
            published.append(f"(received_at = '{r.received_at}' AND source_file = '{r.source_file}')")
    assert found[-1].fact_rows == len(replay.facts(" OR ".join(published)))


def figures(replay: Replay, where: str) -> dict:
    """Orders and revenue per report, label and city for part of the feed."""
    replay.facts(where)
    rows = replay.con.execute("""
        SELECT 'restaurant', restaurant_name, restaurant_city, count(*), sum(total_amount) FROM f JOIN r USING (restaurant_key)
        WHERE lower(order_status) = 'delivered' GROUP BY ALL
        UNION ALL SELECT 'category', category, NULL, count(*), sum(total_amount) FROM f JOIN i USING (food_item_key)
        WHERE lower(order_status) = 'delivered' GROUP BY ALL
        UNION ALL SELECT 'day', strftime(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d'), '%Y-%m-%d'), NULL, count(*),
        sum(total_amount) FROM f WHERE order_date_key IS NOT NULL GROUP BY ALL
        UNION ALL SELECT 'payment', payment_method, NULL, count(*), sum(total_amount) FROM f GROUP BY ALL
        UNION ALL SELECT 'status', order_status, NULL, count(*), sum(total_amount) FROM f GROUP BY ALL""").fetchall()
    return {r[:3]: (r[3], r[4]) for r in rows}


def test_report_changes_lead_from_state_to_state(spark, odd):
    found = {}
    for r in jobs.report_changes(spark, odd).collect():
        found.setdefault((r.received_at, r.source_file), {})[r.report, r.label, r.city] = (
            (r.orders_before, r.revenue_before), (r.orders_after, r.revenue_after))
    turns = sorted({(r.received_at, r.source_file) for r in read_feed(spark, odd).select("received_at", "source_file").collect()})
    replay = Replay(odd)
    before = figures(replay, "false")
    for at, file in turns:
        after = figures(replay, f"(received_at, source_file) <= (TIMESTAMP '{at}', '{file}')")
        wanted = {k: (before.get(k, (0, 0)), after.get(k, (0, 0))) for k in before.keys() | after.keys()
                  if before.get(k) != after.get(k)}
        assert found.get((at, file), {}) == wanted
        before = after


def test_exported_changes_give_the_new_tables(spark, odd):
    before = read_warehouse(spark, odd)
    after = W.load_dim_customers(before.customers, few_deliveries(spark, odd, 4), NOW).checkpoint()
    changes = table_changes(before.customers, after, "customer_key").checkpoint()
    assert normalized(spark_rows(apply_changes(before.customers, changes, "customer_key")), False) == normalized(spark_rows(after), False)
    back = table_changes(after, before.customers, "customer_key").groupBy("change").count().collect()
    swapped = {"inserted": "removed", "removed": "inserted", "updated": "updated"}
    assert {(swapped[r["change"]], r["count"]) for r in back} == {tuple(r) for r in changes.groupBy("change").count().collect()}
    assert table_changes(after, after, "customer_key").isEmpty()
