"""Orders whose customer has no name yet, job times and number texts, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart import schemas as S
from ordermart.operators import dashboard
from ordermart.operators.conform import with_reasons
from ordermart.plans.store import WarehouseStore
from ordermart.session import work_dir
from ordermart.sources.tables import Warehouse

NOW = dt.datetime(2026, 3, 1)
ORDER = {  # made up
    "customer_name": "Ida Berg", "customer_email": "ida@example.com", "customer_phone": "1", "restaurant_name": "Oak",
    "restaurant_city": "Elm", "food_item": "Soup", "category": "Soups", "quantity": "2", "unit_price": "4.5",
    "total_amount": "9.0", "order_date": "2025-03-05 12:00:00", "delivery_date": "", "order_status": "Pending",
    "payment_method": "Cash", "delivery_address": "1 Elm St", "driver_name": "", "rating": "",
}


def feed(spark, *orders):
    """One row per order, each arriving an hour after the one before."""
    rows = [tuple({**ORDER, **o}[c] for c in S.ORDER_COLUMNS)
            + ("day.csv", o["line"], dt.datetime(2025, 3, 6) + dt.timedelta(hours=o["line"])) for o in orders]
    schema = ", ".join(f"{c} string" for c in S.ORDER_COLUMNS)
    return spark.createDataFrame(rows, f"{schema}, source_file string, line_no int, received_at timestamp_ntz")


def empty_store(spark):
    store = WarehouseStore(spark, work_dir(spark, "parked"))
    tables = [spark.createDataFrame([], s) for s in (S.CUSTOMER_DIM, S.RESTAURANT_DIM, S.FOOD_ITEM_DIM, S.ORDER_FACT)]
    store.initialize(Warehouse(*tables), NOW)
    return store


UNNAMED = {"order_id": "1", "line": 1, "customer_name": " "}
NEWS = {"order_id": "1", "line": 2, "customer_name": "", "order_status": "Cancelled"}
NAMED = {"order_id": "2", "line": 3}


def test_a_line_break_makes_a_text_no_number(spark):
    rows = feed(spark, {"order_id": "1", "line": 1, "total_amount": "12.50\n"},
                {"order_id": "2", "line": 2, "total_amount": "0.12345678"}, {"order_id": "3", "line": 3, "total_amount": "4.5"})
    assert float(dashboard.order_kpis(rows).first()["total_revenue"]) == pytest.approx(4.62)


def test_another_calendar_accepts_later_orders(spark):
    rows = feed(spark, {"order_id": "1", "line": 1, "order_date": "2026-02-01 10:00:00"})
    assert with_reasons(rows).where(F.size("reasons") == 0).count() == 0
    later = with_reasons(rows, (dt.date(2026, 1, 1), dt.date(2026, 12, 31)))
    assert later.where(F.size("reasons") == 0).count() == 1
