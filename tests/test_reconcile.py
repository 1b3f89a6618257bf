"""Loaded orders against the newest order news."""

from __future__ import annotations

import datetime as dt

from ordermart import jobs, schemas
from ordermart.operators import warehouse

NOW = dt.datetime(2025, 2, 1)


def order(number: int, email: str, total: str, payment: str, arrived: int) -> tuple:
    """A valid order line, made up for the test."""
    return (str(number), "Ada", email, "5", "Oven", "Leeds", "Bun", "Bakery", "1", "5.00", total,
            "2025-01-01 12:00:00", "", "Pending", payment, "1 High St, Leeds", "", "", "a.csv", number,
            dt.datetime(2025, 1, arrived))


def test_fields_that_lag_behind_and_missing_orders(spark):
    first = spark.createDataFrame([order(1, "a@example.com", "5.00", "Cash", 1),
                                   order(2, "b@example.com", "5.00", "", 1)], schemas.RAW_FEED)
    customers, restaurants, items = (load(spark.createDataFrame([], schema), first, NOW).checkpoint() for load, schema in [
        (warehouse.load_dim_customers, schemas.CUSTOMER_DIM), (warehouse.load_dim_restaurants, schemas.RESTAURANT_DIM),
        (warehouse.load_dim_food_items, schemas.FOOD_ITEM_DIM)])
    facts = warehouse.merge_facts(spark.createDataFrame([], schemas.ORDER_FACT), warehouse.order_news(first),
                                  customers, restaurants, items, NOW).checkpoint()
    later = spark.createDataFrame([order(1, "B@example.com", "7.5", "Cash", 2), order(2, "b@example.com", "5", "Card", 2),
                                   order(3, "c@example.com", "5.00", "Cash", 2),
                                   order(2, "b@example.com", "bad", "Cash", 3)], schemas.RAW_FEED)
    found = warehouse.reconcile_orders(facts, customers, first.unionAll(later)).collect()
    assert {tuple(r) for r in found} == {
        ("1", "total_amount", "5.00", "7.50"), ("1", "customer_email", "a@example.com", "b@example.com"),
        ("2", "payment_method", None, "Card"), ("3", "missing", None, None)}
    assert len(found) == 4


def test_only_real_differences_are_listed(spark, small):
    found = jobs.reconcile_orders(spark, small).checkpoint()
    assert not found.isEmpty()
    assert found.where("field <> 'missing' and warehouse_value <=> feed_value").isEmpty()
    assert found.groupBy("source_order_id", "field").count().where("count > 1").isEmpty()
