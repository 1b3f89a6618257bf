"""Customer versions and report pages: figures worked out by hand, and what must hold on the samples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart import jobs, schemas
from ordermart.operators import measures, warehouse


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n)


def order(number: int, name: str, phone: str, arrived: dt.datetime, line: int = 1) -> tuple:
    """A valid order line of one customer, made up for the test."""
    return (str(number), name, " ADA@example.com", phone, "Oven", "Leeds", "Bun", "Bakery", "1", "5.00", "5.00",
            "2025-01-01 12:00:00", "", "Pending", "Cash", "1 High St, Leeds", "", "", "a.csv", line, arrived)


def test_values_that_return_start_a_new_version(spark):
    stored = spark.createDataFrame([(1, "Ada", "ada@example.com", None, None, None),
                                    (2, "Bo", "bo@example.com", "7", None, None)], schemas.CUSTOMER_DIM)
    feed = spark.createDataFrame([
        order(1, "Ada", "", day(1)),                                   # as stored: no new version
        order(2, "Ada", "5", day(2)), order(2, "Ada", "5", day(2)),    # a phone, received twice
        order(3, "Eve", "5", day(3), 1), order(4, "Ada", "", day(3), 2),  # the later line counts
        order(5, "", "9", day(4)),                                     # no name: skipped
    ], schemas.RAW_FEED)
    found = warehouse.customer_history(stored, feed).orderBy("customer_email", "version").collect()
    assert [tuple(r) for r in found] == [
        ("ada@example.com", 1, "Ada", None, None, day(2), False),
        ("ada@example.com", 2, "Ada", "5", day(2), day(3), False),
        ("ada@example.com", 3, "Ada", None, day(3), None, True),
        ("bo@example.com", 1, "Bo", "7", None, None, True)]


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_current_versions_are_the_loaded_dimension(spark, request, sample):
    folder = request.getfixturevalue(sample)
    columns = ["customer_email", "customer_name", "customer_phone"]
    current = jobs.customer_history(spark, folder).where("is_current").select(columns).checkpoint()
    loaded = jobs.load_dim_customers(spark, folder).select(columns)
    assert current.count() == loaded.count()
    assert current.exceptAll(loaded).isEmpty()


def test_report_page_by_hand(spark):
    rows = [("Leeds", "Oven", "Bakery", "Ada", "Delivered", "10.00", "2024-11-01"),
            ("Leeds", "Oven", "Bakery", "Bo", "CANCELLED", "5.00", "2025-11-02"),
            ("Leeds", "Oven", "Bakery", "Ada", "Delivered", "8.00", "2025-10-31"),
            ("York", "Wok", "Asian", "Ada", "Delivered", "9.00", "2025-10-01"),
            ("Leeds", "Oven", "Bakery", "Ada", "Delivered", "99.00", None)]
    star = (spark.createDataFrame(rows, "restaurant_city string, restaurant_name string, category string, "
                                        "customer_name string, order_status string, total string, day string")
            .withColumn("total_amount", F.col("total").cast("decimal(10,2)"))
            .withColumn("full_date", F.col("day").cast("date")).withColumn("month_num", F.month("full_date")))
    page = {(r.visual, r.label): tuple(r)[3:] for r in measures.report_pages(star, 11).collect()}
    both = (2, Decimal("15.00"), 7.5, 50.0, 87.5)
    ada, bo = (1, Decimal("10.00"), 10.0, 0.0, 25.0), (1, Decimal("5.00"), 5.0, 100.0, None)
    assert page == {
        ("total", None): both, ("restaurant", "Oven"): both, ("category", "Bakery"): both,
        ("day", "2024-11-01"): (*ada[:4], None), ("day", "2025-11-02"): bo,
        ("status", "Delivered"): ada, ("status", "CANCELLED"): bo, ("customer", "Ada"): ada, ("customer", "Bo"): bo}


def test_every_visual_adds_up_to_the_total(spark, odd):
    sums = (jobs.report_pages(spark, odd).groupBy("restaurant_city", "visual").agg(F.sum("order_count").alias("n"))
            .groupBy("restaurant_city").agg(F.count("*").alias("visuals"), F.min("n").alias("a"), F.max("n").alias("b")))
    assert not sums.isEmpty()
    assert sums.where("visuals <> 6 or a <> b").isEmpty()
