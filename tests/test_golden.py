"""A five-order warehouse built from scratch, with every figure worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ordermart import schemas
from ordermart.functions.dates import build_calendar
from ordermart.operators import dashboard, measures, reports, warehouse

NOW = dt.datetime(2026, 3, 1)
ARRIVED = dt.datetime(2024, 4, 2, 8, 0, 0)

# Made-up orders for the test, in file order.
ROWS = [
    ["1", "Ada", "ADA@example.com", "555-01", "Oven", "Leeds", "Flatbread", "Bakery", "2", "10.00", "20.00",
     "2024-01-06 23:40:00", "2024-01-07 00:20:00", "Delivered", "Cash", "1 High St, Leeds", "Kit", "5"],
    ["2", "Ada B", "ada@example.com", "555-02", "Oven", "Leeds", "Bun", "Bakery", "1", "5.01", "5.01",
     "2024-01-07 12:00:00", "2024-01-07 12:30:00", "Delivered", "Card", "1 High St, Leeds", "Kit", "4"],
    ["3", "Bo", "bo@example.com", "", "Oven", "York", "Bun", "Bakery", "3", "5.01", "15.03",
     "2024-01-07 13:00:00", "", "Cancelled", "Cash", "2 Low Rd, York", "", ""],
    ["4", "Bo", "bo@example.com", "", "Wok", "York", "Noodles", "Asian", "1", "8.00", "8.00",
     "2024-02-29 18:00:00", "", "Pending", "Card", "2 Low Rd, York", "", ""],
    ["5", "Cy", "cy@example.com", "555-03", "Wok", "York", "Noodles", "Asian", "4", "8.00", "32.00",
     "2024-04-01 19:00:00", "2024-04-01 19:45:00", "Delivered", "Card", "3 Mill Ln, York", "Lou", "3"],
]
# Order 4 sent again later as delivered, with a quantity and total that must not be taken.
RESENT = ["4", "Bo", "bo@example.com", "", "Wok", "York", "Noodles", "Asian", "9", "8.00", "72.00",
          "2024-02-29 18:00:00", "2024-02-29 18:40:00", "Delivered", "Card", "2 Low Rd, York", "Lou", "5"]


def _feed(spark, rows, arrived=ARRIVED, file="golden.csv"):
    data = [(*r, file, i, arrived) for i, r in enumerate(rows, 1)]
    return spark.createDataFrame(data, schemas.RAW_FEED)


@pytest.fixture(scope="module")
def star(spark):
    feed = _feed(spark, ROWS)
    customers = warehouse.load_dim_customers(spark.createDataFrame([], schemas.CUSTOMER_DIM), feed, NOW)
    restaurants = warehouse.load_dim_restaurants(spark.createDataFrame([], schemas.RESTAURANT_DIM), feed, NOW)
    items = warehouse.load_dim_food_items(spark.createDataFrame([], schemas.FOOD_ITEM_DIM), feed, NOW)
    customers, restaurants, items = customers.checkpoint(), restaurants.checkpoint(), items.checkpoint()
    facts = warehouse.merge_facts(spark.createDataFrame([], schemas.ORDER_FACT), warehouse.order_news(feed),
                                  customers, restaurants, items, NOW).checkpoint()
    return feed, customers, restaurants, items, facts


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions_and_facts(star):
    feed, customers, restaurants, items, facts = star
    assert customers.count() == 3 and restaurants.count() == 3 and items.count() == 3
    ada = customers.where("customer_email = 'ada@example.com'").first()
    assert (ada.customer_name, ada.customer_phone) == ("Ada B", "555-02")
    first = facts.where("source_order_id = '1'").first()
    assert (first.order_date_key, first.delivery_date_key) == (20240106, 20240107)
    assert facts.count() == 5


def test_reports(star):
    _, customers, restaurants, items, facts = star
    d = Decimal
    assert rows(reports.revenue_by_restaurant(facts, restaurants)) == [
        ("Wok", "York", 1, d("32.00"), d("32.00")), ("Oven", "Leeds", 2, d("25.01"), d("12.51"))]
    assert rows(reports.revenue_by_category(facts, items)) == [
        ("Asian", 1, 4, d("32.00"), d("3.00")), ("Bakery", 2, 3, d("25.01"), d("4.50"))]
    assert [(r[0].isoformat(), *r[1:]) for r in rows(reports.daily_order_trend(facts, build_calendar(facts.sparkSession)))] == [
        ("2024-01-06", "Saturday", 1, d("20.00")), ("2024-01-07", "Sunday", 2, d("20.04")),
        ("2024-02-29", "Thursday", 1, d("8.00")), ("2024-04-01", "Monday", 1, d("32.00"))]
    assert rows(reports.payment_breakdown(facts)) == [("Card", 3, d("45.01")), ("Cash", 2, d("35.03"))]
    assert rows(reports.driver_performance(facts)) == [("Kit", 2, d("4.50"), 4, 5), ("Lou", 1, d("3.00"), 3, 3)]
    assert sorted(rows(reports.status_breakdown(facts))) == [
        ("Cancelled", 1, d("20.00")), ("Delivered", 3, d("60.00")), ("Pending", 1, d("20.00"))]
    assert rows(reports.top_customers(facts, customers)) == [
        ("Cy", "cy@example.com", 1, d("32.00")), ("Ada B", "ada@example.com", 2, d("25.01"))]
    assert rows(measures.cancellation_rate(facts)) == [(20.0,)]


def test_month_over_month_has_a_gapless_calendar(star):
    facts = star[4]
    got = [(r.month.month, r.mom_change_pct) for r in measures.mom_revenue_change(facts).collect()]
    assert got[0] == (1, None) and got[3] == (4, None)
    assert got[1][0] == 2 and round(got[1][1], 2) == -80.02
    assert got[2] == (3, -100.0)


def test_dashboard_figures(star):
    feed = star[0]
    kpi = dashboard.order_kpis(feed).first()
    assert (kpi.total_revenue, kpi.total_orders, kpi.avg_order_value, kpi.delivered_pct, kpi.healthy) == (
        Decimal("80.04"), 5, Decimal("16.01"), Decimal("60.0"), False)
    assert rows(dashboard.gross_revenue_by_restaurant(feed)) == [("Oven", Decimal("40.04")), ("Wok", Decimal("40.00"))]


def test_late_news_changes_lifecycle_only(spark, star):
    _, customers, restaurants, items, facts = star
    later = _feed(spark, [RESENT], arrived=ARRIVED + dt.timedelta(days=3), file="later.csv")
    merged = warehouse.merge_order_updates(facts, later, NOW)
    order = merged.first()
    assert (order.order_status, order.delivery_date_key, order.driver_name, order.rating) == (
        "Delivered", 20240229, "Lou", 5)
    assert (order.quantity, order.total_amount) == (1, Decimal("8.00"))
    updated = facts.where("source_order_id <> '4'").unionByName(merged)
    assert rows(reports.revenue_by_restaurant(updated, restaurants))[0] == (
        "Wok", "York", 2, Decimal("40.00"), Decimal("20.00"))


def test_late_arrivals_count_lines_once_and_skip_unreadable_dates(spark):
    from ordermart.operators import quality
    undated = list(ROWS[4])
    undated[11] = "not a date"
    data = [(*r, "golden.csv", i, ARRIVED) for i, r in enumerate(ROWS, 1)]
    data += [data[4], (*undated, "golden.csv", 6, ARRIVED)]
    report = rows(quality.late_arrivals_by_delivery(spark.createDataFrame(data, schemas.RAW_FEED)))
    # Lags in days from the order dates to 2 April: 87, 86, 86, 33 and 1.
    assert report == [("golden.csv", ARRIVED, 6, 5, 4, Decimal("80.00"), 87)]


def test_rating_trend_compares_only_adjacent_months(spark):
    def fact(key, restaurant, day, rating):
        return (key, str(key), 1, restaurant, 1, day, None, 1, Decimal("1.00"), Decimal("1.00"),
                "Delivered", None, None, None, rating, NOW)
    facts = spark.createDataFrame([
        fact(1, 1, 20240105, 5), fact(2, 1, 20240120, 4),     # January: 4.50
        fact(3, 1, 20240210, 3),                              # February: 3.00, down 1.50
        fact(4, 1, 20240301, None),                           # March: no rating
        fact(5, 1, 20240415, 4),                              # April: 4.00, no March to compare
        fact(6, 2, None, 5),                                  # no order date: left out
    ], schemas.ORDER_FACT)
    restaurants = spark.createDataFrame([(1, "Oven", "Leeds", None, None), (2, "Wok", "York", None, None)],
                                        schemas.RESTAURANT_DIM)
    got = rows(reports.restaurant_rating_trend(facts, restaurants))
    assert got == [
        ("Oven", "Leeds", dt.date(2024, 1, 1), 2, Decimal("4.50"), None),
        ("Oven", "Leeds", dt.date(2024, 2, 1), 1, Decimal("3.00"), Decimal("-1.50")),
        ("Oven", "Leeds", dt.date(2024, 4, 1), 1, Decimal("4.00"), None),
    ]


def test_delivery_times_follow_the_newest_status(spark):
    # Made-up orders for the test: 6 is stamped delivered an hour before it was ordered, 7 takes 90 minutes.
    extra = [
        ["6", "Di", "di@example.com", "", "Wok", "York", "Noodles", "Asian", "1", "8.00", "8.00",
         "2024-03-01 12:00:00", "2024-03-01 11:00:00", "Delivered", "Card", "4 Mill Ln, York", "Lou", "4"],
        ["7", "Ada", "ada@example.com", "555-02", "Oven", "Leeds", "Bun", "Bakery", "1", "5.01", "5.01",
         "2024-03-02 10:00:00", "2024-03-02 11:30:00", "Delivered", "Cash", "1 High St, Leeds", "Kit", "5"],
    ]
    feed = _feed(spark, ROWS + extra).unionByName(
        _feed(spark, [RESENT], arrived=dt.datetime(2024, 4, 3), file="later.csv"))
    got = rows(warehouse.delivery_times_by_city(feed))
    # Leeds: 40, 30 and 90 minutes.  York: order 4 delivered by the later news in 40 minutes,
    # order 5 in 45, order 6 delivered but not timed.
    assert got == [("Leeds", 3, 3, Decimal("53.3"), Decimal("90.0"), 1),
                   ("York", 3, 2, Decimal("42.5"), Decimal("45.0"), 0)]


def test_retention_counts_each_customer_once_per_month(spark):
    def fact(key, customer, day, status="Delivered"):
        return (key, str(key), customer, 1, 1, day, None, 1, Decimal("1.00"), Decimal("1.00"),
                status, None, None, None, None, NOW)
    facts = spark.createDataFrame([
        fact(1, 1, 20240105), fact(2, 1, 20240120), fact(3, 1, 20240301, "Cancelled"),
        fact(4, 2, 20240110), fact(5, 2, 20240215),
        fact(6, 3, 20240205), fact(7, 3, 20240305),
        fact(8, 4, None),                                       # undated: in no cohort
    ], schemas.ORDER_FACT)
    got = rows(measures.customer_retention_by_cohort(facts))
    assert got == [
        (dt.date(2024, 1, 1), 0, 2, 2, Decimal("100.00")),
        (dt.date(2024, 1, 1), 1, 2, 1, Decimal("50.00")),
        (dt.date(2024, 1, 1), 2, 2, 1, Decimal("50.00")),
        (dt.date(2024, 2, 1), 0, 1, 1, Decimal("100.00")),
        (dt.date(2024, 2, 1), 1, 1, 1, Decimal("100.00")),
    ]
