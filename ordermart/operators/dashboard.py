"""The dashboard's figures, computed straight from the raw order feed.

The dashboard reads the feed as delivered, without cleaning: every row counts
(repeats and resent orders too), text compares exactly, and an amount that is
not decimal text counts as 0.  All figures are single-pass aggregates whose
partial aggregation happens before the shuffle, so a hot restaurant or city
only adds one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.dates import parse_timestamp
from ordermart.functions.numbers import (
    DECIMAL_TEXT, RAW_AMOUNT, is_decimal_text, parse_amount, ratio_half_up,
)
from ordermart.functions.sqltext import half_up
from ordermart.schemas import MONEY_AVG, MONEY_SUM, ORDER_STATUSES

# English three-letter month abbreviations, January first, for chart labels.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Share of delivered orders (in percent, rounded) at which the business counts as healthy.
HEALTHY_DELIVERED_PCT = 80

DELIVERED_PCT = T.DecimalType(14, 1)


def group_value(c: str) -> Column:
    """A group key as the dashboard shows it: empty and NULL form one NULL group."""
    return F.nullif(F.col(c), F.lit("")).alias(c)


def order_kpis(feed: DataFrame, target_pct: int = HEALTHY_DELIVERED_PCT) -> DataFrame:
    """Revenue, order count, average order value, delivered percent and the health flag."""
    totals = feed.agg(
        F.coalesce(F.sum(parse_amount("total_amount")), F.lit(0)).alias("revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == "Delivered").alias("delivered"))
    return kpis_from_totals(totals, target_pct)


def kpis_from_totals(totals: DataFrame, target_pct: int = HEALTHY_DELIVERED_PCT) -> DataFrame:
    """The headline row from (revenue, total_orders, delivered) totals."""
    pct = ratio_half_up(F.col("delivered") * 100, F.col("total_orders"), 1, DELIVERED_PCT)
    return totals.select(
        F.col("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.col("total_orders").cast(T.LongType()).alias("total_orders"),
        ratio_half_up(F.col("revenue"), F.col("total_orders"), 2, MONEY_AVG).alias("avg_order_value"),
        pct.alias("delivered_pct"),
        F.coalesce(pct >= target_pct, F.lit(False)).alias("healthy"))


def _amount_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{DECIMAL_TEXT[2:-2]}') "
            f"THEN CAST({c} AS DECIMAL(24,6)) ELSE 0 END")


ORDER_KPIS_SQL = f"""
WITH t AS (
  SELECT coalesce(sum({_amount_sql("total_amount")}), 0) AS revenue, count(*) AS n,
         count(*) FILTER (WHERE order_status = 'Delivered') AS delivered
  FROM order_feed
)
SELECT CAST(revenue AS DECIMAL(20,2)) AS total_revenue, n AS total_orders,
       CAST(CASE WHEN n > 0 THEN {half_up("revenue", "n", 2)} END AS DECIMAL(14,2)) AS avg_order_value,
       CAST(CASE WHEN n > 0 THEN {half_up("100 * delivered", "n", 1)} END AS DECIMAL(14,1)) AS delivered_pct,
       coalesce(CASE WHEN n > 0 THEN {half_up("100 * delivered", "n", 1)} END >= 80, false) AS healthy
FROM t
"""


def monthly_revenue(feed: DataFrame) -> DataFrame:
    """Revenue per order month, the month being the first 7 characters of the order date text."""
    date = F.col("order_date")
    month_key = F.when(date.isNull() | (date == ""), F.lit("Unknown")).otherwise(F.substring(date, 1, 7))
    per_month = (feed.groupBy(month_key.alias("month_key"))
                 .agg(F.sum(parse_amount("total_amount")).alias("revenue")))
    key = F.col("month_key")
    month = F.substring(key, 6, 2).cast(T.IntegerType())
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    label = F.when(key.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"),
                   F.concat(F.element_at(names, month), F.lit(" "), F.substring(key, 3, 2)))
    return (per_month.select("month_key", label.alias("label"),
                             F.col("revenue").cast(MONEY_SUM).alias("revenue"))
            .orderBy("month_key"))


MONTHLY_REVENUE_SQL = f"""
WITH m AS (
  SELECT CASE WHEN order_date IS NULL OR order_date = '' THEN 'Unknown' ELSE left(order_date, 7) END AS month_key,
         sum({_amount_sql("total_amount")}) AS revenue
  FROM order_feed GROUP BY 1
)
SELECT month_key,
       CASE WHEN regexp_full_match(month_key, '[0-9]{{4}}-(0[1-9]|1[0-2])')
            THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][CAST(substr(month_key, 6, 2) AS INTEGER)]
                 || ' ' || substr(month_key, 3, 2) END AS label,
       CAST(revenue AS DECIMAL(20,2)) AS revenue
FROM m ORDER BY month_key
"""


def status_counts(feed: DataFrame) -> DataFrame:
    """Exactly three rows: rows whose status is exactly Delivered, Cancelled or Pending."""
    counts = feed.agg(*[F.count_if(F.col("order_status") == s).alias(s) for s in ORDER_STATUSES])
    return counts.unpivot([], ORDER_STATUSES, "order_status", "order_count")


STATUS_COUNTS_SQL = """
SELECT s.order_status, count(f.order_status) AS order_count
FROM (VALUES ('Delivered'), ('Cancelled'), ('Pending')) s(order_status)
LEFT JOIN order_feed f ON f.order_status = s.order_status
GROUP BY s.order_status
"""


def gross_revenue_by(feed: DataFrame, column: str) -> DataFrame:
    """Revenue over all statuses per value of ``column`` as given."""
    return (feed.groupBy(group_value(column))
            .agg(F.sum(parse_amount("total_amount")).cast(MONEY_SUM).alias("revenue"))
            .orderBy(F.desc("revenue"), column))


def gross_revenue_by_restaurant(feed: DataFrame) -> DataFrame:
    """Revenue per restaurant name; branches in different cities merge."""
    return gross_revenue_by(feed, "restaurant_name")


def gross_revenue_by_category(feed: DataFrame) -> DataFrame:
    return gross_revenue_by(feed, "category")


GROSS_REVENUE_BY_RESTAURANT_SQL = f"""
SELECT nullif(restaurant_name, '') AS restaurant_name,
       CAST(sum({_amount_sql("total_amount")}) AS DECIMAL(20,2)) AS revenue
FROM order_feed GROUP BY 1 ORDER BY revenue DESC, restaurant_name
"""

GROSS_REVENUE_BY_CATEGORY_SQL = f"""
SELECT nullif(category, '') AS category,
       CAST(sum({_amount_sql("total_amount")}) AS DECIMAL(20,2)) AS revenue
FROM order_feed GROUP BY 1 ORDER BY revenue DESC, category
"""


def restaurant_ratings(feed: DataFrame) -> DataFrame:
    """Mean rating per restaurant name, rounded half up, with a high, mid or low band."""
    rating = F.col("rating")
    value = F.when(is_decimal_text(rating), rating.try_cast(RAW_AMOUNT))
    per_name = (feed.where(value.isNotNull())
                .groupBy(group_value("restaurant_name"))
                .agg(ratio_half_up(F.sum(value), F.count(value), 2, MONEY_AVG).alias("avg_rating")))
    band = (F.when(F.col("avg_rating") >= 4.5, "high")
            .when(F.col("avg_rating") >= 4.0, "mid").otherwise("low"))
    return (per_name.select("restaurant_name", "avg_rating", band.alias("band"))
            .orderBy(F.desc("avg_rating"), "restaurant_name"))


RESTAURANT_RATINGS_SQL = f"""
WITH r AS (
  SELECT nullif(restaurant_name, '') AS restaurant_name,
         CAST({half_up("sum(CAST(rating AS DECIMAL(24,6)))", "count(*)", 2)} AS DECIMAL(14,2)) AS avg_rating
  FROM order_feed
  WHERE regexp_full_match(rating, '{DECIMAL_TEXT[2:-2]}')
  GROUP BY 1
)
SELECT restaurant_name, avg_rating,
       CASE WHEN avg_rating >= 4.5 THEN 'high' WHEN avg_rating >= 4.0 THEN 'mid' ELSE 'low' END AS band
FROM r ORDER BY avg_rating DESC, restaurant_name
"""


def orders_by_city(feed: DataFrame) -> DataFrame:
    """Number of order rows per restaurant city as given."""
    return (feed.groupBy(group_value("restaurant_city"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("order_count"), "restaurant_city"))


ORDERS_BY_CITY_SQL = """
SELECT nullif(restaurant_city, '') AS restaurant_city, count(*) AS order_count
FROM order_feed GROUP BY 1 ORDER BY order_count DESC, restaurant_city
"""


def stars(rating: Column | str = "rating") -> Column:
    """A rating of exactly 1 to 5 as black then white stars; anything else as a dash."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    r = rating.try_cast(T.IntegerType())
    return F.when(rating.isin("1", "2", "3", "4", "5"),
                  F.concat(F.repeat(F.lit("★"), r), F.repeat(F.lit("☆"), 5 - r))).otherwise(F.lit("—"))


def recent_orders(feed: DataFrame, n: int = 15) -> DataFrame:
    """The n latest order rows by order time; rows without a readable time sort last."""
    order = [F.desc_nulls_last("order_ts"), F.asc("order_id"), F.asc("source_file"), F.asc("line_no")]
    latest = (feed.select("order_id", "customer_name", "restaurant_name", "food_item", "quantity",
                          "total_amount", "order_status", "rating", "order_date",
                          "source_file", "line_no", parse_timestamp("order_date").alias("order_ts"))
              .orderBy(*order).limit(n))
    # The ranking window runs over the n rows the top-n step kept.
    return latest.select(
        F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank"),
        "order_id", "customer_name", "restaurant_name", "food_item", "quantity", "total_amount",
        "order_status", stars().alias("stars"), F.substring("order_date", 1, 10).alias("order_day"))


RECENT_ORDERS_SQL = """
WITH t AS (
  SELECT *, try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS order_ts FROM order_feed
)
SELECT CAST(row_number() OVER (ORDER BY order_ts DESC NULLS LAST, order_id, source_file, line_no) AS INTEGER) AS rank,
       order_id, customer_name, restaurant_name, food_item, quantity, total_amount, order_status,
       CASE WHEN rating IN ('1','2','3','4','5')
            THEN repeat('★', CAST(rating AS INTEGER)) || repeat('☆', 5 - CAST(rating AS INTEGER))
            ELSE '—' END AS stars,
       left(order_date, 10) AS order_day
FROM t ORDER BY rank LIMIT 15
"""
