"""The warehouse's SQL reports: revenue, categories, days, payments, drivers, customers, statuses.

Every report aggregates the order fact on its surrogate key first and joins the
(much smaller) aggregated rows to a dimension afterwards, so a dimension join
never sees order-level rows.  Money sums stay decimal; averages and shares are
rounded half up from exact decimal quotients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.dates import key_to_date
from ordermart.functions.numbers import mean_half_up, ratio_half_up
from ordermart.functions.sqltext import CALENDAR_CTE, half_up
from ordermart.schemas import MONEY_AVG, MONEY_SUM


def is_delivered(status: Column | str = "order_status") -> Column:
    """Delivered orders: the status equals 'Delivered' ignoring case."""
    status = F.col(status) if isinstance(status, str) else status
    return F.lower(status) == "delivered"


def is_cancelled(status: Column | str = "order_status") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return F.lower(status) == "cancelled"


def revenue_by_restaurant(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivered orders, revenue and average order value per restaurant (name and city)."""
    per_key = (facts.where(is_delivered())
               .groupBy("restaurant_key")
               .agg(F.count(F.lit(1)).alias("total_orders"),
                    F.sum("total_amount").alias("total_revenue")))
    return (per_key.join(restaurants.select("restaurant_key", "restaurant_name", "restaurant_city"),
                         "restaurant_key")
            .select("restaurant_name", "restaurant_city", "total_orders",
                    F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
                    ratio_half_up(F.col("total_revenue"), F.col("total_orders"), 2, MONEY_AVG)
                    .alias("avg_order_value"))
            .orderBy(F.desc("total_revenue"), "restaurant_name", "restaurant_city"))


REVENUE_BY_RESTAURANT_SQL = f"""
SELECT r.restaurant_name, r.restaurant_city, count(*) AS total_orders,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST({half_up("sum(f.total_amount)", "count(*)", 2)} AS DECIMAL(14,2)) AS avg_order_value
FROM order_facts f JOIN restaurant_dim r USING (restaurant_key)
WHERE lower(f.order_status) = 'delivered'
GROUP BY r.restaurant_key, r.restaurant_name, r.restaurant_city
ORDER BY total_revenue DESC, restaurant_name, restaurant_city
"""


def revenue_by_category(facts: DataFrame, food_items: DataFrame) -> DataFrame:
    """Delivered orders, items sold, revenue and mean rating per menu category."""
    per_key = (facts.where(is_delivered())
               .groupBy("food_item_key")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.sum("quantity").alias("items"),
                    F.sum("total_amount").alias("revenue"),
                    F.sum("rating").alias("rating_sum"),
                    F.count("rating").alias("rating_count")))
    per_category = (per_key.join(food_items.select("food_item_key", "category"), "food_item_key")
                    .groupBy("category")
                    .agg(F.sum("orders").alias("total_orders"),
                         F.sum("items").alias("total_items_sold"),
                         F.sum("revenue").alias("total_revenue"),
                         F.sum("rating_sum").alias("rating_sum"),
                         F.sum("rating_count").alias("rating_count")))
    return (per_category
            .select("category",
                    F.col("total_orders").cast(T.LongType()).alias("total_orders"),
                    F.col("total_items_sold").cast(T.LongType()).alias("total_items_sold"),
                    F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
                    ratio_half_up(F.col("rating_sum"), F.col("rating_count"), 2, MONEY_AVG)
                    .alias("avg_rating"))
            .orderBy(F.desc("total_revenue"), "category"))


REVENUE_BY_CATEGORY_SQL = f"""
SELECT i.category, count(*) AS total_orders, sum(f.quantity)::BIGINT AS total_items_sold,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST({half_up("sum(f.rating)", "count(f.rating)", 2)} AS DECIMAL(14,2)) AS avg_rating
FROM order_facts f JOIN food_item_dim i USING (food_item_key)
WHERE lower(f.order_status) = 'delivered'
GROUP BY i.category
ORDER BY total_revenue DESC, category
"""


def daily_order_trend(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders and revenue per calendar day, all statuses; undated orders and days without orders are absent."""
    per_day = (facts.where(F.col("order_date_key").isNotNull())
               .groupBy("order_date_key")
               .agg(F.count(F.lit(1)).alias("total_orders"),
                    F.sum("total_amount").alias("daily_revenue")))
    # The calendar is bounded by its date range (a few hundred rows per year).
    days = F.broadcast(calendar.select(F.col("date_key").alias("order_date_key"),
                                       "full_date", "day_of_week"))
    return (per_day.join(days, "order_date_key")
            .select("full_date", "day_of_week", "total_orders",
                    F.col("daily_revenue").cast(MONEY_SUM).alias("daily_revenue"))
            .orderBy("full_date"))


DAILY_ORDER_TREND_SQL = f"""
WITH {CALENDAR_CTE}
SELECT days.full_date, dayname(days.full_date) AS day_of_week, count(*) AS total_orders,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS daily_revenue
FROM order_facts f JOIN days ON f.order_date_key = days.date_key
GROUP BY days.full_date
ORDER BY full_date
"""


def payment_breakdown(facts: DataFrame) -> DataFrame:
    """Order count and revenue per payment method, NULL being a method of its own."""
    return (facts.groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"))
            .orderBy(F.desc("order_count"), F.asc_nulls_last("payment_method")))


PAYMENT_BREAKDOWN_SQL = """
SELECT payment_method, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM order_facts GROUP BY payment_method
ORDER BY order_count DESC, payment_method ASC NULLS LAST
"""


def driver_performance(facts: DataFrame) -> DataFrame:
    """Deliveries and rating statistics per driver name, any status."""
    return (facts.where(F.col("driver_name").isNotNull())
            .groupBy("driver_name")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 mean_half_up(F.col("rating"), 2, MONEY_AVG).alias("avg_rating"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"))
            .orderBy(F.desc_nulls_last("avg_rating"), "driver_name"))


DRIVER_PERFORMANCE_SQL = f"""
SELECT driver_name, count(*) AS deliveries,
       CAST({half_up("sum(rating)", "count(rating)", 2)} AS DECIMAL(14,2)) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM order_facts WHERE driver_name IS NOT NULL
GROUP BY driver_name
ORDER BY avg_rating DESC NULLS LAST, driver_name
"""


def top_customers(facts: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """The n customers with the largest spend on delivered orders; ties by email."""
    per_key = (facts.where(is_delivered())
               .groupBy("customer_key")
               .agg(F.count(F.lit(1)).alias("total_orders"),
                    F.sum("total_amount").cast(MONEY_SUM).alias("total_spent")))
    return (per_key.join(customers.select("customer_key", "customer_name", "customer_email"),
                         "customer_key")
            .select("customer_name", "customer_email", "total_orders", "total_spent")
            .orderBy(F.desc("total_spent"), "customer_email")
            .limit(n))


TOP_CUSTOMERS_SQL = """
SELECT c.customer_name, c.customer_email, count(*) AS total_orders,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_spent
FROM order_facts f JOIN customer_dim c USING (customer_key)
WHERE lower(f.order_status) = 'delivered'
GROUP BY c.customer_key, c.customer_name, c.customer_email
ORDER BY total_spent DESC, customer_email
LIMIT 5
"""


def status_breakdown(facts: DataFrame) -> DataFrame:
    """Order count and percent of all orders per status."""
    per_status = facts.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    # The grand total is taken over the grouped rows: one per distinct status.
    everything = Window.partitionBy()
    return per_status.select(
        "order_status", "order_count",
        ratio_half_up(F.col("order_count") * 100, F.sum("order_count").over(everything), 2, MONEY_AVG)
        .alias("percentage"))


STATUS_BREAKDOWN_SQL = f"""
SELECT order_status, count(*) AS order_count,
       CAST({half_up("100 * count(*)", "sum(count(*)) OVER ()", 2)} AS DECIMAL(14,2)) AS percentage
FROM order_facts GROUP BY order_status
"""


def customer_leaderboard(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Order count and spend per customer name, all statuses; namesakes merge."""
    per_key = (facts.groupBy("customer_key")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spent")))
    return (per_key.join(customers.select("customer_key", "customer_name"), "customer_key")
            .groupBy("customer_name")
            .agg(F.sum("orders").cast(T.LongType()).alias("order_count"),
                 F.sum("spent").cast(MONEY_SUM).alias("total_spent"))
            .orderBy(F.desc("total_spent"), "customer_name"))


CUSTOMER_LEADERBOARD_SQL = """
SELECT c.customer_name, count(*) AS order_count,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_spent
FROM order_facts f JOIN customer_dim c USING (customer_key)
GROUP BY c.customer_name
ORDER BY total_spent DESC, customer_name
"""


def orders_by_category(facts: DataFrame, food_items: DataFrame) -> DataFrame:
    """Number of warehouse orders per menu category, all statuses."""
    per_key = facts.groupBy("food_item_key").agg(F.count(F.lit(1)).alias("orders"))
    return (per_key.join(food_items.select("food_item_key", "category"), "food_item_key")
            .groupBy("category")
            .agg(F.sum("orders").cast(T.LongType()).alias("order_count"))
            .orderBy(F.desc("order_count"), "category"))


ORDERS_BY_CATEGORY_SQL = """
SELECT i.category, count(*) AS order_count
FROM order_facts f JOIN food_item_dim i USING (food_item_key)
GROUP BY i.category ORDER BY order_count DESC, category
"""


def revenue_by_restaurant_in_months(facts: DataFrame, restaurants: DataFrame,
                                    months: list[int]) -> DataFrame:
    """The restaurant revenue report restricted to delivered orders of the given months of any year."""
    month = (F.floor(F.col("order_date_key") / 100) % 100).cast(T.IntegerType())
    sliced = facts.where(is_delivered() & F.col("order_date_key").isNotNull() & month.isin(months))
    return revenue_by_restaurant(sliced, restaurants)


REVENUE_BY_RESTAURANT_SLICED_SQL = f"""
SELECT r.restaurant_name, r.restaurant_city, count(*) AS total_orders,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST({half_up("sum(f.total_amount)", "count(*)", 2)} AS DECIMAL(14,2)) AS avg_order_value
FROM order_facts f JOIN restaurant_dim r USING (restaurant_key)
WHERE lower(f.order_status) = 'delivered' AND (f.order_date_key // 100) % 100 IN (6, 7, 8)
GROUP BY r.restaurant_key, r.restaurant_name, r.restaurant_city
ORDER BY total_revenue DESC, restaurant_name, restaurant_city
"""


def cancellation_rate_by_restaurant(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders, cancelled orders and cancellation percent per restaurant (name and city)."""
    per_key = (facts.groupBy("restaurant_key")
               .agg(F.count(F.lit(1)).alias("total_orders"),
                    F.count_if(is_cancelled()).alias("cancelled_orders")))
    return (per_key.join(restaurants.select("restaurant_key", "restaurant_name", "restaurant_city"),
                         "restaurant_key")
            .select("restaurant_name", "restaurant_city", "total_orders", "cancelled_orders",
                    (F.col("cancelled_orders") * 100.0 / F.col("total_orders")).alias("cancellation_rate"))
            .orderBy(F.desc("cancellation_rate"), "restaurant_name", "restaurant_city"))


CANCELLATION_RATE_BY_RESTAURANT_SQL = """
SELECT r.restaurant_name, r.restaurant_city, count(*) AS total_orders,
       count(*) FILTER (WHERE lower(f.order_status) = 'cancelled') AS cancelled_orders,
       100.0 * count(*) FILTER (WHERE lower(f.order_status) = 'cancelled') / count(*) AS cancellation_rate
FROM order_facts f JOIN restaurant_dim r USING (restaurant_key)
GROUP BY r.restaurant_key, r.restaurant_name, r.restaurant_city
"""


def restaurant_rating_trend(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Mean rating per restaurant branch and order month, with the change from the month before.

    Rated orders of any status count.  ``rating_change`` compares with the
    branch's previous calendar month and is NULL when that month had no rated
    order, so a gap is never read as a trend.  Ratings are aggregated on the
    restaurant key before the (small) dimension is joined.
    """
    month = F.trunc(key_to_date("order_date_key"), "month")
    monthly = (facts.where(F.col("rating").isNotNull())
               .select("restaurant_key", month.alias("month"), "rating")
               .where(F.col("month").isNotNull())
               .groupBy("restaurant_key", "month")
               .agg(F.count(F.lit(1)).alias("rated_orders"),
                    mean_half_up(F.col("rating"), 2, MONEY_AVG).alias("avg_rating")))
    by_month = Window.partitionBy("restaurant_key").orderBy("month")
    previous = F.when(F.lag("month").over(by_month) == F.add_months("month", -1),
                      F.lag("avg_rating").over(by_month))
    trend = monthly.select("restaurant_key", "month", "rated_orders", "avg_rating",
                           (F.col("avg_rating") - previous).cast(MONEY_AVG).alias("rating_change"))
    return (trend.join(restaurants.select("restaurant_key", "restaurant_name", "restaurant_city"),
                       "restaurant_key")
            .orderBy("restaurant_name", "restaurant_city", "restaurant_key", "month")
            .select("restaurant_name", "restaurant_city", "month", "rated_orders", "avg_rating",
                    "rating_change"))


RESTAURANT_RATING_TREND_SQL = f"""
WITH m AS (
  SELECT restaurant_key,
         CAST(date_trunc('month', strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
         count(*) AS rated_orders,
         CAST({half_up("sum(rating)", "count(rating)", 2)} AS DECIMAL(14,2)) AS avg_rating
  FROM order_facts WHERE rating IS NOT NULL AND order_date_key IS NOT NULL
  GROUP BY 1, 2
), t AS (
  SELECT *, CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH
                 THEN avg_rating - lag(avg_rating) OVER w END AS rating_change
  FROM m WINDOW w AS (PARTITION BY restaurant_key ORDER BY month)
)
SELECT r.restaurant_name, r.restaurant_city, t.month, t.rated_orders, t.avg_rating,
       CAST(t.rating_change AS DECIMAL(14,2)) AS rating_change
FROM t JOIN restaurant_dim r USING (restaurant_key)
ORDER BY r.restaurant_name, r.restaurant_city, restaurant_key, t.month
"""
