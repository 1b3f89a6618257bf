"""The BI model: the star as one wide table, its slicers and its measures.

Measures are plain aggregates that can be evaluated under any grouping of the
star.  Month-over-month change compares calendar months on a gapless month
spine, built per group from that group's first to last month with orders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.dates import key_to_date
from ordermart.functions.numbers import ratio_half_up
from ordermart.functions.sqltext import half_up
from ordermart.operators.reports import is_cancelled
from ordermart.schemas import MONEY_SUM

# English month names, January first; a month slicer value is one of these.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def star_view(facts: DataFrame, customers: DataFrame, restaurants: DataFrame,
              food_items: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each order with its customer, restaurant, item and calendar attributes.

    Customer, restaurant and item are required relationships (inner joins); the
    order date is optional, so undated orders keep NULL calendar columns.
    """
    days = F.broadcast(calendar.select(F.col("date_key").alias("order_date_key"),
                                       "full_date", "month_num", "month_name", "year_num"))
    return (facts.select("order_key", "source_order_id", "order_status", "total_amount", "quantity",
                         "rating", "driver_name", "payment_method", "customer_key",
                         "restaurant_key", "food_item_key", "order_date_key")
            .join(customers.select("customer_key", "customer_name", "customer_email"), "customer_key")
            .join(restaurants.select("restaurant_key", "restaurant_name", "restaurant_city"),
                  "restaurant_key")
            .join(food_items.select("food_item_key", "food_item", "category"), "food_item_key")
            .join(days, "order_date_key", "left")
            .select("order_key", "source_order_id", "order_status", "total_amount", "quantity",
                    "rating", "driver_name", "payment_method", "customer_name", "customer_email",
                    "restaurant_name", "restaurant_city", "food_item", "category", "full_date",
                    "month_num", "month_name", "year_num"))


STAR_VIEW_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
         CAST(month(d) AS INTEGER) AS month_num, monthname(d) AS month_name,
         CAST(year(d) AS INTEGER) AS year_num
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)
SELECT f.order_key, f.source_order_id, f.order_status, f.total_amount, f.quantity, f.rating,
       f.driver_name, f.payment_method, c.customer_name, c.customer_email, r.restaurant_name,
       r.restaurant_city, i.food_item, i.category, days.full_date, days.month_num,
       days.month_name, days.year_num
FROM order_facts f
JOIN customer_dim c USING (customer_key)
JOIN restaurant_dim r USING (restaurant_key)
JOIN food_item_dim i USING (food_item_key)
LEFT JOIN days ON f.order_date_key = days.date_key
"""


def order_month(key: Column | str = "order_date_key") -> Column:
    """Month number 1 to 12 of a yyyyMMdd key."""
    key = F.col(key) if isinstance(key, str) else key
    return (F.floor(key / 100) % 100).cast(T.IntegerType())


def slice_orders(facts: DataFrame, restaurants: DataFrame,
                 months: Iterable[str] | None = None, cities: Iterable[str] | None = None,
                 statuses: Iterable[str] | None = None) -> DataFrame:
    """Warehouse orders that pass the BI slicers; an omitted slicer passes everything.

    A month name matches that month of every year by the order date key (undated
    orders fail it); city and status compare ignoring case; slicers combine with AND.
    """
    rows = facts.join(restaurants.select("restaurant_key", "restaurant_city"), "restaurant_key")
    condition = F.lit(True)
    if months is not None:
        numbers = [MONTH_NAMES.index(m.capitalize()) + 1 for m in months]
        condition = condition & F.col("order_date_key").isNotNull() & order_month().isin(numbers)
    if cities is not None:
        condition = condition & F.lower("restaurant_city").isin([c.lower() for c in cities])
    if statuses is not None:
        condition = condition & F.lower("order_status").isin([s.lower() for s in statuses])
    return rows.where(condition).select(
        "order_key", "source_order_id", "restaurant_city", order_month().alias("order_month"),
        "order_status", "total_amount")


SLICE_ORDERS_SQL = """
SELECT f.order_key, f.source_order_id, r.restaurant_city,
       CAST((f.order_date_key // 100) % 100 AS INTEGER) AS order_month,
       f.order_status, f.total_amount
FROM order_facts f JOIN restaurant_dim r USING (restaurant_key)
WHERE (f.order_date_key // 100) % 100 IN (1, 2)
  AND lower(r.restaurant_city) IN ('marrowgate')
  AND lower(f.order_status) IN ('delivered', 'cancelled')
"""


def avg_order_value(facts: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Mean order total over all statuses, unrounded; NULL without orders."""
    by = list(by)
    grouped = facts.groupBy(*by) if by else facts.groupBy()
    return grouped.agg(
        F.try_divide(F.sum("total_amount"), F.count(F.lit(1))).cast(T.DoubleType())
        .alias("avg_order_value"))


AVG_ORDER_VALUE_SQL = """
SELECT CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value FROM order_facts
"""


def avg_order_value_by_month(facts: DataFrame) -> DataFrame:
    """Order count and unrounded mean order total per order month; undated orders form one NULL month."""
    return (facts.groupBy(F.trunc(key_to_date("order_date_key"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.try_divide(F.sum("total_amount"), F.count(F.lit(1))).cast(T.DoubleType())
                 .alias("avg_order_value"))
            .orderBy(F.asc_nulls_last("month")))


AVG_ORDER_VALUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
       count(*) AS order_count, CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM order_facts GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def cancellation_rate(facts: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Percent of orders cancelled (status 'Cancelled' ignoring case); 0 if none, NULL without orders."""
    by = list(by)
    grouped = facts.groupBy(*by) if by else facts.groupBy()
    return grouped.agg(
        F.try_divide(F.count_if(is_cancelled()) * 100.0, F.count(F.lit(1))).alias("cancellation_rate"))


CANCELLATION_RATE_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE lower(order_status) = 'cancelled') / count(*) AS cancellation_rate
FROM order_facts
"""


def _month_over_month(monthly: DataFrame, by: list[str]) -> DataFrame:
    """Fill each group's months from first to last with zero revenue and add the change in percent."""
    spine = (monthly.groupBy(*by)
             .agg(F.min("month").alias("first"), F.max("month").alias("last"))
             .select(*by, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
                     .alias("month")))
    filled = (spine.join(monthly, [*by, "month"], "left")
              .select(*by, "month", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue")))
    previous = F.lag("revenue").over(Window.partitionBy(*by).orderBy("month"))
    change = F.when(previous != 0,
                    (F.col("revenue") - previous).cast(T.DoubleType()) * 100.0 / previous.cast(T.DoubleType()))
    return filled.select(*by, "month", "revenue", change.alias("mom_change_pct"))


def _monthly_revenue(facts: DataFrame, by: list[str]) -> DataFrame:
    return (facts.select(*by, F.trunc(key_to_date("order_date_key"), "month").alias("month"),
                         "total_amount")
            .where(F.col("month").isNotNull())
            .groupBy(*by, "month").agg(F.sum("total_amount").alias("revenue")))


def mom_revenue_change(facts: DataFrame) -> DataFrame:
    """Month-over-month revenue change in percent over all orders, on a gapless month calendar."""
    monthly = _monthly_revenue(facts, []).withColumn("all", F.lit(1))
    return _month_over_month(monthly, ["all"]).drop("all").orderBy("month")


MOM_REVENUE_CHANGE_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
         sum(total_amount) AS revenue
  FROM order_facts WHERE order_date_key IS NOT NULL GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m
), filled AS (
  SELECT spine.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(20,2)) AS revenue
  FROM spine LEFT JOIN m USING (month)
)
SELECT month, revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY month) <> 0
            THEN 100.0 * CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DOUBLE)
                 / CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE) END AS mom_change_pct
FROM filled ORDER BY month
"""


def mom_revenue_change_by_city(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Month-over-month revenue change per restaurant city, each city on its own month spine."""
    per_key = _monthly_revenue(facts, ["restaurant_key"])
    monthly = (per_key.join(restaurants.select("restaurant_key", "restaurant_city"), "restaurant_key")
               .groupBy("restaurant_city", "month").agg(F.sum("revenue").alias("revenue")))
    return _month_over_month(monthly, ["restaurant_city"]).orderBy("restaurant_city", "month")


MOM_REVENUE_CHANGE_BY_CITY_SQL = """
WITH m AS (
  SELECT r.restaurant_city,
         CAST(date_trunc('month', strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
         sum(f.total_amount) AS revenue
  FROM order_facts f JOIN restaurant_dim r USING (restaurant_key)
  WHERE f.order_date_key IS NOT NULL GROUP BY 1, 2
), spine AS (
  SELECT restaurant_city,
         CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM m GROUP BY restaurant_city
), filled AS (
  SELECT spine.restaurant_city, spine.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(20,2)) AS revenue
  FROM spine LEFT JOIN m USING (restaurant_city, month)
)
SELECT restaurant_city, month, revenue,
       CASE WHEN lag(revenue) OVER w <> 0
            THEN 100.0 * CAST(revenue - lag(revenue) OVER w AS DOUBLE)
                 / CAST(lag(revenue) OVER w AS DOUBLE) END AS mom_change_pct
FROM filled WINDOW w AS (PARTITION BY restaurant_city ORDER BY month)
ORDER BY restaurant_city, month
"""


def report_pages(star: DataFrame, month: int) -> DataFrame:
    """The report page of every restaurant city under a month slicer (1 to 12, of any year).

    One row per visual and label with every measure; the change compares with the
    month before, of any year.  ``star`` holds the rows of ``star_view``.
    """
    before = (month + 10) % 12 + 1
    labels = {"total": F.lit(None).cast("string"), "restaurant": F.col("restaurant_name"),
              "category": F.col("category"), "day": F.col("full_date").cast("string"),
              "status": F.col("order_status"), "customer": F.col("customer_name")}
    shown, previous = F.col("month_num") == month, F.col("month_num") == before
    parts = F.inline(F.array(*[F.struct(F.lit(visual).alias("visual"), label.alias("label"))
                               for visual, label in labels.items()]))
    sums = (star.where(shown | previous)
            .select("restaurant_city", "month_num", "total_amount", "order_status", parts)
            .groupBy("restaurant_city", "visual", "label")
            .agg(F.count_if(shown).alias("order_count"),
                 F.sum(F.when(shown, F.col("total_amount"))).alias("revenue"),
                 F.count_if(shown & is_cancelled()).alias("cancelled"),
                 F.sum(F.when(previous, F.col("total_amount"))).alias("previous"))
            .where("order_count > 0"))
    change = (F.col("revenue") - F.col("previous")).cast("double")
    return sums.select(
        "restaurant_city", "visual", "label", "order_count", F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        (F.col("revenue").cast("double") / F.col("order_count")).alias("avg_order_value"),
        (100.0 * F.col("cancelled") / F.col("order_count")).alias("cancellation_rate"),
        F.try_divide(100.0 * change, F.col("previous").cast("double")).alias("mom_change_pct"))


def customer_retention_by_cohort(facts: DataFrame) -> DataFrame:
    """Per month of customers' first order: how many of them order again in each later month.

    A customer belongs to the cohort of the month of their first dated order
    (any status).  ``months_since`` counts calendar months from the cohort
    month; only months in which some cohort member ordered appear.  Orders are
    first reduced to distinct (customer, month) pairs, so no customer's rows
    are gathered beyond one per month before the join on the customer key.
    """
    month = F.trunc(key_to_date("order_date_key"), "month")
    active = (facts.select("customer_key", month.alias("month"))
              .where(F.col("month").isNotNull())
              .distinct())
    cohorts = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    counts = (active.join(cohorts, "customer_key")
              .groupBy("cohort_month",
                       F.months_between("month", "cohort_month").cast(T.IntegerType()).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = (counts.where(F.col("months_since") == 0)
             .select("cohort_month", F.col("active_customers").alias("cohort_customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_customers", "active_customers",
                    ratio_half_up(F.col("active_customers") * 100, F.col("cohort_customers"), 2,
                                  T.DecimalType(5, 2)).alias("retention_pct"))
            .orderBy("cohort_month", "months_since"))


CUSTOMER_RETENTION_BY_COHORT_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_key,
         CAST(date_trunc('month', strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month
  FROM order_facts WHERE order_date_key IS NOT NULL
), f AS (
  SELECT customer_key, min(month) AS cohort_month FROM a GROUP BY customer_key
), c AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM a JOIN f USING (customer_key) GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, s.active_customers AS cohort_customers, c.active_customers,
       CAST({half_up("c.active_customers * 100", "s.active_customers", 2)} AS DECIMAL(5,2)) AS retention_pct
FROM c JOIN c s ON s.cohort_month = c.cohort_month AND s.months_since = 0
ORDER BY c.cohort_month, c.months_since
"""


def warehouse_counts(facts: DataFrame, customers: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Row counts of the order fact, customers and restaurants."""
    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
    return (count_of("order_facts", facts)
            .unionByName(count_of("customer_dim", customers))
            .unionByName(count_of("restaurant_dim", restaurants)))


WAREHOUSE_COUNTS_SQL = """
SELECT 'order_facts' AS table_name, count(*) AS row_count FROM order_facts
UNION ALL SELECT 'customer_dim', count(*) FROM customer_dim
UNION ALL SELECT 'restaurant_dim', count(*) FROM restaurant_dim
"""
