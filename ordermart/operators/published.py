"""Sales reports kept current: what each delivery changes in their figures.

Every order adds one to the orders and its total to the revenue of one label per report.
When news changes an order, its old share is taken back and its new one added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import key_to_date
from ordermart.operators.reports import is_delivered
from ordermart.schemas import FACT_COLUMNS

LABEL = ["report", "label", "city"]
MONEY = "decimal(20,2)"


def report_shares(orders: DataFrame, restaurants: DataFrame, food_items: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per order and report that it counts in: the order's columns, ``report``, ``label`` and ``city``.

    The reports are revenue per restaurant and per category (delivered orders), per day of
    the calendar, per payment method and per status.  Labels are exact texts.
    """
    none = F.lit(None).cast("string")
    days = F.broadcast(calendar.select(F.col("date_key").alias("order_date_key"), F.lit(True).alias("in_calendar")))
    named = (orders.join(restaurants.select("restaurant_key", "restaurant_name", "restaurant_city"), "restaurant_key")
             .join(food_items.select("food_item_key", "category"), "food_item_key").join(days, "order_date_key", "left"))

    def share(report: str, label, city=none, counts=F.lit(True)):
        return F.when(counts, F.struct(F.lit(report).alias("report"), label.cast("string").alias("label"), city.alias("city")))
    return named.select(*orders.columns, F.inline(F.array_compact(F.array(
        share("restaurant", F.col("restaurant_name"), F.col("restaurant_city"), is_delivered()),
        share("category", F.col("category"), counts=is_delivered()),
        share("day", key_to_date("order_date_key"), counts=F.col("in_calendar").isNotNull()),
        share("payment", F.col("payment_method")), share("status", F.col("order_status"))))))


def current_reports(facts: DataFrame, restaurants: DataFrame, food_items: DataFrame, calendar: DataFrame) -> DataFrame:
    """``orders`` and ``revenue`` per report, label and city."""
    return report_shares(facts, restaurants, food_items, calendar).groupBy(*LABEL).agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast(MONEY).alias("revenue"))


def report_changes(opening: DataFrame, versions: DataFrame, restaurants: DataFrame, food_items: DataFrame,
                   calendar: DataFrame) -> DataFrame:
    """Per run and label whose figures it changes: orders and revenue before and after.

    ``opening`` is the fact before the first run, ``versions`` each order as every run (``run_id``)
    left it.
    """
    first = opening.join(versions.select("source_order_id").distinct(), "source_order_id", "left_semi")
    states = versions.select("run_id", *FACT_COLUMNS).unionByName(first.select(F.lit(-1).cast("long").alias("run_id"), *FACT_COLUMNS))
    until = F.lead("run_id").over(Window.partitionBy("source_order_id").orderBy("run_id"))
    shares = report_shares(states.withColumn("until", until), restaurants, food_items, calendar)
    # A state counts from its run on, until the next one of its order replaces it.
    moves = shares.select(*LABEL, "total_amount", F.inline(F.array(
        F.struct(F.col("run_id").alias("run_id"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("run_id"), F.lit(-1).alias("sign"))))).where("run_id >= 0")
    start = current_reports(opening, restaurants, food_items, calendar).withColumn("run_id", F.lit(-1).cast("long"))
    changes = (moves.groupBy("run_id", *LABEL).agg(
        F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("total_amount")).cast(MONEY).alias("revenue"))
        .where("orders <> 0 or revenue <> 0").unionByName(start))
    so_far = Window.partitionBy(*LABEL).orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.withColumn("orders_after", F.sum("orders").over(so_far))
            .withColumn("revenue_after", F.sum("revenue").over(so_far).cast(MONEY)).where("run_id >= 0")
            .select("run_id", *LABEL, (F.col("orders_after") - F.col("orders")).alias("orders_before"), "orders_after",
                    (F.col("revenue_after") - F.col("revenue")).cast(MONEY).alias("revenue_before"), "revenue_after"))
