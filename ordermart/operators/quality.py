"""Data-quality checks of the raw order feed and the warehouse.

Every row rule is a pair of predicates over cleaned values: which rows it
applies to, and which of those break it.  The whole suite is evaluated in a
single aggregation pass (``count_if`` per rule), optionally grouped by
delivery, and unpivoted to one row per rule.  Only the uniqueness rule needs a
second aggregation, keyed by order id, whose partial aggregation keeps a
repeated id from concentrating rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.dates import calendar_key_range, key_to_date, parse_timestamp
from ordermart.functions.numbers import is_decimal_text, is_integer_text, ratio_half_up
from ordermart.functions.sqltext import half_up
from ordermart.functions.text import clean
from ordermart.operators.conform import clean_sql
from ordermart.schemas import ORDER_COLUMNS, ORDER_STATUSES, STAGING_WIDTHS

# Smallest number of rows a delivered file must hold.
MIN_ROWS = 20

WHOLE = T.DecimalType(38, 0)
PERCENT = T.DecimalType(5, 2)

# Narrow enough that a price times a quantity keeps all its places.
CHECKED_AMOUNT = T.DecimalType(24, 6)


def _amount(c: Column) -> Column:
    return F.when(is_decimal_text(c), c.try_cast(CHECKED_AMOUNT))


def _whole(c: Column) -> Column:
    return F.when(is_integer_text(c), c.try_cast(WHOLE))


def row_rules() -> list[tuple[str, Column, Column]]:
    """(rule, applies to, violated by) over cleaned columns, in report order."""
    c = {name: clean(name) for name in ORDER_COLUMNS}
    qty, price, total = c["quantity"], c["unit_price"], c["total_amount"]
    status = c["order_status"]
    product = F.round(F.try_multiply(_whole(qty), _amount(price)), 2)
    return [
        ("id_present", F.lit(True), c["order_id"].isNull()),
        ("id_numeric", F.lit(True),
         c["order_id"].isNull() | ~c["order_id"].rlike(r"^[0-9]+$")),
        ("email", c["customer_email"].isNotNull(), ~c["customer_email"].contains("@")),
        ("total_positive", total.isNotNull(), F.coalesce(_amount(total) <= 0, F.lit(True))),
        ("price_positive", price.isNotNull(), F.coalesce(_amount(price) <= 0, F.lit(True))),
        ("quantity", qty.isNotNull(), F.coalesce(_whole(qty) <= 0, F.lit(True))),
        ("total_matches",
         is_integer_text(qty) & is_decimal_text(price) & is_decimal_text(total),
         # A product or amount too large to compute can't be shown to match.
         F.coalesce(F.abs(product - F.round(_amount(total), 2)) >= F.lit(0.02).cast(CHECKED_AMOUNT), F.lit(True))),
        ("status", status.isNotNull(), ~status.isin(ORDER_STATUSES)),
        ("rating", c["rating"].isNotNull(),
         F.coalesce(~_whole(c["rating"]).between(1, 5), F.lit(True))),
        ("cancelled_no_driver", status == "Cancelled", c["driver_name"].isNotNull()),
        ("delivered_complete", status == "Delivered",
         c["driver_name"].isNull() | c["delivery_date"].isNull()),
    ]


# Rules of the feed suite in report order: the row rules above, then the two whole-feed rules.
ROW_RULES = ["id_present", "id_numeric", "email", "total_positive", "price_positive", "quantity",
             "total_matches", "status", "rating", "cancelled_no_driver", "delivered_complete"]
RULE_ORDER = ROW_RULES + ["row_count", "id_unique"]


def _rule_rows(totals: DataFrame, keys: Sequence[str], rules: Sequence[str]) -> DataFrame:
    """Unpivot ``<rule>_checked`` / ``<rule>_violations`` columns to one row per rule."""
    entries = [F.struct(F.lit(r).alias("rule"),
                        F.col(f"{r}_checked").cast(T.LongType()).alias("checked"),
                        F.col(f"{r}_violations").cast(T.LongType()).alias("violations"))
               for r in rules]
    return (totals.select(*keys, F.inline(F.array(*entries)))
            .withColumn("passed", F.col("violations") == 0))


def row_rule_totals(feed: DataFrame, keys: Sequence[str] = (), only: Sequence[str] | None = None,
                    minimum: int = MIN_ROWS) -> DataFrame:
    """One aggregation pass: checked and violating rows of each row rule, plus the row-count rule."""
    aggs = []
    names = []
    for name, applies, violated in row_rules():
        if only is not None and name not in only:
            continue
        names.append(name)
        aggs += [F.count_if(applies).alias(f"{name}_checked"),
                 F.count_if(applies & violated).alias(f"{name}_violations")]
    aggs.append(F.count(F.lit(1)).alias("row_count_checked"))
    grouped = feed.groupBy(*keys) if keys else feed.groupBy()
    totals = grouped.agg(*aggs).withColumn(
        "row_count_violations", (F.col("row_count_checked") < minimum).cast(T.LongType()))
    if only is None or "row_count" in only:
        names.append("row_count")
    return _rule_rows(totals, keys, names)


def id_unique_totals(feed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The uniqueness rule: rows with an id, and those whose id occurs on two or more rows."""
    per_id = (feed.select(*keys, clean("order_id").alias("order_id"))
              .where(F.col("order_id").isNotNull())
              .groupBy(*keys, "order_id").agg(F.count(F.lit(1)).alias("n")))
    totals = per_id.groupBy(*keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("id_unique_checked"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)), F.lit(0))
        .alias("id_unique_violations"))
    return _rule_rows(totals, keys, ["id_unique"])


def dq_report(feed: DataFrame, minimum: int = MIN_ROWS) -> DataFrame:
    """The whole feed suite: thirteen rules with checked, violations and passed."""
    # Both aggregates are keyless, so each yields its rows even for an empty feed.
    return row_rule_totals(feed, minimum=minimum).unionByName(id_unique_totals(feed))


def dq_report_by_delivery(feed: DataFrame, minimum: int = MIN_ROWS) -> DataFrame:
    """The suite per delivered file (source_file, received_at); repeats across deliveries are no violation."""
    keys = ["source_file", "received_at"]
    rows = row_rule_totals(feed, keys, minimum=minimum)
    unique = id_unique_totals(feed, keys)
    deliveries = feed.select(*keys).distinct()
    no_ids = (deliveries.join(unique.select(*keys), keys, "left_anti")
              .select(*keys, F.lit("id_unique").alias("rule"), F.lit(0).cast("long").alias("checked"),
                      F.lit(0).cast("long").alias("violations"), F.lit(True).alias("passed")))
    return rows.unionByName(unique).unionByName(no_ids)


def dq_rule(feed: DataFrame, rule: str) -> DataFrame:
    """One row rule of the suite over the whole feed."""
    return row_rule_totals(feed, only=[rule]).where(F.col("rule") == rule)


def dq_id_unique(feed: DataFrame) -> DataFrame:
    """Cleaned order ids found on two or more rows, with their row count."""
    return (feed.select(clean("order_id").alias("order_id"))
            .where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= 2))


def dq_row_count(feed: DataFrame, minimum: int = MIN_ROWS) -> DataFrame:
    """Each delivery (source_file, received_at) with its row count and whether it reaches the minimum."""
    return (feed.groupBy("source_file", "received_at")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("passed", F.col("row_count") >= minimum))


def dq_constraints(feed: DataFrame, widths: dict[str, int] = STAGING_WIDTHS) -> DataFrame:
    """Values as given against the staging widths: non-NULL values and those longer than the width."""
    aggs = []
    for name, width in widths.items():
        aggs += [F.count(name).alias(f"{name}_checked"),
                 F.count_if(F.length(name) > width).alias(f"{name}_violations")]
    totals = feed.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("column_name"), F.lit(width).alias("width"),
                        F.col(f"{name}_checked").cast(T.LongType()).alias("checked"),
                        F.col(f"{name}_violations").cast(T.LongType()).alias("violations"))
               for name, width in widths.items()]
    return (totals.select(F.inline(F.array(*entries)))
            .withColumn("passed", F.col("violations") == 0))


def dq_foreign_keys(facts: DataFrame, customers: DataFrame, restaurants: DataFrame,
                    food_items: DataFrame, calendar_range: tuple[int, int] | None = None) -> DataFrame:
    """Whether each fact key resolves: entity keys against their dimension, date keys against the calendar.

    NULL keys are allowed and not checked.  Date keys are checked by value
    (a real day inside the calendar range), which needs no join.
    """
    lo, hi = calendar_range or calendar_key_range()

    def marks(dim: DataFrame, key: str) -> DataFrame:
        return dim.select(key).distinct().withColumn(f"{key}_found", F.lit(True))

    joined = (facts.select("customer_key", "restaurant_key", "food_item_key",
                           "order_date_key", "delivery_date_key")
              .join(marks(customers, "customer_key"), "customer_key", "left")
              .join(marks(restaurants, "restaurant_key"), "restaurant_key", "left")
              .join(marks(food_items, "food_item_key"), "food_item_key", "left"))

    def day_ok(key: str) -> Column:
        k = F.col(key)
        return k.between(lo, hi) & key_to_date(k).isNotNull()

    aggs = []
    for key in ["customer_key", "restaurant_key", "food_item_key"]:
        aggs += [F.count(key).alias(f"{key}_checked"),
                 F.count_if(F.col(key).isNotNull() & F.col(f"{key}_found").isNull()).alias(f"{key}_violations")]
    for key in ["order_date_key", "delivery_date_key"]:
        aggs += [F.count(key).alias(f"{key}_checked"),
                 F.count_if(F.col(key).isNotNull() & ~day_ok(key)).alias(f"{key}_violations")]
    return _rule_rows(joined.agg(*aggs), [], ["customer_key", "restaurant_key", "food_item_key",
                                               "order_date_key", "delivery_date_key"])


# Reference SQL (DuckDB) for the feed suite; ``clean`` is spelled as in conform.py.
def _feed_rule_sql(rule: str) -> str:
    c = clean_sql
    dec = r"^[+-]?[0-9]+(\.[0-9]+)?$"
    integer = r"^[+-]?[0-9]+$"

    def amount(x: str) -> str:
        return f"CASE WHEN regexp_matches({c(x)}, '{dec}') THEN TRY_CAST({c(x)} AS DECIMAL(24,6)) END"

    def whole(x: str) -> str:
        return f"CASE WHEN regexp_matches({c(x)}, '{integer}') THEN TRY_CAST({c(x)} AS DECIMAL(38,0)) END"

    rules = {
        "id_present": ("true", f"{c('order_id')} IS NULL"),
        "id_numeric": ("true", f"{c('order_id')} IS NULL OR NOT regexp_matches({c('order_id')}, '^[0-9]+$')"),
        "email": (f"{c('customer_email')} IS NOT NULL", f"NOT contains({c('customer_email')}, '@')"),
        "total_positive": (f"{c('total_amount')} IS NOT NULL", f"coalesce({amount('total_amount')} <= 0, true)"),
        "price_positive": (f"{c('unit_price')} IS NOT NULL", f"coalesce({amount('unit_price')} <= 0, true)"),
        "quantity": (f"{c('quantity')} IS NOT NULL", f"coalesce({whole('quantity')} <= 0, true)"),
        "total_matches": (
            f"regexp_matches(coalesce({c('quantity')}, ''), '{integer}') AND "
            f"regexp_matches(coalesce({c('unit_price')}, ''), '{dec}') AND "
            f"regexp_matches(coalesce({c('total_amount')}, ''), '{dec}')",
            f"abs(round({whole('quantity')} * {amount('unit_price')}, 2) - round({amount('total_amount')}, 2)) >= 0.02"),
        "status": (f"{c('order_status')} IS NOT NULL",
                   f"{c('order_status')} NOT IN ('Delivered', 'Cancelled', 'Pending')"),
        "rating": (f"{c('rating')} IS NOT NULL", f"coalesce(NOT ({whole('rating')} BETWEEN 1 AND 5), true)"),
        "cancelled_no_driver": (f"{c('order_status')} = 'Cancelled'", f"{c('driver_name')} IS NOT NULL"),
        "delivered_complete": (f"{c('order_status')} = 'Delivered'",
                               f"{c('driver_name')} IS NULL OR {c('delivery_date')} IS NULL"),
    }
    applies, violated = rules[rule]
    return (f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {applies}) AS checked, "
            f"count(*) FILTER (WHERE ({applies}) AND ({violated})) AS violations, "
            f"count(*) FILTER (WHERE ({applies}) AND ({violated})) = 0 AS passed FROM order_feed")


DQ_RULE_SQL = {rule: _feed_rule_sql(rule) for rule in ROW_RULES}

DQ_ID_UNIQUE_SQL = f"""
SELECT order_id, count(*) AS occurrences FROM (
  SELECT {clean_sql('order_id')} AS order_id FROM order_feed) t
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

DQ_ROW_COUNT_SQL = """
SELECT source_file, received_at, count(*) AS row_count, count(*) >= 20 AS passed
FROM order_feed GROUP BY source_file, received_at
"""

DQ_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {width} AS width, count({name}) AS checked, "
    f"count(*) FILTER (WHERE length({name}) > {width}) AS violations, "
    f"count(*) FILTER (WHERE length({name}) > {width}) = 0 AS passed FROM order_feed"
    for name, width in STAGING_WIDTHS.items())

DQ_FOREIGN_KEYS_SQL = """
WITH days AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)
SELECT 'customer_key' AS rule, count(f.customer_key) AS checked,
       count(*) FILTER (WHERE f.customer_key IS NOT NULL AND f.customer_key NOT IN (SELECT customer_key FROM customer_dim)) AS violations
FROM order_facts f
UNION ALL
SELECT 'restaurant_key', count(f.restaurant_key),
       count(*) FILTER (WHERE f.restaurant_key IS NOT NULL AND f.restaurant_key NOT IN (SELECT restaurant_key FROM restaurant_dim))
FROM order_facts f
UNION ALL
SELECT 'food_item_key', count(f.food_item_key),
       count(*) FILTER (WHERE f.food_item_key IS NOT NULL AND f.food_item_key NOT IN (SELECT food_item_key FROM food_item_dim))
FROM order_facts f
UNION ALL
SELECT 'order_date_key', count(f.order_date_key),
       count(*) FILTER (WHERE f.order_date_key IS NOT NULL AND f.order_date_key NOT IN (SELECT date_key FROM days))
FROM order_facts f
UNION ALL
SELECT 'delivery_date_key', count(f.delivery_date_key),
       count(*) FILTER (WHERE f.delivery_date_key IS NOT NULL AND f.delivery_date_key NOT IN (SELECT date_key FROM days))
FROM order_facts f
"""
DQ_FOREIGN_KEYS_SQL = f"SELECT *, violations = 0 AS passed FROM ({DQ_FOREIGN_KEYS_SQL}) t"

DQ_REPORT_SQL = "\nUNION ALL\n".join(
    [DQ_RULE_SQL[r] for r in ROW_RULES]
    + ["SELECT 'row_count', count(*), CAST(count(*) < 20 AS BIGINT), count(*) >= 20 FROM order_feed",
       f"""SELECT 'id_unique', coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE n >= 2), 0),
              coalesce(sum(n) FILTER (WHERE n >= 2), 0) = 0
           FROM (SELECT count(*) AS n FROM (SELECT {clean_sql('order_id')} AS id FROM order_feed) t
                 WHERE id IS NOT NULL GROUP BY id) u"""])


# Table constraints of the warehouse ------------------------------------------------
# Per table: columns that must not be NULL, keys that must be unique, integer
# ranges of the stored types, and allowed value sets.
TABLE_CONSTRAINTS = {
    "customer_dim": {"not_null": ["customer_key", "customer_name", "customer_email"],
                     "unique": [["customer_key"], ["customer_email"]]},
    "restaurant_dim": {"not_null": ["restaurant_key", "restaurant_name", "restaurant_city"],
                       "unique": [["restaurant_key"], ["restaurant_name", "restaurant_city"]]},
    "food_item_dim": {"not_null": ["food_item_key", "food_item", "category"],
                      "unique": [["food_item_key"], ["food_item", "category"]]},
    "order_facts": {"not_null": ["order_key", "source_order_id", "customer_key", "restaurant_key",
                                 "food_item_key", "quantity", "unit_price", "total_amount", "order_status"],
                    "unique": [["order_key"], ["source_order_id"]],
                    "ranges": {"quantity": (-32768, 32767), "rating": (-128, 127)}},
    "job_log": {"not_null": ["job_id", "job_name", "status", "start_time"],
                "unique": [["job_id"]],
                "allowed": {"status": ["STARTED", "SUCCESS", "FAILED"]}},
}


def table_constraints(name: str, table: DataFrame, spec: dict) -> DataFrame:
    """One row per constraint of a table: checked rows, violating rows, passed.

    NULL, range and value-set checks share one aggregation pass; each unique
    key is one grouped count whose partial aggregation runs before the shuffle.
    """
    checks = []
    for c in spec.get("not_null", []):
        checks.append((f"not_null:{c}", F.lit(True), F.col(c).isNull()))
    for c, (lo, hi) in spec.get("ranges", {}).items():
        checks.append((f"range:{c}", F.col(c).isNotNull(), ~F.col(c).between(lo, hi)))
    for c, allowed in spec.get("allowed", {}).items():
        checks.append((f"allowed:{c}", F.col(c).isNotNull(), ~F.col(c).isin(allowed)))
    aggs = []
    for label, applies, violated in checks:
        aggs += [F.count_if(applies).alias(f"{label}_checked"),
                 F.count_if(applies & violated).alias(f"{label}_violations")]
    rows = _rule_rows(table.agg(*aggs), [], [label for label, _, _ in checks])
    for key in spec.get("unique", []):
        label = "unique:" + "+".join(key)
        per_key = table.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        totals = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias(f"{label}_checked"),
            F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias(f"{label}_violations"))
        rows = rows.unionByName(_rule_rows(totals, [], [label]))
    return rows.select(F.lit(name).alias("table_name"), F.col("rule").alias("check"),
                       "checked", "violations", "passed")


def warehouse_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, spec in TABLE_CONSTRAINTS.items():
        part = table_constraints(name, tables[name], spec)
        out = part if out is None else out.unionByName(part)
    return out


def _constraints_sql() -> str:
    parts = []
    for name, spec in TABLE_CONSTRAINTS.items():
        for c in spec.get("not_null", []):
            parts.append(f"SELECT '{name}' AS table_name, 'not_null:{c}' AS check_name, count(*) AS checked, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {name}")
        for c, (lo, hi) in spec.get("ranges", {}).items():
            parts.append(f"SELECT '{name}', 'range:{c}', count({c}), "
                         f"count(*) FILTER (WHERE {c} NOT BETWEEN {lo} AND {hi}) FROM {name}")
        for c, allowed in spec.get("allowed", {}).items():
            values = ", ".join(f"'{v}'" for v in allowed)
            parts.append(f"SELECT '{name}', 'allowed:{c}', count({c}), "
                         f"count(*) FILTER (WHERE {c} NOT IN ({values})) FROM {name}")
        for key in spec.get("unique", []):
            cols = ", ".join(key)
            parts.append(f"SELECT '{name}', 'unique:{'+'.join(key)}', coalesce(sum(n), 0), "
                         f"coalesce(sum(n) FILTER (WHERE n >= 2), 0) "
                         f"FROM (SELECT count(*) AS n FROM {name} GROUP BY {cols}) t")
    return ("SELECT table_name, check_name AS \"check\", checked, violations, violations = 0 AS passed "
            "FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) c")


WAREHOUSE_CONSTRAINTS_SQL = _constraints_sql()


# How late order news arrives --------------------------------------------------

# An order row is late when its order date lies more than this many days before
# the day its file arrived.
LATE_AFTER_DAYS = 7


def late_arrivals_by_delivery(feed: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivered file: its order rows, those with a readable order date, and those older than ``days``.

    The lag of a row is the number of calendar days from its order date to the
    day its file arrived; ``max_lag_days`` is the largest.  Copies of a line
    (same file, arrival and line number) count once.  Lines are first reduced
    by (file, arrival, line) and then summed per file, so both aggregations
    combine partially before their shuffle and a file holding a large share of
    the rows is never gathered into one task.
    """
    lag = F.datediff(F.to_date("received_at"), F.to_date(parse_timestamp(clean("order_date"))))
    lines = (feed.select("source_file", "received_at", "line_no", lag.alias("lag_days"))
             .groupBy("source_file", "received_at", "line_no")
             .agg(F.max("lag_days").alias("lag_days")))
    per_file = (lines.groupBy("source_file", "received_at")
                .agg(F.count(F.lit(1)).alias("order_rows"),
                     F.count("lag_days").alias("dated_rows"),
                     F.count_if(F.col("lag_days") > days).alias("late_rows"),
                     F.max("lag_days").alias("max_lag_days")))
    return (per_file.select("source_file", "received_at", "order_rows", "dated_rows", "late_rows",
                            ratio_half_up(F.col("late_rows") * 100, F.col("dated_rows"), 2,
                                          PERCENT).alias("late_pct"),
                            "max_lag_days")
            .orderBy("received_at", "source_file"))


LATE_ARRIVALS_BY_DELIVERY_SQL = f"""
WITH lines AS (
  SELECT source_file, received_at, line_no,
         max(date_diff('day', CAST(try_strptime({clean_sql('order_date')}, '%Y-%m-%d %H:%M:%S') AS DATE),
                       CAST(received_at AS DATE))) AS lag_days
  FROM order_feed GROUP BY source_file, received_at, line_no
), per_file AS (
  SELECT source_file, received_at, count(*) AS order_rows, count(lag_days) AS dated_rows,
         count(*) FILTER (WHERE lag_days > {LATE_AFTER_DAYS}) AS late_rows, max(lag_days) AS max_lag_days
  FROM lines GROUP BY source_file, received_at
)
SELECT source_file, received_at, order_rows, dated_rows, late_rows,
       CASE WHEN dated_rows > 0 THEN CAST({half_up("late_rows * 100", "dated_rows", 2)} AS DECIMAL(5,2)) END
         AS late_pct,
       max_lag_days
FROM per_file ORDER BY received_at, source_file
"""
