"""Conforming raw order rows: cleaning, key normalisation, typing and rejection.

All steps are narrow projections (no shuffle) that Spark fuses into one
whole-stage-code-generated scan of the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import CALENDAR_END, CALENDAR_START, date_key, parse_timestamp
from ordermart.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT, parse_int, parse_money
from ordermart.functions.text import WHITESPACE, clean
from ordermart.schemas import LINEAGE_COLUMNS, ORDER_COLUMNS

# Rejection reasons of the fact load, in the order they are listed.
MISSING_KEY = "missing_key"
MISSING_VALUE = "missing_value"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"
REASONS = [MISSING_KEY, MISSING_VALUE, BAD_NUMBER, BAD_DATE]

KEY_COLUMNS = ["customer_email", "customer_name", "customer_phone", "restaurant_name",
               "restaurant_city", "food_item", "category"]


def clean_fields(feed: DataFrame) -> DataFrame:
    """Strip outer Unicode white space from the 18 order values; empty becomes NULL.

    Lineage columns (and any other column) pass through unchanged.
    """
    others = [c for c in feed.columns if c not in ORDER_COLUMNS]
    return feed.select(*[clean(c).alias(c) for c in ORDER_COLUMNS], *others)


def normalize_keys(feed: DataFrame) -> DataFrame:
    """The natural-key columns as the dimension loads compare them: cleaned, email lower-cased."""
    cols = [F.lower(clean("customer_email")).alias("customer_email")]
    cols += [clean(c).alias(c) for c in KEY_COLUMNS if c != "customer_email"]
    return feed.select(*cols, *LINEAGE_COLUMNS)


def typed_columns(cleaned: dict[str, Column]) -> dict[str, Column]:
    """Typed business values from cleaned order values."""
    order_ts = parse_timestamp(cleaned["order_date"])
    delivery_ts = parse_timestamp(cleaned["delivery_date"])
    return {
        "order_id": cleaned["order_id"],
        "quantity": parse_int(cleaned["quantity"]),
        "unit_price": parse_money(cleaned["unit_price"]),
        "total_amount": parse_money(cleaned["total_amount"]),
        "order_ts": order_ts,
        "delivery_ts": delivery_ts,
        "order_date_key": date_key(order_ts),
        "delivery_date_key": date_key(delivery_ts),
        "order_status": cleaned["order_status"],
        "payment_method": cleaned["payment_method"],
        "delivery_address": cleaned["delivery_address"],
        "driver_name": cleaned["driver_name"],
        "rating": parse_int(cleaned["rating"]),
    }


def type_orders(feed: DataFrame) -> DataFrame:
    """Each row's typed values: numbers, money, timestamps and yyyyMMdd date keys."""
    typed = typed_columns({c: clean(c) for c in ORDER_COLUMNS})
    return feed.select(*[v.alias(k) for k, v in typed.items()], *LINEAGE_COLUMNS)


def rejection_reasons(cleaned: dict[str, Column], typed: dict[str, Column],
                      calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END)) -> Column:
    """Array of every reason the fact load rejects a row for, in REASONS order; empty if accepted.

    Order and delivery dates must lie between the first and last day of ``calendar``.
    """
    def blank(*names: str) -> Column:
        out = F.lit(False)
        for n in names:
            out = out | cleaned[n].isNull()
        return out

    def unreadable(*names: str) -> Column:
        out = F.lit(False)
        for n in names:
            out = out | (cleaned[n].isNotNull() & typed[n].isNull())
        return out

    lo, hi = map(F.lit, calendar)

    def bad_date(text: str, ts: str) -> Column:
        in_calendar = F.to_date(typed[ts]).between(lo, hi)
        return cleaned[text].isNotNull() & ~F.coalesce(in_calendar, F.lit(False))

    checks = [
        (MISSING_KEY, blank("order_id", "customer_email", "restaurant_name", "food_item")),
        (MISSING_VALUE, blank("restaurant_city", "category", "quantity", "unit_price",
                              "total_amount", "order_status")),
        (BAD_NUMBER, unreadable("quantity", "unit_price", "total_amount", "rating")),
        (BAD_DATE, bad_date("order_date", "order_ts") | bad_date("delivery_date", "delivery_ts")),
    ]
    return F.array_compact(F.array(*[F.when(rule, F.lit(code)) for code, rule in checks]))


def with_reasons(feed: DataFrame,
                 calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END)) -> DataFrame:
    """The feed with cleaned order values, typed values (prefixed ``t_``) and ``reasons``.

    The projection also carries a row id.  Being non-deterministic, it keeps
    Catalyst from pushing later filters on ``reasons`` below the projection,
    where the filter would inline and re-run every parsing expression; this
    way each value is cleaned and parsed once per row.
    """
    cleaned = {c: clean(c) for c in ORDER_COLUMNS}
    typed = typed_columns(cleaned)
    staged = feed.select(*[v.alias(k) for k, v in cleaned.items()],
                         *[v.alias(f"t_{k}") for k, v in typed.items()],
                         *[c for c in feed.columns if c not in ORDER_COLUMNS],
                         F.monotonically_increasing_id().alias("_row"))
    reasons = rejection_reasons({c: F.col(c) for c in ORDER_COLUMNS},
                                {k: F.col(f"t_{k}") for k in typed}, calendar)
    return staged.withColumn("reasons", reasons)


def where_checked(checked: DataFrame, condition: Column) -> DataFrame:
    """Filter checked rows on their reasons, keeping the filter above the parsing projection.

    Referencing the row id (never negative) keeps the non-deterministic projection
    in place, so the filter reads the parsed values instead of re-deriving them.
    """
    return checked.where(condition & (F.col("_row") >= 0))


def is_accepted() -> Column:
    return F.size("reasons") == 0


def is_dimension_source() -> Column:
    """Accepted, or rejected only for a missing key: the rows the dimension loads read."""
    return is_accepted() | ((F.size("reasons") == 1) & (F.col("reasons")[0] == MISSING_KEY))


def split_rejects(feed: DataFrame) -> DataFrame:
    """Every row with ``accepted`` and the list of reasons the fact load rejects it for."""
    checked = with_reasons(feed)
    return checked.select(*LINEAGE_COLUMNS, "order_id",
                          (F.size("reasons") == 0).alias("accepted"), "reasons")


def reject_counts(feed: DataFrame) -> DataFrame:
    """Rows per rejection reason that occurs, plus the number of accepted rows."""
    checked = with_reasons(feed)
    totals = checked.agg(
        F.count_if(F.size("reasons") == 0).alias("accepted"),
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in REASONS])
    return (totals.unpivot([], REASONS + ["accepted"], "reason", "row_count")
            .where((F.col("reason") == "accepted") | (F.col("row_count") > 0)))


# Reference SQL for the conforming steps (DuckDB).  ``clean(x)`` is spelled out
# as a regular expression over the same white space set.
_WS_CLASS = "".join(f"\\x{{{ord(ch):x}}}" if ord(ch) > 0x7e or ord(ch) < 0x20 else ch for ch in WHITESPACE)


def clean_sql(c: str) -> str:
    """DuckDB text of clean(c)."""
    return f"nullif(regexp_replace({c}, '^[{_WS_CLASS}]+|[{_WS_CLASS}]+$', '', 'g'), '')"


def _ts_sql(c: str) -> str:
    return f"try_strptime({clean_sql(c)}, '%Y-%m-%d %H:%M:%S')"


def _int_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({clean_sql(c)}, '{INTEGER_TEXT[2:-2]}') "
            f"THEN TRY_CAST({clean_sql(c)} AS INTEGER) END")


def _money_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({clean_sql(c)}, '{DECIMAL_TEXT[2:-2]}') "
            f"THEN TRY_CAST({clean_sql(c)} AS DECIMAL(10,2)) END")


def _key_sql(ts: str) -> str:
    return f"CAST(strftime({ts}, '%Y%m%d') AS INTEGER)"


CLEAN_FIELDS_SQL = ("SELECT " + ", ".join(f"{clean_sql(c)} AS {c}" for c in ORDER_COLUMNS)
                    + ", source_file, line_no, received_at FROM order_feed")

NORMALIZE_KEYS_SQL = (
    f"SELECT lower({clean_sql('customer_email')}) AS customer_email, "
    + ", ".join(f"{clean_sql(c)} AS {c}" for c in KEY_COLUMNS if c != "customer_email")
    + ", source_file, line_no, received_at FROM order_feed")

TYPE_ORDERS_SQL = f"""
SELECT {clean_sql('order_id')} AS order_id, {_int_sql('quantity')} AS quantity,
       {_money_sql('unit_price')} AS unit_price, {_money_sql('total_amount')} AS total_amount,
       {_ts_sql('order_date')} AS order_ts, {_ts_sql('delivery_date')} AS delivery_ts,
       {_key_sql(_ts_sql('order_date'))} AS order_date_key,
       {_key_sql(_ts_sql('delivery_date'))} AS delivery_date_key,
       {clean_sql('order_status')} AS order_status, {clean_sql('payment_method')} AS payment_method,
       {clean_sql('delivery_address')} AS delivery_address, {clean_sql('driver_name')} AS driver_name,
       {_int_sql('rating')} AS rating, source_file, line_no, received_at
FROM order_feed
"""


def _blank_sql(*cols: str) -> str:
    return " OR ".join(f"{clean_sql(c)} IS NULL" for c in cols)


def _unreadable_sql(pairs: list[tuple[str, str]]) -> str:
    return " OR ".join(f"({clean_sql(c)} IS NOT NULL AND {t} IS NULL)" for c, t in pairs)


def _bad_date_sql(c: str) -> str:
    ts = _ts_sql(c)
    return (f"({clean_sql(c)} IS NOT NULL AND ({ts} IS NULL OR CAST({ts} AS DATE) < DATE '2024-01-01' "
            f"OR CAST({ts} AS DATE) > DATE '2025-12-31'))")


REASONS_SQL = f"""list_filter([
  CASE WHEN {_blank_sql('order_id', 'customer_email', 'restaurant_name', 'food_item')} THEN 'missing_key' END,
  CASE WHEN {_blank_sql('restaurant_city', 'category', 'quantity', 'unit_price', 'total_amount', 'order_status')}
       THEN 'missing_value' END,
  CASE WHEN {_unreadable_sql([('quantity', _int_sql('quantity')), ('unit_price', _money_sql('unit_price')),
                              ('total_amount', _money_sql('total_amount')), ('rating', _int_sql('rating'))])}
       THEN 'bad_number' END,
  CASE WHEN {_bad_date_sql('order_date')} OR {_bad_date_sql('delivery_date')} THEN 'bad_date' END
], lambda x: x IS NOT NULL)"""

SPLIT_REJECTS_SQL = f"""
WITH r AS (SELECT *, {REASONS_SQL} AS reasons FROM order_feed)
SELECT source_file, line_no, received_at, {clean_sql('order_id')} AS order_id,
       len(reasons) = 0 AS accepted, reasons
FROM r
"""

REJECT_COUNTS_SQL = f"""
WITH r AS (SELECT {REASONS_SQL} AS reasons FROM order_feed),
u AS (SELECT unnest(reasons) AS reason FROM r
      UNION ALL SELECT 'accepted' FROM r WHERE len(reasons) = 0)
SELECT reason, count(*) AS row_count FROM u GROUP BY reason
"""
