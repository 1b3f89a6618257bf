"""Timestamp parsing, yyyyMMdd date keys and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order and delivery times are written year-month-day hour:minute:second;
# single-digit numbers may be unpadded ('2025-3-5 9:07:00').
TIMESTAMP_PATTERN = "yyyy-M-d H:m:s"

# Default calendar range of the warehouse.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Text in TIMESTAMP_PATTERN as a zone-less timestamp; anything else is NULL."""
    return F.try_to_timestamp(_col(c), F.lit(TIMESTAMP_PATTERN)).cast(T.TimestampNTZType())


def date_key(c: Column | str) -> Column:
    """yyyyMMdd integer key of a date or timestamp."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast(T.IntegerType())


def key_to_date(c: Column | str) -> Column:
    """The date of a yyyyMMdd key; NULL for a NULL key or one that names no day."""
    text = F.lpad(_col(c).cast(T.StringType()), 8, "0")
    return F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast(T.DateType())


def month_start(key: Column | str) -> Column:
    """First day of the month of a yyyyMMdd key."""
    return F.trunc(key_to_date(key), "month")


def week_of_year(d: Column | str) -> Column:
    """Week number with Sunday as first day, 0 to 53: days before the year's first Sunday are week 0."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast(T.IntegerType())


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive, with the calendar attributes reports use."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).alias("day_num"),
        week_of_year(d).alias("week_num"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_num"),
        F.year(d).alias("year_num"),
        F.dayofweek(d).isin(1, 7).cast(T.IntegerType()).alias("is_weekend"),
    )


def calendar_key_range(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> tuple[int, int]:
    """Smallest and largest date key of a calendar range."""
    return (start.year * 10000 + start.month * 100 + start.day,
            end.year * 10000 + end.month * 100 + end.day)
