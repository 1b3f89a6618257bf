"""Parsing numbers from text and exact, half-up rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.schemas import MONEY

# Text accepted as a decimal number: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Text accepted as a whole number: optional sign and digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Type of amounts as given: 18 whole digits, as many as the summed money columns hold, and 20 places.
RAW_AMOUNT = T.DecimalType(38, 20)
COUNT_AS_DECIMAL = T.DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_TEXT)


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_TEXT)


def parse_int(c: Column | str) -> Column:
    """Optional sign and digits as an int; anything else (or too large) is NULL."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast(T.IntegerType()))


def parse_money(c: Column | str, dtype: T.DecimalType = MONEY) -> Column:
    """Decimal text as a decimal, rounded half up; other text or overflow is NULL."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast(dtype))


def parse_amount(c: Column | str) -> Column:
    """A dashboard amount: decimal text as given, anything else counts 0."""
    return F.coalesce(parse_money(c, RAW_AMOUNT), F.lit(0).cast(RAW_AMOUNT))


def ratio_half_up(numerator: Column, denominator: Column, places: int,
                  dtype: T.DecimalType | None = None) -> Column:
    """numerator / denominator rounded half up to ``places``; NULL when the denominator is 0.

    Decimal division keeps at least 18 fractional digits here, so rounding the
    quotient once more gives the exactly rounded value.
    """
    quotient = F.try_divide(numerator, denominator.cast(COUNT_AS_DECIMAL))
    rounded = F.round(quotient, places)
    return rounded.cast(dtype) if dtype is not None else rounded


def mean_half_up(values: Column, places: int, dtype: T.DecimalType | None = None) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half up; NULL if there are none."""
    return ratio_half_up(F.sum(values), F.count(values), places, dtype)
