"""Column expressions shared by the operators: text cleaning, number and date parsing."""

from ordermart.functions.dates import (
    build_calendar, date_key, key_to_date, parse_timestamp, week_of_year,
)
from ordermart.functions.numbers import (
    is_decimal_text, is_integer_text, mean_half_up, parse_amount, parse_int, parse_money,
    ratio_half_up,
)
from ordermart.functions.text import WHITESPACE, clean, collated

__all__ = [
    "WHITESPACE", "clean", "collated",
    "is_decimal_text", "is_integer_text", "parse_int", "parse_money", "parse_amount",
    "ratio_half_up", "mean_half_up",
    "parse_timestamp", "date_key", "key_to_date", "week_of_year", "build_calendar",
]
