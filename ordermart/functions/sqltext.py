"""Text fragments for the reference SQL kept beside each query (DuckDB dialect)."""

from __future__ import annotations


def half_up(numerator: str, denominator: str, places: int) -> str:
    """numerator / denominator rounded half up (away from zero) to ``places``, computed exactly.

    The numerator is scaled to whole units of 10^-places, so integer division
    decides the rounding; decimal division would go through floating point.
    """
    units = f"CAST(({numerator}) * {10 ** places} AS HUGEINT)"
    step = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (f"(CAST(sign({units}) * ((2 * abs({units}) + ({denominator})) // (2 * ({denominator})))"
            f" AS DECIMAL(38,0)) * {step})")


# The calendar of the warehouse (2024-01-01 to 2025-12-31) with yyyyMMdd keys.
CALENDAR_CTE = """days AS (
  SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)"""
