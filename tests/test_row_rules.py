"""Row rules of the feed suite on values worked out by hand."""

from __future__ import annotations

from ordermart.operators.quality import row_rules
from ordermart.schemas import ORDER_COLUMNS


def test_totals_that_match_their_quantity_and_price(spark):
    cases = {("2", "5.00", "10.00"): False, ("2", "5.00", "10.01"): False, ("2", "5.00", "10.02"): True,
             ("2", "5.00", "9.98"): True, ("9" * 30, "9" * 17, "1.00"): True}  # the last product overflows
    rows = [tuple(dict(zip(("quantity", "unit_price", "total_amount"), case)).get(c, "") for c in ORDER_COLUMNS)
            for case in cases]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ORDER_COLUMNS))
    [(applies, violated)] = [(a, v) for name, a, v in row_rules() if name == "total_matches"]
    found = feed.select("quantity", "unit_price", "total_amount", applies.alias("applies"), violated.alias("bad")).collect()
    assert all(r.applies for r in found)
    assert {tuple(r)[:3]: r.bad for r in found} == cases
