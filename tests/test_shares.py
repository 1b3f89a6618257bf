"""Keys split into shares and changed rows found, on a few rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermart.operators.keys import in_shares
from ordermart.plans.runs import table_changes
from ordermart.session import materialize


def test_shares_of_a_table_computed_in_turn_make_it_whole(spark):
    rows = spark.range(50).select(F.nullif(F.col("id").cast("string"), F.lit("7")).alias("key"), "id")
    shares = [rows.where(share) for share in in_shares("key")]
    assert all(s.count() < 50 for s in shares)
    assert sorted(r.id for r in materialize(*shares).collect()) == list(range(50))


def test_new_rows_are_found_above_and_between_old_keys(spark):
    schema = "key bigint, name string"
    old = spark.createDataFrame([(-3, "a"), (2, "b"), (5, "c"), (6, None)], schema)
    new = spark.createDataFrame([(-3, "a"), (4, "d"), (5, "C"), (6, None), (7, "e"), (9, None)], schema)

    def changes(before, after):
        return {(r.key, r.name, r.change, tuple(r.changed_columns)) for r in table_changes(before, after, "key").collect()}
    assert changes(old, new) == {(2, "b", "removed", ()), (4, "d", "inserted", ()), (5, "C", "updated", ("name",)),
                                 (7, "e", "inserted", ()), (9, None, "inserted", ())}
    assert changes(old.limit(0), new) == {(r.key, r.name, "inserted", ()) for r in new.collect()}
    # Only rows whose key the old table may hold are shuffled to it.
    assert "Union" in table_changes(old, new, "key")._jdf.queryExecution().optimizedPlan().toString()
