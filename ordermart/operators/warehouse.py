"""Loading the star schema from order rows: three dimension upserts, key lookup and the order fact.

Order among conflicting rows is the arrival order (received_at, source_file,
line_no).  "Newest" and "first" values are picked per natural key with
``max_by`` / ``min_by`` over that order, which Spark aggregates partially
before the shuffle, so a hot customer or restaurant costs one partial row per
task instead of all its rows in one task.  Names of restaurants, cities,
items and categories compare ignoring case and accents; they are first reduced
to distinct plain spellings and only those few rows are compared under the
collation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.numbers import ratio_half_up
from ordermart.functions.sqltext import half_up
from ordermart.functions.text import clean, collated
from ordermart.operators.conform import (
    clean_sql, is_accepted, is_dimension_source, where_checked, with_reasons,
)
from ordermart.operators.keys import max_key, number_rows
from ordermart.operators.staging import ARRIVAL, arrival_key
from ordermart.schemas import FACT_COLUMNS, FACT_MUTABLE
from ordermart.session import materialize

CUSTOMER_COLUMNS = ["customer_key", "customer_name", "customer_email", "customer_phone",
                    "created_at", "updated_at"]
RESTAURANT_COLUMNS = ["restaurant_key", "restaurant_name", "restaurant_city", "created_at", "updated_at"]
FOOD_ITEM_COLUMNS = ["food_item_key", "food_item", "category", "created_at"]


def _now(now: dt.datetime) -> Column:
    return F.lit(now).cast(T.TimestampNTZType())


def checked_rows(rows: DataFrame) -> DataFrame:
    """Rows with cleaned, typed values and rejection reasons; rows already checked pass as they are.

    A refresh checks its batch once and hands the result to every load, so the
    cleaning and parsing expressions run once per row.
    """
    return rows if "reasons" in rows.columns else with_reasons(rows)


def dimension_source(feed: DataFrame) -> DataFrame:
    """Cleaned natural keys of the rows the dimension loads read, with their arrival.

    Those are rows the fact load accepts, or rejects only for a missing key.
    """
    rows = where_checked(checked_rows(feed), is_dimension_source())
    return rows.select(F.lower("customer_email").alias("customer_email"), "customer_name",
                       "customer_phone", "restaurant_name", "restaurant_city", "food_item",
                       "category", *ARRIVAL)


# Customers ---------------------------------------------------------------------

def newest_customer_values(source: DataFrame) -> DataFrame:
    """Per email: name and phone of its newest source row (rows without email or name are skipped)."""
    newest = F.max_by(F.struct("customer_name", "customer_phone"), arrival_key())
    return (source.where(F.col("customer_email").isNotNull() & F.col("customer_name").isNotNull())
            .groupBy("customer_email").agg(newest.alias("v"), F.max(arrival_key()).alias("new_at"))
            .select("customer_email", F.col("v.customer_name").alias("new_name"),
                    F.col("v.customer_phone").alias("new_phone"), "new_at"))


def replace_rows(rows: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``rows`` with those of ``changed`` in place of the ones with their key, or added."""
    return rows.join(changed.select(key), key, "left_anti").select(*changed.columns).unionByName(changed)


def with_newest_values(customers: DataFrame) -> DataFrame:
    """Customers with the newest name and phone next to them, as they are with those; without, as they were."""
    named = F.col("new_name").isNotNull()
    return customers.select(
        "customer_key", F.when(named, F.col("new_name")).otherwise(F.col("customer_name")).alias("customer_name"), "customer_email",
        F.when(named, F.col("new_phone")).otherwise(F.col("customer_phone")).alias("customer_phone"),
        "created_at", "updated_at", F.col("new_at").alias("named_at"))


def customer_changes(customers: DataFrame, feed: DataFrame, now: dt.datetime) -> DataFrame:
    """Customers that the feed names: known ones with their newest name and phone, and new ones.

    A stored customer may have ``named_at``, the arrival of its values; values that arrived
    earlier don't replace them.  The newest values per email are materialised once, as
    both known and new customers read them.
    """
    newest = materialize(newest_customer_values(dimension_source(feed)))
    dim = customers if "named_at" in customers.columns else customers.withColumn("named_at", F.lit(None))
    newer = F.col("named_at").isNull() | (F.col("new_at") >= F.col("named_at"))
    named = dim.withColumn("named_at", F.col("named_at").cast(newest.schema["new_at"].dataType)).join(newest, "customer_email")
    known = named.select(
        "customer_key", F.when(newer, F.col("new_name")).otherwise(F.col("customer_name")).alias("customer_name"),
        "customer_email", F.when(newer, F.col("new_phone")).otherwise(F.col("customer_phone")).alias("customer_phone"),
        "created_at", _now(now).alias("updated_at"), F.when(newer, F.col("new_at")).otherwise(F.col("named_at")).alias("named_at"))
    fresh = newest.join(dim.select("customer_email"), "customer_email", "left_anti")
    keyed = number_rows(fresh, ["customer_email"], max_key(dim, "customer_key"), "customer_key")
    added = keyed.select("customer_key", F.col("new_name").alias("customer_name"), "customer_email",
                         F.col("new_phone").alias("customer_phone"), _now(now).alias("created_at"),
                         _now(now).alias("updated_at"), F.col("new_at").alias("named_at"))
    return known.unionByName(added)


def load_dim_customers(customers: DataFrame, feed: DataFrame, now: dt.datetime) -> DataFrame:
    """Type 1 upsert on email: newest name and phone win; existing keys and created_at stay."""
    changed = customer_changes(customers.select(*CUSTOMER_COLUMNS), feed, now).select(*CUSTOMER_COLUMNS)
    return replace_rows(customers, materialize(changed), "customer_key")


def customer_history(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Every name and phone a customer has had, as numbered versions with their periods.

    The stored customer comes first, with an open start; then the feed's values by
    arrival time, the newest row of each time counting.  Values that don't change
    extend a version; values that return later start a new one.
    """
    values = ["customer_name", "customer_phone"]
    newest = F.max_by(F.struct(*values), arrival_key())
    arrived = (dimension_source(feed)
               .where(F.col("customer_email").isNotNull() & F.col("customer_name").isNotNull())
               .groupBy("customer_email", F.col("received_at").alias("valid_from")).agg(newest.alias("v"))
               .select("customer_email", "valid_from", "v.*"))
    stored = customers.select("customer_email", F.lit(None).cast("timestamp_ntz").alias("valid_from"), *values)
    in_time = Window.partitionBy("customer_email").orderBy(F.col("valid_from").asc_nulls_first())
    versions = (stored.unionByName(arrived)
                .withColumn("before", F.lag(F.struct(*values)).over(in_time))
                .where(~F.col("before").eqNullSafe(F.struct(*values))))
    return (versions.withColumn("version", F.row_number().over(in_time))
            .withColumn("valid_to", F.lead("valid_from").over(in_time))
            .select("customer_email", "version", *values, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def customer_updates(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Known customers whose newest name or phone differs from the stored one, with old and new values."""
    newest = newest_customer_values(dimension_source(feed))
    changed = ~(F.col("customer_name").eqNullSafe(F.col("new_name"))
                & F.col("customer_phone").eqNullSafe(F.col("new_phone")))
    return (customers.join(newest, "customer_email")
            .where(changed)
            .select("customer_key", "customer_email", F.col("customer_name").alias("old_name"),
                    "new_name", F.col("customer_phone").alias("old_phone"), "new_phone"))


def new_customer_keys(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Keys for emails the dimension lacks: distinct, above the largest existing key."""
    source = dimension_source(feed).where(F.col("customer_email").isNotNull())
    fresh = (source.select("customer_email").distinct()
             .join(customers.select("customer_email"), "customer_email", "left_anti"))
    return number_rows(fresh, ["customer_email"], max_key(customers, "customer_key"), "customer_key")


# Restaurants and menu items ------------------------------------------------------

def _earliest_spellings(source: DataFrame, name: str, group: str) -> DataFrame:
    """Per collation class of (name, group): the spelling of its earliest source row."""
    plain = (source.where(F.col(name).isNotNull() & F.col(group).isNotNull())
             .groupBy(name, group).agg(F.min(arrival_key()).alias("first")))
    return (plain.groupBy(collated(name).alias("_n"), collated(group).alias("_g"))
            .agg(F.min_by(F.struct(name, group), "first").alias("v"), F.min("first").alias("first"))
            .select(F.col("v").getField(name).alias(name), F.col("v").getField(group).alias(group), "first"))


def _same_names(left: DataFrame, right: DataFrame, name: str, group: str) -> Column:
    return ((collated(left[name]) == collated(right[name]))
            & (collated(left[group]) == collated(right[group])))


def restaurant_changes(restaurants: DataFrame, feed: DataFrame, now: dt.datetime) -> DataFrame:
    """Restaurants that the feed names: known ones with updated_at = now, and new ones.

    The distinct pairs of the feed are materialised once, as both read them.
    """
    seen = materialize(_earliest_spellings(dimension_source(feed), "restaurant_name", "restaurant_city"))
    dim = restaurants.select(*RESTAURANT_COLUMNS)
    s = seen.alias("s")
    touched = (dim.join(s, _same_names(dim, s, "restaurant_name", "restaurant_city"), "left_semi")
               .withColumn("updated_at", _now(now)))
    fresh = s.join(dim, _same_names(s, dim, "restaurant_name", "restaurant_city"), "left_anti")
    keyed = number_rows(fresh, ["restaurant_name", "restaurant_city"],
                        max_key(dim, "restaurant_key"), "restaurant_key")
    added = keyed.select("restaurant_key", "restaurant_name", "restaurant_city",
                         _now(now).alias("created_at"), _now(now).alias("updated_at"))
    return touched.unionByName(added)


def load_dim_restaurants(restaurants: DataFrame, feed: DataFrame, now: dt.datetime) -> DataFrame:
    """New (name, city) pairs are added once; pairs seen again get updated_at = now."""
    return replace_rows(restaurants, materialize(restaurant_changes(restaurants, feed, now)), "restaurant_key")


def new_food_items(food_items: DataFrame, feed: DataFrame, now: dt.datetime) -> DataFrame:
    """(item, category) pairs of the feed that the dimension lacks, with their keys."""
    seen = _earliest_spellings(dimension_source(feed), "food_item", "category")
    dim = food_items.select(*FOOD_ITEM_COLUMNS)
    s = seen.alias("s")
    fresh = s.join(dim, _same_names(s, dim, "food_item", "category"), "left_anti")
    keyed = number_rows(fresh, ["food_item", "category"], max_key(dim, "food_item_key"), "food_item_key")
    return keyed.select("food_item_key", "food_item", "category", _now(now).alias("created_at"))


def load_dim_food_items(food_items: DataFrame, feed: DataFrame, now: dt.datetime) -> DataFrame:
    """Adds (item, category) pairs the dimension lacks; existing rows stay as they are."""
    return food_items.select(*FOOD_ITEM_COLUMNS).unionByName(new_food_items(food_items, feed, now))


# Key lookup ----------------------------------------------------------------------

def _lookup(pairs: DataFrame, dim: DataFrame, name: str, group: str, key: str) -> DataFrame:
    """Map each distinct plain (name, group) to one dimension key under the collation.

    An exact spelling wins over an accent- or case-variant; among variants the
    smallest key wins, so every pair resolves to at most one key.
    """
    p = pairs.select(name, group).distinct().alias("p")
    d = dim.select(F.col(name).alias("_dn"), F.col(group).alias("_dg"), key).alias("d")
    matches = p.join(d, (collated(p[name]) == collated(d["_dn"])) & (collated(p[group]) == collated(d["_dg"])))
    exact = (F.col(name) == F.col("_dn")) & (F.col(group) == F.col("_dg"))
    return (matches.groupBy(name, group)
            .agg(F.min_by(key, F.struct((~exact).alias("variant"), F.col(key))).alias(key)))


def resolve_keys(rows: DataFrame, customers: DataFrame, restaurants: DataFrame,
                 food_items: DataFrame, eager: bool = False) -> DataFrame:
    """Surrogate keys of each row's customer (email), restaurant and item; rows lacking any drop out.

    ``rows`` carries cleaned natural keys with a lower-cased email.  The
    restaurant and item lookups are built from the distinct pairs the rows
    hold, so the collated comparison never sees order-level rows; rows then
    join the lookups on plain equality.  Loads materialise the lookups (``eager``): Spark then knows that they are small and sends them to the orders.
    """
    restaurant_keys = _lookup(rows, restaurants, "restaurant_name", "restaurant_city", "restaurant_key")
    item_keys = _lookup(rows, food_items, "food_item", "category", "food_item_key")
    if eager:
        restaurant_keys, item_keys = materialize(restaurant_keys), materialize(item_keys)
    return (rows.join(customers.select("customer_email", "customer_key"), "customer_email")
            .join(restaurant_keys, ["restaurant_name", "restaurant_city"])
            .join(item_keys, ["food_item", "category"]))


def resolve_feed_keys(feed: DataFrame, customers: DataFrame, restaurants: DataFrame,
                      food_items: DataFrame) -> DataFrame:
    """Lineage and the three surrogate keys of every feed row that matches all three dimensions."""
    rows = feed.select(F.lower(clean("customer_email")).alias("customer_email"),
                       clean("restaurant_name").alias("restaurant_name"),
                       clean("restaurant_city").alias("restaurant_city"),
                       clean("food_item").alias("food_item"), clean("category").alias("category"),
                       *ARRIVAL)
    return (resolve_keys(rows, customers, restaurants, food_items)
            .select("source_file", "line_no", "received_at", "customer_key", "restaurant_key",
                    "food_item_key"))


# The order fact ------------------------------------------------------------------

_FIXED_VALUES = ["customer_email", "restaurant_name", "restaurant_city", "food_item", "category",
                 "order_date_key", "quantity", "unit_price", "total_amount", "payment_method",
                 "delivery_address"]


def row_news(feed: DataFrame) -> DataFrame:
    """Every accepted row as news of its order: its values (``first``), its lifecycle values (``last``) and its arrival."""
    rows = where_checked(checked_rows(feed), is_accepted()).select(
        F.col("t_order_id").alias("source_order_id"),
        F.lower("customer_email").alias("customer_email"),
        "restaurant_name", "restaurant_city", "food_item", "category",
        *[F.col(f"t_{c}").alias(c) for c in ["order_date_key", "quantity", "unit_price",
                                               "total_amount", "payment_method", "delivery_address",
                                               "order_status", "delivery_date_key", "driver_name",
                                               "rating"]],
        *ARRIVAL, *[c for c in ["batch_id"] if c in feed.columns])
    return rows.select("source_order_id", *[c for c in ["batch_id"] if c in feed.columns],
                       F.struct(*_FIXED_VALUES, *FACT_MUTABLE).alias("first"), F.struct(*FACT_MUTABLE).alias("last"),
                       arrival_key().alias("first_arrival"), arrival_key().alias("last_arrival"))


def refresh_news(feed: DataFrame) -> DataFrame:
    """``row_news`` as a refresh needs it: ``first`` without lifecycle values, which come from ``last``."""
    return row_news(feed).withColumn("first", F.struct(*[F.col(f"first.{c}") for c in _FIXED_VALUES]))


def _earliest_and_newest(news: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Per key the earliest ``first`` and the newest ``last`` values, each with its arrival.

    An arrival and its values are one struct that starts with the arrival, so each is carried once.
    """
    return (news.groupBy(*keys).agg(*more, F.min(F.struct("first_arrival", "first")).alias("_first"),
                                    F.max(F.struct("last_arrival", "last")).alias("_last"))
            .select("*", "_first.first", "_last.last", "_first.first_arrival", "_last.last_arrival").drop("_first", "_last"))


def order_news(feed: DataFrame, *, each: tuple[str, ...] = ()) -> DataFrame:
    """Per accepted cleaned order id: values of its earliest row and the lifecycle values of its newest.

    ``each`` may name the batch, to group by it too.
    """
    return _earliest_and_newest(row_news(feed), ["source_order_id", *each])


def merge_news(news: DataFrame) -> DataFrame:
    """One row per order id from its news, of rows or of whole batches: the earliest first and the newest last values.

    ``first_batch`` and ``last_batch`` are the smallest and largest ``batch_id`` of its news.
    """
    return _earliest_and_newest(news, ["source_order_id"], F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))


def reconcile_orders(facts: DataFrame, customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Where loaded orders differ from the newest accepted feed row of their id, one row per order and field.

    Late news only changes an order's status, delivery, driver and rating, so its other
    fields can fall behind.  An accepted order that isn't in the fact has one row with
    the field ``missing``.  Values are given as text.
    """
    fields = ["quantity", "unit_price", "total_amount", "order_date_key", "payment_method", "delivery_address"]
    stored = {f: facts.schema[f].dataType for f in fields}
    newest = (where_checked(checked_rows(feed), is_accepted())
              .select(F.col("t_order_id").alias("source_order_id"), F.lower("customer_email").alias("customer_email"),
                      *[F.col(f"t_{f}").cast(stored[f]).alias(f) for f in fields], *ARRIVAL)
              .groupBy("source_order_id")
              .agg(F.max(F.struct(*ARRIVAL, *fields, "customer_email")).alias("feed")))
    emails = customers.select("customer_key", "customer_email")
    loaded = facts.select("source_order_id", "customer_key", *fields)
    both = newest.join(loaded, "source_order_id", "left").join(emails, "customer_key", "left")

    def difference(field: str, differs: Column, old: Column, new: Column) -> Column:
        return F.when(differs, F.struct(F.lit(field).alias("field"), old.cast("string").alias("warehouse_value"),
                                        new.cast("string").alias("feed_value")))

    missing, nothing = F.col("customer_key").isNull(), F.lit(None)
    found = [difference(f, ~missing & ~F.col(f).eqNullSafe(F.col(f"feed.{f}")), F.col(f), F.col(f"feed.{f}"))
             for f in [*fields, "customer_email"]]
    return both.select("source_order_id", F.inline(F.array_compact(F.array(
        *found, difference("missing", missing, nothing, nothing)))))


def delivery_times_by_city(feed: DataFrame) -> DataFrame:
    """Minutes from order to delivery per restaurant city, over delivered orders.

    Orders are taken as the fact load takes them: accepted rows, one order per
    cleaned id, the city and order time of its earliest row, the status and
    delivery time of its newest.  An order is timed when it is delivered and
    its delivery time is readable and not before its order time.  The warehouse
    keeps only date keys, so the times come from the feed.  Both aggregations
    (per id, then per city) combine partially before their shuffle.
    """
    rows = where_checked(checked_rows(feed), is_accepted()).select(
        F.col("t_order_id").alias("order_id"), "restaurant_city",
        F.col("t_order_ts").alias("order_ts"), F.col("t_order_status").alias("order_status"),
        F.col("t_delivery_ts").alias("delivery_ts"), *ARRIVAL)
    order = arrival_key()
    orders = (rows.groupBy("order_id")
              .agg(F.min_by(F.struct("restaurant_city", "order_ts"), order).alias("first"),
                   F.max_by(F.struct("order_status", "delivery_ts"), order).alias("last"))
              .where(F.lower("last.order_status") == "delivered")
              .select(F.col("first.restaurant_city").alias("restaurant_city"),
                      F.timestamp_diff("SECOND", "first.order_ts", "last.delivery_ts").alias("seconds")))
    timed = F.when(F.col("seconds") >= 0, F.col("seconds"))
    per_city = (orders.groupBy("restaurant_city")
                .agg(F.count(F.lit(1)).alias("delivered_orders"),
                     F.count(timed).alias("timed_orders"),
                     F.sum(timed).alias("_seconds"),
                     F.max(timed).alias("_longest"),
                     F.count_if(timed > 3600).alias("over_hour_orders")))
    minutes = T.DecimalType(12, 1)
    return (per_city.select(
                "restaurant_city", "delivered_orders", "timed_orders",
                ratio_half_up(F.col("_seconds"), F.col("timed_orders") * 60, 1, minutes).alias("avg_minutes"),
                ratio_half_up(F.col("_longest"), F.lit(60), 1, minutes).alias("max_minutes"),
                "over_hour_orders")
            .orderBy(F.desc_nulls_last("avg_minutes"), F.asc_nulls_first("restaurant_city")))


def new_fact_rows(news: DataFrame, facts: DataFrame, customers: DataFrame, restaurants: DataFrame,
                  food_items: DataFrame, now: dt.datetime, lifecycle: str,
                  known_new: bool = False) -> DataFrame:
    """Fact rows for ids absent from ``facts``; lifecycle values from the ``first`` or ``last`` row.

    ``known_new`` says the news already holds only ids the fact lacks.
    """
    fresh = news if known_new else news.join(facts.select("source_order_id"), "source_order_id", "left_anti")
    flat = materialize(fresh.select("source_order_id", "first_arrival",
                        *[F.col(f"first.{c}").alias(c) for c in _FIXED_VALUES],
                        *[F.col(f"{lifecycle}.{c}").alias(c) for c in FACT_MUTABLE]))
    keyed = resolve_keys(flat, customers, restaurants, food_items, eager=True)
    order = [F.col("first_arrival.received_at"), F.col("first_arrival.source_file"),
             F.col("first_arrival.line_no"), F.col("source_order_id")]
    numbered = number_rows(keyed, order, max_key(facts, "order_key"), "order_key")
    return numbered.select(*[c for c in FACT_COLUMNS if c != "load_timestamp"],
                           _now(now).alias("load_timestamp"))


def keyed_orders(orders: DataFrame, customers: DataFrame, restaurants: DataFrame, food_items: DataFrame,
                 now: dt.datetime, top_key: int) -> DataFrame:
    """Fact rows with their arrivals for orders whose fixed values come from their ``first`` row.

    An order that has a ``fact`` row keeps its key; the others get keys above ``top_key``.
    """
    flat = orders.select("source_order_id", F.col("fact.order_key").alias("order_key"), "first_arrival", "last_arrival",
                         *[F.col(f"first.{c}").alias(c) for c in _FIXED_VALUES],
                         *[F.col(f"last.{c}").alias(c) for c in FACT_MUTABLE])
    # Orders without a key come first, so their numbers are dense.
    order = [F.col("order_key").isNotNull(), F.col("first_arrival"), F.col("source_order_id")]
    keyed = resolve_keys(flat, customers, restaurants, food_items, eager=True).select(
        *[c for c in FACT_COLUMNS if c != "load_timestamp"], "first_arrival", "last_arrival")
    numbered = number_rows(keyed, order, top_key, "new_key")
    return (numbered.withColumn("order_key", F.coalesce("order_key", "new_key")).drop("new_key")
            .withColumn("load_timestamp", _now(now)))


def load_fact_orders(facts: DataFrame, feed: DataFrame, customers: DataFrame, restaurants: DataFrame,
                     food_items: DataFrame, now: dt.datetime) -> DataFrame:
    """One new fact row per accepted order id the fact lacks, all values from its earliest accepted row.

    ``customers``, ``restaurants`` and ``food_items`` are the dimensions after their loads.
    """
    return new_fact_rows(order_news(feed), facts, customers, restaurants, food_items, now, "first")


def apply_news(facts: DataFrame, news: DataFrame, now: dt.datetime, how: str) -> DataFrame:
    last = news.select("source_order_id", "last")
    joined = facts.select(*FACT_COLUMNS).join(last, "source_order_id", how)
    hit = F.col("last").isNotNull()
    cols = []
    for c in FACT_COLUMNS:
        if c in FACT_MUTABLE:
            cols.append(F.when(hit, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "load_timestamp":
            cols.append(F.when(hit, _now(now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def merge_order_updates(facts: DataFrame, feed: DataFrame, now: dt.datetime) -> DataFrame:
    """Known orders with accepted news: newest status, delivery date, driver and rating; all else kept."""
    return apply_news(facts, order_news(feed), now, "inner")


def changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose fact row is new, gone or different, with their columns ``old`` and ``new``.

    Both facts use the same keys for customers, restaurants and items.  The order key and the
    load time don't count.  ``changed_columns`` lists what differs in updated rows.
    """
    compared = [c for c in FACT_COLUMNS if c not in ("order_key", "source_order_id", "load_timestamp")]
    old, new = [df.select("source_order_id", F.struct(*compared).alias(n)) for df, n in ((before, "old"), (after, "new"))]
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").otherwise("updated")
    return (old.join(new, "source_order_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
            .withColumn("change", change)
            .withColumn("changed_columns", F.when(F.col("change") == "updated", differs)
                        .otherwise(F.array().cast("array<string>"))))


def named_orders(facts: DataFrame, customers: DataFrame, restaurants: DataFrame, food_items: DataFrame) -> DataFrame:
    """Orders with the names of their customer, restaurant and item in place of the keys."""
    keys = ["order_key", "customer_key", "restaurant_key", "food_item_key", "load_timestamp"]
    return (facts.join(customers.select("customer_key", "customer_email", "customer_name"), "customer_key")
            .join(restaurants.select("restaurant_key", "restaurant_name", "restaurant_city"), "restaurant_key")
            .join(food_items.select("food_item_key", "food_item", "category"), "food_item_key")
            .select("source_order_id", "customer_email", "customer_name", "restaurant_name", "restaurant_city", "food_item",
                    "category", *[c for c in FACT_COLUMNS if c not in [*keys, "source_order_id"]]))


def merge_facts(facts: DataFrame, news: DataFrame, customers: DataFrame, restaurants: DataFrame,
                food_items: DataFrame, now: dt.datetime) -> DataFrame:
    """The fact after one batch: every existing row (news applied) plus the batch's new orders."""
    updated = apply_news(facts, news, now, "left")
    inserted = new_fact_rows(news, facts, customers, restaurants, food_items, now, "last")
    return updated.unionByName(inserted)



# Reference SQL (DuckDB) ------------------------------------------------------------
# New surrogate keys are the old maximum plus the row number in natural-key
# order, as number_rows assigns them; names compare through strip_accents(lower()).

def _sql_parts():
    from ordermart.operators.conform import REASONS_SQL
    c = clean_sql
    from ordermart.operators.conform import _int_sql, _key_sql, _money_sql, _ts_sql
    now = "TIMESTAMP '2026-03-01 00:00:00'"
    source = f"""checked AS (
  SELECT *, {REASONS_SQL} AS reasons FROM order_feed
), dsrc AS (
  SELECT lower({c('customer_email')}) AS email, {c('customer_name')} AS name, {c('customer_phone')} AS phone,
         {c('restaurant_name')} AS rname, {c('restaurant_city')} AS rcity, {c('food_item')} AS item,
         {c('category')} AS cat, received_at, source_file, line_no
  FROM checked WHERE len(reasons) = 0 OR reasons = ['missing_key']
), acc AS (
  SELECT {c('order_id')} AS id, lower({c('customer_email')}) AS email, {c('restaurant_name')} AS rname,
         {c('restaurant_city')} AS rcity, {c('food_item')} AS item, {c('category')} AS cat,
         {_key_sql(_ts_sql('order_date'))} AS order_date_key, {_int_sql('quantity')} AS quantity,
         {_money_sql('unit_price')} AS unit_price, {_money_sql('total_amount')} AS total_amount,
         {c('payment_method')} AS payment_method, {c('delivery_address')} AS delivery_address,
         {c('order_status')} AS order_status, {_key_sql(_ts_sql('delivery_date'))} AS delivery_date_key,
         {c('driver_name')} AS driver_name, {_int_sql('rating')} AS rating,
         received_at, source_file, line_no
  FROM checked WHERE len(reasons) = 0
), newest_customer AS (
  SELECT email, name, phone FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM dsrc WHERE email IS NOT NULL AND name IS NOT NULL) t WHERE rn = 1
), customers_after AS (
  SELECT d.customer_key, coalesce(n.name, d.customer_name) AS customer_name, d.customer_email,
         CASE WHEN n.email IS NOT NULL THEN n.phone ELSE d.customer_phone END AS customer_phone,
         d.created_at,
         CASE WHEN n.email IS NOT NULL THEN {now} ELSE d.updated_at END AS updated_at
  FROM customer_dim d LEFT JOIN newest_customer n ON n.email = d.customer_email
  UNION ALL
  SELECT (SELECT coalesce(max(customer_key), 0) FROM customer_dim) + row_number() OVER (ORDER BY n.email),
         n.name, n.email, n.phone, {now}, {now}
  FROM newest_customer n WHERE n.email NOT IN (SELECT customer_email FROM customer_dim)
), first_restaurant AS (
  SELECT rname, rcity FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(rname)), lower(strip_accents(rcity))
                                 ORDER BY received_at, source_file, line_no) AS rn
    FROM dsrc WHERE rname IS NOT NULL AND rcity IS NOT NULL) t WHERE rn = 1
), restaurants_after AS (
  SELECT d.restaurant_key, d.restaurant_name, d.restaurant_city, d.created_at,
         CASE WHEN EXISTS (SELECT 1 FROM first_restaurant f
                           WHERE lower(strip_accents(f.rname)) = lower(strip_accents(d.restaurant_name))
                             AND lower(strip_accents(f.rcity)) = lower(strip_accents(d.restaurant_city)))
              THEN {now} ELSE d.updated_at END AS updated_at
  FROM restaurant_dim d
  UNION ALL
  SELECT (SELECT coalesce(max(restaurant_key), 0) FROM restaurant_dim) + row_number() OVER (ORDER BY f.rname, f.rcity),
         f.rname, f.rcity, {now}, {now}
  FROM first_restaurant f
  WHERE NOT EXISTS (SELECT 1 FROM restaurant_dim d
                    WHERE lower(strip_accents(f.rname)) = lower(strip_accents(d.restaurant_name))
                      AND lower(strip_accents(f.rcity)) = lower(strip_accents(d.restaurant_city)))
), first_item AS (
  SELECT item, cat FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(item)), lower(strip_accents(cat))
                                 ORDER BY received_at, source_file, line_no) AS rn
    FROM dsrc WHERE item IS NOT NULL AND cat IS NOT NULL) t WHERE rn = 1
), items_after AS (
  SELECT food_item_key, food_item, category, created_at FROM food_item_dim
  UNION ALL
  SELECT (SELECT coalesce(max(food_item_key), 0) FROM food_item_dim) + row_number() OVER (ORDER BY f.item, f.cat),
         f.item, f.cat, {now}
  FROM first_item f
  WHERE NOT EXISTS (SELECT 1 FROM food_item_dim d
                    WHERE lower(strip_accents(f.item)) = lower(strip_accents(d.food_item))
                      AND lower(strip_accents(f.cat)) = lower(strip_accents(d.category)))
)"""
    return source, now


def _lookup_sql(pairs: str, dim: str, name: str, group: str, key: str, left: tuple[str, str]) -> str:
    a, b = left
    return f"""SELECT {a}, {b}, {key} FROM (
    SELECT p.{a}, p.{b}, d.{key},
           row_number() OVER (PARTITION BY p.{a}, p.{b}
                              ORDER BY (d.{name} = p.{a} AND d.{group} = p.{b}) DESC, d.{key}) AS rn
    FROM (SELECT DISTINCT {a}, {b} FROM {pairs}) p
    JOIN {dim} d ON lower(strip_accents(d.{name})) = lower(strip_accents(p.{a}))
               AND lower(strip_accents(d.{group})) = lower(strip_accents(p.{b}))) t WHERE rn = 1"""


_SOURCE_SQL, _NOW_SQL = _sql_parts()
_c = clean_sql

ASSIGN_KEYS_SQL = f"""
WITH {_SOURCE_SQL}
SELECT email AS customer_email,
       (SELECT coalesce(max(customer_key), 0) FROM customer_dim) + row_number() OVER (ORDER BY email) AS customer_key
FROM (SELECT DISTINCT email FROM dsrc WHERE email IS NOT NULL) e
WHERE email NOT IN (SELECT customer_email FROM customer_dim)
"""

LOAD_DIM_CUSTOMERS_SQL = f"WITH {_SOURCE_SQL}\nSELECT * FROM customers_after"

CUSTOMER_UPDATES_SQL = f"""
WITH {_SOURCE_SQL}
SELECT d.customer_key, d.customer_email, d.customer_name AS old_name, n.name AS new_name,
       d.customer_phone AS old_phone, n.phone AS new_phone
FROM customer_dim d JOIN newest_customer n ON n.email = d.customer_email
WHERE d.customer_name IS DISTINCT FROM n.name OR d.customer_phone IS DISTINCT FROM n.phone
"""

LOAD_DIM_RESTAURANTS_SQL = f"WITH {_SOURCE_SQL}\nSELECT * FROM restaurants_after"

LOAD_DIM_FOOD_ITEMS_SQL = f"WITH {_SOURCE_SQL}\nSELECT * FROM items_after"

RESOLVE_KEYS_SQL = f"""
WITH {_SOURCE_SQL}, rows AS (
  SELECT source_file, line_no, received_at, lower({_c('customer_email')}) AS email,
         {_c('restaurant_name')} AS rname, {_c('restaurant_city')} AS rcity,
         {_c('food_item')} AS item, {_c('category')} AS cat
  FROM order_feed
), rk AS ({_lookup_sql('rows', 'restaurant_dim', 'restaurant_name', 'restaurant_city', 'restaurant_key', ('rname', 'rcity'))}
), ik AS ({_lookup_sql('rows', 'food_item_dim', 'food_item', 'category', 'food_item_key', ('item', 'cat'))})
SELECT r.source_file, r.line_no, r.received_at, c.customer_key, rk.restaurant_key, ik.food_item_key
FROM rows r
JOIN customer_dim c ON c.customer_email = r.email
JOIN rk ON rk.rname = r.rname AND rk.rcity = r.rcity
JOIN ik ON ik.item = r.item AND ik.cat = r.cat
"""

MERGE_ORDER_UPDATES_SQL = f"""
WITH {_SOURCE_SQL}, last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM acc) t WHERE rn = 1
)
SELECT f.order_key, f.source_order_id, f.customer_key, f.restaurant_key, f.food_item_key, f.order_date_key,
       l.delivery_date_key, f.quantity, f.unit_price, f.total_amount, l.order_status, f.payment_method,
       f.delivery_address, l.driver_name, l.rating, {_NOW_SQL} AS load_timestamp
FROM order_facts f JOIN last l ON l.id = f.source_order_id
"""


def _new_facts_sql(lifecycle: str) -> str:
    return f"""firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, source_file, line_no) AS rn
    FROM acc) t WHERE rn = 1 AND id NOT IN (SELECT source_order_id FROM order_facts)
), lasts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM acc) t WHERE rn = 1
), rk AS ({_lookup_sql('firsts', 'restaurants_after', 'restaurant_name', 'restaurant_city', 'restaurant_key', ('rname', 'rcity'))}
), ik AS ({_lookup_sql('firsts', 'items_after', 'food_item', 'category', 'food_item_key', ('item', 'cat'))}
), new_facts AS (
  SELECT (SELECT coalesce(max(order_key), 0) FROM order_facts)
           + row_number() OVER (ORDER BY f.received_at, f.source_file, f.line_no, f.id) AS order_key,
         f.id AS source_order_id, c.customer_key, rk.restaurant_key, ik.food_item_key, f.order_date_key,
         {lifecycle}.delivery_date_key, f.quantity, f.unit_price, f.total_amount, {lifecycle}.order_status,
         f.payment_method, f.delivery_address, {lifecycle}.driver_name, {lifecycle}.rating,
         {_NOW_SQL} AS load_timestamp
  FROM firsts f JOIN lasts l ON l.id = f.id
  JOIN customers_after c ON c.customer_email = f.email
  JOIN rk ON rk.rname = f.rname AND rk.rcity = f.rcity
  JOIN ik ON ik.item = f.item AND ik.cat = f.cat
)"""


LOAD_FACT_ORDERS_SQL = f"WITH {_SOURCE_SQL}, {_new_facts_sql('f')}\nSELECT * FROM new_facts"

REFRESH_WAREHOUSE_SQL = f"""
WITH {_SOURCE_SQL}, {_new_facts_sql('l')}, updated AS (
  SELECT f.order_key, f.source_order_id, f.customer_key, f.restaurant_key, f.food_item_key, f.order_date_key,
         CASE WHEN l.id IS NOT NULL THEN l.delivery_date_key ELSE f.delivery_date_key END AS delivery_date_key,
         f.quantity, f.unit_price, f.total_amount,
         CASE WHEN l.id IS NOT NULL THEN l.order_status ELSE f.order_status END AS order_status,
         f.payment_method, f.delivery_address,
         CASE WHEN l.id IS NOT NULL THEN l.driver_name ELSE f.driver_name END AS driver_name,
         CASE WHEN l.id IS NOT NULL THEN l.rating ELSE f.rating END AS rating,
         CASE WHEN l.id IS NOT NULL THEN {_NOW_SQL} ELSE f.load_timestamp END AS load_timestamp
  FROM order_facts f LEFT JOIN lasts l ON l.id = f.source_order_id
)
SELECT * FROM updated UNION ALL SELECT * FROM new_facts
"""


DELIVERY_REPORT_SQL = f"""
WITH {_SOURCE_SQL}, per_delivery AS (
  SELECT source_file, received_at, count(*) AS row_count,
         count(*) FILTER (WHERE len(reasons) > 0) AS rows_rejected
  FROM checked GROUP BY source_file, received_at
), orders AS (
  SELECT id, email, (received_at, source_file) AS first FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, source_file, line_no) AS rn
    FROM acc) t WHERE rn = 1
), named AS (
  SELECT email, (received_at, source_file) AS since FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY received_at, source_file) AS rn
    FROM dsrc WHERE email IS NOT NULL AND name IS NOT NULL) t WHERE rn = 1
), loaded AS (
  SELECT o.id, o.id IN (SELECT source_order_id FROM order_facts) AS known,
         CASE WHEN o.email IN (SELECT customer_email FROM customer_dim) OR n.since <= o.first
              THEN o.first ELSE n.since END AS since
  FROM orders o LEFT JOIN named n ON n.email = o.email
), changes AS (  -- an order that waits for its customer's name isn't in the fact yet
  SELECT c.delivery, NOT l.known AND (l.since IS NULL OR l.since >= c.delivery) AS inserts
  FROM (SELECT DISTINCT id, (received_at, source_file) AS delivery FROM acc) c JOIN loaded l ON l.id = c.id
)
SELECT d.source_file, d.received_at, d.row_count, d.rows_rejected,
       count(*) FILTER (WHERE m.inserts) AS orders_inserted,
       count(*) FILTER (WHERE NOT m.inserts) AS orders_updated
FROM per_delivery d LEFT JOIN changes m ON m.delivery = (d.received_at, d.source_file)
GROUP BY d.source_file, d.received_at, d.row_count, d.rows_rejected
ORDER BY d.received_at, d.source_file
"""


def _delivery_times_sql() -> str:
    from ordermart.operators.conform import REASONS_SQL, _ts_sql
    c = clean_sql
    return f"""
WITH checked AS (
  SELECT *, {REASONS_SQL} AS reasons FROM order_feed
), acc AS (
  SELECT {c('order_id')} AS id, {c('restaurant_city')} AS rcity, {_ts_sql('order_date')} AS order_ts,
         {c('order_status')} AS status, {_ts_sql('delivery_date')} AS delivery_ts,
         received_at, source_file, line_no
  FROM checked WHERE len(reasons) = 0
), firsts AS (
  SELECT id, rcity, order_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, source_file, line_no) AS rn
    FROM acc) t WHERE rn = 1
), lasts AS (
  SELECT id, status, delivery_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM acc) t WHERE rn = 1
), d AS (
  SELECT f.rcity AS restaurant_city, date_diff('second', f.order_ts, l.delivery_ts) AS seconds
  FROM firsts f JOIN lasts l USING (id) WHERE lower(l.status) = 'delivered'
), per_city AS (
  SELECT restaurant_city, count(*) AS delivered_orders,
         count(*) FILTER (WHERE seconds >= 0) AS timed_orders,
         sum(seconds) FILTER (WHERE seconds >= 0) AS secs,
         max(seconds) FILTER (WHERE seconds >= 0) AS longest,
         count(*) FILTER (WHERE seconds > 3600) AS over_hour_orders
  FROM d GROUP BY restaurant_city
)
SELECT restaurant_city, delivered_orders, timed_orders,
       CASE WHEN timed_orders > 0 THEN CAST({half_up('secs', 'timed_orders * 60', 1)} AS DECIMAL(12,1)) END
         AS avg_minutes,
       CAST({half_up('longest', '60', 1)} AS DECIMAL(12,1)) AS max_minutes, over_hour_orders
FROM per_city ORDER BY avg_minutes DESC NULLS LAST, restaurant_city NULLS FIRST
"""


DELIVERY_TIMES_BY_CITY_SQL = _delivery_times_sql()
