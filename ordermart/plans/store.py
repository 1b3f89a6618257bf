"""The warehouse on Parquet: run-versioned tables made visible by an append-only ledger.

Layout under one root folder (local, HDFS or object storage alike)::

    customer_dim/run=<r>/           the whole dimension, or only the rows that run r changed
    restaurant_dim/run=<r>/
    food_item_dim/run=<r>/
    order_facts/run=<r>/order_month=<yyyyMM>/order_part=<p>/   only the parts run r touched
    order_versions/run=<r>/         after a load by delivery: each order as every delivery left it
    parked_orders/run=<r>/          accepted orders still without a customer after run r
    quarantine/run=<r>/             rejected rows with their reasons
    dim_date/run=<r>/               the calendar, the days that loads accept
    ledger/run=<r>/                 one small file per commit
    staging/batch_id=<b>/           staged feed rows of batch b, or of deliveries with ids from b on
    job_events/                     job log events, appended

A run writes its tables first and its ledger entry last; readers only follow
the ledger, so a run that fails half way is invisible and its batches stay
pending.  Each month of the fact is split by a hash of the order id, and the
newest run that wrote a part wins: a refresh reads and rewrites only the parts
its orders fall in.  Undated orders live in month 0.  Changed dimension rows are
kept apart and merged when read; every few runs the dimension is written whole.
The ledger also keeps the calendar, the range of dates that loads accept.
One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas as S
from ordermart.functions.dates import CALENDAR_END, CALENDAR_START, build_calendar
from ordermart.operators.staging import ARRIVAL
from ordermart.operators.warehouse import replace_rows
from ordermart.session import materialize, path_exists, small_frame, subfolders
from ordermart.sources.tables import Warehouse

Calendar = tuple[dt.date, dt.date]
PART = T.StructType([T.StructField("order_month", T.IntegerType()), T.StructField("order_part", T.IntegerType())])
LEDGER = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("whole", T.BooleanType()),            # replaces what earlier runs wrote of the table
    T.StructField("parts", T.ArrayType(PART)),          # of the fact; with whole they are empty now
    T.StructField("top_key", T.LongType()),             # largest order key
    T.StructField("batch_ids", T.ArrayType(T.LongType())),
    T.StructField("source_file", T.StringType()),       # of a delivery loaded on its own
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("first_day", T.DateType()), T.StructField("last_day", T.DateType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])

PARKED, QUARANTINE, VERSIONS, DELIVERY = "parked_orders", "quarantine", "order_versions", "delivery"
ARRIVED = T.StructType([f for name in ARRIVAL for f in S.STAGING.fields if f.name == name])
# When the values of a row arrived; empty for rows that the warehouse was opened with.
STORED_FACT = T.StructType([*S.ORDER_FACT.fields, T.StructField("first_arrival", ARRIVED), T.StructField("last_arrival", ARRIVED)])
STORED_CUSTOMER = T.StructType([*S.CUSTOMER_DIM.fields, T.StructField("named_at", ARRIVED)])
DIMENSIONS = {S.CUSTOMERS: STORED_CUSTOMER, S.RESTAURANTS: S.RESTAURANT_DIM, S.FOOD_ITEMS: S.FOOD_ITEM_DIM}
COMPRESSION = "zstd"  # of the tables that grow with the orders
CHANGE_SETS = 8   # a dimension is written whole after so many runs with changes


def order_month(key: Column | str = "order_date_key") -> Column:
    """yyyyMM of a yyyyMMdd key; 0 for an undated order."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.floor(key / 100).cast(T.IntegerType()), F.lit(0))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


@dataclass
class State:
    """Where the current tables are: their runs, as far as the ledger is committed."""

    last_run: int = -1
    top_key: int = 0
    calendar: Calendar = (CALENDAR_START, CALENDAR_END)
    tables: dict[str, list[int]] = field(default_factory=dict)            # a whole table and later changes
    facts: dict[tuple[int, int], int] = field(default_factory=dict)       # (month, part) -> run

    def apply(self, entry) -> None:
        self.last_run = max(self.last_run, entry.run_id)
        self.top_key = max(self.top_key, entry.top_key or 0)
        if entry.first_day:
            self.calendar = (entry.first_day, entry.last_day)
        if entry.table_name == S.FACTS:
            for part in entry.parts or []:
                at = tuple(part)
                if entry.whole:
                    self.facts.pop(at, None)
                else:
                    self.facts[at] = entry.run_id
        elif entry.whole is not None:
            before = [] if entry.whole else self.tables.get(entry.table_name, [])
            self.tables[entry.table_name] = [*before, entry.run_id]


@dataclass
class WarehouseStore:
    """``order_parts`` splits each month of the fact; keep it for the life of a store.

    A good number makes parts of about a gigabyte.
    """

    spark: SparkSession
    root: str
    order_parts: int = 4
    until: int | None = None    # read the warehouse as this run left it
    _state: State | None = None

    def path(self, *parts: object) -> str:
        return "/".join([self.root.rstrip("/"), *[str(p) for p in parts]])

    # The ledger ------------------------------------------------------------------

    def ledger(self) -> DataFrame:
        if not path_exists(self.spark, self.path("ledger")):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(self.path("ledger"))

    @property
    def state(self) -> State:
        """Read once per store; commits keep it current.

        What reaches the driver is one row per table and per fact part, and the change
        sets since the dimensions were last whole, however many runs there were.
        """
        if self._state is None:
            ledger = self.ledger()
            if self.until is not None:
                ledger = ledger.where(F.col("run_id") <= self.until)
            parts = (ledger.select("run_id", "table_name", "whole", F.explode("parts").alias("part")).groupBy("part")
                     .agg(F.max_by(F.struct("run_id", "table_name", "whole"), "run_id").alias("e"))
                     .select("e.*", F.array("part").alias("parts")))
            since = ledger.where("whole and parts is null").groupBy("table_name").agg(F.max("run_id").alias("since"))
            tables = ledger.where("whole is not null and parts is null").join(since, "table_name").where("run_id >= since")
            newest = ledger.agg(F.max("run_id").alias("run_id"), F.max("top_key").alias("top_key"),
                                F.max_by(F.struct("first_day", "last_day"), "run_id").alias("days")).select(
                "run_id", "top_key", "days.*", F.lit("newest").alias("table_name")).where("run_id is not null")
            entries = _conform(parts, LEDGER).unionByName(_conform(tables, LEDGER)).unionByName(_conform(newest, LEDGER))
            self._state = State()
            for entry in sorted(entries.collect(), key=lambda e: e.run_id):
                self._state.apply(entry)
        return self._state

    def next_run_id(self) -> int:
        return self.state.last_run + 1

    def committed_batches(self) -> DataFrame:
        """Batch ids that a committed run processed."""
        return (self.ledger().select(F.explode("batch_ids").alias("batch_id")).distinct())

    def commit(self, run_id: int, entries: list[dict], now: dt.datetime, calendar: Calendar | None = None,
               runs: DataFrame | None = None) -> None:
        """Make what the runs up to ``run_id`` wrote visible; entries are ledger rows, by column name.

        ``runs`` may hold further ledger rows that name no table's place, such as one per delivery.
        """
        first, last = calendar or self.state.calendar
        rows = [T.Row(**({f.name: None for f in LEDGER.fields} | {
            "run_id": run_id, "first_day": first, "last_day": last, "committed_at": now} | e)) for e in entries]
        stored = [tuple(r)[:3] + ([dict(zip(PART.names, p)) for p in r.parts or []] or None,) + tuple(r)[4:] for r in rows]
        written = small_frame(self.spark, stored, LEDGER)
        if runs is not None:
            written = written.unionByName(_conform(runs.withColumns({
                "first_day": F.lit(first), "last_day": F.lit(last), "committed_at": F.lit(now).cast("timestamp_ntz")}), LEDGER))
        written.coalesce(1).write.mode("overwrite").parquet(self.path("ledger", f"run={run_id}"))
        for row in rows:
            self.state.apply(row)

    # Reading the current state --------------------------------------------------

    def read_changes(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows that the current runs of a table wrote."""
        runs = self.state.tables.get(name, [])
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path(name, f"run={r}") for r in runs])

    def read_dimension(self, name: str, stored: bool = False) -> DataFrame:
        """A dimension with the changes since it was written whole; ``stored`` adds when its values arrived."""
        runs, schema = self.state.tables.get(name, []), DIMENSIONS[name]
        if not runs:
            found = self.spark.createDataFrame([], schema)
        else:
            whole, *later = [self.spark.read.schema(schema).parquet(self.path(name, f"run={r}")) for r in runs]
            key = schema.fieldNames()[0]
            if later:
                sets = [c.withColumn("_run", F.lit(k)) for k, c in enumerate(later)]
                changes = sets[0]
                for c in sets[1:]:
                    changes = changes.unionByName(c)
                if len(sets) > 1:
                    newest = F.max_by(F.struct(*schema.fieldNames()), "_run").alias("row")
                    changes = changes.groupBy(key).agg(newest).select("row.*")
                whole = replace_rows(whole, changes.select(*schema.fieldNames()), key)
            found = whole
        return found if stored else found.drop("named_at")

    def read_facts(self, parts: list[tuple[int, int]] | None = None, stored: bool = False) -> DataFrame:
        """The fact, or only some (month, part) of it; ``stored`` adds when a row's values arrived."""
        current = self.state.facts
        wanted = current if parts is None else {p: current[p] for p in parts if p in current}
        paths = [self.path(S.FACTS, f"run={r}", f"order_month={m}", f"order_part={p}")
                 for (m, p), r in sorted(wanted.items())]
        facts = (self.spark.read.schema(STORED_FACT).parquet(*paths) if paths
                 else self.spark.createDataFrame([], STORED_FACT))
        return facts if stored else facts.select(*S.FACT_COLUMNS)

    def read(self) -> Warehouse:
        return Warehouse(customers=self.read_dimension(S.CUSTOMERS),
                         restaurants=self.read_dimension(S.RESTAURANTS),
                         food_items=self.read_dimension(S.FOOD_ITEMS),
                         facts=self.read_facts())

    def read_versions(self) -> DataFrame:
        """Each order as every delivery that was loaded on its own left it, with the delivery's ``run_id``."""
        return self.read_changes(VERSIONS, T.StructType([T.StructField("run_id", T.LongType()), *S.ORDER_FACT.fields]))

    def facts_after(self, run_id: int) -> DataFrame:
        """The fact as an earlier run left it, also a run that was committed together with later ones."""
        before = WarehouseStore(self.spark, self.root, self.order_parts, until=run_id)
        written = self.ledger().where((F.col("table_name") == VERSIONS) & (F.col("run_id") > run_id)).agg(F.min("run_id")).first()[0]
        facts = before.read_facts()
        if before.state.last_run == written or written is None:
            return facts
        versions = self.spark.read.parquet(self.path(VERSIONS, f"run={written}")).where(F.col("run_id") <= run_id)
        newest = versions.groupBy("source_order_id").agg(F.max_by(F.struct(*S.FACT_COLUMNS), "run_id").alias("row"))
        return replace_rows(facts, newest.select("row.*"), "source_order_id")

    # Writing a run -----------------------------------------------------------------

    def write_changes(self, run_id: int, name: str, changed: DataFrame,
                      removed: DataFrame | None = None) -> tuple[list[dict], DataFrame]:
        """Write the changed rows of a dimension; returns its ledger entry and the dimension with them.

        Without changes nothing is written.  After CHANGE_SETS runs the whole dimension is
        written instead, as it is without the keys in ``removed``, if any are given.
        """
        schema, path = DIMENSIONS[name], self.path(name, f"run={run_id}")
        key, before = schema.fieldNames()[0], self.read_dimension(name, stored=True)
        changed = materialize(_conform(changed, schema))
        if removed is None and changed.isEmpty():
            return [], before
        after = replace_rows(before, changed, key)
        if removed is not None:
            after = after.join(removed, key, "left_anti").select(*schema.fieldNames())
        whole = removed is not None or not 0 < len(self.state.tables.get(name, [])) <= CHANGE_SETS
        (after if whole else changed).write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        written = self.spark.read.schema(schema).parquet(path)
        return [{"table_name": name, "whole": whole}], written if whole else replace_rows(before, written, key)

    def part_of(self, order_id: str = "source_order_id") -> Column:
        """The part of its month that holds an order."""
        return F.pmod(F.xxhash64(order_id), F.lit(self.order_parts)).cast(T.IntegerType())

    def write_facts(self, run_id: int, facts: DataFrame, filled: bool = False) -> dict:
        """Write fact rows by order month and part; returns the ledger entry.

        ``filled`` says that there are rows, so they need not be worked out twice.

        Rows are rebalanced on month and part before the write, so each folder
        gets few files, while adaptive execution splits any part larger than
        the advisory partition size over several tasks.
        """
        if not filled and facts.isEmpty():
            return {"table_name": S.FACTS, "parts": []}
        seen = Observation()
        rows = (_conform(facts, STORED_FACT).withColumn("order_month", order_month()).withColumn("order_part", self.part_of())
                .observe(seen, F.collect_set(F.concat_ws("/", "order_month", "order_part")).alias("parts")))
        (rows.hint("rebalance", "order_month", "order_part").write.mode("overwrite").option("compression", COMPRESSION)
         .partitionBy("order_month", "order_part").parquet(self.path(S.FACTS, f"run={run_id}")))
        parts = [tuple(map(int, part.split("/"))) for part in seen.get["parts"] or []]
        return {"table_name": S.FACTS, "parts": sorted(parts)}

    def write_table(self, run_id: int, name: str, rows: DataFrame, whole: bool = True) -> dict:
        rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(self.path(name, f"run={run_id}"))
        return {"table_name": name, "whole": whole}

    def initialize(self, wh: Warehouse, now: dt.datetime, calendar: Calendar | None = None) -> None:
        """Load a warehouse as run 0 of an empty store; ``calendar`` is the range of dates that loads accept."""
        top = wh.facts.agg(F.max("order_key")).first()[0]
        entries = [self.write_facts(0, wh.facts) | {"top_key": top}]
        for name, df in [(S.CUSTOMERS, wh.customers), (S.RESTAURANTS, wh.restaurants),
                         (S.FOOD_ITEMS, wh.food_items)]:
            entries.append(self.write_table(0, name, _conform(df, DIMENSIONS[name])))
        entries.append(self.write_table(0, S.CALENDAR, build_calendar(self.spark, *(calendar or (CALENDAR_START, CALENDAR_END)))))
        self.commit(0, entries, now, calendar)

    # Staging -----------------------------------------------------------------------

    def write_staging(self, batch_id: int, staged: DataFrame) -> int:
        """Write (or rewrite) one staging batch; returns its row count, counted while writing."""
        seen = Observation()
        observed = staged.drop("batch_id").observe(seen, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("overwrite").option("compression", COMPRESSION).parquet(self.path("staging", f"batch_id={batch_id}"))
        return int(seen.get["rows"])

    def staged_batches(self) -> list[int]:
        """Ids of all staged batches, from their folders' names."""
        names = subfolders(self.spark, self.path("staging"))
        return sorted(int(n.split("=")[1]) for n in names if n.startswith("batch_id="))

    def next_batch_id(self) -> int:
        """One more than the largest id, which is among the rows staged last."""
        staged = self.staged_batches()
        return max(staged[-1], self.read_staging(staged[-1:]).agg(F.max("batch_id")).first()[0] or 0) + 1 if staged else 1

    def has_staging(self) -> bool:
        return path_exists(self.spark, self.path("staging"))

    def read_staging(self, batch_ids: list[int] | None = None) -> DataFrame:
        base = self.path("staging")
        # Deliveries staged together share a folder; their rows tell how far their ids are from its id.
        reader = self.spark.read.option("basePath", base).schema(T.StructType([*S.STAGING.fields, T.StructField("batch_offset", T.LongType())]))
        if batch_ids is None:
            rows = reader.parquet(base)
        else:
            rows = reader.parquet(*[self.path("staging", f"batch_id={b}") for b in batch_ids])
        batch = F.col("batch_id") + F.coalesce("batch_offset", F.lit(0))
        return rows.withColumn("batch_id", batch).select(*S.STAGING.fieldNames())
