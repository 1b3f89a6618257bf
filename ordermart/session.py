"""Spark session settings and shared work folders."""

from __future__ import annotations

import contextvars
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Settings every job relies on: naive timestamps are read and shown in UTC, and
# adaptive execution re-plans joins and coalesces shuffle partitions at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # The conforming steps alias many derived columns; inferring constraints
    # across them grows combinatorially and stalls the optimizer.
    "spark.sql.constraintPropagation.enabled": "false",
    # A load is a chain of jobs; what each has shuffled goes when it ends, not when
    # the driver happens to collect its garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# The subset above that can change on a running session.
RUNTIME_SETTINGS = ["spark.sql.session.timeZone", "spark.sql.constraintPropagation.enabled",
                    "spark.sql.classic.shuffleDependency.fileCleanup.enabled"]


def build_session(master: str | None = None, app_name: str = "ordermart",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session and make sure a checkpoint folder exists."""
    for key in RUNTIME_SETTINGS:
        spark.conf.set(key, SESSION_DEFAULTS[key])
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only a
    local-mode session without the setting gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ordermart-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/ordermart/{purpose}-{uuid.uuid4().hex[:12]}"


_passing: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("passing", default=None)


@contextmanager
def passing_rows(spark: SparkSession) -> Iterator[None]:
    """Tables that ``materialize`` writes inside the block are removed at its end; nothing may read them later.

    Threads started inside take part if they run in a copy of the context.
    """
    made: list[str] = []
    outer = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(outer)
        for path in made:
            hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def materialize(rows: DataFrame, *more: DataFrame) -> DataFrame:
    """Compute rows once and read them back from a compressed table below the checkpoint root.

    Unlike a checkpoint, which keeps whole rows uncompressed, it costs little disk, and a
    later step reads only the columns that it needs.  ``more`` rows of the same columns join
    them, computed one after another: what each has shuffled is gone before the next starts.
    """
    path = work_dir(rows.sparkSession, "rows")
    if (made := _passing.get()) is not None:
        made.append(path)
    for part in (rows, *more):
        part.write.mode("append").option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small_frame(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A few rows as a DataFrame, handed over as an Arrow table: no task needs Python for them."""
    columns = zip(*rows) if rows else [[] for _ in schema]
    kinds = to_arrow_schema(schema)
    return spark.createDataFrame(pa.table([pa.array(c, k.type) for c, k in zip(columns, kinds)], schema=kinds), schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
