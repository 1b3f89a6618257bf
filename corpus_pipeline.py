"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the documents that the one before kept, written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordermart.llm import line_dedup, mixing, near_dedup, packing, quality_classifier, queries
from ordermart.session import work_dir

KNOWN_WORDS = 100_000  # tokenized words per worker: the stages before leave less memory than packing alone has


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't among the rejected; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    scored = quality_classifier.score_quality(docs, queries.read(spark, folder, "labels"))
    return without(docs, scored.where("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove long lines that many documents share, and count characters anew."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without(docs, near_dedup.find_near_duplicates(docs).where("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path(), known_words=KNOWN_WORDS)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what each keeps is written below the checkpoint folder."""
    docs = queries.read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = work_dir(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
