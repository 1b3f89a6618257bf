"""Runnable corpus jobs: each reads the tables of a folder and returns its result DataFrame.

A folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``conversations``, one Parquet table each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordermart.llm import (exact_dedup, language, line_dedup, mixing, near_dedup, packing, quality_classifier,
                           quality_rules, token_counts, warc)
from ordermart.session import checkpoint_root, work_dir

#: Wanted share of documents by source: the largest source is held back, the others keep their sizes.
SOURCE_WEIGHTS = {"src0": 0.2, "src1": 0.1, "src2": 0.1, mixing.OTHERS: 0.6}
TOKENIZER = "word_bpe_49k.json"
COUNTED_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int):
    """Splits documents for training and testing by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What line deduplication leaves of each document, as a checksum."""
    cleaned = line_dedup.drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.find_near_duplicates(read(spark, folder, "documents"), words=3, percent=85)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files below the checkpoint folder, and list what the files hold."""
    path = work_dir(spark, "archive")
    warc.archive_pages(read(spark, folder, "pages"), path)
    return warc.read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    found = language.identify_language(docs, docs.where(id_remainder(4) != 2))
    return found.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the base limits and the learned quality rules on every document."""
    judged = quality_rules.judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of all documents, mixed to the source weights, in random order."""
    return mixing.mix_sources(read(spark, folder, "documents"), SOURCE_WEIGHTS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_path())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts."""
    return exact_dedup.find_copies(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    labels = read(spark, folder, "labels").where(id_remainder(5) != 0)
    scored = quality_classifier.score_quality(read(spark, folder, "documents"), labels)
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it fits a context of 4096."""
    return token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_path(COUNTED_MODEL))
