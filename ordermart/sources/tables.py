"""Read the order tables of a folder that holds one Parquet file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas as S


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Warehouse:
    """The star schema's entity tables and fact."""

    customers: DataFrame
    restaurants: DataFrame
    food_items: DataFrame
    facts: DataFrame


def read_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(
        customers=read_table(spark, folder, S.CUSTOMERS),
        restaurants=read_table(spark, folder, S.RESTAURANTS),
        food_items=read_table(spark, folder, S.FOOD_ITEMS),
        facts=read_table(spark, folder, S.FACTS),
    )


def empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(*[spark.createDataFrame([], schema) for schema in (
        S.CUSTOMER_DIM, S.RESTAURANT_DIM, S.FOOD_ITEM_DIM, S.ORDER_FACT)])


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, S.FEED)


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, S.FEED_FILES)


def read_job_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, S.JOBS)
