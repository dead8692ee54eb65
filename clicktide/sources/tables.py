"""Reading the tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; columns are pruned by later selects."""
    return spark.read.parquet(table_path(folder, name))


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_log")


def normalized_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "normalized_events")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def ingested_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingested_files")


def visit_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_events")
