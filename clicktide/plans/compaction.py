"""Packing the small files that repeated ingest runs leave in bronze into few large ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.sources.layout import BRONZE_SCHEMA
from clicktide.sources.swap import FILE, finish_replacements, replace_partitions

PARTITION = ("event_date", "event_hour")
FILE_BYTES = 128 << 20


def partition_files(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Rows, files and bytes of every partition of bronze; only file footers are read."""
    rows = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    files = rows.groupBy(*PARTITION, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(*PARTITION).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def _same_partition(other: DataFrame) -> Column:
    return reduce(Column.__and__, [F.col(key).eqNullSafe(other[f"_{key}"]) for key in PARTITION])


def compact_bronze(spark: SparkSession, bronze_path: str, log: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite every partition that has more files than it needs: one, or files of about ``file_bytes``.

    No row changes, and compact partitions stay untouched.  A run that stops is
    finished by the next one with the same ``log`` folder.  Returns one row per
    partition: ``rows``, ``files_before`` and ``files_after``.
    """
    finish_replacements(spark, log)
    before = partition_files(spark, bronze_path).checkpoint()
    needed = F.ceil(F.col("bytes") / file_bytes)
    loose = before.where(F.col("files") > needed).select(*[F.col(key).alias(f"_{key}") for key in PARTITION], needed.alias("_needed"))
    if not loose.isEmpty():
        rows = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
        # The list of partitions is short. Sent to all tasks, it leaves the rows where they are read, whatever size Spark expects it to have.
        packed = rows.join(F.broadcast(loose), _same_partition(loose)).withColumn(FILE, F.floor(F.rand(7) * F.col("_needed")).cast("int"))
        replace_partitions(packed.select(*BRONZE_SCHEMA.names, FILE), bronze_path, PARTITION, log)
    spark.catalog.refreshByPath(bronze_path)
    after = partition_files(spark, bronze_path).select(*[F.col(key).alias(f"_{key}") for key in PARTITION], "rows", F.col("files").alias("files_after"))
    return before.drop("rows").join(after, _same_partition(after)).select(*PARTITION, "rows", F.col("files").alias("files_before"), "files_after")
