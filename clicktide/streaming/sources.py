"""Streaming sources: landing files and tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.sources.tables import table_path


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder`` as files arrive.

    A table stored as a single file is streamed by watching its folder with a
    file-name filter; a table stored as a folder is watched directly.
    """
    path = table_path(folder, name)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isFile():
        return reader.option("pathGlobFilter", table.getName()).parquet(table.getParent().toString())
    return reader.parquet(path)


def stream_landing_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of NDJSON landing files as they arrive: (source_file, line)."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )
