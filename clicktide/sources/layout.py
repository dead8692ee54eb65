"""Layout of the layer tables: schemas, column orders and readers.

bronze      raw events with event time, run stamp, source file and corrupt text;
            partitioned by event_date, event_hour; appended per run. Rows count once
            their run's stamp is in the commit log.
commit_log  (source_file, ingest_ts) of every landing file loaded; appended.
clean       deduplicated valid events; partitioned by event_date; replaced.
quarantine  rejected winners and NULL-id rows with reasons; partitioned by run.
normalized  27 flat typed columns; partitioned by event_date; replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicktide.model import EVENT_LOG_SCHEMA, NORMALIZED_SCHEMA
from clicktide.operators.ingest import BRONZE_COLUMNS
from clicktide.sources.landing import EVENT_SCHEMA_WITH_CORRUPT
from clicktide.sources.storage import read_layer

BRONZE_SCHEMA = T.StructType(
    [EVENT_SCHEMA_WITH_CORRUPT[c] for c in BRONZE_COLUMNS[:10]]
    + [
        T.StructField("event_ts_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_hour", T.IntegerType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)
# Bronze with the fields that the event schema does not know, behind those it knows.
OPEN_BRONZE_SCHEMA = T.StructType(
    [
        *BRONZE_SCHEMA.fields[:10],
        T.StructField("extra_fields", T.MapType(T.StringType(), T.StringType())),
        *BRONZE_SCHEMA.fields[10:],
    ]
)
CLEAN_COLUMNS = tuple(EVENT_LOG_SCHEMA.names) + ("event_ts_ts", "event_date", "event_hour")
CLEAN_SCHEMA = T.StructType(
    list(EVENT_LOG_SCHEMA.fields)
    + [
        T.StructField("event_ts_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_hour", T.IntegerType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    list(CLEAN_SCHEMA.fields)
    + [
        T.StructField("_corrupt_record", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)
QUARANTINE_COLUMNS = tuple(QUARANTINE_SCHEMA.names)
STORED_QUARANTINE_SCHEMA = T.StructType(list(QUARANTINE_SCHEMA.fields) + [T.StructField("run", T.StringType())])
COMMIT_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("ingest_ts", T.TimestampType())]
)




def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, BRONZE_SCHEMA, BRONZE_COLUMNS)


def read_committed_bronze(spark: SparkSession, path: str, commit_path: str) -> DataFrame:
    """Bronze rows of finished runs: those whose stamp is in the commit log."""
    runs = spark.read.schema(COMMIT_SCHEMA).parquet(commit_path).select("ingest_ts").distinct()
    return read_bronze(spark, path).join(runs, "ingest_ts", "left_semi").select(*BRONZE_COLUMNS)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, CLEAN_SCHEMA, CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """All quarantined rows of all runs, with their ``run``."""
    return read_layer(spark, path, STORED_QUARANTINE_SCHEMA)


def read_normalized(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, NORMALIZED_SCHEMA)
