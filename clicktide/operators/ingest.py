"""Bronze rows from parsed landing lines: event time and lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.eventtime import event_time_columns
from clicktide.sources.landing import CORRUPT, PARSED_FIELDS

# Column order of a bronze table row.
BRONZE_COLUMNS = PARSED_FIELDS + (
    "event_ts_ts",
    "event_date",
    "event_hour",
    "ingest_ts",
    "source_file",
    CORRUPT,
)


def to_bronze(parsed: DataFrame, ingest_ts: Column, strict: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add event time (tolerant, or failing on bad text when ``strict``) and the run stamp.

    ``ingest_ts`` is one value for the whole run (a literal), so every row a
    run loads carries the same stamp even when its files are written by
    several jobs.  ``extra`` names further columns to keep.
    """
    return parsed.withColumns(event_time_columns("event_ts", strict=strict)).withColumn(
        "ingest_ts", ingest_ts.cast("timestamp")
    ).select(*BRONZE_COLUMNS, *extra)


def event_log_as_bronze(event_log: DataFrame) -> DataFrame:
    """An existing event log in bronze shape (event time added, no corrupt text)."""
    return event_log.withColumns(event_time_columns("event_ts")).withColumn(
        CORRUPT, F.lit(None).cast("string")
    ).select(*BRONZE_COLUMNS)
