"""Data quality: validation, the clean/quarantine split and quality reports.

A row is rejected when its id or user is NULL (an empty user id passes), its
event time is unusable, or its event type is not exactly one of the seven
types.  Deduplication comes first, so a bad newest copy displaces good older
ones; NULL-id rows are never merged and always land in quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.eventtime import event_time_columns, utc_date
from clicktide.functions.rules import reasons_column, rule_flags
from clicktide.model import REASONS
from clicktide.operators.dedup import latest_per_event, payload_text


def with_event_time(df: DataFrame, text: str = "event_ts") -> DataFrame:
    """Add (or recompute) ``event_ts_ts``, ``event_date`` and ``event_hour``."""
    return df.withColumns(event_time_columns(text))


def tag_reasons(df: DataFrame, corrupt_record: str | None = None) -> DataFrame:
    """Add ``reasons``: every rule the row breaks, in rule order (empty if none)."""
    if corrupt_record is not None and corrupt_record not in df.columns:
        corrupt_record = None
    return df.withColumn("reasons", reasons_column(corrupt_record))


def tagged_winners(bronze: DataFrame, corrupt_record: str | None = "_corrupt_record") -> DataFrame:
    """Deduplicated rows with event time and reasons; the input of the split."""
    if "event_ts_ts" not in bronze.columns:
        bronze = with_event_time(bronze)
    return tag_reasons(latest_per_event(bronze), corrupt_record)


def split_clean(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without ``reasons``, quarantined rows with ``reasons``)."""
    has_reason = F.size("reasons") > 0
    return tagged.where(~has_reason).drop("reasons"), tagged.where(has_reason)


def cleanse(bronze: DataFrame, corrupt_record: str | None = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """Deduplicate, validate and split bronze into (clean, quarantine)."""
    return split_clean(tagged_winners(bronze, corrupt_record))


def row_accounting(bronze: DataFrame) -> DataFrame:
    """One row: bronze, clean, quarantined and superseded row counts.

    One aggregate per event id: its number of rows, and whether the copy that
    deduplication keeps breaks a rule.  Copies that agree on every column
    compared here break the same rules.  NULL-id rows are all quarantined.
    """
    if "event_ts_ts" not in bronze.columns:
        bronze = with_event_time(bronze)
    version = F.struct("ingest_ts", "source_file", "event_ts", "user_id", "session_id", "event_type")
    events = bronze.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max_by(F.size(reasons_column()) > 0, version).alias("bad")
    )
    known = F.col("event_id").isNotNull()

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    return events.agg(
        total(F.col("rows")).alias("bronze_rows"),
        F.count_if(known & ~F.col("bad")).alias("clean_rows"),
        total(F.when(known, F.col("bad").cast("long")).otherwise(F.col("rows"))).alias("quarantined_rows"),
        total(F.when(known, F.col("rows") - 1).otherwise(0)).alias("superseded_rows"),
    )


def daily_quality_report(bronze: DataFrame) -> DataFrame:
    """Per load date (UTC date of ingest_ts): rows and rows breaking each rule."""
    parsed = with_event_time(bronze)
    flags = rule_flags()
    any_bad = F.lit(False)
    for flag in flags.values():
        any_bad = any_bad | flag
    return (
        parsed.groupBy(utc_date("ingest_ts").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(flags[name]).alias(name) for name in REASONS],
            F.count_if(~any_bad).alias("valid_rows"),
        )
    )


def quarantine_preview(quarantine: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` quarantined rows in a fixed order, for inspection.

    ``orderBy(...).limit(n)`` runs as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps its own n best rows.
    """
    return quarantine.orderBy(
        F.col("ingest_ts").asc_nulls_first(),
        F.col("source_file").asc_nulls_first(),
        F.col("event_id").asc_nulls_first(),
        F.col("event_ts").asc_nulls_first(),
        # Then the other shown columns, so only identical rows can tie at the cut.
        F.col("user_id").asc_nulls_first(),
        F.col("event_type").asc_nulls_first(),
    ).limit(n)


def duplicate_delivery_report(bronze: DataFrame) -> DataFrame:
    """Events delivered more than once: copies, distinct versions, files, load span.

    One aggregation keyed on event_id.  Versions are compared by a 128-bit
    digest of the canonical payload text, so only 16 bytes per row shuffle.
    """
    digest = F.unhex(F.md5(payload_text(bronze)))
    return (
        bronze.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(digest).alias("versions"),
            F.count_distinct("source_file").alias("files"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .where(F.col("copies") >= 2)
    )
