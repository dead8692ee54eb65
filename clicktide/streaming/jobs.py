"""Streaming jobs.

Each ``start_*`` function wires a streaming DataFrame to its sink and returns
the started query; the caller picks the trigger (continuous micro-batches in
production, ``availableNow`` to drain what has arrived and stop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.eventtime import utc_date
from clicktide.operators.ingest import to_bronze
from clicktide.operators.quality import tag_reasons, with_event_time
from clicktide.sources.landing import parse_landing_lines
from clicktide.streaming.sinks import upsert_partitioned


def _with_date(schema: T.StructType, name: str) -> T.StructType:
    """``schema`` with a date column to partition the stored table by."""
    return T.StructType([*schema.fields, T.StructField(name, T.DateType())])


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_landing_to_bronze(
    lines: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each arriving landing line to bronze, exactly once across restarts.

    ``ingest_ts`` is the micro-batch's timestamp.  The Parquet file sink
    commits each batch to its own log, and the file source records the files
    it has read in the checkpoint, so no file is loaded twice or skipped.
    """
    bronze = to_bronze(parse_landing_lines(lines, keep=("source_file",)), F.current_timestamp())
    writer = (
        bronze.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date", "event_hour")
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def start_dedup_clean(
    bronze: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the clean table current: each batch is merged as an upsert by event_id."""
    from clicktide.plans.incremental import merge_into_clean

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_clean(batch.sparkSession, batch, clean_path, quarantine_path, run_id=f"batch-{batch_id}")

    writer = bronze.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


HAU_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("event_hour", T.IntegerType()),
        T.StructField("hau", T.LongType()),
    ]
)


def start_hourly_active_users(
    events: DataFrame, metric_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running distinct users per (date, hour); late rows update their hour.

    State holds each (date, hour, user) once (streaming deduplication), then a
    count per hour; updated hours are upserted into the metric table.  No
    watermark: nothing is dropped for lateness, so state grows with distinct
    (hour, user) pairs rather than with events.
    """
    counts = (
        events.select("event_date", "event_hour", "user_id")
        .dropDuplicates(["event_date", "event_hour", "user_id"])
        .groupBy("event_date", "event_hour")
        .agg(F.count(F.lit(1)).alias("hau"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitioned(batch, metric_path, ["event_date", "event_hour"], "event_date", HAU_SCHEMA)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


def start_event_type_windows(
    events: DataFrame, metric_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Events per type in one-hour event-time windows (aligned to UTC hours), late rows included.

    The table is partitioned by the window's date, so a batch rewrites only the dates it touches.
    """
    counts = events.groupBy(F.window("event_ts_ts", "1 hour"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "event_type",
        "events",
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("window_date", utc_date("window_start"))
        stored = _with_date(WINDOW_SCHEMA, "window_date")
        upsert_partitioned(dated, metric_path, ["window_start", "event_type"], "window_date", stored)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def start_quarantine_monitor(
    bronze: DataFrame, metric_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rows breaking each rule per ingest run, over every streamed bronze row.

    The table is partitioned by load date, so a batch rewrites only the dates it touches.
    """
    tagged = tag_reasons(with_event_time(bronze))
    counts = (
        tagged.select("ingest_ts", F.explode("reasons").alias("reason"))
        .groupBy("ingest_ts", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("ingest_date", utc_date("ingest_ts"))
        stored = _with_date(MONITOR_SCHEMA, "ingest_date")
        upsert_partitioned(dated, metric_path, ["ingest_ts", "reason"], "ingest_date", stored)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)

# Events at most 30 minutes apart share a session: windows that touch merge.
SESSION_GAP = "30 minutes"


def start_session_windows(
    events: DataFrame, sessions_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """User sessions closed after 30 minutes of inactivity, late rows merged in.

    Session windows support append mode (with a watermark, dropping late
    rows) or complete mode.  Nothing may be dropped, so this runs in complete
    mode and each batch replaces the sessions table; set a watermark and
    append mode where dropping very late rows is acceptable, to bound state.
    """
    sessions = events.groupBy("user_id", F.session_window("event_ts_ts", SESSION_GAP)).agg(
        F.min("event_ts_ts").alias("session_start"),
        F.max("event_ts_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(*SESSION_SCHEMA.names).write.mode("overwrite").parquet(sessions_path)

    writer = sessions.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
