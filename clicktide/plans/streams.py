"""Streaming jobs run over the tables of a data folder until all input is processed.

Each job streams its input table with an ``availableNow`` trigger, waits for
the stream to drain, and returns the table the stream maintains.  Running the
same job again with the same folders resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.model import EVENT_LOG_SCHEMA, NORMALIZED_SCHEMA
from clicktide.plans.incremental import UPSERT_NEW_BRONZE_INTO_CLEAN_SQL
from clicktide.session import run_folder
from clicktide.sources.layout import read_bronze, read_clean
from clicktide.streaming import jobs
from clicktide.streaming.sources import stream_table


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_landing_to_bronze(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "stream-bronze")
    lines = stream_table(spark, data_dir, "landing_lines").select("source_file", "line")
    _drain(jobs.start_landing_to_bronze(lines, f"{out_dir}/bronze", f"{out_dir}/_checkpoint"))
    return read_bronze(spark, f"{out_dir}/bronze")


def stream_dedup_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "stream-clean")
    bronze = stream_table(spark, data_dir, "event_log", EVENT_LOG_SCHEMA)
    _drain(jobs.start_dedup_clean(bronze, f"{out_dir}/clean", f"{out_dir}/quarantine", f"{out_dir}/_checkpoint"))
    return read_clean(spark, f"{out_dir}/clean")


def stream_hourly_active_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "stream-hau")
    events = stream_table(spark, data_dir, "normalized_events", NORMALIZED_SCHEMA)
    _drain(jobs.start_hourly_active_users(events, f"{out_dir}/hau", f"{out_dir}/_checkpoint"))
    return spark.read.schema(jobs.HAU_SCHEMA).parquet(f"{out_dir}/hau").select(*jobs.HAU_SCHEMA.names)


STREAM_HOURLY_ACTIVE_USERS_SQL = """SELECT event_date, CAST(event_hour AS INTEGER) AS event_hour,
  count(DISTINCT user_id) AS hau
FROM normalized_events GROUP BY event_date, event_hour"""


def stream_event_type_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "stream-windows")
    events = stream_table(spark, data_dir, "normalized_events", NORMALIZED_SCHEMA)
    _drain(jobs.start_event_type_windows(events, f"{out_dir}/windows", f"{out_dir}/_checkpoint"))
    return spark.read.schema(jobs.WINDOW_SCHEMA).parquet(f"{out_dir}/windows").select(*jobs.WINDOW_SCHEMA.names)


STREAM_EVENT_TYPE_WINDOWS_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, event_ts_ts) AS window_start,
  time_bucket(INTERVAL 1 HOUR, event_ts_ts) + INTERVAL 1 HOUR AS window_end,
  event_type, count(*) AS events
FROM normalized_events GROUP BY 1, 2, 3"""


def stream_quarantine_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "stream-monitor")
    bronze = stream_table(spark, data_dir, "event_log", EVENT_LOG_SCHEMA)
    _drain(jobs.start_quarantine_monitor(bronze, f"{out_dir}/monitor", f"{out_dir}/_checkpoint"))
    return spark.read.schema(jobs.MONITOR_SCHEMA).parquet(f"{out_dir}/monitor").select(*jobs.MONITOR_SCHEMA.names)


def stream_session_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "stream-sessions")
    events = stream_table(spark, data_dir, "normalized_events", NORMALIZED_SCHEMA)
    _drain(jobs.start_session_windows(events, f"{out_dir}/sessions", f"{out_dir}/_checkpoint"))
    return spark.read.schema(jobs.SESSION_SCHEMA).parquet(f"{out_dir}/sessions")


STREAM_SESSION_WINDOWS_SQL = """WITH o AS (
  SELECT user_id, event_ts_ts,
    lag(event_ts_ts) OVER (PARTITION BY user_id ORDER BY event_ts_ts) AS prev
  FROM normalized_events
),
r AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_ts_ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY event_ts_ts ROWS UNBOUNDED PRECEDING) AS s
  FROM o
)
SELECT user_id, min(event_ts_ts) AS session_start, max(event_ts_ts) AS session_end, count(*) AS events
FROM r GROUP BY user_id, s"""


# The streamed clean table must equal a batch cleanse of the whole log.
STREAM_DEDUP_CLEAN_SQL = UPSERT_NEW_BRONZE_INTO_CLEAN_SQL

STREAM_QUARANTINE_MONITOR_SQL = """WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(event_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN try_cast(CASE WHEN regexp_matches(event_ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
      THEN event_ts ELSE event_ts || '+00:00' END AS TIMESTAMPTZ) END AS t
  FROM event_log
),
flags AS (
  SELECT ingest_ts, 'missing_event_id' AS reason FROM parsed WHERE event_id IS NULL
  UNION ALL SELECT ingest_ts, 'bad_timestamp' FROM parsed WHERE t IS NULL
  UNION ALL SELECT ingest_ts, 'missing_user_id' FROM parsed WHERE user_id IS NULL
  UNION ALL SELECT ingest_ts, 'bad_event_type' FROM parsed
    WHERE event_type IS NULL OR event_type NOT IN ('click', 'search', 'play', 'pause', 'purchase', 'signup', 'logout')
)
SELECT ingest_ts, reason, count(*) AS rows FROM flags GROUP BY 1, 2"""
