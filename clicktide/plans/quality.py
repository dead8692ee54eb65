"""Data-quality jobs over the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.model import EVENT_LOG_COLUMNS
from clicktide.operators import quality as q
from clicktide.operators.dedup import latest_per_event
from clicktide.plans.sqlparts import KEPT_CTE, PARSED_EVENT_LOG_CTE, REASONS_SQL
from clicktide.sources.tables import event_log


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row with its parsed event time and UTC date and hour."""
    df = event_log(spark, data_dir).select("event_id", "event_ts", "ingest_ts", "source_file")
    return q.with_event_time(df)


PARSE_EVENT_TIME_SQL = f"""WITH {PARSED_EVENT_LOG_CTE}
SELECT event_id, event_ts, ingest_ts, source_file, event_ts_ts, event_date, event_hour FROM parsed"""


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the list of rules it breaks; no deduplication."""
    df = event_log(spark, data_dir).select(
        "event_id", "event_ts", "user_id", "event_type", "ingest_ts", "source_file"
    )
    return q.tag_reasons(q.with_event_time(df)).drop("event_ts_ts", "event_date", "event_hour")


QUARANTINE_REASONS_SQL = f"""WITH {PARSED_EVENT_LOG_CTE}
SELECT event_id, event_ts, user_id, event_type, ingest_ts, source_file, {REASONS_SQL} AS reasons
FROM parsed"""


def events_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows that break a rule, plus every NULL-id row, with reasons."""
    _, quarantine = q.cleanse(event_log(spark, data_dir))
    return quarantine


EVENTS_QUARANTINED_SQL = f"""WITH {KEPT_CTE}
SELECT event_id, event_ts, user_id, session_id, event_type, page, device, geo, props, user_props,
       ingest_ts, source_file, event_ts_ts, event_date, event_hour, reasons
FROM kept WHERE len(reasons) > 0"""


def quarantine_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten quarantined rows in (ingest_ts, source_file, event_id, event_ts) order."""
    _, quarantine = q.cleanse(event_log(spark, data_dir))
    return q.quarantine_preview(quarantine).select(
        "event_id", "event_ts", "user_id", "event_type", "ingest_ts", "source_file"
    )


QUARANTINE_PREVIEW_SQL = f"""WITH {KEPT_CTE}
SELECT event_id, event_ts, user_id, event_type, ingest_ts, source_file
FROM kept WHERE len(reasons) > 0
ORDER BY ingest_ts NULLS FIRST, source_file NULLS FIRST, event_id NULLS FIRST, event_ts NULLS FIRST,
  user_id NULLS FIRST, event_type NULLS FIRST
LIMIT 10"""


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id, the latest load winning; NULL-id rows pass through."""
    return latest_per_event(event_log(spark, data_dir)).select(*EVENT_LOG_COLUMNS)


DEDUP_LATEST_SQL = f"""WITH {KEPT_CTE}
SELECT event_id, event_ts, user_id, session_id, event_type, page, device, geo, props, user_props,
       ingest_ts, source_file
FROM kept"""


def bronze_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """bronze = clean + quarantined + superseded, counted in one pass."""
    return q.row_accounting(event_log(spark, data_dir))


BRONZE_ROW_ACCOUNTING_SQL = f"""WITH {KEPT_CTE}
SELECT (SELECT count(*) FROM event_log) AS bronze_rows,
       CAST(count_if(len(reasons) = 0) AS BIGINT) AS clean_rows,
       CAST(count_if(len(reasons) > 0) AS BIGINT) AS quarantined_rows,
       (SELECT count(*) FROM event_log) - count(*) AS superseded_rows
FROM kept"""


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: raw rows and rows breaking each rule, before deduplication."""
    return q.daily_quality_report(event_log(spark, data_dir))


DAILY_QUALITY_REPORT_SQL = f"""WITH {PARSED_EVENT_LOG_CTE}
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS load_date,
       count(*) AS rows,
       CAST(count_if(event_id IS NULL) AS BIGINT) AS missing_event_id,
       CAST(count_if(event_ts_ts IS NULL) AS BIGINT) AS bad_timestamp,
       CAST(count_if(user_id IS NULL) AS BIGINT) AS missing_user_id,
       CAST(count_if(event_type IS NULL OR event_type NOT IN
            ('click', 'search', 'play', 'pause', 'purchase', 'signup', 'logout')) AS BIGINT) AS bad_event_type,
       CAST(count_if(event_id IS NOT NULL AND event_ts_ts IS NOT NULL AND user_id IS NOT NULL AND
            event_type IN ('click', 'search', 'play', 'pause', 'purchase', 'signup', 'logout')) AS BIGINT)
         AS valid_rows
FROM parsed GROUP BY 1"""


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once, with copies, versions, files and load span."""
    return q.duplicate_delivery_report(event_log(spark, data_dir).select(*EVENT_LOG_COLUMNS))


DUPLICATE_DELIVERY_REPORT_SQL = """SELECT event_id, count(*) AS copies,
  count(DISTINCT {'event_ts': event_ts, 'user_id': user_id, 'session_id': session_id,
                  'event_type': event_type, 'page': page, 'device': device, 'geo': geo,
                  'props': list_sort(map_entries(props)), 'user_props': user_props}) AS versions,
  count(DISTINCT source_file) AS files,
  min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM event_log WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) >= 2"""
