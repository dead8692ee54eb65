"""Daily metric jobs over normalized events, and the job that writes all five."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import metrics as m
from clicktide.session import run_folder
from clicktide.sources.storage import run_concurrently, write_counted
from clicktide.sources.tables import normalized_events


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_events(spark, data_dir)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per event date; any event type counts."""
    return m.daily_active_users(_events(spark, data_dir))


DAILY_ACTIVE_USERS_SQL = """SELECT event_date, count(DISTINCT user_id) AS dau
FROM normalized_events GROUP BY event_date"""


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per event date and hour."""
    return m.hourly_active_users(_events(spark, data_dir))


HOURLY_ACTIVE_USERS_SQL = """SELECT event_date, CAST(event_hour AS INTEGER) AS event_hour,
  count(DISTINCT user_id) AS hau
FROM normalized_events GROUP BY event_date, event_hour"""


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event date and type."""
    return m.event_type_counts(_events(spark, data_dir))


EVENT_TYPE_COUNTS_SQL = """SELECT event_date, event_type, count(*) AS event_count
FROM normalized_events GROUP BY event_date, event_type"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and mean priced amount per event date."""
    return m.daily_revenue(_events(spark, data_dir))


DAILY_REVENUE_SQL = """SELECT event_date, count(*) AS total_purchase,
  CAST(sum(prop_amount) AS BIGINT) AS total_revenue, avg(prop_amount) AS avg_revenue_per_purchase
FROM normalized_events WHERE event_type = 'purchase' GROUP BY event_date"""


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search, click, play and purchase counts per date with a search."""
    return m.daily_funnel(_events(spark, data_dir))


DAILY_FUNNEL_SQL = """SELECT event_date,
  CAST(count_if(event_type = 'search') AS BIGINT) AS search_count,
  CAST(nullif(count_if(event_type = 'click'), 0) AS BIGINT) AS click_count,
  CAST(nullif(count_if(event_type = 'play'), 0) AS BIGINT) AS play_count,
  CAST(nullif(count_if(event_type = 'purchase'), 0) AS BIGINT) AS purchase_count
FROM normalized_events GROUP BY event_date HAVING count_if(event_type = 'search') > 0"""


def funnel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, plays and purchases per search, per date with a search."""
    return m.funnel_conversion_rates(_events(spark, data_dir))


FUNNEL_CONVERSION_RATES_SQL = """SELECT event_date, count_if(event_type = 'search') AS searches,
  count_if(event_type = 'click') / count_if(event_type = 'search') AS click_per_search,
  count_if(event_type = 'play') / count_if(event_type = 'search') AS play_per_search,
  count_if(event_type = 'purchase') / count_if(event_type = 'search') AS purchase_per_search
FROM normalized_events GROUP BY event_date HAVING count_if(event_type = 'search') > 0"""


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event type's share of its date's events."""
    return m.event_type_share(_events(spark, data_dir))


EVENT_TYPE_SHARE_SQL = """SELECT event_date, event_type, count(*) AS events,
  count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM normalized_events GROUP BY event_date, event_type"""


def active_users_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per event date and device type."""
    return m.active_users_by(_events(spark, data_dir), "event_date", "device_type")


ACTIVE_USERS_BY_DEVICE_SQL = """SELECT event_date, device_type, count(DISTINCT user_id) AS active_users
FROM normalized_events GROUP BY event_date, device_type"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: events, events loaded over a day late, greatest lag."""
    return m.late_arrival_report(_events(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = """SELECT event_date, count(*) AS events,
  count_if(epoch_us(ingest_ts) - epoch_us(event_ts_ts) > 86400000000) AS late_events,
  max((epoch_us(ingest_ts) - epoch_us(event_ts_ts)) / 1000000.0) AS max_lag_seconds
FROM normalized_events GROUP BY event_date"""


METRIC_TABLES = ("dau", "hau", "event_type", "revenue", "funnel")


def metric_frames(events: DataFrame) -> dict[str, DataFrame]:
    """The five daily metric tables, by name."""
    return {
        "dau": m.daily_active_users(events),
        "hau": m.hourly_active_users(events),
        "event_type": m.event_type_counts(events),
        "revenue": m.daily_revenue(events),
        "funnel": m.daily_funnel(events),
    }


def write_metrics(spark: SparkSession, events: DataFrame, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Replace the five metric tables under ``out_dir``; return (metric, rows).

    Each table is overwritten, so a rerun leaves no duplicate rows; pass
    ``mode="append"`` to keep a history of runs instead.  Row counts are
    observed during the writes.
    """
    tasks = {
        name: (lambda f=frame, n=name: write_counted(f, f"{out_dir}/{n}", mode=mode))
        for name, frame in metric_frames(events).items()
    }
    rows = run_concurrently(tasks)
    counts = [(name, rows[name]) for name in METRIC_TABLES]
    return spark.createDataFrame(counts, "metric string, rows bigint")


def compute_daily_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the DAU, HAU, event-type, revenue and funnel tables; report row counts."""
    out_dir = out_dir or run_folder(spark, "metrics")
    return write_metrics(spark, _events(spark, data_dir), out_dir)


COMPUTE_DAILY_METRICS_SQL = """SELECT 'dau' AS metric, count(DISTINCT event_date) AS rows FROM normalized_events
UNION ALL SELECT 'hau', count(*) FROM (SELECT DISTINCT event_date, event_hour FROM normalized_events)
UNION ALL SELECT 'event_type', count(*) FROM (SELECT DISTINCT event_date, event_type FROM normalized_events)
UNION ALL SELECT 'revenue', count(DISTINCT event_date) FROM normalized_events WHERE event_type = 'purchase'
UNION ALL SELECT 'funnel', count(DISTINCT event_date) FROM normalized_events WHERE event_type = 'search'"""
