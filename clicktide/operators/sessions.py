"""Sessions: count-based and inactivity-based assignment, summaries, page paths.

Sequence work within a user or session runs on ``ordered_scan``, so a crawler
user with a third of all events is spread over many tasks.  Summaries are
plain aggregations, combined map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.eventtime import utc_date
from clicktide.operators.sequence import ordered_scan

EVENT_ORDER = ("event_ts_ts", "event_id")


def sessionize_by_count(events: DataFrame, size: int = 20, user: str = "user_id") -> DataFrame:
    """Each user's events 1..size form session 0, the next ``size`` session 1, and so on."""
    scanned = ordered_scan(events.select("event_id", user, *EVENT_ORDER[:1]), [user], EVENT_ORDER)
    return scanned.select(
        "event_id",
        user,
        F.col("_seq").alias("event_seq"),
        F.floor((F.col("_seq") - 1) / F.lit(size)).cast("int").alias("session_no"),
    )


def sessionize_by_inactivity(events: DataFrame, gap_seconds: int = 1800, user: str = "user_id") -> DataFrame:
    """A user's new session starts when an event follows the previous one by more than the gap.

    A gap of exactly ``gap_seconds`` stays in the session.
    """
    gap_us = gap_seconds * 1_000_000

    def new_session(cur, prev):
        return prev["event_ts_ts"].isNull() | (
            F.unix_micros(cur["event_ts_ts"]) - F.unix_micros(prev["event_ts_ts"]) > F.lit(gap_us)
        )

    scanned = ordered_scan(
        events.select("event_id", user, "event_ts_ts"),
        [user],
        EVENT_ORDER,
        run_rule=new_session,
        run_value="event_ts_ts",
    )
    return scanned.select(
        "event_id",
        user,
        F.col("_run_no").alias("session_no"),
        F.col("_run_value").alias("session_start"),
    )


def _revenue(events_type: str = "purchase"):
    return F.sum(F.when(F.col("event_type") == events_type, F.col("prop_amount")))


def session_summary(events: DataFrame) -> DataFrame:
    """Per (session_id, user_id): start, end, duration, events, purchases, revenue."""
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id", "user_id")
        .agg(
            F.min("event_ts_ts").alias("start_ts"),
            F.max("event_ts_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            _revenue().cast("bigint").alias("revenue"),
        )
        .withColumn(
            "duration_seconds",
            (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000.0),
        )
        .select("session_id", "user_id", "start_ts", "end_ts", "duration_seconds", "events", "purchases", "revenue")
    )


def user_daily_activity(events: DataFrame) -> DataFrame:
    """Per (user_id, event_date): events, distinct sessions, purchases, revenue."""
    return events.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        _revenue().cast("bigint").alias("revenue"),
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """One row per move between consecutive events of a session: (from_page, to_page)."""
    scanned = ordered_scan(
        events.where(F.col("session_id").isNotNull()).select("session_id", "page", *EVENT_ORDER),
        ["session_id"],
        EVENT_ORDER,
        carry=["page"],
    )
    return scanned.where(F.col("_seq") > 1).select(
        F.col("_prev_page").alias("from_page"), F.col("page").alias("to_page")
    )


def page_transition_counts(events: DataFrame) -> DataFrame:
    return page_transitions(events).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions")
    )


# Lower bounds of the classes of session length (events) and duration (seconds).
LENGTH_CLASSES = (1, 2, 6, 11, 21)
DURATION_CLASSES = (0, 60, 600, 3600, 86_400, 604_800)


def session_length_distribution(events: DataFrame) -> DataFrame:
    """Sessions per date of their first event, class of length and class of duration.

    A session is a (session_id, user_id) pair and counts once, also past midnight.
    """
    start, end = F.min("event_ts_ts"), F.max("event_ts_ts")
    sessions = events.where(F.col("session_id").isNotNull()).groupBy("session_id", "user_id").agg(
        utc_date(start).alias("session_date"), F.count(F.lit(1)).alias("events"), (F.unix_micros(end) - F.unix_micros(start)).alias("micros")
    )

    def least(value: Column, classes: tuple[int, ...], unit: int = 1) -> Column:
        return F.greatest(*[F.when(value >= bound * unit, bound) for bound in classes]).cast("int")

    return sessions.groupBy(
        "session_date",
        least(F.col("events"), LENGTH_CLASSES).alias("min_events"),
        least(F.col("micros"), DURATION_CLASSES, 1_000_000).alias("min_seconds"),
    ).agg(F.count(F.lit(1)).alias("sessions"))
