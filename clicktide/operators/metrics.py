"""Daily metrics over normalized (or fact) events.

Every metric is one aggregation keyed on date (and hour or type).  Partial
aggregation runs before each shuffle, so a hot user or a busy hour only adds
rows to a map-side hash table, never to one reducer.  Distinct user counts are
exact: Spark plans them as an aggregate on (group, user) followed by a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FUNNEL_STAGES = ("search", "click", "play", "purchase")


def is_type(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def daily_active_users(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date").agg(F.count_distinct("user_id").alias("dau"))


def hourly_active_users(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "event_hour").agg(F.count_distinct("user_id").alias("hau"))


def event_type_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def daily_revenue(events: DataFrame) -> DataFrame:
    """Purchases (priced or not), revenue and mean amount per priced purchase."""
    return (
        events.where(is_type("purchase"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("total_purchase"),
            F.sum("prop_amount").cast("bigint").alias("total_revenue"),
            F.avg("prop_amount").alias("avg_revenue_per_purchase"),
        )
    )


def funnel_counts(events: DataFrame) -> DataFrame:
    """Per date, event counts of each funnel stage (0 when absent), one scan."""
    return (
        events.where(F.col("event_type").isin(*FUNNEL_STAGES))
        .groupBy("event_date")
        .agg(*[F.count_if(is_type(s)).alias(f"{s}_count") for s in FUNNEL_STAGES])
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Dates with a search; a later stage with no events is NULL, not 0."""
    counts = funnel_counts(events).where(F.col("search_count") > 0)
    return counts.select(
        "event_date",
        "search_count",
        *[F.nullif(F.col(f"{s}_count"), F.lit(0)).alias(f"{s}_count") for s in FUNNEL_STAGES[1:]],
    )


def funnel_conversion_rates(events: DataFrame) -> DataFrame:
    counts = funnel_counts(events).where(F.col("search_count") > 0)
    return counts.select(
        "event_date",
        F.col("search_count").alias("searches"),
        *[
            (F.col(f"{s}_count") / F.col("search_count")).alias(f"{s}_per_search")
            for s in FUNNEL_STAGES[1:]
        ],
    )


def event_type_share(events: DataFrame) -> DataFrame:
    """Each type's share of its date's events.

    The per-date total is a window over the small (date, type) aggregate, not
    over the events.
    """
    from pyspark.sql import Window

    counts = events.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy("event_date"))
    return counts.withColumn("share", F.col("events") / total)


def active_users_by(events: DataFrame, *keys: str, name: str = "active_users") -> DataFrame:
    return events.groupBy(*keys).agg(F.count_distinct("user_id").alias(name))


def late_arrival_report(events: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    lag = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts_ts")) / F.lit(1_000_000.0)
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag > late_after_seconds).alias("late_events"),
        F.max(lag).alias("max_lag_seconds"),
    )
