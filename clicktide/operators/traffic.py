"""Traffic shape: bursts of activity that look automated rather than human.

A user's hourly volume is the number of their events in each (date, hour)
they were active.  A burst is an hour whose volume is both large in absolute
terms and far above that user's median active hour, the signature of a
crawler replaying pages under one id.  Volumes are aggregated first, so the
median is taken over at most one value per active hour of a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_user_volume(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "event_date", "event_hour").agg(F.count(F.lit(1)).alias("events"))


def crawler_bursts(events: DataFrame, min_events: int = 10, factor: float = 5.0) -> DataFrame:
    """User-hours with at least ``min_events`` events and over ``factor`` x the user's median hour."""
    volume = hourly_user_volume(events)
    medians = volume.groupBy("user_id").agg(F.median("events").alias("median_hourly_events"))
    return (
        volume.join(medians, "user_id")
        .where((F.col("events") >= min_events) & (F.col("events") > F.lit(factor) * F.col("median_hourly_events")))
        .withColumn("ratio", F.col("events") / F.col("median_hourly_events"))
        .select("user_id", "event_date", "event_hour", "events", "median_hourly_events", "ratio")
    )
