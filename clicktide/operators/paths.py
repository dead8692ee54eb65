"""Frequent page paths: the page orders that many sessions share, and how often they sell."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.session import ensure_checkpoint_dir

ANY_LENGTH = 2**31 - 1


def session_walks(events: DataFrame) -> DataFrame:
    """One row per session: ``walk``, its pages before its first purchase in order, and whether it ``bought``.

    A session is a (session_id, user_id) pair.  Events without a session or a
    page are left out; a session without pages has an empty walk.
    """
    place = F.struct("event_ts_ts", "event_id")
    sessions = events.where(F.col("session_id").isNotNull()).groupBy("session_id", "user_id").agg(
        F.min(F.when(F.col("event_type") == "purchase", place)).alias("first"),
        F.collect_list(F.when(F.col("page").isNotNull(), F.struct(place.alias("place"), "page"))).alias("pages"),
    )
    before = F.filter("pages", lambda page: F.col("first").isNull() | (page["place"] < F.col("first")))
    return sessions.select(F.array_sort(before)["page"].alias("walk"), F.col("first").isNotNull().alias("bought"))


def _followers(walks: DataFrame, least: int, name: str) -> DataFrame:
    """Every path that at least ``least`` of the walks follow, with their number."""
    sequences = walks.select(F.transform("walk", lambda page: F.array(page)).alias("sequence")).persist()
    try:
        # Half a walk less keeps rounding from raising the limit by one.
        share = (least - 0.5) / max(sequences.count(), least)
        found = PrefixSpan(minSupport=share, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(sequences)
        return found.where(F.col("freq") >= least).select(F.flatten("sequence").alias("path"), F.col("freq").alias(name)).checkpoint()
    finally:
        sequences.unpersist()


def frequent_paths(events: DataFrame, least_sessions: int = 20, least_percent: int = 5) -> DataFrame:
    """Paths of any length that enough sessions follow: ``path``, ``sessions``, ``purchasing_sessions``.

    A session follows a path if its walk has these pages in this order, with or
    without others between.  Sessions that bought are counted by a second search
    in which their walks stand twice: it finds every path of the first one, and
    what its count exceeds the first by is the number of buyers.
    """
    ensure_checkpoint_dir(events.sparkSession)
    walks = session_walks(events).checkpoint()
    least = max(least_sessions, -(-walks.count() * least_percent // 100))
    walks = walks.where(F.size("walk") > 0)
    followed = _followers(walks, least, "sessions")
    doubled = _followers(walks.unionByName(walks.where("bought")), least, "weighted")
    return followed.join(doubled, "path").select("path", "sessions", (F.col("weighted") - F.col("sessions")).alias("purchasing_sessions"))
