"""Commerce and content analytics: revenue splits, products, searches, videos.

All are aggregations keyed on small dimensions (date, product, plan, country,
device, referral source, query); partial aggregation before the shuffle keeps
hot users and busy days harmless.  Top-k per date uses ``row_number() <= k``,
which Spark plans with a partial per-task limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.text import QUERY_WHITESPACE, normalize_query
from clicktide.operators.asof import latest_before


def purchases(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == "purchase")


def revenue_by(events: DataFrame, *keys: str) -> DataFrame:
    """Per key: purchases, revenue (NULL if no amount) and distinct buyers."""
    return purchases(events).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("prop_amount").cast("bigint").alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
    )


def revenue_by_product(events: DataFrame) -> DataFrame:
    return (
        purchases(events)
        .groupBy("prop_product_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count("prop_amount").alias("priced_purchases"),
            F.sum("prop_amount").cast("bigint").alias("revenue"),
            F.avg("prop_amount").alias("avg_amount"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )


def top_k_per(df: DataFrame, group: str, order: list, k: int, rank: str = "rank") -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_products_by_revenue(events: DataFrame, k: int = 5) -> DataFrame:
    daily = (
        purchases(events)
        .where(F.col("prop_product_id").isNotNull() & F.col("prop_amount").isNotNull())
        .groupBy("event_date", "prop_product_id")
        .agg(F.sum("prop_amount").cast("bigint").alias("revenue"))
    )
    return top_k_per(daily, "event_date", [F.col("revenue").desc(), F.col("prop_product_id").asc()], k).select(
        "event_date", "rank", "prop_product_id", "revenue"
    )


def search_counts(events: DataFrame, by: tuple[str, ...] = ("event_date",)) -> DataFrame:
    """Searches per normalized query (and ``by`` keys).

    Raw texts are counted first (JVM, map-side combined); only the distinct
    raw texts go through normalization, and their counts are summed again.
    """
    raw = (
        events.where((F.col("event_type") == "search") & F.col("prop_search_query").isNotNull())
        .groupBy(*by, "prop_search_query")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        raw.withColumn("query", normalize_query("prop_search_query"))
        .where(F.col("query").isNotNull())
        .groupBy(*by, "query")
        .agg(F.sum("n").alias("searches"))
    )


def top_search_queries(events: DataFrame, k: int = 10) -> DataFrame:
    counts = search_counts(events)
    return top_k_per(counts, "event_date", [F.col("searches").desc(), F.col("query").asc()], k).select(
        "event_date", "rank", "query", "searches"
    )


def video_play_stats(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("event_type") == "play")
        .groupBy("prop_video_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("user_id").alias("viewers"),
            F.sum("prop_duration").cast("bigint").alias("total_duration"),
            F.avg("prop_duration").alias("avg_duration"),
        )
    )


def referral_attribution(events: DataFrame) -> DataFrame:
    is_purchase = F.col("event_type") == "purchase"
    return events.groupBy("referral_source").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("event_type") == "signup").alias("signups"),
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, F.col("prop_amount"))).cast("bigint").alias("revenue"),
    )


def hourly_volume_outliers(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Date-hour cells whose volume is over ``threshold`` population std-devs from the hour's mean.

    The grid of observed dates x 24 hours is built by exploding an hour
    sequence on the distinct dates (no cross join), so hours without events
    count as zero.  Everything after the first aggregation is date x hour sized.
    """
    counts = events.groupBy("event_date", "event_hour").agg(F.count(F.lit(1)).alias("events"))
    grid = events.select("event_date").distinct().select(
        "event_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("event_hour")
    )
    cells = grid.join(counts, ["event_date", "event_hour"], "left").withColumn(
        "events", F.coalesce("events", F.lit(0)).cast("bigint")
    )
    by_hour = Window.partitionBy("event_hour")
    stats = cells.withColumns(
        {"mean": F.avg("events").over(by_hour), "stddev": F.stddev_pop("events").over(by_hour)}
    )
    return (
        stats.where((F.col("stddev") > 0) & (F.abs(F.col("events") - F.col("mean")) > threshold * F.col("stddev")))
        .withColumn("z", (F.col("events") - F.col("mean")) / F.col("stddev"))
        .select("event_date", F.col("event_hour").cast("int").alias("event_hour"), "events", "mean", "stddev", "z")
    )


def search_revenue_attribution(events: DataFrame) -> DataFrame:
    """What each search query sells: a purchase counts for the last search before it in its session.

    Of equally late searches the greatest ``event_id`` counts.  Purchases without
    an earlier search, or without a session, count for the NULL query, so that
    purchases add up to all purchase rows.  Raw texts are kept until purchases
    are added up, and only then normalized.
    """
    is_purchase = F.col("event_type") == "purchase"
    searched = (F.col("event_type") == "search") & (F.trim("prop_search_query", F.lit(QUERY_WHITESPACE)) != "")
    columns = ["user_id", "session_id", "event_ts_ts", "event_id", "event_type", "prop_amount", "prop_search_query"]
    rows = events.select(*columns).where(is_purchase | searched)
    search = F.when(searched, F.struct("event_ts_ts", "event_id", "prop_search_query"))
    credited = latest_before(
        rows.where(F.col("session_id").isNotNull()).withColumn("search", search), ["user_id", "session_id"], "event_ts_ts", "search", "credit"
    )
    sales = credited.select("event_type", "user_id", "prop_amount", F.col("credit.prop_search_query").alias("text"))
    alone = rows.where(F.col("session_id").isNull()).select("event_type", "user_id", "prop_amount", F.lit(None).cast("string").alias("text"))
    by_buyer = sales.union(alone).where(is_purchase).groupBy("text", "user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("prop_amount").alias("revenue")
    )
    sold = by_buyer.withColumn("query", normalize_query("text")).groupBy("query").agg(
        F.lit(0).cast("long").alias("searches"),
        F.sum("purchases").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("revenue").alias("revenue"),
    )
    none = F.lit(0).cast("long")
    asked = search_counts(events, ()).select("query", "searches", none.alias("purchases"), none.alias("buyers"), F.lit(None).cast("long").alias("revenue"))
    return asked.union(sold).groupBy("query").agg(*[F.sum(c).alias(c) for c in ("searches", "purchases", "buyers", "revenue")])
