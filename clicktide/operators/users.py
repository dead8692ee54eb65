"""User-level analytics: profiles, plan history, cohorts, rolling activity, funnels.

Most of these reduce events to (user, date) pairs first: one aggregation,
combined map-side, after which a user holds at most one row per day, so even a
crawler user is small and windows over a user's pairs are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.sequence import ordered_scan

EVENT_ORDER = ("event_ts_ts", "event_id")


def active_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user_id, event_date) pairs."""
    return events.select("user_id", "event_date").distinct()


def with_first_date(pairs: DataFrame) -> DataFrame:
    """Pairs with each user's first active date (window over a user's few pairs)."""
    return pairs.withColumn("first_date", F.min("event_date").over(Window.partitionBy("user_id")))


def latest_user_profile(events: DataFrame) -> DataFrame:
    """Per user: attributes from the latest event carrying a plan, and the event count.

    One aggregation: ``max_by`` keeps, per map task, only the latest candidate
    row, so a hot user costs one buffer, not one task.
    """
    order = F.when(F.col("user_plan").isNotNull(), F.struct(*[F.col(c) for c in EVENT_ORDER]))
    profile = F.struct(
        F.col("user_plan"), F.col("user_signup_date"), F.col("referral_source"), F.col("event_ts_ts").alias("as_of")
    )
    return (
        events.groupBy("user_id")
        .agg(F.max_by(profile, order).alias("p"), F.count(F.lit(1)).alias("events"))
        .select(
            "user_id",
            F.col("p.user_plan").alias("user_plan"),
            F.col("p.user_signup_date").alias("user_signup_date"),
            F.col("p.referral_source").alias("referral_source"),
            F.col("p.as_of").alias("as_of"),
            "events",
        )
    )


def user_plan_history(events: DataFrame) -> DataFrame:
    """Periods in which a user's plan stayed the same, with validity bounds.

    A period starts at a user's first planned row and wherever the plan
    differs from the previous row's; ``valid_to`` is the next period's first
    time (NULL for the last period).
    """

    def plan_changes(cur, prev):
        return prev["user_plan"].isNull() | (cur["user_plan"] != prev["user_plan"])

    scanned = ordered_scan(
        events.where(F.col("user_plan").isNotNull()).select("user_id", "user_plan", *EVENT_ORDER),
        ["user_id"],
        EVENT_ORDER,
        carry=["user_plan", "event_ts_ts"],
        run_rule=plan_changes,
    )
    ends_period = F.col("_next_user_plan").isNotNull() & (F.col("_next_user_plan") != F.col("user_plan"))
    return (
        scanned.groupBy("user_id", "_run_no")
        .agg(
            F.first("user_plan").alias("user_plan"),
            F.min("event_ts_ts").alias("valid_from"),
            F.max(F.when(ends_period, F.col("_next_event_ts_ts"))).alias("valid_to"),
            F.count(F.lit(1)).alias("events"),
        )
        .select("user_id", "user_plan", "valid_from", "valid_to", "events")
    )


def new_vs_returning_users(events: DataFrame) -> DataFrame:
    pairs = with_first_date(active_pairs(events))
    return (
        pairs.groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if(F.col("event_date") == F.col("first_date")).alias("new_users"),
        )
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
    )


def retention_by_first_seen(events: DataFrame) -> DataFrame:
    """Per (cohort_date, day_offset): users of the cohort active that day, and cohort size."""
    pairs = with_first_date(active_pairs(events))
    counts = pairs.groupBy(
        F.col("first_date").alias("cohort_date"),
        F.datediff("event_date", "first_date").alias("day_offset"),
    ).agg(F.count(F.lit(1)).alias("active_users"))
    cohort = Window.partitionBy("cohort_date")
    return counts.withColumn(
        "cohort_users", F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(cohort)
    )


def rolling_active_users(events: DataFrame, days: int = 7, name: str = "wau") -> DataFrame:
    """Distinct users active in the ``days`` days ending on each event date.

    Each (user, date) pair is fanned out to the ``days`` dates whose window it
    falls in and counted distinctly; then dates absent from the input drop out.  Work is proportional to pairs x days, never to users x dates.
    """
    pairs = active_pairs(events)
    present = events.select("event_date").distinct()
    fanned = pairs.select(
        "user_id",
        F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", days - 1))).alias("window_end"),
    )
    counts = fanned.groupBy(F.col("window_end").alias("event_date")).agg(F.count_distinct("user_id").alias(name))
    return counts.join(present, "event_date", "left_semi")


def _position(prefix: str = "") -> Column:
    return F.struct(F.col("event_ts_ts").alias("ts"), F.col("event_id").alias("id"))


def ordered_user_funnel(events: DataFrame, stages: tuple[str, ...] = ("search", "click", "play", "purchase")) -> DataFrame:
    """Per date: users who did each stage after the previous one, in event order.

    For each (user, date) the earliest position of stage 1 is found, then the
    earliest stage-2 event after it, and so on.  Taking the earliest match at
    each step is optimal: any later ordered path could use it too.  Each step
    joins one stage's events to the positions reached so far and keeps the
    earliest, all on (user, date), so a step costs one scan and one join.
    """
    keys = ["user_id", "event_date"]

    def positions(stage: str) -> DataFrame:
        return events.where(F.col("event_type") == stage).select(*keys, _position().alias("pos"))

    result = positions(stages[0]).groupBy(*keys).agg(F.min("pos").alias("s0"))
    for i, stage in enumerate(stages[1:], start=1):
        later = positions(stage).select(F.col("user_id").alias("_user"), F.col("event_date").alias("_date"), "pos")
        follows = (F.col("user_id") == F.col("_user")) & (F.col("event_date") == F.col("_date")) & (F.col("pos") > F.col(f"s{i - 1}"))
        reached = [f"s{n}" for n in range(i)]
        result = result.join(later, follows, "left").groupBy(*keys, *reached).agg(F.min("pos").alias(f"s{i}"))
    names = ("searched", "clicked", "played", "purchased")
    return result.groupBy("event_date").agg(
        *[F.count(F.col(f"s{i}")).alias(names[i] if i < len(names) else f"stage_{i}") for i in range(len(stages))]
    )
