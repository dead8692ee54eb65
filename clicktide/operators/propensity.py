"""Purchase propensity: score sessions by how likely they are to end in a purchase.

A session is a (session_id, user_id) pair.  It is observed over its opening,
the first ``OPENING`` events, but never beyond the event before its first
purchase: counts per event type, distinct pages, time span, the hour it
started, the device and the plan.  A session that buys early is thus seen for
fewer events than most others, which must not give the label away.  So the
model learns from every session at each number of events after which it had
not bought yet, and sees only how a session differs from all those observed
for the same number of events, never that number itself.  A logistic
regression (Spark ML, trained on executors) learns from sessions that started
before a time cut and scores all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.session import ensure_checkpoint_dir

SESSION = ("session_id", "user_id")
COUNTED_TYPES = ("click", "search", "play", "pause", "signup", "logout")
OPENING = 5
CATEGORICAL = ("device_type", "user_plan")


def _count_type(event_type: str) -> Column:
    """Number of seen events of a type."""
    return F.size(F.filter("_seen", lambda event: event["event_type"] == event_type)).cast("double")


def session_features(events: DataFrame) -> DataFrame:
    """Each session after 0, 1, ... ``OPENING`` events, as far as it goes without a purchase.

    ``earlier_events`` is the number of events seen; the row with the most
    (``whole``) is the one to score.  ``share`` adds up to one per session.
    """
    events = events.where(F.col("session_id").isNotNull())
    place = F.row_number().over(Window.partitionBy(*SESSION).orderBy("event_ts_ts", "event_id"))
    opening = events.withColumn("_place", place).where(F.col("_place") <= OPENING)
    pos = F.col("_place")
    sessions = opening.groupBy(*SESSION).agg(
        F.min("event_ts_ts").alias("session_start"),
        F.min_by("device_type", pos).alias("device_type"),
        F.min_by("user_plan", pos).alias("user_plan"),
        F.min(F.when(F.col("event_type") == "purchase", pos)).alias("_bought"),
        F.array_sort(F.collect_list(F.struct("_place", "event_ts_ts", "event_type", "page"))).alias("_events"),
    )
    buyers = events.where(F.col("event_type") == "purchase").select(*SESSION).distinct().withColumn("_buys", F.lit(1))
    sessions = sessions.join(buyers, list(SESSION), "left").withColumns(
        {
            "purchased": F.when(F.col("_bought").isNotNull(), 1).otherwise(F.coalesce("_buys", F.lit(0))),
            "_most": F.coalesce(F.col("_bought") - 1, F.size("_events")),
            "start_hour": F.hour(F.convert_timezone(None, F.lit("UTC"), F.col("session_start"))).cast("double"),
            "device_type": F.coalesce("device_type", F.lit("unknown")),
            "user_plan": F.coalesce("user_plan", F.lit("unknown")),
        }
    )
    cuts = sessions.withColumn("_cut", F.explode(F.sequence(F.lit(0), "_most"))).withColumn("_seen", F.slice("_events", F.lit(1), F.col("_cut")))
    times = F.col("_seen.event_ts_ts")
    span = (F.unix_micros(F.array_max(times)) - F.unix_micros(F.array_min(times))) / F.lit(1_000_000.0)
    return cuts.select(
        *SESSION,
        "session_start",
        "purchased",
        "device_type",
        "user_plan",
        "start_hour",
        F.col("_cut").cast("double").alias("earlier_events"),
        (F.col("_cut") == F.col("_most")).alias("whole"),
        (1 / (F.col("_most") + 1)).alias("share"),
        *[_count_type(t).alias(f"n_{t}") for t in COUNTED_TYPES],
        F.size(F.array_compact(F.array_distinct("_seen.page"))).cast("double").alias("pages"),
        F.coalesce(span, F.lit(0.0)).alias("span_seconds"),
    )


# What grows with the number of events seen, and is compared among sessions with the same number.
GROWING = (*[f"n_{t}" for t in COUNTED_TYPES], "pages", "span_seconds")
NUMERIC = (*GROWING, "start_hour")


def against_peers(feats: DataFrame, peers: DataFrame) -> DataFrame:
    """``feats`` with growing features less their mean over ``peers`` seen for as many events."""
    means = peers.groupBy("earlier_events").agg(*[F.avg(c).alias(f"_{c}") for c in GROWING])
    joined = feats.join(means, "earlier_events", "left")
    return joined.withColumns({c: F.coalesce(F.col(c) - F.col(f"_{c}"), F.lit(0.0)) for c in GROWING}).drop(*[f"_{c}" for c in GROWING])


def propensity_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features", handleInvalid="keep"
    )
    model = LogisticRegression(featuresCol="features", labelCol="purchased", weightCol="share", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


@dataclass
class PropensityResult:
    scores: DataFrame
    cutoff: object


def score_sessions(events: DataFrame, model_path: str, train_fraction: float = 0.7) -> PropensityResult:
    """Train on sessions starting before the ``train_fraction`` time quantile; score all.

    The cut is an approximate quantile of session start times (one scalar on
    the Spark driver).  The fitted pipeline is saved to ``model_path`` and scoring
    uses the saved model, which carries coefficients but no training summary.
    Output: session key, start, label, split and propensity.
    """
    ensure_checkpoint_dir(events.sparkSession)
    feats = session_features(events).checkpoint()
    quantiles = feats.where("whole").select(F.unix_micros("session_start").alias("t")).approxQuantile("t", [train_fraction], 0.001)
    if not quantiles:  # no sessions, so there is nothing to learn and nothing to score
        nothing = [F.lit(None).cast("string").alias("split"), F.lit(None).cast("double").alias("propensity")]
        return PropensityResult(feats.where("whole").select(*SESSION, "session_start", "earlier_events", "purchased", *nothing), None)
    cutoff_us = quantiles[0]
    split = F.when(F.unix_micros("session_start") < F.lit(int(cutoff_us)), F.lit("train")).otherwise(F.lit("holdout"))
    feats = feats.withColumn("split", split)
    feats = against_peers(feats, feats.where(F.col("split") == "train"))
    fitted = propensity_pipeline().fit(feats.where(F.col("split") == "train"))
    fitted.write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(feats.where("whole")).select(
        *SESSION,
        "session_start",
        "earlier_events",
        "purchased",
        "split",
        vector_to_array("probability")[1].alias("propensity"),
    )
    return PropensityResult(scored, cutoff_us)
