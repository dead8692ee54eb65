"""Purchase outlook: after every event of a session, how likely a purchase still follows.

An event is described by itself and by all that the session did up to it, however
long it is: how often each type of event occurred, and the time passed.  A logistic
regression learns from the sessions that ended before a date and scores all events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.model import EVENT_TYPES
from clicktide.operators.sequence import running_totals
from clicktide.session import ensure_checkpoint_dir, run_folder

SESSION = ("session_id", "user_id")
CATEGORICAL = ("event_type", "page")
COUNTED = tuple(sorted(EVENT_TYPES))
NUMERIC = ("length", "seconds", *[f"n_{kind}" for kind in COUNTED], *[f"share_{kind}" for kind in COUNTED])


def described_events(events: DataFrame, held_from: dt.datetime) -> DataFrame:
    """Every event of a session with its features, ``held_out`` and ``purchase_follows``."""
    counted = {kind: F.coalesce(F.col("event_type") == kind, F.lit(False)).cast("int") for kind in COUNTED}
    narrow = events.where(F.col("session_id").isNotNull()).select(*SESSION, "event_id", "event_ts_ts", *CATEGORICAL)
    seen = running_totals(narrow, SESSION, ("event_ts_ts", "event_id"), {**counted, "events": F.lit(1)})
    seconds = (F.unix_micros("event_ts_ts") - F.unix_micros("_key_start")) / F.lit(1_000_000.0)
    return seen.select(
        "event_id",
        (F.col("_key_end") >= F.lit(held_from)).alias("held_out"),
        (F.col("_all_purchase") > F.col("_sum_purchase")).alias("purchase_follows"),
        *[F.coalesce(c, F.lit("none")).alias(c) for c in CATEGORICAL],
        F.log1p("_sum_events").alias("length"),
        F.log1p(seconds).alias("seconds"),
        *[F.log1p(f"_sum_{kind}").alias(f"n_{kind}") for kind in COUNTED],
        *[(F.col(f"_sum_{kind}") / F.col("_sum_events")).alias(f"share_{kind}") for kind in COUNTED],
    )


def purchase_outlook(events: DataFrame, held_from: dt.datetime) -> DataFrame:
    """Score each event of a session from 0 to 1: ``event_id``, ``held_out``, ``purchase_follows``, ``score``.

    Only sessions whose last event is before ``held_from`` teach the model.
    Without such sessions every score is 0.5.
    """
    ensure_checkpoint_dir(events.sparkSession)
    described = described_events(events, held_from).checkpoint()
    known = described.where(~F.col("held_out")).withColumn("label", F.col("purchase_follows").cast("double"))
    result = ("event_id", "held_out", "purchase_follows")
    if known.isEmpty():
        return described.select(*result, F.lit(0.5).alias("score"))
    stages = [
        *[StringIndexer(inputCol=c, outputCol=f"{c}_no", handleInvalid="keep") for c in CATEGORICAL],
        OneHotEncoder(inputCols=[f"{c}_no" for c in CATEGORICAL], outputCols=[f"{c}_is" for c in CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_is" for c in CATEGORICAL]], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]
    # A fitted model holds its training summary and with it the session, which can't be sent to
    # executors once it has observed a query.  A saved one holds only what scoring needs.
    saved = f"{run_folder(events.sparkSession, 'outlook')}/model"
    Pipeline(stages=stages).fit(known).save(saved)
    scored = PipelineModel.load(saved).transform(described)
    return scored.select(*result, vector_to_array("probability")[1].alias("score"))
