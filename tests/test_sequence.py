"""The skew-tolerant ordered scan agrees with a plain per-key window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktide.operators.sequence import ordered_scan


def _events(spark, n=3000, hot_share=0.4, seed=1):
    # Made-up events for the test: one hot key holding 40% of rows, NULL keys and NULL pages.
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        r = rnd.random()
        user = "hot" if r < hot_share else (None if r < hot_share + 0.02 else f"u{rnd.randint(0, 30)}")
        ts = base + dt.timedelta(minutes=rnd.randint(0, 5000))
        rows.append((user, ts, f"e{i:05d}", rnd.choice(["a", "b", None])))
    return spark.createDataFrame(rows, "user_id string, ts timestamp, id string, page string")


def test_scan_matches_window_with_hot_key(spark):
    df = _events(spark)

    def rule(cur, prev):
        return prev["ts"].isNull() | (F.unix_seconds(cur["ts"]) - F.unix_seconds(prev["ts"]) > 1800)

    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        out = ordered_scan(df, ["user_id"], ["ts", "id"], carry=["page", "ts"], run_rule=rule, run_value="ts")
        w = Window.partitionBy("user_id").orderBy("ts", "id")
        ref = df.withColumns(
            {"seq": F.row_number().over(w), "pp": F.lag("page").over(w), "np": F.lead("page").over(w), "pts": F.lag("ts").over(w)}
        )
        ref = ref.withColumn("flag", F.col("pts").isNull() | (F.unix_seconds("ts") - F.unix_seconds("pts") > 1800))
        ref = ref.withColumn("run", F.sum(F.col("flag").cast("int")).over(w) - 1).withColumn(
            "rv", F.last(F.when(F.col("flag"), F.col("ts")), True).over(w)
        )
        joined = out.join(ref, "id")
        ok = (
            (F.col("_seq") == F.col("seq"))
            & F.col("_prev_page").eqNullSafe(F.col("pp"))
            & F.col("_next_page").eqNullSafe(F.col("np"))
            & (F.col("_run_no") == F.col("run"))
            & (F.col("_run_value") == F.col("rv"))
            & (F.col("_run_start") == F.col("flag"))
        )
        assert out.count() == df.count()
        assert joined.where(~ok).count() == 0
    spark.conf.unset("spark.sql.exchange.reuse")


def test_hot_key_is_spread_over_segments(spark):
    df = _events(spark, n=4000, hot_share=0.5)
    out = ordered_scan(df, ["user_id"], ["ts", "id"])
    per_task = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    # Before the join back, the hot key spans several range segments.
    from clicktide.operators.sequence import _segment

    segs = df.withColumn("_seg", _segment(df, "ts")).where("user_id = 'hot'").select("_seg").distinct().count()
    assert segs >= 3
    assert sum(r["count"] for r in per_task) == 4000
