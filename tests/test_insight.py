"""Approximate, sampling, graph and model queries against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.operators import sampling
from clicktide.operators.sampling import sample_size, stratified_sample
from clicktide.operators.sequence import ordered_scan
from clicktide.sources.tables import normalized_events


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_sample_sizes_and_repeatability(spark, data_dir):
    events = normalized_events(spark, data_dir)
    a = stratified_sample(events, "event_type", 0.01, seed=7)
    b = stratified_sample(events, "event_type", 0.01, seed=7)
    c = stratified_sample(events, "event_type", 0.01, seed=8)
    sizes = {r.event_type: r["count"] for r in events.groupBy("event_type").count().collect()}
    got = Counter(r.event_type for r in a.select("event_type").collect())
    assert got == Counter({t: sample_size(n, 0.01) for t, n in sizes.items()})
    ids_a = {r.event_id for r in a.select("event_id").collect()}
    assert ids_a == {r.event_id for r in b.select("event_id").collect()}
    assert ids_a != {r.event_id for r in c.select("event_id").collect()}
    # Sampled rows are unchanged input rows.
    assert a.exceptAll(events).count() == 0
    assert a.columns == events.columns


def test_sample_exact_for_tiny_and_large_fraction(spark):
    # Made-up rows for the test: one stratum of 3 rows, one of 250.
    rows = [(f"a{i}", "x") for i in range(3)] + [(f"b{i}", "y") for i in range(250)]
    df = spark.createDataFrame(rows, "event_id string, kind string")
    for frac in (0.01, 0.5, 1.0):
        got = Counter(r.kind for r in stratified_sample(df, "kind", frac, seed=1).collect())
        assert got == Counter({"x": sample_size(3, frac), "y": sample_size(250, frac)})


def _brute_pagerank(edges: dict[tuple[str, str], int], d: float = 0.85) -> dict[str, float]:
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = defaultdict(float)
    for (a, b), w in edges.items():
        out[a] += w
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w / out[a]
    for a in nodes:
        if out[a] == 0:
            m[:, idx[a]] = 1.0 / n
    g = d * m + (1 - d) / n * np.ones((n, n))
    vals, vecs = np.linalg.eig(g)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    v = v / v.sum()
    return {p: v[idx[p]] for p in nodes}


def test_page_rank_with_dangling_page(spark):
    from clicktide.operators.graph import pagerank

    # Made-up graph for the test: 'c' has no outgoing edge.
    edges = {("a", "b"): 2, ("b", "a"): 1, ("b", "c"): 3, ("a", "a"): 1}
    df = spark.createDataFrame([(a, b, float(w)) for (a, b), w in edges.items()], "src string, dst string, w double")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    want = _brute_pagerank(edges)
    for p in want:
        assert math.isclose(got[p], want[p], rel_tol=1e-9)


def _made_up_sessions(spark, signal: bool, sessions: int = 400):
    """Made-up sessions of 8 events; with a signal, those that open with searches buy later."""
    searcher = "pmod(xxhash64(s), 2) = 0"
    buyer = searcher if signal else "pmod(xxhash64(s, 7), 2) = 0"
    kind = f"CASE WHEN n = 6 AND {buyer} THEN 'purchase' WHEN n < 5 AND {searcher} THEN 'search' ELSE 'click' END"
    return spark.range(sessions * 8).selectExpr("id DIV 8 AS s", "id % 8 AS n").selectExpr(
        "s", "n",
        "concat('s', s) AS session_id", "concat('u', s) AS user_id", "concat(s, '-', n) AS event_id", f"{kind} AS event_type",
        "timestamp_seconds(1772500000 + s * 1000 + n * 10) AS event_ts_ts", "'home' AS page", "'mobile' AS device_type", "'free' AS user_plan",
    )


@pytest.mark.parametrize("signal", [True, False])
def test_propensity_finds_a_signal_only_where_there_is_one(spark, signal, tmp_path):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from clicktide.operators.propensity import score_sessions

    scores = score_sessions(_made_up_sessions(spark, signal), str(tmp_path / "model")).scores
    assert scores.count() == 400
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="purchased").evaluate(
        scores.where("split = 'holdout'").selectExpr("propensity", "cast(purchased as double) AS purchased")
    )
    assert auc > 0.99 if signal else 0.3 < auc < 0.7


def test_early_purchases_do_not_give_themselves_away(spark, tmp_path):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from clicktide.operators.propensity import score_sessions

    # Made-up sessions: half of them buy, at any of their 8 events, whatever else they do.
    kind = "CASE WHEN pmod(xxhash64(s, 7), 16) = n THEN 'purchase' WHEN pmod(xxhash64(s, n), 2) = 0 THEN 'search' ELSE 'click' END"
    events = _made_up_sessions(spark, False, 2000).withColumn("event_type", F.expr(kind)).drop("s", "n")
    scores = score_sessions(events, str(tmp_path / "model")).scores
    assert scores.count() == 2000
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="purchased").evaluate(
        scores.where("split = 'holdout'").selectExpr("propensity", "cast(purchased as double) AS purchased")
    )
    assert 0.4 < auc < 0.6


def test_sampled_rows_are_not_gathered_by_stratum(spark, sf0001, monkeypatch):
    scanned = []
    monkeypatch.setattr(sampling, "ordered_scan", lambda df, *options: scanned.append(df) or ordered_scan(df, *options))
    monkeypatch.setattr(type(spark.range(1)), "isEmpty", lambda df: True)
    # Sizes of tables say nothing here, as for tables too large to know.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stratified_sample(normalized_events(spark, sf0001), "event_type", 0.01)
        plan = scanned[0]._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
