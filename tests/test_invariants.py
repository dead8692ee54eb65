"""Laws that tie the layers and metrics together."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clicktide.operators import metrics as m
from clicktide.operators import star
from clicktide.operators.dedup import latest_per_event
from clicktide.sources.tables import event_log, normalized_events


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def events(request, spark, data_root):
    return normalized_events(spark, f"{data_root}/{request.param}")


def test_fact_keeps_every_row(events):
    assert star.fact_events(events).count() == events.count()


def test_event_counts_sum_to_rows(events):
    total = m.event_type_counts(events).agg(F.sum("event_count")).first()[0]
    assert total == events.count()


def test_hau_bounds_dau(events):
    dau = {r.event_date: r.dau for r in m.daily_active_users(events).collect()}
    hau = defaultdict(list)
    for r in m.hourly_active_users(events).collect():
        hau[r.event_date].append(r.hau)
    for d, n in dau.items():
        assert max(hau[d]) <= n <= sum(hau[d])


def test_shares_sum_to_one(events):
    for r in m.event_type_share(events).groupBy("event_date").agg(F.sum("share").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-9


def test_wau_at_least_dau(events):
    from clicktide.operators.users import rolling_active_users

    dau = {r.event_date: r.dau for r in m.daily_active_users(events).collect()}
    for r in rolling_active_users(events).collect():
        assert r.wau >= dau[r.event_date]


def test_dedup_does_not_depend_on_partitioning(spark, sf001):
    log = event_log(spark, sf001)
    cols = ["event_id", "ingest_ts", "source_file", "event_ts", "user_id", "page", "event_type"]
    a = sorted((tuple(r) for r in latest_per_event(log).select(*cols).collect()), key=repr)
    b = sorted((tuple(r) for r in latest_per_event(log.repartition(13)).select(*cols).collect()), key=repr)
    assert a == b
