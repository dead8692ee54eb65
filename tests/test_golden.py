"""Hand-written events through cleanse, star and metrics, with known answers.

The fifteen rows below are made up for the test: two ingest runs, a
redelivered purchase, a late offset timestamp, and one row per rejection rule.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktide.model import EVENT_LOG_SCHEMA
from clicktide.operators import metrics as m
from clicktide.operators import quality as q
from clicktide.operators import shape, star
from clicktide.operators.dedup import latest_per_event

RUN1 = dt.datetime(2025, 11, 25, tzinfo=dt.timezone.utc)
RUN2 = dt.datetime(2025, 11, 26, tzinfo=dt.timezone.utc)
D23, D24 = dt.date(2025, 11, 23), dt.date(2025, 11, 24)

GOLDEN = [
    (RUN1, "e1", "2025-11-23T09:00:00+00:00", "u1", "search", None),
    (RUN1, "e2", "2025-11-23T09:05:00.123456+00:00", "u1", "click", None),
    (RUN1, "e3", "2025-11-23T10:00:00+00:00", "u1", "purchase", "100"),
    (RUN2, "e3", "2025-11-23T10:00:00+00:00", "u1", "purchase", "300"),
    (RUN1, "e4", "2025-11-23T10:30:00+00:00", "u2", "purchase", None),
    (RUN1, "e5", "2025-11-24T01:00:00+05:30", "u2", "purchase", "500"),
    (RUN1, "e6", "2025-11-24T08:00:00+00:00", "u3", "play", None),
    (RUN1, "e7", "not-a-timestamp", "u3", "click", None),
    (RUN1, "e8", "2025-11-24T08:10:00+00:00", None, "click", None),
    (RUN1, "e9", "2025-11-24T08:20:00+00:00", "u3", "Click", None),
    (RUN1, "e10", "2025-11-24T08:30:00+00:00", "u3", None, None),
    (RUN1, None, "2025-11-24T08:40:00+00:00", "u3", "logout", None),
    (RUN1, None, "2025-11-24T08:50:00+00:00", "u3", "logout", None),
    (RUN1, "e11", "2025-11-24T09:00:00+00:00", "u4", "signup", None),
    (RUN2, "e11", "2025-11-24T09:00:00+00:00", None, "signup", None),
]


def golden_log(spark):
    rows = []
    for run, eid, ts, user, etype, amount in GOLDEN:
        props = {"amount": amount} if amount is not None else None
        rows.append((eid, ts, user, None, etype, None, None, None, props, None, run, "batch_" + run.strftime("%d")))
    return spark.createDataFrame(rows, EVENT_LOG_SCHEMA)


@pytest.fixture(params=["UTC", "Asia/Kolkata"])
def session_zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_row_accounting(spark, session_zone):
    acc = q.row_accounting(golden_log(spark)).first()
    assert (acc.bronze_rows, acc.clean_rows, acc.quarantined_rows, acc.superseded_rows) == (15, 6, 7, 2)
    clean, quarantine = q.cleanse(golden_log(spark))
    reasons = {(r.event_id, tuple(r.reasons)) for r in quarantine.collect()}
    assert reasons == {
        ("e7", ("bad_timestamp",)),
        ("e8", ("missing_user_id",)),
        ("e9", ("bad_event_type",)),
        ("e10", ("bad_event_type",)),
        (None, ("missing_event_id",)),
        ("e11", ("missing_user_id",)),
    }
    assert quarantine.count() == 7
    assert sorted(r.event_id for r in clean.collect()) == ["e1", "e2", "e3", "e4", "e5", "e6"]


def _normalized(spark):
    clean, _ = q.cleanse(golden_log(spark))
    return shape.normalize_events(clean)


def test_metrics(spark, session_zone):
    ev = _normalized(spark)
    assert {(r.event_date, r.dau) for r in m.daily_active_users(ev).collect()} == {(D23, 2), (D24, 1)}
    assert {tuple(r) for r in m.hourly_active_users(ev).collect()} == {
        (D23, 9, 1), (D23, 10, 2), (D23, 19, 1), (D24, 8, 1)
    }
    assert {tuple(r) for r in m.event_type_counts(ev).collect()} == {
        (D23, "search", 1), (D23, "click", 1), (D23, "purchase", 3), (D24, "play", 1)
    }
    assert [tuple(r) for r in m.daily_revenue(ev).collect()] == [(D23, 3, 800, 400.0)]
    assert [tuple(r) for r in m.daily_funnel(ev).collect()] == [(D23, 1, 1, None, 3)]


def test_star(spark, session_zone):
    ev = _normalized(spark)
    fact = star.fact_events(ev)
    assert fact.count() == 6
    assert star.dim_user(ev).count() == 3
    assert [tuple(r) for r in star.dim_device(ev).collect()] == [(None, None, None)]
    assert [tuple(r) for r in star.dim_geo(ev).collect()] == [(None, None, None)]
    times = {(r.event_date, r.event_hour): r.day_of_week for r in star.dim_time(ev).collect()}
    assert len(times) == 4
    assert {d: w for (d, _), w in times.items()} == {D23: 1, D24: 2}


def test_tie_break_does_not_depend_on_partitioning(spark):
    # Made-up copies: same id, run and file, different payloads.
    rows = [
        ("x", "2025-11-23T09:00:00Z", "u1", None, "click", page, None, None, None, None, RUN1, "f")
        for page in ("home", "cart", None, "video_page")
    ]
    df = spark.createDataFrame(rows * 3, EVENT_LOG_SCHEMA)
    winners = set()
    for n in (1, 3, 7):
        winners.add(tuple(latest_per_event(df.repartition(n)).first()))
    assert len(winners) == 1


def test_dedup_is_idempotent(spark, sf001):
    from clicktide.sources.tables import event_log

    once = latest_per_event(event_log(spark, sf001))
    twice = latest_per_event(once)
    key = ["event_id", "ingest_ts", "source_file", "event_ts", "user_id", "page"]
    assert once.select(*key).exceptAll(twice.select(*key)).count() == 0
    assert once.count() == twice.count()


def test_null_ingest_ts_copy_loses(spark):
    rows = [
        ("a", "2025-11-23T09:00:00Z", "u1", None, "click", "old", None, None, None, None, None, "f1"),
        ("a", "2025-11-23T09:00:00Z", "u1", None, "click", "dated", None, None, None, None, RUN1, "f0"),
    ]
    assert latest_per_event(spark.createDataFrame(rows, EVENT_LOG_SCHEMA)).first().page == "dated"


def test_same_event_on_two_dates_is_one_clean_row(spark):
    rows = [
        ("a", "2025-11-23T09:00:00Z", "u1", None, "click", None, None, None, None, None, RUN1, "f1"),
        ("a", "2025-11-24T09:00:00Z", "u1", None, "click", None, None, None, None, None, RUN2, "f2"),
    ]
    clean, _ = q.cleanse(spark.createDataFrame(rows, EVENT_LOG_SCHEMA))
    assert [r.event_date for r in clean.collect()] == [D24]


def test_edge_values(spark):
    rows = [
        ("a", "2025-11-23T09:00:00Z", "", None, "purchase", None, None, None, {"amount": "12.7"}, None, RUN1, "f"),
        ("b", "2025-11-23T09:00:00Z", "u", None, "purchase", None, None, None, {"amount": "abc"}, None, RUN1, "f"),
        ("c", "2025-11-23T09:00:00Z", "u", None, "purchase", None, None, None, {"amount": "3000000000"}, None, RUN1, "f"),
        ("d", "2024", "u", None, "click", None, None, None, None, None, RUN1, "f"),
        ("e", "12:30:00", "u", None, "click", None, None, None, None, None, RUN1, "f"),
    ]
    clean, quarantine = q.cleanse(spark.createDataFrame(rows, EVENT_LOG_SCHEMA))
    amounts = {r.event_id: r.prop_amount for r in shape.normalize_events(clean).collect()}
    assert amounts == {"a": 12, "b": None, "c": None}
    assert {r.event_id: list(r.reasons) for r in quarantine.collect()} == {
        "d": ["bad_timestamp"], "e": ["bad_timestamp"]
    }
    ev = shape.normalize_events(clean)
    assert m.daily_active_users(ev).first().dau == 2  # the empty user id counts
    rev = m.daily_revenue(ev.where("event_id != 'a'")).first()
    assert (rev.total_purchase, rev.total_revenue, rev.avg_revenue_per_purchase) == (2, None, None)


def test_session_counts_for_20_21_41_events(spark):
    from clicktide.operators.sessions import sessionize_by_count

    base = dt.datetime(2025, 11, 23, tzinfo=dt.timezone.utc)
    rows = []
    for user, n in (("u20", 20), ("u21", 21), ("u41", 41)):
        rows += [(f"{user}-{i:03d}", user, base + dt.timedelta(minutes=i)) for i in range(n)]
    df = spark.createDataFrame(rows, "event_id string, user_id string, event_ts_ts timestamp")
    got = sessionize_by_count(df).groupBy("user_id").agg(F.countDistinct("session_no").alias("s"))
    assert {r.user_id: r.s for r in got.collect()} == {"u20": 1, "u21": 2, "u41": 3}


def test_empty_input_gives_full_schemas(spark, tmp_path):
    from clicktide.plans.layers import run_cleanse
    from clicktide.sources.layout import CLEAN_COLUMNS, read_clean, read_quarantine

    empty = spark.createDataFrame([], EVENT_LOG_SCHEMA)
    res = run_cleanse(empty, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert res.quarantined == 0 and res.clean == 0
    clean = read_clean(spark, str(tmp_path / "clean"))
    assert clean.count() == 0 and tuple(clean.columns) == CLEAN_COLUMNS
    assert read_quarantine(spark, str(tmp_path / "quarantine")).count() == 0


def test_dimension_joins_give_the_same_fact(spark, odd_dir):
    from clicktide.sources.tables import normalized_events

    ev = normalized_events(spark, odd_dir)
    dims = star.dimensions(ev)
    joined = star.fact_from_dimension_joins(ev, dims)
    direct = star.fact_events(ev)
    key = ["event_id", "year", "month", "day_of_month", "day_of_week", "device_type", "geo_city"]
    assert joined.count() == direct.count() == ev.count()
    assert sorted(map(tuple, joined.select(*key).collect()), key=repr) == sorted(
        map(tuple, direct.select(*key).collect()), key=repr
    )
    assert {r.dimension: r.orphan_rows for r in star.orphan_keys(direct, dims).collect()} == {
        "dim_user": 0, "dim_device": 0, "dim_geo": 0, "dim_time": 0
    }
    # A dimension missing a key is reported.
    partial = dict(dims, dim_user=dims["dim_user"].where("user_id != 'user_0'"))
    assert {r.dimension: r.orphan_rows for r in star.orphan_keys(direct, partial).collect()}["dim_user"] > 0
