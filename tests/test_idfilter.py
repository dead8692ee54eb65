"""Joins and deduplication that shuffle only the rows they may concern."""

from __future__ import annotations

import datetime as dt

import pytest

from clicktide.operators import idfilter
from clicktide.operators.dedup import latest_per_event
from clicktide.operators.ingest import event_log_as_bronze
from clicktide.plans import compaction
from clicktide.sources.storage import write_table

SCHEMA = "event_id string, event_ts string, ingest_ts timestamp, source_file string"


@pytest.fixture
def events(spark):
    """Events made up for the test: ids 0 to 99, every tenth of them twice, and two rows without an id."""
    early, late = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    rows = [(str(i), "2026-03-01T00:00:00", early, "a") for i in range(100)]
    rows += [(str(i), "2026-03-02T00:00:00", late, "b") for i in range(0, 100, 10)]
    return spark.createDataFrame([*rows, (None, "x", early, "a"), (None, "x", early, "a")], SCHEMA)


def test_only_repeated_ids_are_compared_and_the_latest_copies_stay(events):
    copies, single = idfilter.part_by_filter(events, idfilter.repeated_ids(events))
    assert sorted(int(row.event_id) for row in copies.collect()) == sorted([*range(0, 100, 10)] * 2)
    assert single.count() == 92
    for together in (None, "source_file"):
        found = idfilter.latest_of_repeated(events, together)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, latest_per_event(events).collect()))


def test_rows_with_and_without_listed_ids(spark, events):
    ids = spark.createDataFrame([("0",), ("7",), ("other",), (None,)], "event_id string")
    bitmap = idfilter.id_filter(ids)
    assert sorted(row.event_id for row in idfilter.with_ids(events, ids, bitmap).collect()) == ["0", "0", "7"]
    rest = idfilter.without_ids(events, ids, bitmap, together="source_file")
    expected = events.where("event_id is null or event_id not in ('0', '7')")
    assert sorted(map(repr, rest.collect())) == sorted(map(repr, expected.collect()))


def test_compaction_leaves_rows_where_they_are_read(spark, tmp_path, monkeypatch):
    schema = "event_id string, event_ts string, user_id string, session_id string, event_type string, page string, " \
        "device struct<device_type:string,os:string,browser:string>, geo struct<country:string,region:string,city:string,ip:string>, " \
        "props map<string,string>, user_props struct<plan:string,signup_date:string,referral_source:string>, ingest_ts timestamp, source_file string"
    row = ("1", "2026-03-01T00:00:00", *[None] * 8, dt.datetime(2026, 3, 1), "a")
    for _ in range(2):
        write_table(event_log_as_bronze(spark.createDataFrame([row], schema)), f"{tmp_path}/bronze", mode="append", partition_by=compaction.PARTITION)
    plans = []
    monkeypatch.setattr(compaction, "replace_partitions", lambda df, *_: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    # As for a table so large that Spark doesn't expect the list of its partitions to be small.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        compaction.compact_bronze(spark, f"{tmp_path}/bronze", f"{tmp_path}/log")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "Exchange hashpartitioning" not in plans[0]
