"""Loads into a star schema, and pseudonyms."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from clicktide.operators import star as operators
from clicktide.operators.pseudonyms import pseudonymize
from clicktide.plans import shape, star
from clicktide.sources.tables import normalized_events


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_equal_a_full_rebuild_also_when_repeated(spark, data_root, tmp_path, folder):
    events = normalized_events(spark, f"{data_root}/{folder}")
    report = star.load_events_into_star(spark, f"{data_root}/{folder}", str(tmp_path)).collect()
    later = events.where(F.col("ingest_ts") >= F.lit(star.STAR_CUT).cast("timestamp"))
    assert later.count() > 0
    expected = {**operators.dimensions(events), "fact_events": operators.fact_events(events)}
    for repeated in (False, True):
        if repeated:
            assert sorted(star.load_into_star(later, str(tmp_path), "later").collect()) == sorted(report)
        tables = {name: star.read_loaded(spark, f"{tmp_path}/{name}", table.schema).select(*table.columns) for name, table in expected.items()}
        for name, table in expected.items():
            assert tables[name].exceptAll(table).count() == 0 and table.exceptAll(tables[name]).count() == 0, name
        assert all(row.orphan_rows == 0 for row in operators.orphan_keys(tables["fact_events"], tables).collect())


def test_loads_without_events_change_nothing(spark, sf0001, tmp_path):
    events = normalized_events(spark, sf0001)
    star.load_into_star(events, str(tmp_path), "first")
    report = star.load_into_star(events.limit(0), str(tmp_path), "second").collect()
    assert {(row.unmatched_events, row.members_added) for row in report} == {(0, 0)}


def test_pseudonyms_are_keyed_hashes(spark):
    texts = ["", " ", "a", "A", "é", "x" * 5000, "a", None]
    table = spark.createDataFrame([(text, 1) for text in texts], "user_id string, n int")
    found = pseudonymize(table, "made up for this test", {"user_id": "user_key"})
    key = hashlib.sha256(b"made up for this test").digest()
    expected = [None if t is None else hmac.new(key, f"user_id:{t}".encode(), "sha256").hexdigest() for t in texts]
    assert [(row.user_key, row.n) for row in found.collect()] == [(e, 1) for e in expected]
    plan = found._jdf.queryExecution().toString()
    assert key.hex() not in plan.lower() and bytes(b ^ 0x36 for b in key).hex() not in plan.lower()
    with pytest.raises(ValueError):
        pseudonymize(table, "", {"user_id": "user_key"})


def test_pseudonymized_events_keep_all_else(spark, odd_dir):
    events = normalized_events(spark, odd_dir)
    found = shape.pseudonymize_events(spark, odd_dir)
    ids, keys = ["event_id", "user_id", "session_id"], ["event_key", "user_key", "session_key"]
    rest = [c for c in found.columns if c not in keys]
    assert "geo_ip" not in rest and found.select(rest).exceptAll(events.select(rest)).count() == 0
    assert found.count() == events.count()
    for old, new in zip(ids, keys):
        assert found.select(new).distinct().count() == events.select(old).distinct().count()
    assert found.exceptAll(shape.pseudonymize_events(spark, odd_dir)).count() == 0
    other = shape.pseudonymize_events(spark, odd_dir, secret="another one").select("user_key").where("user_key is not null")
    assert found.join(other, "user_key").count() == 0
