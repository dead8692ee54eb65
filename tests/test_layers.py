"""Written layer tables: contents equal the single-table queries; reruns replace them."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from clicktide.operators import metrics as m
from clicktide.operators import star
from clicktide.operators.dedup import latest_per_event
from clicktide.plans import layers, metrics, star as star_jobs
from clicktide.sources.layout import read_clean, read_normalized, read_quarantine
from clicktide.sources.tables import event_log, normalized_events


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_metric_tables_match_queries_and_reruns_replace(spark, sf001, tmp_path):
    out = str(tmp_path)
    first = {r.metric: r.rows for r in metrics.compute_daily_metrics(spark, sf001, out_dir=out).collect()}
    again = {r.metric: r.rows for r in metrics.compute_daily_metrics(spark, sf001, out_dir=out).collect()}
    assert first == again
    events = normalized_events(spark, sf001)
    for name, frame in metrics.metric_frames(events).items():
        table = spark.read.parquet(f"{out}/{name}").select(*frame.columns)
        assert _rows(table) == _rows(frame), name
        assert table.count() == first[name]


def test_star_tables_written(spark, sf001, tmp_path):
    out = str(tmp_path)
    star_jobs.build_star_schema(spark, sf001, out_dir=out)
    fact = star_jobs.build_star_schema(spark, sf001, out_dir=out)
    events = normalized_events(spark, sf001)
    assert fact.count() == events.count()
    for name, frame in star.dimensions(events).items():
        table = spark.read.parquet(f"{out}/{name}").select(*frame.columns)
        assert _rows(table) == _rows(frame), name


def test_silver_job_writes_all_snapshots_without_repeated_names(spark, sf001, tmp_path):
    out = str(tmp_path)
    normalized = layers.silver_layer_job(spark, sf001, out_dir=out)
    for table in ("clean", "props", "normalized"):
        cols = spark.read.parquet(f"{out}/{table}").columns
        assert len(cols) == len(set(c.lower() for c in cols)), table
    clean = read_clean(spark, f"{out}/clean")
    assert normalized.count() == clean.count()
    quarantine = read_quarantine(spark, f"{out}/quarantine")
    total = event_log(spark, sf001).count()
    superseded = total - clean.count() - quarantine.count()
    assert superseded >= 0
    assert quarantine.where(F.size("reasons") == 0).count() == 0


def test_cleanse_returns_quarantine_count(spark, sf001, tmp_path):
    res = layers.run_cleanse(event_log(spark, sf001), str(tmp_path / "c"), str(tmp_path / "q"))
    assert res.quarantined == read_quarantine(spark, str(tmp_path / "q")).count()
    assert res.clean == read_clean(spark, str(tmp_path / "c")).count()


def test_backfill_touches_only_late_dates(spark, sf001, tmp_path):
    import datetime as dt

    from clicktide.plans.incremental import BACKFILL_CUT, backfill_daily_active_users
    from clicktide.sources.storage import write_table

    events = normalized_events(spark, sf001)
    path = str(tmp_path / "dau")
    cut = F.lit(BACKFILL_CUT).cast("timestamp")
    before = m.daily_active_users(events.where(F.col("ingest_ts") < cut))
    write_table(before, path, partition_by=("event_date",))
    backfill_daily_active_users(events, path, BACKFILL_CUT)
    table = {r.event_date: r.dau for r in spark.read.parquet(path).collect()}
    full = {r.event_date: r.dau for r in m.daily_active_users(events).collect()}
    old = {r.event_date: r.dau for r in before.collect()}
    touched = {r.event_date for r in events.where(F.col("ingest_ts") >= cut).select("event_date").distinct().collect()}
    for d, n in table.items():
        assert n == (full[d] if d in touched else old[d])
    assert isinstance(BACKFILL_CUT, dt.datetime)


def test_tables_with_the_same_partitions_are_copied_without_a_shuffle(spark, sf0001, tmp_path, monkeypatch):
    shuffled = []
    hint = type(spark.range(1)).hint
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda df, name, *keys: shuffled.append(set(df.columns)) or hint(df, name, *keys))
    layers.run_silver(spark, event_log(spark, sf0001), f"{tmp_path}/silver")
    normalized = read_normalized(spark, f"{tmp_path}/silver/normalized")
    star_jobs.write_star(normalized, f"{tmp_path}/gold", balanced=False)
    # Only the clean table and the quarantine are put together by partition.
    assert len(shuffled) == 2 and all("device" in columns for columns in shuffled)
    assert spark.read.parquet(f"{tmp_path}/gold/fact_events").count() == normalized.count() > 0


def test_copies_are_compared_without_columns_for_each_field(spark, sf0001):
    plan = latest_per_event(event_log(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    # Only the sorted entries of the map need a column of their own.
    assert len(set(re.findall(r" AS (_w\d+)#", plan))) == 1
