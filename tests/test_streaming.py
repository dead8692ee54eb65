"""Streams: multi-batch results equal batch results; restarts neither lose nor repeat."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clicktide.model import EVENT_LOG_SCHEMA, NORMALIZED_SCHEMA
from clicktide.operators import quality as q
from clicktide.plans import streams
from clicktide.plans.incremental import current_quarantine, merge_into_clean
from clicktide.plans.layers import run_cleanse
from clicktide.sources.layout import CLEAN_COLUMNS, read_clean
from clicktide.sources.tables import event_log, landing_lines, normalized_events
from clicktide.streaming import jobs


def _split_into_files(df, folder, n, order_col):
    """Write ``df`` as ``n`` Parquet files ordered by ``order_col`` (arrival order)."""
    ranked = df.withColumn("_part", F.ntile(n).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, n + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(1, n + 1)]


def _stream_folder(spark, root, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(root)


def _clean_key(df):
    return sorted((r.event_id, r.ingest_ts, r.source_file, r.page, r.user_id) for r in df.select("event_id", "ingest_ts", "source_file", "page", "user_id").collect())


def test_streamed_clean_equals_batch_cleanse(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-src-")
    log = event_log(spark, sf001)
    _split_into_files(log, root, 5, F.col("ingest_ts").asc_nulls_first())
    out = tempfile.mkdtemp(prefix="stream-clean-")
    query = jobs.start_dedup_clean(_stream_folder(spark, root, EVENT_LOG_SCHEMA), f"{out}/clean", f"{out}/q", f"{out}/cp")
    query.awaitTermination()
    assert query.exception() is None
    batch_clean, _ = q.cleanse(log)
    assert _clean_key(read_clean(spark, f"{out}/clean")) == _clean_key(batch_clean)
    # A restart with nothing new changes nothing.
    again = jobs.start_dedup_clean(_stream_folder(spark, root, EVENT_LOG_SCHEMA), f"{out}/clean", f"{out}/q", f"{out}/cp")
    again.awaitTermination()
    assert _clean_key(read_clean(spark, f"{out}/clean")) == _clean_key(batch_clean)


def test_landing_stream_restart_loads_each_line_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-bronze-")
    first = streams.stream_landing_to_bronze(spark, sf001, out_dir=out).count()
    second = streams.stream_landing_to_bronze(spark, sf001, out_dir=out).count()
    non_blank = landing_lines(spark, sf001).where(~F.col("line").rlike(r"^\s*$")).count()
    assert first == second == non_blank


def test_landing_stream_files_arriving_in_batches(spark, sf001):
    root = tempfile.mkdtemp(prefix="landing-src-")
    lines = landing_lines(spark, sf001)
    _split_into_files(lines, root, 4, F.col("source_file"))
    out = tempfile.mkdtemp(prefix="landing-out-")
    src = _stream_folder(spark, root, lines.schema).select("source_file", "line")
    query = jobs.start_landing_to_bronze(src, f"{out}/bronze", f"{out}/cp")
    query.awaitTermination()
    from clicktide.sources.layout import read_bronze

    bronze = read_bronze(spark, f"{out}/bronze")
    assert bronze.count() == lines.where(~F.col("line").rlike(r"^\s*$")).count()
    assert bronze.select("ingest_ts").distinct().count() == 4


def test_streamed_hau_with_late_rows_in_later_batches(spark, sf001):
    root = tempfile.mkdtemp(prefix="hau-src-")
    ev = normalized_events(spark, sf001)
    # Arrival by ingest time, so late rows update hours already emitted.
    _split_into_files(ev, root, 4, F.col("ingest_ts"))
    out = tempfile.mkdtemp(prefix="hau-out-")
    query = jobs.start_hourly_active_users(_stream_folder(spark, root, NORMALIZED_SCHEMA), f"{out}/hau", f"{out}/cp")
    query.awaitTermination()
    got = {(r.event_date, r.event_hour): r.hau for r in spark.read.parquet(f"{out}/hau").collect()}
    want = {
        (r.event_date, r.event_hour): r.hau
        for r in ev.groupBy("event_date", "event_hour").agg(F.countDistinct("user_id").alias("hau")).collect()
    }
    assert got == want


def test_streamed_sessions_merge_across_batches(spark):
    # Made-up events for the test: a gap bridged by a late row; a gap of exactly 30 minutes; one a microsecond longer.
    base = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
    cols = "event_id string, user_id string, event_ts_ts timestamp"
    first = [("a1", "u", base), ("a2", "u", base + dt.timedelta(minutes=50)), ("b1", "v", base), ("c1", "w", base)]
    late = [("a3", "u", base + dt.timedelta(minutes=25)), ("b2", "v", base + dt.timedelta(minutes=30))]
    late.append(("c2", "w", base + dt.timedelta(minutes=30, microseconds=1)))
    root = tempfile.mkdtemp(prefix="sess-src-")
    spark.createDataFrame(first, cols).coalesce(1).write.parquet(f"{root}/p1")
    spark.createDataFrame(late, cols).coalesce(1).write.parquet(f"{root}/p2")
    out = tempfile.mkdtemp(prefix="sess-out-")
    schema = spark.createDataFrame([], cols).schema
    query = jobs.start_session_windows(_stream_folder(spark, root, schema), f"{out}/s", f"{out}/cp")
    query.awaitTermination()
    got = sorted((r.user_id, r.events) for r in spark.read.parquet(f"{out}/s").collect())
    assert got == [("u", 3), ("v", 2), ("w", 1), ("w", 1)]


def test_event_type_windows_rewrite_only_the_dates_of_a_batch(spark, tmp_path):
    # Made-up events for the test: the second batch touches the second day only.
    day = [dt.datetime(2026, 3, n, 10, 5, tzinfo=dt.timezone.utc) for n in (2, 3)]
    cols = "event_type string, event_ts_ts timestamp"
    root, out = tmp_path / "src", tmp_path / "out"
    schema = spark.createDataFrame([], cols).schema

    def run(name, rows):
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(str(root / name))
        jobs.start_event_type_windows(_stream_folder(spark, str(root), schema), str(out / "w"), str(out / "cp")).awaitTermination()
        return {p.parent.name: p.name for p in (out / "w").rglob("*.parquet")}

    first = run("p1", [("click", day[0]), ("click", day[1]), ("play", day[1])])
    second = run("p2", [("click", day[1])])
    assert first["window_date=2026-03-02"] == second["window_date=2026-03-02"]
    assert first["window_date=2026-03-03"] != second["window_date=2026-03-03"]
    got = sorted((r.window_start.day, r.event_type, r.events) for r in spark.read.parquet(str(out / "w")).collect())
    assert got == [(2, "click", 1), (3, "click", 2), (3, "play", 1)]


def test_merge_empties_a_date_whose_only_event_turns_bad(spark, tmp_path):
    run1 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    run2 = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc)
    # Made-up events: 'solo' is the only event of 2026-03-05; its newer copy lacks a user.
    old = [
        ("solo", "2026-03-05T10:00:00Z", "u1", None, "click", None, None, None, None, None, run1, "f1"),
        ("keep", "2026-03-06T10:00:00Z", "u2", None, "click", None, None, None, None, None, run1, "f1"),
    ]
    new = [
        ("solo", "2026-03-05T10:00:00Z", None, None, "click", None, None, None, None, None, run2, "f2"),
        ("fresh", "2026-03-07T10:00:00Z", "u3", None, "play", None, None, None, None, None, run2, "f2"),
    ]
    clean_path, q_path = str(tmp_path / "clean"), str(tmp_path / "q")
    run_cleanse(spark.createDataFrame(old, EVENT_LOG_SCHEMA), clean_path, q_path)
    res = merge_into_clean(spark, spark.createDataFrame(new, EVENT_LOG_SCHEMA), clean_path, q_path, "r2")
    assert res.cleared_dates == 1
    merged = read_clean(spark, clean_path)
    assert sorted(r.event_id for r in merged.collect()) == ["fresh", "keep"]
    full, _ = q.cleanse(spark.createDataFrame(old + new, EVENT_LOG_SCHEMA))
    assert _clean_key(merged) == _clean_key(full)
    assert tuple(merged.columns) == CLEAN_COLUMNS
    # Replaying the same batch leaves the same tables.
    merge_into_clean(spark, spark.createDataFrame(new, EVENT_LOG_SCHEMA), clean_path, q_path, "r2")
    assert _clean_key(read_clean(spark, clean_path)) == _clean_key(full)


def test_merges_leave_the_quarantine_of_a_full_cleanse(spark, tmp_path):
    def event(event_id, user, day):
        loaded = dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
        return (event_id, "2026-03-05T10:00:00Z", user, None, "click", None, None, None, None, None, loaded, f"f{day}")

    # Made-up events; a missing user makes a copy bad.
    runs = [
        [event("mended", None, 10), event("bad", None, 10), event("good", "u1", 10), event(None, "u1", 10)],
        [event("mended", "u2", 11), event("bad", "u3", 9), event("good", None, 11), event(None, "u1", 11)],
        [event("bad", None, 12), event("good", None, 11)],
    ]
    clean_path, q_path = str(tmp_path / "clean"), str(tmp_path / "q")
    run_cleanse(spark.createDataFrame(runs[0], EVENT_LOG_SCHEMA), clean_path, q_path, run_id="r0")
    stored = []
    for i in (1, 1, 2):
        stored.append(merge_into_clean(spark, spark.createDataFrame(runs[i], EVENT_LOG_SCHEMA), clean_path, q_path, f"r{i}").quarantined)
    assert stored == [2, 2, 1]  # a retry writes the same rejects; stored ones aren't written again
    clean, quarantine = q.cleanse(spark.createDataFrame(sum(runs, []), EVENT_LOG_SCHEMA))
    assert _clean_key(read_clean(spark, clean_path)) == _clean_key(clean)

    def key(df):
        return sorted((r.event_id or "", r.ingest_ts, r.source_file) for r in df.collect())

    assert key(current_quarantine(spark, clean_path, q_path)) == key(quarantine)
