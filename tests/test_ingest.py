"""Landing scans and bronze ingest against plain-Python parsing of the same lines."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktide.plans import landing, layers
from clicktide.sources.landing import extra_fields, parse_landing_lines
from clicktide.sources.tables import ingested_files, landing_lines
from tests.reference import is_blank, parse_event_ts, parse_line, same_text

SCALARS = ("event_id", "event_ts", "user_id", "session_id", "event_type", "page")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _lines(spark, data_dir):
    return [(r.source_file, r.line_no, r.line) for r in landing_lines(spark, data_dir).collect()]


def test_scan_json_declared(spark, data_dir):
    got = {(r.source_file, r.line_no): r for r in landing.scan_json_declared(spark, data_dir).collect()}
    lines = _lines(spark, data_dir)
    expected = {(f, n): l for f, n, l in lines if not is_blank(l)}
    assert got.keys() == expected.keys()
    for key, line in expected.items():
        row = got[key]
        obj = parse_line(line)
        if obj is None:
            assert row["_corrupt_record"] == line
            assert all(row[c] is None for c in SCALARS)
            continue
        assert row["_corrupt_record"] is None
        for c in SCALARS:
            assert same_text(row[c], obj.get(c)), (c, line)
        props = obj.get("props")
        if props is None:
            assert row["props"] is None
        else:
            assert row["props"].keys() == props.keys()
            assert all(same_text(row["props"][k], v) for k, v in props.items())
        for struct, fields in (("device", ("device_type", "os", "browser")), ("geo", ("country", "region", "city", "ip"))):
            src = obj.get(struct)
            if src is None:
                assert row[struct] is None
            else:
                assert [row[struct][f] for f in fields] == [src.get(f) for f in fields]


# Made-up landing lines for the test: objects with odd fields, then lines that aren't one object.
ODD_OBJECTS = {
    '{"event_id":"a","props":{"amount":1234.70,"duration":1e3,"product_id":12345678901234567890.12345678901234567890}}': (
        "a",
        {"amount": "1234.70", "duration": "1e3", "product_id": "12345678901234567890.12345678901234567890"},
    ),
    '{"event_id":"b","device":"mobile"}': ("b", None),
    '{"event_id":"c \\"5, 6\\" 7","props":{"n":-5}}': ('c "5, 6" 7', {"n": "-5"}),
    '{"event_id":"long","props":{"q":"' + "7 up " * 500_000 + '","n":1.50}}': ("long", {"q": "7 up " * 500_000, "n": "1.50"}),
    "{}": (None, None),
}
NO_OBJECTS = ['{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1}]', "{'a':1}", "null", "5", '[{"event_id":"q"}]', '{"a":01}', "{broken"]


def test_odd_landing_lines(spark):
    texts = [*ODD_OBJECTS, *NO_OBJECTS]
    lines = spark.createDataFrame([("f", n, line) for n, line in enumerate(texts)], "source_file string, line_no long, line string")
    rows = {texts[r.line_no]: r for r in parse_landing_lines(lines).collect()}
    for line, expected in ODD_OBJECTS.items():
        assert (rows[line].event_id, rows[line].props, rows[line]["_corrupt_record"]) == (*expected, None)
    for line in NO_OBJECTS:
        assert rows[line]["_corrupt_record"] == line and rows[line].event_id is None
    health = landing.landing_health(lines, spark.createDataFrame([], "source_file string")).first()
    assert (health.events, health.malformed_lines) == (len(ODD_OBJECTS), len(NO_OBJECTS))


def test_extra_fields(spark):
    # Made-up lines for the test.
    texts = ['{"event_id":"a","v":2.0,"Page":null,"EVENT_ID":"x","o":{"k":[1,"2"]},"s":"{7","t":true}', '{"event_id":"b"}', "{broken"]
    lines = spark.createDataFrame([(line,) for line in texts], "line string")
    got = [r.e for r in lines.select(extra_fields().alias("e")).collect()]
    assert got == [{"v": "2.0", "EVENT_ID": "x", "o": '{"k":[1,"2"]}', "s": "{7", "t": "true"}, {}, None]


def test_open_and_fixed_ingest_agree(spark, data_dir, tmp_path):
    fixed = layers.ingest_landing_to_bronze(spark, data_dir, out_dir=str(tmp_path / "fixed"))
    opened = layers.ingest_inferred_to_bronze(spark, data_dir, out_dir=str(tmp_path / "open"))
    again = layers.read_bronze(spark, str(tmp_path / "open/bronze"))
    rows = [Counter(str(r) for r in df.drop("ingest_ts", "extra_fields").collect()) for df in (fixed, opened, again)]
    assert rows[0] == rows[1] == rows[2]
    assert opened.where("_corrupt_record is null and extra_fields is null").count() == 0


def test_ingest_landing_to_bronze(spark, data_dir):
    bronze = layers.ingest_landing_to_bronze(spark, data_dir).collect()
    lines = [l for _, _, l in _lines(spark, data_dir) if not is_blank(l)]
    assert len(bronze) == len(lines)
    assert len({r.ingest_ts for r in bronze}) == 1
    assert Counter(r.source_file for r in bronze) == Counter(
        f for f, _, l in _lines(spark, data_dir) if not is_blank(l)
    )
    for r in bronze:
        want = parse_event_ts(r.event_ts)
        assert r.event_ts_ts == want
        assert r.event_date == (want.date() if want else None)
        assert r.event_hour == (want.hour if want else None)
    assert sum(1 for r in bronze if r["_corrupt_record"] is not None) == sum(
        1 for l in lines if parse_line(l) is None
    )


def test_ingest_strict_mode_fails_on_bad_time(spark):
    from clicktide.operators.ingest import to_bronze

    # Made-up landing lines for the test: one good, one with junk event time.
    lines = spark.createDataFrame(
        [("f1", 1, '{"event_id":"a","event_ts":"2026-03-05T01:00:00Z"}'), ("f1", 2, '{"event_id":"b","event_ts":"2026"}')],
        "source_file string, line_no long, line string",
    )
    parsed = parse_landing_lines(lines)
    assert to_bronze(parsed, F.current_timestamp()).count() == 2
    with pytest.raises(Exception):
        to_bronze(parsed, F.current_timestamp(), strict=True).collect()


def test_resume_loads_each_file_once(spark, data_dir):
    out = tempfile.mkdtemp(prefix="resume-")
    first = layers.ingest_resume_after_stop(spark, data_dir, out_dir=out).collect()
    committed = {r.source_file for r in ingested_files(spark, data_dir).collect()}
    pending = [(f, l) for f, _, l in _lines(spark, data_dir) if f not in committed and not is_blank(l)]
    assert len(first) == len(pending)
    assert Counter(r.source_file for r in first) == Counter(f for f, _ in pending)
    latest = max(r.ingest_ts for r in ingested_files(spark, data_dir).collect())
    assert all(r.ingest_ts > latest for r in first)
    second = layers.ingest_resume_after_stop(spark, data_dir, out_dir=out).collect()
    assert second == []


def test_resume_after_stop_before_the_commit(spark, data_dir):
    out = tempfile.mkdtemp(prefix="stopped-")
    lines, seed = landing_lines(spark, data_dir), ingested_files(spark, data_dir)
    # A run that loaded bronze but stopped before its commit: its log goes elsewhere.
    first = layers.ingest_lines(spark, lines, f"{out}/bronze", f"{out}/unused_commit_log", committed=seed)
    again = layers.ingest_lines(spark, lines, f"{out}/bronze", f"{out}/commit_log", committed=seed)
    assert again.rows == first.rows > 0
    assert again.ingest_ts > first.ingest_ts
    assert layers.read_committed_bronze(spark, f"{out}/bronze", f"{out}/commit_log").count() == first.rows


def test_no_line_is_lost_after_a_stopped_append(spark, tmp_path):
    # Made-up landing lines for the test; the first run got only half of the second file into bronze.
    line = '{"event_id":"%s","event_ts":"2026-03-0%dT01:00:00Z"}'
    rows = [(f"f{i}", k, line % (f"{i}-{k}", 1 + k % 5)) for i in range(3) for k in range(10)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    bronze, log = str(tmp_path / "bronze"), str(tmp_path / "log")
    layers.ingest_lines(spark, lines.where("source_file = 'f0'"), bronze, log)
    layers.ingest_lines(spark, lines.where("source_file = 'f1' and line_no < 5"), bronze, str(tmp_path / "lost"))
    files = {path for path in (tmp_path / "bronze").rglob("*.parquet")}
    for expected in (20, 0):
        assert layers.ingest_lines(spark, lines, bronze, log).rows == expected
        found = layers.read_committed_bronze(spark, bronze, log)
        assert sorted(r.event_id for r in found.collect()) == sorted(f"{i}-{k}" for i in range(3) for k in range(10))
    assert files <= {path for path in (tmp_path / "bronze").rglob("*.parquet")}


def test_every_run_commits_the_files_it_loads(spark, tmp_path):
    # Made-up landing files for the test: each run finds one more.
    line = '{"event_id":"%s","event_ts":"2026-03-05T01:00:00Z"}'
    for n in range(1, 4):
        rows = [(f"f{i}", k, line % f"{i}-{k}") for i in range(n) for k in range(3)]
        lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
        done = layers.ingest_lines(spark, lines, str(tmp_path / "bronze"), str(tmp_path / "log"))
        assert (done.rows, done.files) == (3, 1)
        log = spark.read.parquet(str(tmp_path / "log")).select("source_file").collect()
        assert sorted(r.source_file for r in log) == [f"f{i}" for i in range(n)]
    assert layers.read_bronze(spark, str(tmp_path / "bronze")).select("event_id").distinct().count() == 9
    assert layers.read_bronze(spark, str(tmp_path / "bronze")).count() == 9


def test_export_round_trip(spark, data_dir):
    from clicktide.sources.tables import event_log

    out = tempfile.mkdtemp(prefix="export-")
    back = landing.export_events_to_landing(spark, data_dir, out_dir=out)
    src = event_log(spark, data_dir).collect()
    keep = [r for r in src if parse_event_ts(r.event_ts) is not None]
    got = back.collect()
    assert len(got) == len(keep)

    def key(r):
        return (r.event_id, r.event_ts, r.user_id, r.session_id, r.event_type, r.page,
                None if r.props is None else tuple(sorted(r.props.items())),
                None if r.device is None else tuple(r.device), None if r.geo is None else tuple(r.geo),
                None if r.user_props is None else tuple(r.user_props))

    assert Counter(map(key, got)) == Counter(map(key, keep))
    for r in got:
        t = parse_event_ts(r.event_ts)
        assert (r.date, r.hour) == (t.date(), t.hour)
    # Folder layout date=YYYY-MM-DD/hour=H, at most 1000 lines per file.
    for root, _, files in os.walk(f"{out}/landing"):
        for name in files:
            if name.endswith(".json"):
                rel = os.path.relpath(root, f"{out}/landing").split(os.sep)
                assert rel[0].startswith("date=") and rel[1].startswith("hour=")
                assert not rel[1][5:].startswith("0") or rel[1] == "hour=0"
                with open(os.path.join(root, name), encoding="utf-8") as fh:
                    assert sum(1 for _ in fh) <= 1000
    # The landing reader reads the exported files back.
    assert landing.read_landing(spark, f"{out}/landing").count() == len(keep)


def test_scan_json_inferred(spark, data_dir):
    df = landing.scan_json_inferred(spark, data_dir)
    lines = [l for _, _, l in _lines(spark, data_dir) if not is_blank(l)]
    assert df.count() == len(lines)
    for c in ("event_id", "event_ts", "device", "props", "_corrupt_record"):
        assert c in df.columns
    assert df.where(F.col("_corrupt_record").isNotNull()).count() == sum(1 for l in lines if parse_line(l) is None)
