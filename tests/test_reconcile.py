"""Bronze mended from its landing lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktide.operators.ingest import to_bronze
from clicktide.plans import reconcile
from clicktide.sources import swap
from clicktide.sources.landing import parse_landing_lines
from clicktide.sources.layout import read_bronze
from clicktide.sources.storage import write_table
from clicktide.sources.tables import landing_lines
from tests.compare import canon

LOADED = "2026-04-01 00:00:00"


def _load(lines, path: str, mode: str = "append") -> None:
    write_table(to_bronze(parse_landing_lines(lines, keep=("source_file",)), F.lit(LOADED)), path, mode=mode, partition_by=reconcile.PARTITION)


def _rows(spark, path: str) -> Counter:
    spark.catalog.refreshByPath(path)
    return Counter(repr(canon(row)) for row in read_bronze(spark, path).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_line_is_there_once_after_a_stop(spark, data_root, tmp_path, monkeypatch, folder):
    lines = landing_lines(spark, f"{data_root}/{folder}")
    bronze, fresh, log = (str(tmp_path / name) for name in ("bronze", "fresh", "log"))
    gone = lines.limit(5).withColumn("source_file", F.lit("gone.ndjson"))  # a file that has left landing, loaded twice
    _load(lines.unionByName(gone).unionByName(gone), fresh)
    _load(lines.where("line_no % 3 > 0").unionByName(lines.where("line_no % 5 = 1")).unionByName(gone).unionByName(gone), bronze)
    damaged = _rows(spark, bronze)
    assert damaged != _rows(spark, fresh)
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        # The stop comes when partitions hold only half of their new rows.
        def half(df, path, **options):
            write_table(df.sample(0.5, 1) if options.get("dynamic") else df, path, **options)
            if options.get("dynamic"):
                raise KeyboardInterrupt

        stopped.setattr(swap, "write_table", half)
        reconcile.repair_bronze(spark, lines, bronze, log)
    for _ in range(2):
        report = reconcile.repair_bronze(spark, lines, bronze, log).collect()
        assert sum(r.lost + r.surplus for r in report) == 0
        # Lost lines carry the time of their file's load, so mended rows equal those of a load without faults.
        assert _rows(spark, bronze) == _rows(spark, fresh)


def test_report_counts_lost_and_surplus(spark, tmp_path):
    # Made-up lines: alike ones in one file, fields in another order, one that isn't JSON, and a blank one.
    texts = ['{"event_id": "a", "props": {"x": "1", "y": "2"}}', '{"event_id": "a", "props": {"y": "2", "x": "1"}}', "not json", " ", '{"event_id": "b"}']
    lines = spark.createDataFrame([("f", i, text) for i, text in enumerate(texts, 1)] + [("g", 1, texts[4]), ("blank", 1, "")], "source_file string, line_no int, line string")
    bronze, log = str(tmp_path / "bronze"), str(tmp_path / "log")
    _load(lines.where("source_file = 'f' and line_no in (1, 3)").withColumn("n", F.explode(F.sequence(F.lit(1), F.when(F.col("line_no") == 3, 4).otherwise(1)))), bronze)
    found = {r.source_file: (r.lines, r.lost, r.surplus) for r in reconcile.repair_bronze(spark, lines, bronze, log).collect()}
    assert found == {"f": (4, 2, 3), "g": (1, 1, 0)}
    assert read_bronze(spark, bronze).count() == 5
    assert reconcile.repair_bronze(spark, lines.limit(0), bronze, log).isEmpty() and read_bronze(spark, bronze).count() == 5


def test_copies_of_one_row_beyond_a_block(spark):
    numbers = [0, 1, reconcile.BLOCK, reconcile.BLOCK + 1, 3 * reconcile.BLOCK]
    found = reconcile._copies(spark.createDataFrame([(n, n) for n in numbers], "id long, number long"), "number").groupBy("id").count()
    assert {r["id"]: r["count"] for r in found.collect()} == {n: n for n in numbers if n}
