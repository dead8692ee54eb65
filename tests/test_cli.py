"""The command line, end to end over NDJSON landing files."""

from __future__ import annotations
from clicktide.operators import shape
from clicktide.plans.landing import export_landing
from clicktide.sources.landing import read_landing_files
from clicktide.sources.tables import event_log


def test_stream_landing_files_into_bronze(spark, sf0001, tmp_path):
    from clicktide.sources.layout import read_bronze
    from clicktide.streaming.jobs import start_landing_to_bronze
    from clicktide.streaming.sources import stream_landing_files

    landing = str(tmp_path / "landing")
    export_landing(event_log(spark, sf0001), landing)
    expected = read_landing_files(spark, landing).count()
    for _ in range(2):  # the second start resumes and finds nothing new
        query = start_landing_to_bronze(
            stream_landing_files(spark, landing), str(tmp_path / "bronze"), str(tmp_path / "cp")
        )
        query.awaitTermination()
        assert query.exception() is None
        assert read_bronze(spark, str(tmp_path / "bronze")).count() == expected


def test_inferred_schema_reader(spark, sf0001, tmp_path):
    from clicktide.sources.landing import read_landing_files_inferred

    landing = str(tmp_path / "landing")
    export_landing(event_log(spark, sf0001), landing)
    df = read_landing_files_inferred(spark, landing)
    assert {"source_file", "event_id", "event_ts", "device", "props"} <= set(df.columns)
    assert df.count() == read_landing_files(spark, landing).count()
