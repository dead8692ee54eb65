"""Replayed rejects, erased users and compacted bronze."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from clicktide.operators.ingest import event_log_as_bronze
from clicktide.plans import compaction
from clicktide.plans.compaction import compact_bronze
from clicktide.sources.storage import write_table
from clicktide.sources.tables import event_log


def _log(spark, folder: str) -> list:
    return event_log_as_bronze(event_log(spark, folder)).collect()


def test_large_partitions_get_several_files(spark, sf0001, tmp_path):
    bronze = str(tmp_path / "bronze")
    events = event_log_as_bronze(event_log(spark, sf0001)).withColumns({"event_date": F.lit("2026-03-05").cast("date"), "event_hour": F.lit(1)})
    write_table(events.repartition(12), bronze, partition_by=compaction.PARTITION, balanced=False)
    size = compaction.partition_files(spark, bronze).first().bytes
    # Files this small would be written together otherwise.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        (row,) = compact_bronze(spark, bronze, str(tmp_path / "log"), size // 3).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert (row.files_before, row["rows"]) == (12, events.count()) and 2 <= row.files_after <= 4
