"""Reconciling bronze with landing: lines that loads lost come back, rows they doubled go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.operators.ingest import BRONZE_COLUMNS, to_bronze
from clicktide.plans.repair import replace_rows
from clicktide.session import ensure_checkpoint_dir
from clicktide.sources.landing import is_blank, parse_landing_lines
from clicktide.sources.layout import read_bronze
from clicktide.sources.swap import finish_replacements

PARTITION = ("event_date", "event_hour")
BLOCK = 10_000


def _content() -> Column:
    """A row's source file and values, without the time of its load; equal for rows that read alike."""
    plain = [c for c in BRONZE_COLUMNS if c not in ("props", "ingest_ts")]
    return F.struct(*plain, F.array_sort(F.map_entries("props")).alias("props"))


def _copies(df: DataFrame, number: str) -> DataFrame:
    """Each row ``number`` times; made in blocks, as one row may have very many copies."""
    blocks = df.where(F.col(number) > 0).withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col(number) - 1) / BLOCK))))
    left = F.least(F.lit(BLOCK), F.col(number) - F.col("_block") * BLOCK)
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), left.cast("int"))))


def differing_rows(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Contents that landing and bronze hold a different number of times, for files that are in landing.

    ``lines`` and ``rows`` are the two numbers, ``row`` is one such row, and
    ``loads`` says how many of the rows each load time has.
    """
    read = to_bronze(parse_landing_lines(lines, keep=("source_file",)), F.lit(None)).withColumns({"_line": F.lit(1), "_row": F.lit(0)})
    held = bronze.join(lines.where(~is_blank("line")).select("source_file").distinct(), "source_file", "left_semi")
    both = read.unionByName(held.select(*BRONZE_COLUMNS).withColumns({"_line": F.lit(0), "_row": F.lit(1)}))
    row = F.struct(*BRONZE_COLUMNS)
    loads = both.groupBy(_content().alias("content"), "ingest_ts").agg(F.sum("_line").alias("lines"), F.sum("_row").alias("rows"), F.first(row).alias("row"))
    load = F.when(F.col("rows") > 0, F.struct("ingest_ts", "rows"))
    found = loads.groupBy("content").agg(F.sum("lines").alias("lines"), F.sum("rows").alias("rows"), F.first("row").alias("row"), F.collect_list(load).alias("loads"))
    return found.where(F.col("lines") != F.col("rows"))


def _mended(differing: DataFrame, bronze: DataFrame) -> DataFrame:
    """The rows that bronze should hold of the differing contents: one for each line.

    Rows of the earliest loads stay.  A lost line gets the time of its file's
    latest load, so that it counts as part of that load; a file without any rows gets a new time.
    """
    before = Window.partitionBy("content").orderBy("ingest_ts").rowsBetween(Window.unboundedPreceding, -1)
    held = differing.select("content", "row", "lines", F.inline("loads")).withColumn("_before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    stay = held.withColumn("number", F.least(F.col("rows"), F.col("lines") - F.col("_before")))
    latest = bronze.groupBy("source_file").agg(F.max("ingest_ts").alias("latest"))
    lost = differing.select("row", (F.col("lines") - F.col("rows")).alias("number"), F.col("row.source_file").alias("source_file")).join(latest, "source_file", "left")
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    rows = stay.select("row", "number", "ingest_ts").unionByName(lost.select("row", "number", F.coalesce("latest", now).alias("ingest_ts")))
    return _copies(rows, "number").select("row.*", F.col("ingest_ts").alias("_load")).withColumn("ingest_ts", F.col("_load")).select(*BRONZE_COLUMNS)


def repair_bronze(spark: SparkSession, lines: DataFrame, bronze_path: str, log: str) -> DataFrame:
    """Make bronze hold each non-blank landing line once; returns what was wrong, per landing file.

    Columns: ``source_file``, ``lines``, ``lost`` (lines without a row) and
    ``surplus`` (rows without a line).  Rows of files that are no longer in landing
    stay.  Only partitions with a lost or surplus row are rewritten.  A run that
    stops is finished by the next one with the same ``log`` folder.
    """
    ensure_checkpoint_dir(spark)
    finish_replacements(spark, log)
    spark.catalog.refreshByPath(bronze_path)
    bronze = read_bronze(spark, bronze_path)
    differing = differing_rows(lines, bronze).checkpoint()
    parts = differing.select(*[F.col(f"row.{key}").alias(f"_{key}") for key in PARTITION]).distinct()
    if not differing.isEmpty():
        rows = bronze.join(parts, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in PARTITION], "left_semi")
        right = rows.withColumn("content", _content()).join(differing.select("content"), "content", "left_anti").select(*BRONZE_COLUMNS)
        replace_rows(rows, right.unionByName(_mended(differing, bronze)), bronze_path, PARTITION, log)
        spark.catalog.refreshByPath(bronze_path)
    more = F.col("lines") - F.col("rows")
    wrong = differing.groupBy("row.source_file").agg(F.sum(F.greatest(more, F.lit(0))).alias("lost"), F.sum(F.greatest(-more, F.lit(0))).alias("surplus"))
    files = lines.where(~is_blank("line")).groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    return files.join(wrong, "source_file", "left").select("source_file", "lines", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lost", "surplus")])
