"""Star-schema jobs: the four dimensions and the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.model import FACT_COLUMNS, NORMALIZED_SCHEMA
from clicktide.operators import star
from clicktide.session import ensure_checkpoint_dir, run_folder
from clicktide.sources.storage import path_exists, read_layer, run_concurrently, write_table
from clicktide.sources.tables import normalized_events


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_user(normalized_events(spark, data_dir))


DIM_USER_SQL = "SELECT DISTINCT user_id FROM normalized_events"


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_device(normalized_events(spark, data_dir))


DIM_DEVICE_SQL = "SELECT DISTINCT device_type, device_os, device_browser FROM normalized_events"


def dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_geo(normalized_events(spark, data_dir))


DIM_GEO_SQL = "SELECT DISTINCT geo_country, geo_region, geo_city FROM normalized_events"


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_time(normalized_events(spark, data_dir))


CALENDAR_SQL = """CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
  CAST(day(event_date) AS INTEGER) AS day_of_month,
  CAST(dayofweek(event_date) + 1 AS INTEGER) AS day_of_week"""

DIM_TIME_SQL = f"""SELECT event_date, CAST(event_hour AS INTEGER) AS event_hour, {CALENDAR_SQL}
FROM (SELECT DISTINCT event_date, event_hour FROM normalized_events)"""

FACT_SCHEMA = T.StructType(
    list(NORMALIZED_SCHEMA.fields)
    + [T.StructField(c, T.IntegerType()) for c in ("year", "month", "day_of_month", "day_of_week")]
)


def write_star(normalized: DataFrame, out_dir: str, balanced: bool = True) -> None:
    """Replace the four dimensions and the fact (partitioned by event date), as concurrent jobs.

    Pass ``balanced=False`` if ``normalized`` is read from a table with the same partitions.
    """
    tasks = {
        name: (lambda f=frame, n=name: write_table(f, f"{out_dir}/{n}"))
        for name, frame in star.dimensions(normalized).items()
    }
    tasks["fact_events"] = lambda: write_table(
        star.fact_events(normalized), f"{out_dir}/fact_events", partition_by=("event_date",), balanced=balanced
    )
    run_concurrently(tasks)


def build_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the star schema from normalized events and return the fact table."""
    out_dir = out_dir or run_folder(spark, "gold")
    write_star(normalized_events(spark, data_dir), out_dir)
    return read_layer(spark, f"{out_dir}/fact_events", FACT_SCHEMA, FACT_COLUMNS)


BUILD_STAR_SCHEMA_SQL = f"SELECT {', '.join(NORMALIZED_SCHEMA.names)}, {CALENDAR_SQL} FROM normalized_events"


DIMENSION_KEYS = {"dim_user": ("user_id",), "dim_device": star.DEVICE_KEYS, "dim_geo": star.GEO_KEYS, "dim_time": star.TIME_KEYS}


def read_loaded(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table of a star that grows by loads, with the ``load`` that each row came with; empty if it isn't there yet."""
    schema = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
    return read_layer(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def load_into_star(events: DataFrame, star_dir: str, load: str) -> DataFrame:
    """Add normalized events to a star schema: facts, and the members that its dimensions lack.

    Every table is partitioned by load, and a load replaces its own partitions
    only.  A load that stopped midway, or is repeated with the same events and
    name, therefore leaves each row there once.  Returns, for every dimension,
    its members without this load, the events that matched none of them, and
    the members added.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)

    def add_members(name: str) -> tuple[str, int, int, int]:
        keys, build = DIMENSION_KEYS[name], getattr(star, name)
        path, schema = f"{star_dir}/{name}", build(events).schema
        stored = read_loaded(spark, path, schema).where(F.col("load") != load)
        missing = star.missing_members(events, stored, keys).checkpoint()
        write_table(build(missing).withColumn("load", F.lit(load)), path, partition_by=("load",), dynamic=True)
        found = missing.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("events"), F.count(F.lit(1)).alias("members")).first()
        return name, stored.count(), found.events, found.members

    def add_facts() -> None:
        facts = star.fact_events(events).withColumn("load", F.lit(load))
        write_table(facts, f"{star_dir}/fact_events", partition_by=("load", "event_date"), dynamic=True)

    report = run_concurrently({name: (lambda n=name: add_members(n)) for name in DIMENSION_KEYS})
    # Facts come last, so that none stands without its members.
    add_facts()
    return spark.createDataFrame(list(report.values()), "dimension string, members_before long, unmatched_events long, members_added long")


STAR_CUT = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


def load_events_into_star(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build a star from the events that came before the cut, then load the later ones; what each dimension lacked."""
    star_dir = out_dir or run_folder(spark, "star")
    events, later = normalized_events(spark, data_dir), F.coalesce(F.col("ingest_ts") >= F.lit(STAR_CUT).cast("timestamp"), F.lit(False))
    load_into_star(events.where(~later), star_dir, "initial")
    return load_into_star(events.where(later), star_dir, "later")


LOAD_EVENTS_INTO_STAR_SQL = """WITH e AS (
  SELECT *, coalesce(ingest_ts >= TIMESTAMPTZ '2026-03-20 00:00:00+00', false) AS later FROM normalized_events
), members AS (
  SELECT 'dim_user' AS dimension, bool_and(later) AS added, count(*) AS n FROM e GROUP BY user_id
  UNION ALL SELECT 'dim_device', bool_and(later), count(*) FROM e GROUP BY device_type, device_os, device_browser
  UNION ALL SELECT 'dim_geo', bool_and(later), count(*) FROM e GROUP BY geo_country, geo_region, geo_city
  UNION ALL SELECT 'dim_time', bool_and(later), count(*) FROM e GROUP BY event_date, event_hour
)
SELECT dimension, count_if(NOT added) AS members_before, CAST(coalesce(sum(n) FILTER (added), 0) AS BIGINT) AS unmatched_events,
  count_if(added) AS members_added FROM members GROUP BY dimension"""
