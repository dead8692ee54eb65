"""Layer jobs: landing -> bronze -> silver -> gold -> metrics.

Each layer is a function that reads its input DataFrame and writes its tables
under a folder; ``run_all_layers`` runs them in order.  Every writer replaces
its table (static overwrite), except bronze and the commit log, which append:
the commit log records which landing files are loaded, so a rerun loads only
new files and leaves the metrics unchanged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators import quality as q
from clicktide.operators import shape
from clicktide.operators.idfilter import latest_of_repeated
from clicktide.operators.ingest import event_log_as_bronze, to_bronze
from clicktide.plans.metrics import write_metrics
from clicktide.plans.sqlparts import EVENT_TS_PARSE_SQL, FLAT_SELECT_SQL, KEPT_CTE, PROPS_SELECT_SQL
from clicktide.plans.star import write_star
from clicktide.session import ensure_checkpoint_dir, run_folder
from clicktide.sources.landing import extra_fields, parse_landing_lines
from clicktide.sources.layout import (
    BRONZE_SCHEMA,
    CLEAN_COLUMNS,
    COMMIT_SCHEMA,
    OPEN_BRONZE_SCHEMA,
    QUARANTINE_COLUMNS,
    read_bronze,
    read_clean,
    read_committed_bronze,
    read_normalized,
)
from clicktide.sources.storage import path_exists, read_layer, run_concurrently, write_counted, write_table
from clicktide.sources.tables import event_log, ingested_files, landing_lines

# ---------------------------------------------------------------- bronze


@dataclass
class IngestResult:
    ingest_ts: dt.datetime
    rows: int
    files: int


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def committed_files(spark: SparkSession, commit_path: str, seed: DataFrame | None = None) -> DataFrame:
    """Files already loaded: those of the commit log and of ``seed``."""
    commits = spark.createDataFrame([], COMMIT_SCHEMA) if seed is None else seed.select("source_file", "ingest_ts")
    if path_exists(spark, commit_path):
        commits = commits.unionByName(spark.read.schema(COMMIT_SCHEMA).parquet(commit_path))
    return commits


def _later(stamp: dt.datetime, *others: dt.datetime | None) -> dt.datetime:
    """``stamp``, or the first microsecond after the latest of the others."""
    known = [other if other.tzinfo else other.replace(tzinfo=dt.timezone.utc) for other in others if other is not None]
    return max([stamp, *[other + dt.timedelta(microseconds=1) for other in known]])


def ingest_lines(
    spark: SparkSession,
    lines: DataFrame,
    bronze_path: str,
    commit_path: str,
    committed: DataFrame | None = None,
    strict: bool = False,
    not_before: dt.datetime | None = None,
) -> IngestResult:
    """Load landing lines of files not yet committed into bronze, then commit those files.

    Bronze rows count only once the stamp of their run is in the commit log (see
    ``read_committed_bronze``).  A run that stops on the way, even while its files
    are moved into place, leaves rows that nobody reads, and the next run loads
    its landing files again.  The list of files is fixed before bronze changes
    and committed as one file, so a run is committed as a whole or not at all.
    ``ingest_ts`` is one value per run, later than that of every other run,
    stopped ones included.
    """
    done = committed_files(spark, commit_path, committed)
    latest = done.agg(F.max("ingest_ts").alias("m")).first()["m"]
    stopped = None
    if path_exists(spark, bronze_path):
        # Row-group statistics on ingest_ts (one value per run) let the scan skip committed runs.
        rows = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
        rows = rows if latest is None else rows.where(F.col("ingest_ts") > F.lit(latest))
        stopped = rows.agg(F.max("ingest_ts").alias("m")).first()["m"]
    run_ts = _later(_now(), latest, stopped, not_before)
    ensure_checkpoint_dir(spark)
    names = lines.select("source_file").distinct().join(done.select("source_file").distinct(), "source_file", "left_anti").checkpoint()
    pending = lines.join(names, "source_file", "left_semi")
    bronze = to_bronze(parse_landing_lines(pending, keep=("source_file",)), F.lit(run_ts), strict)
    rows = write_counted(bronze, bronze_path, mode="append", partition_by=("event_date", "event_hour"))
    write_table(names.withColumn("ingest_ts", F.lit(run_ts).cast("timestamp")).coalesce(1), commit_path, mode="append")
    return IngestResult(run_ts, rows, names.count())


def ingest_landing_to_bronze(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load every landing line into a new bronze table and return the loaded rows.

    In strict mode an event time that can't be read fails the run; otherwise it is NULL.
    """
    out_dir = out_dir or run_folder(spark, "bronze")
    bronze_path = f"{out_dir}/bronze"
    run_ts = _now()
    bronze = to_bronze(parse_landing_lines(landing_lines(spark, data_dir), keep=("source_file",)), F.lit(run_ts), strict)
    write_table(bronze, bronze_path, mode="append", partition_by=("event_date", "event_hour"))
    return read_bronze(spark, bronze_path)


def ingest_inferred_to_bronze(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load landing lines with every field they carry, so new upstream fields need no code change.

    The ten event fields have the bronze types whatever the lines hold; all
    other top-level fields go to the text map ``extra_fields``.  Readers of
    bronze that don't ask for the map see the same columns as ever.
    """
    bronze_path = f"{out_dir or run_folder(spark, 'open-bronze')}/bronze"
    lines = landing_lines(spark, data_dir).withColumn("extra_fields", extra_fields())
    parsed = parse_landing_lines(lines, keep=("source_file", "extra_fields"))
    write_table(
        to_bronze(parsed, F.lit(_now()), strict, extra=("extra_fields",)),
        bronze_path,
        mode="append",
        partition_by=("event_date", "event_hour"),
    )
    return read_layer(spark, bronze_path, OPEN_BRONZE_SCHEMA, OPEN_BRONZE_SCHEMA.names)


def ingest_resume_after_stop(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load only landing files missing from the commit log, commit them, return their rows."""
    out_dir = out_dir or run_folder(spark, "resume")
    result = ingest_lines(
        spark,
        landing_lines(spark, data_dir),
        f"{out_dir}/bronze",
        f"{out_dir}/commit_log",
        committed=ingested_files(spark, data_dir),
    )
    return read_bronze(spark, f"{out_dir}/bronze").where(F.col("ingest_ts") == F.lit(result.ingest_ts))


# ---------------------------------------------------------------- silver


@dataclass
class CleanseResult:
    clean_path: str
    quarantine_path: str
    quarantined: int
    clean: int


def run_cleanse(
    bronze: DataFrame,
    clean_path: str,
    quarantine_path: str,
    run_id: str = "full",
    quarantine_mode: str = "overwrite",
    by_date: bool = False,
) -> CleanseResult:
    """Deduplicate and validate bronze; replace the clean and quarantine tables.

    The tagged winners feed two writes, so they are persisted once (memory
    and disk; lost blocks are recomputed from lineage) instead of repeating
    the deduplication shuffle.  Both writes replace their tables, also when the
    quarantine is empty.  Row counts are observed during the writes.  The
    quarantine is partitioned by ``run`` so later incremental merges can add
    their rejects as runs of their own; ``quarantine_mode="append"`` keeps the
    rejects of earlier full runs as well.  Pass ``by_date=True`` for the rows of
    a table that is partitioned by event date: most of them then stay where
    they are read.
    """
    if "_corrupt_record" not in bronze.columns:
        bronze = bronze.withColumn("_corrupt_record", F.lit(None).cast("string"))
    winners = latest_of_repeated(bronze, together="event_date" if by_date else None)
    if "event_ts_ts" not in bronze.columns:
        winners = q.with_event_time(winners)
    tagged = q.tag_reasons(winners, "_corrupt_record").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean, quarantine = q.split_clean(tagged)
        rejected = quarantine.withColumn("run", F.lit(run_id)).select(*QUARANTINE_COLUMNS, "run")
        counts = run_concurrently(
            {
                "quarantine": lambda: write_counted(
                    rejected, quarantine_path, mode=quarantine_mode, partition_by=("run",)
                ),
                "clean": lambda: write_counted(
                    clean.select(*CLEAN_COLUMNS), clean_path, partition_by=("event_date",), balanced=not by_date
                ),
            }
        )
        n_quarantine, n_clean = counts["quarantine"], counts["clean"]
    finally:
        tagged.unpersist()
    return CleanseResult(clean_path, quarantine_path, n_quarantine, n_clean)




def cleanse_bronze_to_silver(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse the event log into clean and quarantine tables; return the clean rows."""
    out_dir = out_dir or run_folder(spark, "silver")
    res = run_cleanse(event_log(spark, data_dir), f"{out_dir}/clean", f"{out_dir}/quarantine")
    return read_clean(spark, res.clean_path)


def run_silver(spark: SparkSession, bronze: DataFrame, silver_dir: str) -> CleanseResult:
    """The silver layer: cleanse, then the props and normalized snapshots from clean.

    The snapshots are projections of the clean table read back from storage,
    so the deduplication shuffle is not repeated and each snapshot is one scan.
    """
    res = run_cleanse(bronze, f"{silver_dir}/clean", f"{silver_dir}/quarantine")
    clean = read_clean(spark, res.clean_path)
    run_concurrently(
        {
            "props": lambda: write_table(shape.extract_properties(clean), f"{silver_dir}/props"),
            "normalized": lambda: write_table(
                shape.normalize_events(clean), f"{silver_dir}/normalized", partition_by=("event_date",), balanced=False
            ),
        }
    )
    return res



def silver_layer_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole silver layer over the event log; return the normalized table."""
    out_dir = out_dir or run_folder(spark, "silver")
    run_silver(spark, event_log(spark, data_dir), out_dir)
    return read_normalized(spark, f"{out_dir}/normalized")


# ---------------------------------------------------------------- all layers


def run_layers(
    spark: SparkSession,
    lines: DataFrame,
    warehouse: str,
    existing_bronze: DataFrame | None = None,
    committed: DataFrame | None = None,
) -> DataFrame:
    """Landing lines to metrics, in order; returns the DAU table.

    New landing files are loaded into ``warehouse/bronze`` and committed; all
    bronze (``existing_bronze`` plus everything loaded so far) is cleansed into
    silver, modelled into gold, and summarised into the five metric tables.
    """
    bronze_path = f"{warehouse}/bronze"
    seed = committed
    not_before = None
    if existing_bronze is not None:
        not_before = existing_bronze.agg(F.max("ingest_ts").alias("m")).first()["m"]
        if not_before is not None and not_before.tzinfo is None:
            not_before = not_before.replace(tzinfo=dt.timezone.utc)
    ingest_lines(spark, lines, bronze_path, f"{warehouse}/commit_log", committed=seed, not_before=not_before)
    bronze = read_committed_bronze(spark, bronze_path, f"{warehouse}/commit_log")
    if existing_bronze is not None:
        bronze = event_log_as_bronze(existing_bronze).unionByName(bronze)
    run_silver(spark, bronze, f"{warehouse}/silver")
    normalized = read_normalized(spark, f"{warehouse}/silver/normalized")
    write_star(normalized, f"{warehouse}/gold", balanced=False)
    fact = spark.read.parquet(f"{warehouse}/gold/fact_events")
    write_metrics(spark, fact, f"{warehouse}/metrics")
    return spark.read.schema("event_date date, dau bigint").parquet(f"{warehouse}/metrics/dau")


def run_all_layers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From new landing files through bronze, silver and gold to the daily metrics."""
    out_dir = out_dir or run_folder(spark, "layers")
    return run_layers(
        spark,
        landing_lines(spark, data_dir),
        out_dir,
        existing_bronze=event_log(spark, data_dir),
        committed=ingested_files(spark, data_dir),
    )


# ---------------------------------------------------------------- reference SQL

CLEANSE_BRONZE_TO_SILVER_SQL = f"""WITH {KEPT_CTE}
SELECT event_id, event_ts, user_id, session_id, event_type, page, device, geo, props, user_props,
       ingest_ts, source_file, event_ts_ts, event_date, event_hour
FROM kept WHERE len(reasons) = 0"""

SILVER_LAYER_JOB_SQL = f"""WITH {KEPT_CTE}
SELECT {FLAT_SELECT_SQL}, {PROPS_SELECT_SQL} FROM kept WHERE len(reasons) = 0"""

# New landing lines (files absent from the commit log) parsed as events, loaded
# after all existing bronze, then the whole bronze deduplicated and validated.
RUN_ALL_LAYERS_SQL = f"""WITH new_lines AS (
  SELECT l.* FROM landing_lines l
  WHERE NOT regexp_matches(l.line, '^\\s*$')
    AND l.source_file NOT IN (SELECT source_file FROM ingested_files)
),
objects AS (
  SELECT source_file, line FROM new_lines
  WHERE (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
),
loaded AS (
  SELECT json_extract_string(line, '$.event_id') AS event_id,
         json_extract_string(line, '$.event_ts') AS event_ts,
         json_extract_string(line, '$.user_id') AS user_id,
         json_extract_string(line, '$.event_type') AS event_type,
         json_extract_string(line, '$.session_id') AS session_id,
         json_extract_string(line, '$.page') AS page,
         TIMESTAMPTZ '9999-01-01 00:00:00+00' AS ingest_ts,
         source_file
  FROM objects
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, NULL, NULL, TIMESTAMPTZ '9999-01-01 00:00:00+00', source_file
  FROM new_lines WHERE NOT ((CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END))
),
bronze AS (
  SELECT event_id, event_ts, user_id, event_type, session_id, page, ingest_ts, source_file FROM event_log
  UNION ALL SELECT * FROM loaded
),
parsed AS (SELECT *, {EVENT_TS_PARSE_SQL} AS event_ts_ts FROM bronze),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts DESC NULLS LAST,
    source_file DESC NULLS LAST, event_ts DESC NULLS LAST, user_id DESC NULLS LAST,
    session_id DESC NULLS LAST, event_type DESC NULLS LAST, page DESC NULLS LAST) AS rn
  FROM parsed
)
SELECT CAST(timezone('UTC', event_ts_ts) AS DATE) AS event_date, count(DISTINCT user_id) AS dau
FROM ranked
WHERE rn = 1 AND event_id IS NOT NULL AND user_id IS NOT NULL AND event_ts_ts IS NOT NULL
  AND event_type IN ('click', 'search', 'play', 'pause', 'purchase', 'signup', 'logout')
GROUP BY 1"""
