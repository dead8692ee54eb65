"""Landing-file jobs: scans, file health, schema drift and NDJSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.model import EVENT_SCHEMA, RAW_FIELDS
from clicktide.operators.quality import with_event_time
from clicktide.session import run_folder
from clicktide.sources.landing import (
    CORRUPT,
    JSON_OPTIONS,
    PARSED_FIELDS,
    infer_lines_schema,
    is_blank,
    is_json_object,
    parse_landing_lines,
    read_landing_files,
)
from clicktide.sources.storage import write_table
from clicktide.sources.tables import event_log, ingested_files, landing_lines


def scan_json_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines read with the fixed event schema, malformed text kept."""
    return parse_landing_lines(landing_lines(spark, data_dir))


def scan_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines read with a schema inferred from the JSON objects among them.

    As with Spark's JSON source, props becomes a struct of the keys seen, extra
    top-level fields become columns, and non-object lines keep their text in
    ``_corrupt_record``.
    """
    lines = landing_lines(spark, data_dir).where(~is_blank("line"))
    inferred = infer_lines_schema(lines)
    ddl = inferred.replace("OBJECT<", "STRUCT<")
    if ddl.startswith("STRUCT<") and ddl.endswith(">"):
        ddl = f"{ddl[:-1]}, {CORRUPT}: STRING>"
    else:
        ddl = f"STRUCT<{CORRUPT}: STRING>"
    parsed = F.from_json("line", ddl, JSON_OPTIONS)
    return lines.select("source_file", "line_no", parsed.alias("_event")).select(
        "source_file", "line_no", "_event.*"
    )


def landing_health(lines: DataFrame, committed: DataFrame) -> DataFrame:
    """Per landing file: lines, blank and malformed lines, events, committed flag.

    Lines are classified by one aggregation per file; the commit flag comes
    from a join of two per-file tables, so no line is shuffled twice.
    """
    blank = is_blank("line")
    is_object = is_json_object("line")
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(~blank & ~is_object).alias("malformed_lines"),
        F.count_if(~blank & is_object).alias("events"),
    )
    done = committed.select("source_file").distinct().withColumn("_committed", F.lit(True))
    return per_file.join(done, "source_file", "left").select(
        "source_file",
        "lines",
        "blank_lines",
        "malformed_lines",
        "events",
        F.coalesce("_committed", F.lit(False)).alias("committed"),
    )


def landing_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_health(landing_lines(spark, data_dir), ingested_files(spark, data_dir))


LANDING_FILE_HEALTH_SQL = r"""SELECT source_file, count(*) AS lines,
  count_if(regexp_matches(line, '^\s*$')) AS blank_lines,
  count_if(NOT regexp_matches(line, '^\s*$')
           AND NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)) AS malformed_lines,
  count_if(NOT regexp_matches(line, '^\s*$')
           AND (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)) AS events,
  source_file IN (SELECT source_file FROM ingested_files) AS committed
FROM landing_lines GROUP BY source_file"""


def schema_drift(lines: DataFrame, known: tuple[str, ...] = RAW_FIELDS) -> DataFrame:
    """Top-level fields the fixed schema does not know ('extra') or lacks ('missing')."""
    keys = F.json_object_keys("line")
    known_arr = F.array(*[F.lit(k) for k in known])
    drift = lines.where(is_json_object("line")).select(
        "source_file",
        F.explode(
            F.concat(
                F.transform(F.array_except(keys, known_arr), lambda k: F.struct(k.alias("field"), F.lit("extra").alias("kind"))),
                F.transform(F.array_except(known_arr, keys), lambda k: F.struct(k.alias("field"), F.lit("missing").alias("kind"))),
            )
        ).alias("d"),
    )
    return drift.groupBy(F.col("d.field").alias("field"), F.col("d.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = landing_lines(spark, data_dir).select("source_file", "line")
    return schema_drift(lines)


SCHEMA_DRIFT_REPORT_SQL = """WITH objects AS (
  SELECT source_file, list_distinct(CASE WHEN json_valid(line) THEN json_keys(line) END) AS keys FROM landing_lines
  WHERE (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
),
known AS (
  SELECT unnest(['event_ts', 'event_id', 'user_id', 'session_id', 'event_type', 'page',
                 'device', 'geo', 'props', 'user_props']) AS field
),
extra AS (
  SELECT unnest(keys) AS field, 'extra' AS kind, source_file FROM objects
),
missing AS (
  SELECT k.field, 'missing' AS kind, o.source_file FROM objects o, known k
  WHERE NOT list_contains(o.keys, k.field)
)
SELECT field, kind, count(*) AS lines, count(DISTINCT source_file) AS files
FROM (SELECT * FROM extra WHERE field NOT IN (SELECT field FROM known) UNION ALL SELECT * FROM missing)
GROUP BY field, kind"""


EXPORT_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields) + [T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType())]
)
EXPORT_COLUMNS = PARSED_FIELDS + ("date", "hour")


def export_landing(events: DataFrame, out_path: str, max_lines_per_file: int = 1000) -> None:
    """Write events with a usable event time as NDJSON under date=/hour= folders.

    Folders are the UTC date and unpadded hour of event time; each file holds
    at most ``max_lines_per_file`` lines.  A rebalance on (date, hour) lets
    adaptive execution split a busy hour over several writers.
    """
    timed = events if "event_ts_ts" in events.columns else with_event_time(events)
    rows = timed.where(F.col("event_ts_ts").isNotNull()).select(
        *RAW_FIELDS, F.col("event_date").alias("date"), F.col("event_hour").alias("hour")
    )
    write_table(
        rows,
        out_path,
        partition_by=("date", "hour"),
        max_records_per_file=max_lines_per_file,
        fmt="json",
    )


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """Exported NDJSON read back with the event schema and its folder date and hour."""
    return spark.read.schema(EXPORT_SCHEMA).json(path).select(*EXPORT_COLUMNS)


def export_events_to_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the event log as landing NDJSON and return the written lines read back."""
    out_dir = out_dir or run_folder(spark, "landing-export")
    path = f"{out_dir}/landing"
    export_landing(event_log(spark, data_dir), path)
    return read_exported(spark, path)


EXPORT_EVENTS_TO_LANDING_SQL = """WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(event_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN try_cast(CASE WHEN regexp_matches(event_ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
      THEN event_ts ELSE event_ts || '+00:00' END AS TIMESTAMPTZ) END AS t
  FROM event_log
)
SELECT event_id, event_ts, user_id, session_id, event_type, page, device, geo, props, user_props,
  CAST(timezone('UTC', t) AS DATE) AS date, CAST(hour(timezone('UTC', t)) AS INTEGER) AS hour
FROM parsed WHERE t IS NOT NULL"""


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landing NDJSON files under ``path`` read as events (fixed schema)."""
    return read_landing_files(spark, path)
