"""Landing NDJSON: reading raw event lines with the fixed or an inferred schema.

Landing files hold one JSON event per line.  Two shapes of input are
supported, with the same result:

* files on storage (``read_landing_files``);
* a table of lines ``(source_file, line_no, line)`` (``parse_landing_lines``).

Both parse each line with the fixed event schema: missing fields and fields of
another shape are NULL, unknown fields are ignored, JSON numbers in text fields
keep their text as written, and a line that is not one JSON object (cut off,
``{broken``, ``null``, an array, a scalar, or an object with text behind it)
gives NULL event fields and keeps its text in ``_corrupt_record``.  Blank lines
are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.model import EVENT_SCHEMA, RAW_FIELDS

CORRUPT = "_corrupt_record"
EVENT_SCHEMA_WITH_CORRUPT = T.StructType(list(EVENT_SCHEMA.fields) + [T.StructField(CORRUPT, T.StringType())])
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
# A JSON number outside quoted text; the first group holds what lies between it and the number before.
BARE_NUMBER = r'(?s)\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
# Output order of a parsed line: the event fields, then the corrupt text.
PARSED_FIELDS = (
    "event_id",
    "event_ts",
    "user_id",
    "session_id",
    "event_type",
    "page",
    "device",
    "geo",
    "props",
    "user_props",
)


def is_blank(line: Column | str = "line") -> Column:
    """True for an empty line or one of only white space."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")


def is_json_object(line: Column | str = "line") -> Column:
    """True when the line is exactly one JSON object, whatever its fields (never NULL)."""
    c = F.col(line) if isinstance(line, str) else line
    # A schema without event fields finds only faults of the JSON text itself.
    parsed = F.from_json(c, f"_any string, {CORRUPT} string", {**JSON_OPTIONS, "allowSingleQuotes": "false"})
    # Behind the object there is room for nothing but the second element.
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit(", 0]"))) == 2
    is_object = F.json_object_keys(c).isNotNull() & parsed.getField(CORRUPT).isNull() & alone
    return F.coalesce(is_object, F.lit(False))


def parse_landing_lines(lines: DataFrame, line: str = "line", keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Parse non-blank lines with the fixed event schema; keep ``keep`` columns."""
    # Numbers in quotes are read as text, so none is rounded or written anew.
    quoted = F.regexp_replace(F.col(line), BARE_NUMBER, '$1"$2"')
    event = F.when(is_json_object(line), F.from_json(quoted, EVENT_SCHEMA_WITH_CORRUPT, JSON_OPTIONS))
    return (
        lines.where(~is_blank(line))
        .select(*keep, F.col(line).alias("_line"), event.alias("_event"))
        .select(
            *keep,
            *[F.col(f"_event.{f}").alias(f) for f in PARSED_FIELDS],
            F.when(F.col("_event").isNull(), F.col("_line")).alias(CORRUPT),
        )
    )


def extra_fields(line: str = "line", known: Sequence[str] = RAW_FIELDS) -> Column:
    """Top-level fields of a JSON object other than ``known`` that aren't null, as a text map.

    Scalars keep their text as written; objects and arrays are JSON text.  NULL
    for a line that is not one JSON object.
    """
    as_map = "map<string, string>"
    nested = F.from_json(F.col(line), as_map)
    scalars = F.from_json(F.regexp_replace(F.col(line), BARE_NUMBER, '$1"$2"'), as_map)
    found = F.map_filter(nested, lambda name, value: value.isNotNull() & ~name.isin(*known))
    texts = F.transform_values(found, lambda name, value: F.when(value.rlike(r"^[\[{]"), value).otherwise(F.element_at(scalars, name)))
    return F.when(is_json_object(line), texts)


def read_landing_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read landing NDJSON files with the fixed schema; ``source_file`` from file metadata."""
    return parse_landing_lines(read_landing_text(spark, paths), keep=("source_file",))


def read_landing_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of landing files: (source_file, line), for the line-based parser."""
    df = spark.read.option("recursiveFileLookup", "true").text(paths if isinstance(paths, str) else list(paths))
    return df.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))


def read_landing_files_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Landing NDJSON files with the schema inferred by Spark's JSON source.

    Inference costs an extra pass over the input, props becomes a struct of
    the keys seen (absent when no file carries one), and type conflicts widen
    to text; prefer ``read_landing_files`` with the fixed schema for loading.
    """
    df = (
        spark.read.option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("recursiveFileLookup", "true")
        .json(paths if isinstance(paths, str) else list(paths))
    )
    return df.select(F.col("_metadata.file_path").alias("source_file"), *df.columns)


def infer_lines_schema(lines: DataFrame, line: str = "line") -> str:
    """The merged schema of the JSON objects among ``lines`` (a DDL string).

    Inference runs as one distributed aggregate over the lines parsed as
    VARIANT; only the resulting schema text reaches the Spark driver.
    """
    objects = lines.select(F.try_parse_json(F.col(line)).alias("v")).where(
        F.schema_of_variant("v").startswith("OBJECT")
    )
    schema = objects.agg(F.schema_of_variant_agg("v").alias("s")).first()["s"]
    return schema
