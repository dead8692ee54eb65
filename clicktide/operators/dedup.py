"""Keep-latest deduplication of redelivered events.

An event may be delivered several times, by later files and later ingest runs.
Copies share a non-NULL ``event_id``; the copy with the latest ``ingest_ts``
wins (a NULL ``ingest_ts`` counts as oldest), then the greatest
``source_file``.  Copies tied on both are broken by their payload values
(each descending, NULL last, so a copy with a value beats one without), so
the winner never depends on row order or partitioning.  Rows with a
NULL ``event_id`` are never merged: each is kept.

Plan: one ``row_number() = 1`` window keyed on ``event_id``.  Spark plans it as
a partial top-1 (``WindowGroupLimit``) before the shuffle and a final one after
it, so each map task sends at most one row per id and even a hot id cannot
overload one reducer.  NULL-id rows get a unique row key instead of sharing a
single NULL partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def payload_text(df: DataFrame, exclude: tuple[str, ...] = ("ingest_ts", "source_file")) -> Column:
    """Canonical JSON text of a row's payload (all columns but ``exclude``).

    Maps are rendered as key-sorted entry lists, so two maps holding the same
    key-value pairs give the same text.  NULL fields are kept explicitly.
    """
    parts = []
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.MapType):
            c = F.array_sort(F.map_entries(c))
        parts.append(c.alias(field.name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


# Payload fields that break ties between copies loaded by the same run and file.
TIE_BREAK_FIELDS = (
    "event_ts",
    "user_id",
    "session_id",
    "event_type",
    "page",
    # Structs compare field by field. Named whole, they need no columns of their own for the sort.
    "device",
    "geo",
    "user_props",
)


def _version_order(df: DataFrame, key: str, version: tuple[str, ...]) -> list[Column]:
    """Winner first: version columns, then every payload value, each descending, NULL last.

    Rows equal on all of these are identical apart from the key, so which of
    them wins cannot change the result.
    """
    order = [F.col(c).desc_nulls_last() for c in version]
    top = set(df.columns)
    order += [F.col(c).desc_nulls_last() for c in TIE_BREAK_FIELDS if c in top]
    covered = {key, *version, *TIE_BREAK_FIELDS}
    for field in df.schema.fields:
        if field.name in covered and not isinstance(field.dataType, T.MapType):
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.MapType):
            c = F.array_sort(F.map_entries(c))
        order.append(c.desc_nulls_last())
    return order


def latest_per_event(
    df: DataFrame,
    key: str = "event_id",
    version: tuple[str, ...] = ("ingest_ts", "source_file"),
) -> DataFrame:
    """One row per non-NULL ``key``: the latest version; NULL-key rows all kept."""
    order = _version_order(df, key, version)
    keyed = df.withColumn("_null_key_row", F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
    w = Window.partitionBy(key, "_null_key_row").orderBy(*order)
    return (
        keyed.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_null_key_row")
    )
