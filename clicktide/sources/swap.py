"""Replacing partitions of a table so that a stop on the way loses nothing.

An overwrite first removes old files and then moves new ones into place; rows
are gone if it stops in between.  Here the new rows are written beside the table
and noted before anything is replaced.  Whoever uses the table next finishes
open replacements from these copies, however far they had come.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicktide.sources.storage import clear_partitions, path_exists, write_table

NOTE_SCHEMA = "staged string, plan string"
# Optional column of new rows: those of a partition that share its value are written to one file.
FILE = "_file"


def _note(spark: SparkSession, log: str, staged: str, plan: dict | None) -> None:
    row = spark.createDataFrame([(staged, json.dumps(plan) if plan else None)], NOTE_SCHEMA)
    write_table(row.coalesce(1), f"{log}/replacements", mode="append")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], log: str, emptied: Sequence[tuple] = (), balanced: bool = True) -> None:
    """Replace all partitions that ``df`` has rows for, and empty those listed; all others stay untouched.

    ``df`` may read the table itself.  ``log`` is a folder for notes and copies.
    The copy is removed when all is done.  Pass ``balanced=False`` if rows of a partition lie together in ``df``.
    """
    spark, staged = df.sparkSession, f"{log}/staged-{uuid.uuid4().hex}"
    write_table(df, staged)
    plan = {"path": path, "keys": list(partition_by), "schema": df.schema.jsonValue(), "balanced": balanced, "emptied": [[None if v is None else str(v) for v in values] for values in emptied]}
    _note(spark, log, staged, plan)
    finish_replacements(spark, log)
    folder = spark._jvm.org.apache.hadoop.fs.Path(staged)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def finish_replacements(spark: SparkSession, log: str) -> int:
    """Do or repeat every replacement that isn't noted as done; returns their number."""
    if not path_exists(spark, f"{log}/replacements"):
        return 0
    notes = spark.read.schema(NOTE_SCHEMA).parquet(f"{log}/replacements").collect()
    done = {note.staged for note in notes if note.plan is None}
    waiting = {note.staged: json.loads(note.plan) for note in notes if note.plan and note.staged not in done}
    for staged, plan in waiting.items():
        schema = T.StructType.fromJson(plan["schema"])
        rows, keys = spark.read.schema(schema).parquet(staged), plan["keys"]
        by_file = FILE in schema.names
        if by_file:
            rows = rows.repartition(*keys, FILE).drop(FILE)
        write_table(rows, plan["path"], partition_by=keys, balanced=plan.get("balanced", True) and not by_file, dynamic=True)
        clear_partitions(spark, plan["path"], rows.schema, keys, [tuple(values) for values in plan["emptied"]])
        _note(spark, log, staged, None)
    return len(waiting)
