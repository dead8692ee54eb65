"""Idempotent micro-batch sinks for running aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.session import ensure_checkpoint_dir
from clicktide.sources.storage import path_exists, write_table


def upsert_partitioned(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    schema: T.StructType,
) -> None:
    """Replace rows of ``keys`` in a partitioned table with ``updates``.

    Only partitions holding an updated key are rewritten (dynamic overwrite),
    each with its untouched rows plus the new ones.  Keys compare NULL-safe.
    Writing the same updates twice leaves the same table.
    """
    spark = updates.sparkSession
    ensure_checkpoint_dir(spark)
    updates = updates.select(*schema.names).checkpoint()
    if path_exists(spark, path):
        current = spark.read.schema(schema).parquet(path).select(*schema.names)
        parts = updates.select(F.col(partition_col).alias("_part")).distinct()
        touched = current.join(parts, F.col(partition_col).eqNullSafe(F.col("_part")), "left_semi")
        old = touched.alias("o")
        new = updates.select(*keys).alias("n")
        cond = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys]
        kept = old.join(new, cond, "left_anti").select(*[F.col(f"o.{c}") for c in schema.names])
        content = kept.unionByName(updates).checkpoint()
    else:
        content = updates
    write_table(content, path, mode="overwrite", partition_by=(partition_col,), dynamic=True)
