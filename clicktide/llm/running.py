"""Running totals over whole tables, without putting the table into one task.

Rows are dealt into numbered segments that follow the wanted order.  A window
adds up each segment on its own, and the totals of the segments before it come
from a small table with one row per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, value: str, into: str, segment: str, order: Sequence[str | Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add column ``into``: the sum of ``value`` up to and including each row.

    ``segment`` must never decrease along ``order``, so segments are ranges of
    the order.  With ``within``, each combination of those columns (NULL is a
    value like others) has totals of its own.  ``df`` is read twice, so store
    it first if it is costly to compute.
    """
    keys = [*within, segment]
    before = Window.partitionBy(*within).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_sum")).withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    totals = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], "_before")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = df.withColumn(into, F.sum(value).over(inside))
    joined = summed.join(totals, same[0] if len(same) == 1 else same, "left")
    return joined.withColumn(into, F.col(into) + F.col("_before")).drop(*[f"_{k}" for k in keys], "_before")
