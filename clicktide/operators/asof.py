"""As-of lookup: the latest earlier mark for every row of an ordered key.

A window over a whole key would put a hot key into one task.  Rows are
therefore looked up within the hour of their own time, and a small table with
the latest mark of each key and hour answers for everything earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def latest_before(df: DataFrame, keys: Sequence[str], time: str, mark: str, into: str) -> DataFrame:
    """Add column ``into``: the greatest ``mark`` of the same key at a strictly earlier ``time``.

    ``mark`` is a struct that begins with the row's time, or NULL on rows that
    aren't marks.  ``into`` is NULL if the key has no earlier mark.  Keys hold no
    NULL.
    """
    hour = F.floor(F.unix_micros(time) / F.lit(HOUR_MICROS))
    rows = df.withColumns({"_at": F.unix_micros(time), "_hour": hour})
    inside = Window.partitionBy(*keys, "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*keys, "_hour").agg(F.max(mark).alias("_latest"))
    hours = hours.withColumn("_latest", F.max("_latest").over(earlier))
    found = rows.withColumn(into, F.max(mark).over(inside)).join(hours, [*keys, "_hour"])
    return found.withColumn(into, F.coalesce(into, "_latest")).drop("_at", "_hour", "_latest")
