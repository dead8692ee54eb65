"""Star schema over normalized events: four dimensions and the fact table.

Dimensions use natural keys and hold distinct observed values; NULL is a value
of its own, so a tuple containing NULL (even all-NULL) is a dimension row.
Each dimension is a ``distinct`` that Spark runs as a partial aggregate before
the shuffle, so map tasks send only their distinct tuples.

The fact keeps every normalized row and adds calendar attributes of its date.
Those are the time dimension's attributes, computed in-row from ``event_date``
rather than joined back: the time dimension is a function of the fact's own
key, so the join could only add a shuffle (or a broadcast) and would give the
same columns.  The user, device and geography keys are already on the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.model import FACT_COLUMNS

DEVICE_KEYS = ("device_type", "device_os", "device_browser")
GEO_KEYS = ("geo_country", "geo_region", "geo_city")
TIME_KEYS = ("event_date", "event_hour")


def calendar_columns(date: str = "event_date") -> dict[str, Column]:
    """year, month (1-12), day_of_month and day_of_week (1 = Sunday .. 7 = Saturday)."""
    d = F.col(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": F.dayofweek(d),
    }


def dim_user(normalized: DataFrame) -> DataFrame:
    return normalized.select("user_id").distinct()


def dim_device(normalized: DataFrame) -> DataFrame:
    return normalized.select(*DEVICE_KEYS).distinct()


def dim_geo(normalized: DataFrame) -> DataFrame:
    return normalized.select(*GEO_KEYS).distinct()


def dim_time(normalized: DataFrame) -> DataFrame:
    return normalized.select(*TIME_KEYS).distinct().withColumns(calendar_columns())


def fact_events(normalized: DataFrame) -> DataFrame:
    """Every normalized row, unchanged, plus its calendar attributes."""
    return normalized.withColumns(calendar_columns()).select(*FACT_COLUMNS)


def dimensions(normalized: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_user": dim_user(normalized),
        "dim_device": dim_device(normalized),
        "dim_geo": dim_geo(normalized),
        "dim_time": dim_time(normalized),
    }


def missing_members(events: DataFrame, dim: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct keys of ``events`` that the dimension lacks, each with its number of ``events``.

    Events are counted by key before the join, so a frequent key is one row there.
    """
    counts = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    stored = dim.select(*[F.col(k).alias(f"_d_{k}") for k in keys])
    return counts.join(stored, [counts[k].eqNullSafe(stored[f"_d_{k}"]) for k in keys], "left_anti")


def _null_safe_left_join(left: DataFrame, dim: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Left join on natural keys where NULL matches NULL (a NULL key is a dimension value)."""
    renamed = dim.select(*[F.col(c).alias(f"_d_{c}") for c in dim.columns])
    cond = [left[k].eqNullSafe(renamed[f"_d_{k}"]) for k in keys]
    extra = [F.col(f"_d_{c}").alias(c) for c in dim.columns if c not in keys]
    return left.join(renamed, cond, "left").select(*[left[c] for c in left.columns], *extra)


def fact_from_dimension_joins(normalized: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact built by joining normalized events to the four dimensions.

    Every join is a left join on natural keys with NULL matching NULL, so no
    event is lost or repeated (dimensions hold distinct keys).  The user,
    device and geography joins add no columns; the time join adds the
    calendar attributes.  ``fact_events`` computes the same columns in-row
    without shuffling; this form serves as a conformance check of stored
    dimensions against the events.
    """
    out = normalized
    out = _null_safe_left_join(out, dims["dim_user"], ("user_id",))
    out = _null_safe_left_join(out, dims["dim_device"], DEVICE_KEYS)
    out = _null_safe_left_join(out, dims["dim_geo"], GEO_KEYS)
    out = _null_safe_left_join(out, dims["dim_time"], TIME_KEYS)
    return out.select(*FACT_COLUMNS)


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension, fact rows whose natural key has no dimension row (NULL-safe)."""
    parts = []
    for name, keys in (
        ("dim_user", ("user_id",)),
        ("dim_device", DEVICE_KEYS),
        ("dim_geo", GEO_KEYS),
        ("dim_time", TIME_KEYS),
    ):
        dim = dims[name].select(*[F.col(k).alias(f"_d_{k}") for k in keys])
        cond = [fact[k].eqNullSafe(dim[f"_d_{k}"]) for k in keys]
        missing = fact.select(*keys).join(dim, cond, "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))
        parts.append(missing.select(F.lit(name).alias("dimension"), "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
