"""Shaping raw events into flat, typed silver tables.

The raw event nests device, geography and user attributes in structs and keeps
type-dependent properties in a text map.  Flattening lifts struct fields into
columns (a NULL struct gives NULL fields); property extraction adds seven typed
``prop_*`` columns.  The normalized table is both in one projection over one
scan: no join is needed to put the two halves back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.eventtime import event_time_columns
from clicktide.functions.props import typed_prop_columns
from clicktide.model import FLAT_COLUMNS, NORMALIZED_COLUMNS

# Struct fields lifted to flat columns: (struct, field, new name).
LIFTED_FIELDS = (
    ("device", "device_type", "device_type"),
    ("device", "os", "device_os"),
    ("device", "browser", "device_browser"),
    ("geo", "country", "geo_country"),
    ("geo", "region", "geo_region"),
    ("geo", "city", "geo_city"),
    ("geo", "ip", "geo_ip"),
    ("user_props", "plan", "user_plan"),
    ("user_props", "signup_date", "user_signup_date"),
    ("user_props", "referral_source", "referral_source"),
)


def _ensure_event_time(df: DataFrame) -> DataFrame:
    if "event_ts_ts" in df.columns:
        return df
    return df.withColumns(event_time_columns("event_ts"))


def lifted_columns() -> dict[str, Column]:
    return {name: F.col(struct).getField(field) for struct, field, name in LIFTED_FIELDS}


def flatten_events(df: DataFrame) -> DataFrame:
    """The 20 flat columns: scalars, event time and lifted struct fields."""
    df = _ensure_event_time(df)
    lifted = lifted_columns()
    return df.select(*[lifted[c].alias(c) if c in lifted else F.col(c) for c in FLAT_COLUMNS])


def extract_properties(df: DataFrame) -> DataFrame:
    """All input columns plus the seven typed ``prop_*`` columns."""
    return df.withColumns(typed_prop_columns())


def normalize_events(df: DataFrame) -> DataFrame:
    """The 27-column normalized table: flat columns and typed properties."""
    df = _ensure_event_time(df)
    lifted = lifted_columns()
    props = typed_prop_columns()
    cols = []
    for c in NORMALIZED_COLUMNS:
        if c in lifted:
            cols.append(lifted[c].alias(c))
        elif c in props:
            cols.append(props[c].alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
