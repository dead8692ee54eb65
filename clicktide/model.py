"""Schemas and vocabulary of the clickstream event model."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven event types a clean event may carry; matched exactly (case and
# spaces count).
EVENT_TYPES = ("click", "search", "play", "pause", "purchase", "signup", "logout")

# Top-level fields of a raw event, in their declared order.
RAW_FIELDS = (
    "event_ts",
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page",
    "device",
    "geo",
    "props",
    "user_props",
)

DEVICE_TYPE = T.StructType(
    [
        T.StructField("device_type", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("browser", T.StringType()),
    ]
)
GEO_TYPE = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ip", T.StringType()),
    ]
)
USER_PROPS_TYPE = T.StructType(
    [
        T.StructField("plan", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("referral_source", T.StringType()),
    ]
)
PROPS_TYPE = T.MapType(T.StringType(), T.StringType())

# The fixed event schema of a landing line.  props is a text map, so JSON
# numbers keep their text and an absent key reads as NULL.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_ts", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("device", DEVICE_TYPE),
        T.StructField("geo", GEO_TYPE),
        T.StructField("props", PROPS_TYPE),
        T.StructField("user_props", USER_PROPS_TYPE),
    ]
)

# Column order of the raw event log (bronze as stored by the loader).
EVENT_LOG_COLUMNS = (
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
    "ingest_ts",
    "source_file",
)

TIME_COLUMNS = ("event_ts_ts", "event_date", "event_hour")

# String properties lifted from the props map, and integer ones.
STRING_PROPS = ("search_query", "video_id", "clicked_element", "content_category", "product_id")
INT_PROPS = ("duration", "amount")
# Output order of the seven typed property columns.
PROP_ORDER = (
    "search_query",
    "video_id",
    "duration",
    "clicked_element",
    "content_category",
    "product_id",
    "amount",
)

# Flat event columns (struct fields lifted), in table order.
FLAT_COLUMNS = (
    "event_ts_ts",
    "ingest_ts",
    "event_date",
    "event_hour",
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page",
    "source_file",
    "device_type",
    "device_os",
    "device_browser",
    "geo_country",
    "geo_region",
    "geo_city",
    "geo_ip",
    "user_plan",
    "user_signup_date",
    "referral_source",
)
NORMALIZED_COLUMNS = FLAT_COLUMNS + tuple(f"prop_{p}" for p in PROP_ORDER)
CALENDAR_COLUMNS = ("year", "month", "day_of_month", "day_of_week")
FACT_COLUMNS = NORMALIZED_COLUMNS + CALENDAR_COLUMNS

# Reject reasons, in the order they are listed on a row.
REASONS = ("missing_event_id", "bad_timestamp", "missing_user_id", "bad_event_type")
MALFORMED_REASON = "malformed_record"

EVENT_LOG_SCHEMA = T.StructType(
    [EVENT_SCHEMA[c] for c in EVENT_LOG_COLUMNS[:10]]
    + [
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

NORMALIZED_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.TimestampType()
            if c in ("event_ts_ts", "ingest_ts")
            else T.DateType()
            if c == "event_date"
            else T.IntegerType()
            if c in ("event_hour", "prop_duration", "prop_amount")
            else T.StringType(),
        )
        for c in NORMALIZED_COLUMNS
    ]
)
