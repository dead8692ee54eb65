"""Column expressions shared by the operators: event time, properties, rules."""

from clicktide.functions.eventtime import (
    event_time_columns,
    parse_event_ts,
    seconds_between,
    utc_date,
    utc_hour,
)
from clicktide.functions.props import int_prop, string_prop, typed_prop_columns
from clicktide.functions.rules import reasons_column, valid_event_type

__all__ = [
    "event_time_columns",
    "parse_event_ts",
    "seconds_between",
    "utc_date",
    "utc_hour",
    "int_prop",
    "string_prop",
    "typed_prop_columns",
    "reasons_column",
    "valid_event_type",
]
