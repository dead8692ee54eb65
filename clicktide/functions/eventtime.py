"""Event-time parsing.

Raw ``event_ts`` text is an ISO-8601 instant such as
``2026-03-05T01:00:00.123456+05:30``.  Text with a ``Z`` or ``+hh:mm`` suffix
keeps its offset; text without one is read as UTC.  Only text that starts with
a real calendar date ``YYYY-MM-DD`` is accepted, so fragments such as
``2026`` or ``12:30:00`` (which a plain cast would complete with today's date)
are rejected.  Dates and hours are taken in UTC whatever the session's time
zone, so every machine buckets the same event into the same day and hour.

All expressions are Spark built-ins and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text must begin with a four-digit year, two-digit month and two-digit day.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# A trailing UTC designator or numeric offset, and a time without seconds, which Spark reads only without a zone.
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"
NO_SECONDS = r"^([0-9-]{10}[T ][0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_ts(text: Column | str, strict: bool = False) -> Column:
    """Parse event-time text into a timestamp; NULL for unusable text.

    With ``strict=True`` unusable non-NULL text raises an error instead, for
    loaders that must stop on bad input.
    """
    text = _col(text)
    full = F.when(F.length(text) < 23, F.regexp_replace(text, NO_SECONDS, "$1:00$2")).otherwise(text)
    zoned = F.when(full.rlike(ZONE_SUFFIX), full).otherwise(F.concat(full, F.lit("+00:00")))
    parsed = F.when(text.rlike(DATE_PREFIX), zoned.try_cast("timestamp"))
    if not strict:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid event_ts: "), text)),
    ).otherwise(parsed)


def _utc_wall_clock(ts: Column) -> Column:
    # The instant's UTC wall-clock reading, as a timestamp without time zone.
    return F.convert_timezone(None, F.lit("UTC"), ts)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_utc_wall_clock(_col(ts)))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour (0-23) of an instant."""
    return F.hour(_utc_wall_clock(_col(ts)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, with microsecond fractions."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def event_time_columns(text: Column | str = "event_ts", strict: bool = False) -> dict[str, Column]:
    """``event_ts_ts``, ``event_date`` and ``event_hour`` for a ``withColumns`` call.

    The timestamp is parsed once; date and hour refer to the new column so the
    parse is not repeated.
    """
    ts = parse_event_ts(text, strict=strict)
    return {
        "event_ts_ts": ts,
        "event_date": utc_date(ts),
        "event_hour": utc_hour(ts),
    }
