"""Plain-Python statements of parsing rules, used as brute-force expectations."""

from __future__ import annotations

import datetime as dt
import json
import re

EVENT_TYPES = {"click", "search", "play", "pause", "purchase", "signup", "logout"}
_PREFIX = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}")
_ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{1,2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:?\d{2})?$"
)


def parse_event_ts(text: str | None) -> dt.datetime | None:
    """event_ts as a UTC instant (naive UTC datetime); None when unusable."""
    if text is None or not _PREFIX.match(text):
        return None
    m = _ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    if frac:
        base = base.replace(microsecond=int(frac[:6].ljust(6, "0")))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        base = base - sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return base


def is_blank(line: str) -> bool:
    return line.strip(" \t\r\n\f\v") == ""


def parse_line(line: str):
    """The JSON object on a line, numbers as written, or None if the line is not one."""
    try:
        obj = json.loads(line, parse_float=str, parse_int=str)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    """A JSON value as the text a text field holds."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return v


def same_text(got, json_value) -> bool:
    """Whether a text field read from JSON holds the JSON value."""
    return got == as_text(json_value)
