"""Typed access to the property map of an event.

The property bag is a ``map<string,string>`` whose keys depend on the event
type.  A missing key, or a NULL map, reads as NULL.  Numeric properties are
read as numbers and truncated toward zero (``'1234.7'`` gives 1234); empty or
non-numeric text and values beyond 32 bits give NULL rather than failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.model import INT_PROPS, PROP_ORDER

# Casts also take Java's number suffixes ("12d"), so the text is matched first.
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def string_prop(key: str, props: str = "props") -> Column:
    """The text stored under ``key``; exact, case-sensitive key."""
    return F.try_element_at(F.col(props), F.lit(key))


def int_prop(key: str, props: str = "props") -> Column:
    """The value under ``key`` as a 32-bit integer truncated toward zero."""
    text = string_prop(key, props)
    number = F.when(text.rlike(NUMBER), text.try_cast("double"))
    whole = F.when(~F.isnan(number), F.signum(number) * F.floor(F.abs(number)))
    return F.when(whole.between(INT_MIN, INT_MAX), whole.cast("int"))


def typed_prop_columns(props: str = "props") -> dict[str, Column]:
    """The seven ``prop_*`` columns, in table order."""
    return {
        f"prop_{key}": int_prop(key, props) if key in INT_PROPS else string_prop(key, props)
        for key in PROP_ORDER
    }
