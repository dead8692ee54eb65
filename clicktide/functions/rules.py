"""Validation rules of a raw event and the list of reasons a row breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.model import EVENT_TYPES, MALFORMED_REASON


def valid_event_type(event_type: Column | str = "event_type") -> Column:
    """True only for one of the seven event types, matched exactly; NULL is invalid."""
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.coalesce(c.isin(*EVENT_TYPES), F.lit(False))


def rule_flags(
    event_id: str = "event_id",
    event_ts_ts: str = "event_ts_ts",
    user_id: str = "user_id",
    event_type: str = "event_type",
) -> dict[str, Column]:
    """One boolean per rule, true when the row breaks it (never NULL)."""
    return {
        "missing_event_id": F.col(event_id).isNull(),
        "bad_timestamp": F.col(event_ts_ts).isNull(),
        "missing_user_id": F.col(user_id).isNull(),
        "bad_event_type": ~valid_event_type(event_type),
    }


def reasons_column(corrupt_record: str | None = None, **names: str) -> Column:
    """Array of the rules a row breaks, in rule order; empty when it breaks none.

    With ``corrupt_record`` given, a row whose JSON line could not be read
    lists ``malformed_record`` first.
    """
    tagged = [F.when(flag, F.lit(name)) for name, flag in rule_flags(**names).items()]
    if corrupt_record is not None:
        tagged.insert(0, F.when(F.col(corrupt_record).isNotNull(), F.lit(MALFORMED_REASON)))
    return F.array_compact(F.array(*tagged))
