"""Changing history: bringing rejected events back, and erasing users from every layer.

Both jobs change the clean table, the quarantine and, for an erasure, bronze.
Every table is changed by replacing whole partitions from a copy (see
``clicktide.sources.swap``), and all tables made from the clean one follow for
the changed dates (see ``clicktide.plans.refresh``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.text import QUERY_WHITESPACE
from clicktide.operators.dedup import latest_per_event
from clicktide.operators.idfilter import id_filter, with_ids, without_ids
from clicktide.operators.ingest import event_log_as_bronze
from clicktide.operators.quality import tag_reasons, with_event_time
from clicktide.plans.layers import run_cleanse
from clicktide.plans.refresh import finish_changes, note_dates, refresh_dates
from clicktide.session import run_folder
from clicktide.sources.layout import CLEAN_COLUMNS, read_bronze, read_clean, read_quarantine
from clicktide.sources.storage import write_table
from clicktide.sources.swap import finish_replacements, replace_partitions
from clicktide.sources.tables import event_log


def replace_rows(before: DataFrame, after: DataFrame, path: str, keys: Sequence[str], log: str, balanced: bool = True) -> None:
    """Replace the partitions that hold rows of ``before`` with the rows of ``after``."""
    had, has = ({tuple(row) for row in df.select(*keys).distinct().collect()} for df in (before, after))
    replace_partitions(after, path, keys, log, emptied=sorted(had - has, key=str), balanced=balanced)


def _change_clean(spark: SparkSession, warehouse: str, ids: DataFrame, added: DataFrame) -> None:
    """Take events out of the clean table by id, put others in, and let all layers follow."""
    clean = read_clean(spark, f"{warehouse}/clean")
    listed = id_filter(ids)
    changed = with_ids(clean.select("event_id", "event_date"), ids, listed).select("event_date").union(added.select("event_date"))
    dates = sorted(row.event_date for row in changed.distinct().collect())
    if dates:
        note_dates(spark, warehouse, uuid.uuid4().hex, dates)
        rows = clean.where(F.col("event_date").isin(dates))
        kept = without_ids(rows, ids, listed, together="event_date").unionByName(added.select(*CLEAN_COLUMNS).hint("rebalance", "event_date"))
        replace_rows(rows, kept, f"{warehouse}/clean", ["event_date"], f"{warehouse}/swap", balanced=False)


# ---------------------------------------------------------------- replay


def mended_event_type() -> Column:
    """``event_type`` without outer white space and in lower case."""
    return F.lower(F.trim("event_type", F.lit(QUERY_WHITESPACE)))


def recoverable_events(copies: DataFrame, rejected: DataFrame) -> DataFrame:
    """For each rejected ``event_id``, its newest copy that is valid once its type is mended; none without one."""
    mended = with_event_time(with_ids(copies, rejected, id_filter(rejected))).withColumn("event_type", mended_event_type())
    valid = tag_reasons(mended).where(F.size("reasons") == 0)
    return latest_per_event(valid.select(*CLEAN_COLUMNS))


def replay(spark: SparkSession, bronze: DataFrame, warehouse: str) -> DataFrame:
    """Return quarantined events that can be mended to the clean table and all that is made from it.

    They leave the quarantine; the rest stays there.  Events that are clean
    already are left alone, so a second replay adds nothing.  Returns the
    recovered rows.
    """
    finish_replacements(spark, f"{warehouse}/swap")
    quarantine = read_quarantine(spark, f"{warehouse}/quarantine")
    rejected = quarantine.where("event_id is not null").select("event_id").distinct()
    clean = with_ids(read_clean(spark, f"{warehouse}/clean").select("event_id"), rejected, id_filter(rejected))
    rejected = rejected.join(clean, "event_id", "left_anti").checkpoint()
    recovered = recoverable_events(bronze, rejected).checkpoint()
    ids = recovered.select("event_id")
    _change_clean(spark, warehouse, ids, recovered)
    runs = [row.run for row in quarantine.join(ids, "event_id", "left_semi").select("run").distinct().collect()]
    if runs:
        rows = quarantine.where(F.col("run").isin(runs))
        replace_rows(rows, rows.join(ids, "event_id", "left_anti").select(*quarantine.columns), f"{warehouse}/quarantine", ["run"], f"{warehouse}/swap")
    finish_changes(spark, warehouse)
    return recovered


def replay_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build all layers from the event log, then recover what can be recovered from the quarantine."""
    warehouse, log = out_dir or run_folder(spark, "replay"), event_log(spark, data_dir)
    run_cleanse(log, f"{warehouse}/clean", f"{warehouse}/quarantine")
    refresh_dates(spark, warehouse)
    return replay(spark, log, warehouse)


# ---------------------------------------------------------------- erasure


def belongs_to(users: Sequence[str]) -> Column:
    """Whether ``user_id`` is one of the users, ignoring case and outer white space."""
    own = F.lower(F.trim("user_id", F.lit(QUERY_WHITESPACE)))
    return F.coalesce(own.isin([user.strip(QUERY_WHITESPACE).lower() for user in users]), F.lit(False))


def erase_users(spark: SparkSession, warehouse: str, users: Sequence[str]) -> None:
    """Erase all events of these users from bronze, clean and quarantine, and restate what is made from them.

    Every copy of an erased event goes as well, whatever user it names.  Bronze
    is changed last: until then a repeated run finds the same events again.
    """
    swap = f"{warehouse}/swap"
    finish_replacements(spark, swap)
    bronze, quarantine = read_bronze(spark, f"{warehouse}/bronze"), read_quarantine(spark, f"{warehouse}/quarantine")
    ids = bronze.where(belongs_to(users) & F.col("event_id").isNotNull()).select("event_id").distinct().checkpoint()
    listed = id_filter(ids)
    _change_clean(spark, warehouse, ids, read_clean(spark, f"{warehouse}/clean").limit(0))
    finish_changes(spark, warehouse)
    for rows, name, keys in ((quarantine, "quarantine", ["run"]), (bronze, "bronze", ["event_date", "event_hour"])):
        kept = without_ids(rows.where(~belongs_to(users)), ids, listed, together=keys[0])
        copies = with_ids(rows.select("event_id", *keys), ids, listed)
        gone = rows.where(belongs_to(users)).select(*keys).union(copies.select(*keys)).distinct().checkpoint()
        if gone.isEmpty():
            continue
        same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
        # Partitions are runs or hours: a short list.
        parts = F.broadcast(gone.select(*[F.col(key).alias(f"_{key}") for key in keys]))
        replace_rows(gone, kept.join(parts, same, "left_semi"), f"{warehouse}/{name}", keys, swap, balanced=False)


def erase_user_data(spark: SparkSession, data_dir: str, out_dir: str | None = None, users: Sequence[str] = ("user_0",)) -> DataFrame:
    """Build all layers from the event log, erase the users, and return what bronze still holds."""
    warehouse, log = out_dir or run_folder(spark, "erasure"), event_log(spark, data_dir)
    write_table(event_log_as_bronze(log), f"{warehouse}/bronze", partition_by=("event_date", "event_hour"))
    run_cleanse(read_bronze(spark, f"{warehouse}/bronze"), f"{warehouse}/clean", f"{warehouse}/quarantine", by_date=True)
    refresh_dates(spark, warehouse)
    erase_users(spark, warehouse, users)
    return read_bronze(spark, f"{warehouse}/bronze").select(*log.columns)
