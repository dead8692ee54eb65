"""Incremental maintenance: merge new bronze into clean, backfill late dates.

``merge_into_clean`` keeps the clean table equal to a full rebuild while
rewriting only the event dates that change.  It needs, for every event id
that arrived again, the current winner: that is either a clean row or a
quarantined one, so both tables are consulted, and only for the arriving ids
(semi-joins).  The batch upsert job and the streaming clean table both use it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators import quality as q
from clicktide.operators.dedup import latest_per_event
from clicktide.operators.idfilter import id_filter, latest_of_repeated, part_by_filter, with_ids, without_ids
from clicktide.operators.metrics import daily_active_users
from clicktide.plans.layers import CLEANSE_BRONZE_TO_SILVER_SQL, run_cleanse
from clicktide.session import ensure_checkpoint_dir, run_folder
from clicktide.sources.layout import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    QUARANTINE_COLUMNS,
    read_clean,
    read_quarantine,
)
from clicktide.sources.storage import (
    clear_partitions,
    path_exists,
    run_concurrently,
    write_counted,
    write_table,
)
from clicktide.sources.tables import event_log, normalized_events


@dataclass
class MergeResult:
    changed_dates: int
    cleared_dates: int
    quarantined: int
    dates: list[dt.date]


def _as_bronze(rows: DataFrame) -> DataFrame:
    if "event_ts_ts" not in rows.columns:
        rows = q.with_event_time(rows)
    if "_corrupt_record" not in rows.columns:
        rows = rows.withColumn("_corrupt_record", F.lit(None).cast("string"))
    return rows.select(*CLEAN_COLUMNS, "_corrupt_record")


def merge_into_clean(
    spark: SparkSession,
    new_rows: DataFrame,
    clean_path: str,
    quarantine_path: str,
    run_id: str | None = None,
    before_change: Callable[[list[dt.date]], None] | None = None,
) -> MergeResult:
    """Merge newly loaded bronze rows into the clean and quarantine tables.

    * events whose newer copy arrived are updated, new events inserted;
    * events whose newest copy is now bad leave clean and are quarantined;
    * NULL-id rows go straight to quarantine;
    * quarantine keeps the rejects of every run; ``current_quarantine`` gives
      those that still stand, and a reject stored by an earlier run isn't
      stored again;
    * only event-date partitions whose rows change are rewritten; a date left
      with no rows is emptied.  ``before_change`` gets these dates first.

    Replaying the same rows (a retried stream batch) gives the same tables:
    the winners do not change and the quarantine partition of the run is
    replaced, not appended to.
    """
    run_id = run_id or uuid.uuid4().hex
    ensure_checkpoint_dir(spark)
    new = _as_bronze(new_rows)
    ids = new.where(F.col("event_id").isNotNull()).select("event_id").distinct().checkpoint()
    arriving = id_filter(ids)
    clean_exists = path_exists(spark, clean_path)
    clean = read_clean(spark, clean_path) if clean_exists else None
    parts = [new.where(F.col("event_id").isNotNull()).withColumns({"_stored": F.lit(False), "_clean": F.lit(False)})]
    if clean is not None:
        # Two-phase lookup: a narrow scan (id, date) finds the stored ids that
        # arrive again and their dates; full rows are then read only from those
        # date partitions (a filter on the partition column prunes the rest).  The
        # dates are calendar days: a short list, bounded by the table's range.
        again = with_ids(clean.select("event_id", "event_date"), ids, arriving).checkpoint()
        again_filter = id_filter(again)
        old_date_list = [r.event_date for r in again.select("event_date").distinct().collect()]
        old_rows = with_ids(clean.where(F.col("event_date").isin(old_date_list)), again, again_filter)
        parts.append(old_rows.withColumns({"_corrupt_record": F.lit(None).cast("string"), "_stored": F.lit(True), "_clean": F.lit(True)}))
    if path_exists(spark, quarantine_path):
        # A retried run writes its own rejects anew.
        rejects = read_quarantine(spark, quarantine_path).where(F.col("event_id").isNotNull() & (F.col("run") != run_id))
        parts.append(
            with_ids(rejects, ids, arriving).select(*CLEAN_COLUMNS, "_corrupt_record", F.lit(True).alias("_stored"), F.lit(False).alias("_clean"))
        )
    candidates = parts[0]
    for p in parts[1:]:
        candidates = candidates.unionByName(p)
    tagged = q.tag_reasons(latest_of_repeated(candidates), "_corrupt_record").checkpoint()
    valid = tagged.where(F.size("reasons") == 0)
    rejected = tagged.where((F.size("reasons") > 0) & ~F.col("_stored")).drop("_stored", "_clean").unionByName(
        q.tag_reasons(new.where(F.col("event_id").isNull()), "_corrupt_record")
    )

    # A date changes if it gets a new winner or loses a stored row that no longer wins.
    changed = valid.where("not _clean").select("event_date")
    if clean is not None:
        version = ("event_date", "ingest_ts", "source_file")
        winners = part_by_filter(tagged, again_filter)[0].select("event_id", "_clean", *[F.col(c).alias(f"_{c}") for c in version])
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in version], F.col("_clean"))
        changed = changed.union(old_rows.join(winners, "event_id").where(~same).select("event_date"))
    touched = sorted(r.event_date for r in changed.distinct().collect())
    if before_change:
        before_change(touched)
    winners_clean = valid.where(F.col("event_date").isin(touched)).select(*CLEAN_COLUMNS).hint("rebalance", "event_date")
    if clean is not None:
        # Rows that stay lie by date already and aren't shuffled.
        kept = without_ids(clean.where(F.col("event_date").isin(touched)), again, again_filter, together="event_date")
        content = kept.unionByName(winners_clean)
    else:
        content = winners_clean
    # Materialize before replacing partitions of the table it was read from.
    content = content.checkpoint()
    # The rejects come from checkpointed winners and the incoming rows only,
    # so they can be written while the clean partitions are replaced.
    results = run_concurrently(
        {
            "clean": lambda: write_table(
                content, clean_path, mode="overwrite", partition_by=("event_date",), dynamic=True, balanced=False
            ),
            "quarantine": lambda: write_counted(
                rejected.select(*QUARANTINE_COLUMNS).withColumn("run", F.lit(run_id)),
                quarantine_path,
                mode="overwrite",
                partition_by=("run",),
                dynamic=True,
            ),
        }
    )
    n_rejected = results["quarantine"]
    written = {r.event_date for r in content.select("event_date").distinct().collect()}
    emptied = [d for d in touched if d not in written]
    if emptied and clean is not None:
        clear_partitions(spark, clean_path, CLEAN_SCHEMA, "event_date", [d.isoformat() for d in emptied])
    return MergeResult(len(touched), len(emptied), n_rejected, touched)


def current_quarantine(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    """Rejects that still stand: the latest of each event that isn't clean by now, and all NULL-id rows."""
    latest = latest_per_event(read_quarantine(spark, quarantine_path).drop("run"))
    return latest.join(read_clean(spark, clean_path).select("event_id"), "event_id", "left_anti").select(*QUARANTINE_COLUMNS)


UPSERT_CUT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def upsert_new_bronze_into_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse rows loaded before the cut, merge the later rows in, return the clean table."""
    out_dir = out_dir or run_folder(spark, "upsert")
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    log = event_log(spark, data_dir)
    cut = F.lit(UPSERT_CUT).cast("timestamp")
    run_cleanse(log.where(F.col("ingest_ts") < cut), clean_path, quarantine_path, run_id="initial")
    merge_into_clean(spark, log.where(~(F.col("ingest_ts") < cut) | F.col("ingest_ts").isNull()), clean_path, quarantine_path, "merge")
    return read_clean(spark, clean_path)


# ---------------------------------------------------------------- backfill

METRIC_DAU_SCHEMA = "dau bigint, event_date date"


def backfill_daily_active_users(events: DataFrame, metric_path: str, arrived_since: dt.datetime) -> DataFrame:
    """Recompute DAU for dates that received rows loaded at or after ``arrived_since``.

    The affected dates come from the new rows; each is recomputed over all
    its rows.  They are calendar days, a short list, so they filter the scan
    itself and no event of another date is shuffled.  Only those dates' metric
    partitions are replaced.
    """
    since = F.lit(arrived_since).cast("timestamp")
    affected = [r.event_date for r in events.where(F.col("ingest_ts") >= since).select("event_date").distinct().collect()]
    recomputed = daily_active_users(events.where(F.col("event_date").isin(affected)))
    write_table(recomputed, metric_path, mode="overwrite", partition_by=("event_date",), dynamic=True)
    return recomputed


BACKFILL_CUT = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


def backfill_late_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """DAU as of the last run, then a backfill of the dates touched since; returns those dates."""
    out_dir = out_dir or run_folder(spark, "backfill")
    path = f"{out_dir}/dau"
    events = normalized_events(spark, data_dir)
    cut = F.lit(BACKFILL_CUT).cast("timestamp")
    write_table(
        daily_active_users(events.where(F.col("ingest_ts") < cut)), path, partition_by=("event_date",)
    )
    backfill_daily_active_users(events, path, BACKFILL_CUT)
    affected = events.where(F.col("ingest_ts") >= cut).select("event_date").distinct()
    table = events.sparkSession.read.schema(METRIC_DAU_SCHEMA).parquet(path)
    return table.join(affected, "event_date", "left_semi").select("event_date", "dau")


BACKFILL_LATE_DATES_SQL = """SELECT event_date, count(DISTINCT user_id) AS dau FROM normalized_events
WHERE event_date IN (SELECT event_date FROM normalized_events WHERE ingest_ts >= TIMESTAMPTZ '2026-03-20 00:00:00+00')
GROUP BY event_date"""


# A full cleanse of every row: what the merged clean table must equal.
UPSERT_NEW_BRONZE_INTO_CLEAN_SQL = CLEANSE_BRONZE_TO_SILVER_SQL
