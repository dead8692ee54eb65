"""Skew-tolerant ordered scans within a key (position, previous/next row, runs).

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task, so a single hot key (a crawler user holding a third of all events)
becomes one enormous sort.  This scan splits keys instead:

1. The first order column cuts each key into fixed segments, such as the hours
   of event time; a hot key spans many segments.  A row's segment depends on
   the row alone, so every part of the plan sees the same ones.
2. Inside each (key, segment), ordinary window functions give local positions,
   previous and next rows, and local run flags.
3. A summary row per (key, segment) holds its row count and its first and
   last rows.  A window over these summaries (one row per segment, so even
   the hottest key has few) carries counts and boundary rows across segments.
4. The carries are joined back on (key, segment) and combined with the local
   values.

Rows are shuffled by key and segment; only summaries move through the rest.  No task ever holds more than about one
segment of rows, whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A run rule: given the current row's columns and the previous row's columns
# (all NULL for a key's first row), return true where a new run starts.
RunRule = Callable[[dict[str, Column], dict[str, Column]], Column]


def _segment(df: DataFrame, first: str) -> Column:
    """The segment of a row: the hour of a time, or one of 4096 parts of a number from 0 to 1."""
    kind = dict(df.dtypes)[first]
    if kind.startswith("timestamp"):
        part = F.floor(F.unix_micros(first) / F.lit(3_600_000_000))
    elif kind == "double":
        part = F.floor(F.col(first) * 4096)
    else:
        raise TypeError(f"an ordered scan starts with a timestamp or a double, not {first}: {kind}")
    return F.coalesce(part, F.lit(-(2**62)))


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    run_rule: RunRule | None = None,
    run_value: str | None = None,
) -> DataFrame:
    """Add per-key sequence columns, computed without a per-key task.

    Added columns:

    * ``_seq``: 1-based position of the row within its key, in ``order``.
    * ``_prev_<c>`` / ``_next_<c>`` for each ``c`` in ``carry``: the value on
      the previous / next row of the same key (NULL at the ends).
    * with ``run_rule``: ``_run_start`` (true where a run starts; a key's first
      row always starts one), ``_run_no`` (0-based run number within the key)
      and, with ``run_value``, ``_run_value``: ``run_value`` on the run's
      first row.

    Rows with equal (key, order) values may be numbered in either order, so
    ``order`` should end with a unique column.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    cols = list(dict.fromkeys(carry + ([run_value] if run_value else []) + order))
    seg = df.withColumn("_seg", _segment(df, order[0]))
    part = keys + ["_seg"]
    w = Window.partitionBy(*part).orderBy(*[F.col(o).asc_nulls_first() for o in order])
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = {"_lrn": F.row_number().over(w)}
    for c in cols:
        local[f"_lprev_{c}"] = F.lag(c).over(w)
    for c in carry:
        local[f"_lnext_{c}"] = F.lead(c).over(w)
    staged = seg.withColumns(local)

    if run_rule is not None:
        cur = {c: F.col(c) for c in cols}
        prev = {c: F.col(f"_lprev_{c}") for c in cols}
        # Flags of rows after the first in their segment are local; the first
        # row's flag needs the previous segment's last row.
        staged = staged.withColumn(
            "_lflag", F.when(F.col("_lrn") > 1, F.coalesce(run_rule(cur, prev), F.lit(False))).otherwise(F.lit(False))
        )
        running = {"_lflags": F.sum(F.col("_lflag").cast("long")).over(w_run)}
        if run_value:
            running["_lstart"] = F.last(F.when(F.col("_lflag"), F.col(run_value)), ignorenulls=True).over(w_run)
        staged = staged.withColumns(running)

    row_struct = F.struct(*[F.col(c).alias(c) for c in cols])
    summary_aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.min_by(row_struct, F.col("_lrn")).alias("_first"),
        F.max_by(row_struct, F.col("_lrn")).alias("_last"),
    ]
    if run_rule is not None:
        summary_aggs.append(F.sum(F.col("_lflag").cast("long")).alias("_rest_flags"))
        if run_value:
            summary_aggs.append(F.max_by(F.col(run_value), F.when(F.col("_lflag"), F.col("_lrn"))).alias("_rest_start"))
    summary = staged.groupBy(*part).agg(*summary_aggs)

    ws = Window.partitionBy(*keys).orderBy("_seg")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumns(
        {
            "_before": F.coalesce(F.sum("_n").over(before), F.lit(0)),
            "_prev_last": F.lag("_last").over(ws),
            "_next_first": F.lead("_first").over(ws),
        }
    )
    if run_rule is not None:
        first = {c: F.col("_first").getField(c) for c in cols}
        prev_last = {c: F.col("_prev_last").getField(c) for c in cols}
        f0 = F.when(F.col("_prev_last").isNull(), F.lit(True)).otherwise(F.coalesce(run_rule(first, prev_last), F.lit(False)))
        carried = carried.withColumn("_f0", f0).withColumn(
            "_seg_flags", F.col("_f0").cast("long") + F.col("_rest_flags")
        ).withColumn("_flags_before", F.coalesce(F.sum("_seg_flags").over(before), F.lit(0)))
        if run_value:
            seg_start = F.coalesce(F.col("_rest_start"), F.when(F.col("_f0"), F.col("_first").getField(run_value)))
            carried = carried.withColumn("_seg_start", seg_start).withColumn(
                "_start_before", F.last("_seg_start", ignorenulls=True).over(before)
            )
    keep = part + ["_n", "_before", "_first", "_prev_last", "_next_first"]
    if run_rule is not None:
        keep += ["_f0", "_flags_before"] + (["_start_before"] if run_value else [])
    # NULL-safe on the key, so rows whose key is NULL form a key of their own.
    renamed = carried.select(*[F.col(c).alias(f"_c{c}") if c in part else F.col(c) for c in keep])
    cond = [staged[c].eqNullSafe(renamed[f"_c{c}"]) for c in part]
    joined = staged.join(renamed, cond, "inner").drop(*[f"_c{c}" for c in part])

    is_first = F.col("_lrn") == 1
    is_last = F.col("_lrn") == F.col("_n")
    out = {"_seq": (F.col("_before") + F.col("_lrn")).cast("int")}
    for c in carry:
        out[f"_prev_{c}"] = F.when(is_first, F.col("_prev_last").getField(c)).otherwise(F.col(f"_lprev_{c}"))
        out[f"_next_{c}"] = F.when(is_last, F.col("_next_first").getField(c)).otherwise(F.col(f"_lnext_{c}"))
    if run_rule is not None:
        out["_run_start"] = F.when(is_first, F.col("_f0")).otherwise(F.col("_lflag"))
        out["_run_no"] = (
            F.col("_flags_before") + F.col("_f0").cast("long") + F.col("_lflags") - F.lit(1)
        ).cast("int")
        if run_value:
            out["_run_value"] = F.coalesce(
                F.col("_lstart"),
                F.when(F.col("_f0"), F.col("_first").getField(run_value)),
                F.col("_start_before"),
            )
    drop = [c for c in joined.columns if c.startswith("_l")]
    drop += [c for c in keep if c not in keys and c in joined.columns]
    return joined.withColumns(out).drop(*drop)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Add running and whole sums per key, computed without a per-key task.

    For each name in ``values``: ``_sum_<name>``, the sum over the key's rows up to
    and including this one in ``order``, and ``_all_<name>``, that over all its
    rows.  ``_key_start`` and ``_key_end`` are the least and greatest value of the
    first order column.  Rows are cut into segments as in ``ordered_scan``.
    """
    part = [*keys, "_seg"]
    up_to = Window.partitionBy(*part).orderBy(*[F.col(o).asc_nulls_first() for o in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumn("_seg", _segment(df, order[0])).withColumns({f"_v_{name}": value.cast("long") for name, value in values.items()})
    sums = [F.sum(f"_v_{name}").alias(f"_v_{name}") for name in values]
    summary = staged.groupBy(*part).agg(*sums, F.min(order[0]).alias("_low"), F.max(order[0]).alias("_high"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *[F.col(c).alias(f"_c{c}") for c in part],
        *[F.coalesce(F.sum(f"_v_{name}").over(before), F.lit(0)).alias(f"_before_{name}") for name in values],
        *[F.sum(f"_v_{name}").over(whole).alias(f"_all_{name}") for name in values],
        F.min("_low").over(whole).alias("_key_start"),
        F.max("_high").over(whole).alias("_key_end"),
    )
    local = staged.withColumns({f"_sum_{name}": F.coalesce(F.sum(f"_v_{name}").over(up_to), F.lit(0)) for name in values})
    joined = local.join(carried, [local[c].eqNullSafe(carried[f"_c{c}"]) for c in part])
    running = {f"_sum_{name}": F.col(f"_sum_{name}") + F.col(f"_before_{name}") for name in values}
    return joined.withColumns(running).drop("_seg", *[f"_c{c}" for c in part], *[f"{kind}_{name}" for kind in ("_v", "_before") for name in values])
