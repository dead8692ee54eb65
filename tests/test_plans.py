"""Physical-plan checks: pushdown, pruning, partial aggregation, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io
import re

from clicktide.plans import behaviour, layers, metrics, quality, shape


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_purchase_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(metrics.daily_revenue(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
    assert "ReadSchema: struct<event_date:date,event_type:string,prop_amount:int>" in plan


def test_funnel_is_one_scan_and_one_exchange(spark, sf001):
    plan = _plan(metrics.daily_funnel(spark, sf001))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 1


def test_ordered_funnel_joins_each_stage_once(spark, sf001):
    plan = _plan(behaviour.ordered_user_funnel(spark, sf001))
    assert plan.count("FileScan") == 4
    assert len(re.findall(r"(?:SortMerge|BroadcastHash|ShuffledHash)Join", plan)) == 3


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(quality.dedup_latest(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2


def test_normalize_has_no_join(spark, sf001):
    plan = _plan(shape.flatten_events(spark, sf001))
    assert "Join" not in plan
    assert "Exchange" not in plan


def test_core_queries_stay_in_the_jvm(spark, sf001):
    for job in (metrics.daily_active_users, quality.events_quarantined, behaviour.sessionize_by_count, behaviour.ordered_user_funnel):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rerun_without_new_files_changes_no_metric(spark, sf0001, tmp_path):
    first = sorted(tuple(r) for r in layers.run_all_layers(spark, sf0001, out_dir=str(tmp_path)).collect())
    second = sorted(tuple(r) for r in layers.run_all_layers(spark, sf0001, out_dir=str(tmp_path)).collect())
    assert first == second and first
