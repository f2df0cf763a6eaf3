"""Physical plans: pruning and pushdown reach the scan, top-k stays partial, no Python in batch jobs."""

from __future__ import annotations

import re

import pytest

from meterlake.plans import quality, reports, rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_filter_reach_the_parquet_scan(spark, small_dir):
    plan = _plan(reports.filter_readings(spark, small_dir))
    assert "PushedFilters: [IsNotNull(consumption)" in plan or "GreaterThan(consumption" in plan
    agg = _plan(reports.region_average(spark, small_dir))
    assert "ReadSchema: struct<region:string,consumption:double>" in agg


def test_top_k_reports_use_partial_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(reports.latest_readings(spark, small_dir))
    assert "TakeOrderedAndProject" in _plan(reports.top_consumption(spark, small_dir))
    assert "WindowGroupLimit" in _plan(reports.top_peaks_per_region(spark, small_dir))


@pytest.mark.parametrize("job", [
    reports.monthly_region_report, reports.running_total, reports.moving_average, reports.consumption_rank,
    quality.validation_suite, quality.anomaly_rolling_spike, rows.impute_region_median,
])
def test_batch_jobs_run_without_python_udfs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def _window_keys(plan: str) -> str:
    """Partition keys of the plan's topmost window, the one over the readings themselves."""
    return re.search(r"Window \[.*?\], \[([^\]]*)\]", plan).group(1)


def test_region_windows_are_not_keyed_by_region_alone(spark, small_dir):
    # A window keyed only by region would give one task per region; the recipes add a second key.
    assert re.fullmatch(r"region#\d+, _block#\d+L", _window_keys(_plan(reports.running_total(spark, small_dir))))
    assert re.fullmatch(r"region#\d+, _blk#\d+L?", _window_keys(_plan(reports.moving_average(spark, small_dir))))


def test_global_order_checks_are_cut_into_blocks(spark, small_dir):
    assert re.fullmatch(r"_blk#\d+L?", _window_keys(_plan(quality.check_timestamp_order(spark, small_dir))))


def test_medians_leave_the_readings_where_they_are(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(rows.impute_region_median(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
