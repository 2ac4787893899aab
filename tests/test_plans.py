"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import pytest

from sql_checks import tables_dir
from trendmart.plans import refresh, reports
from trendmart.session import new_run
from trendmart.sources import snapshot_table

REPORTS = [
    "category_views_ranking", "top_videos_by_views", "top_channels_by_views", "category_leaders_per_region",
    "channel_leaders_per_region", "monthly_category_views", "category_like_ratio", "retitled_videos",
    "duplicate_snapshot_rows", "unknown_category_ids", "counter_regressions", "video_trending_summary",
    "time_to_trend", "multi_region_videos", "daily_trending_volume", "latest_vs_peak_views", "region_overlap",
    "approx_distinct_videos_per_region_month", "approx_peak_view_quantiles_by_category",
    "category_views_by_region_month", "trending_list_churn",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_without_pairwise_joins(spark, name):
    plan = plan_text(getattr(reports, name)(spark, tables_dir("sf0.01")))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, forbidden


def test_category_lookup_is_broadcast_and_scan_is_pruned(spark):
    df = reports.cleansed_snapshots(spark, tables_dir("sf0.01"))
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(formatted)
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema") and "video_id" in line][0]
    assert "description" not in read_schema and "tags" not in read_schema and "thumbnail_link" not in read_schema
    assert "IsNotNull(video_id)" in text


def test_top_k_per_region_limits_before_the_shuffle(spark):
    plan = plan_text(reports.channel_leaders_per_region(spark, tables_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_pruned_read_uses_partition_filters(spark):
    run = new_run(spark, "test_plan_pruning")
    name = refresh.load_snapshots(spark, tables_dir("odd"), run)
    df = snapshot_table.read_snapshot_table(spark, name, "US", 2018, 1)
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(formatted)
    assert "PartitionFilters" in text and "(region#" in text.split("PartitionFilters")[1].split("\n")[0]
