"""Refreshing the same warehouse again, and reports that read it."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sql_checks import tables_dir

from trendmart.operators import star as star_ops
from trendmart.operators import videos
from trendmart.plans import refresh, reports
from trendmart.session import lasting_target


def natural(warehouse):
    tables = refresh.natural_tables({n: warehouse.read(n) for n in refresh.LOAD_ORDER})
    return {n: Counter(map(tuple, df.collect())) for n, df in tables.items()}


def test_a_refresh_stopped_at_any_stage_can_be_repeated(spark, tmp_path, monkeypatch):
    root = tables_dir("odd")
    clean = lasting_target(spark, str(tmp_path / "clean"), "clean_refresh")
    expected = natural(refresh.refresh_warehouse(spark, root, clean)[1])
    target = lasting_target(spark, str(tmp_path / "again"), "repeated_refresh")
    for stage in ("build_star", "stage_star", "load_staged"):
        with monkeypatch.context() as patch:
            where = star_ops if stage == "build_star" else refresh
            whole = getattr(where, stage)

            def stopped(*args, whole=whole):
                whole(*args)
                raise KeyboardInterrupt

            patch.setattr(where, stage, stopped)
            with pytest.raises(KeyboardInterrupt):
                refresh.refresh_warehouse(spark, root, target)
    assert natural(refresh.refresh_warehouse(spark, root, target)[1]) == expected


def test_second_refresh_reports_its_gains(spark):
    for r in refresh.refresh_same_warehouse(spark, tables_dir("odd")).collect():
        assert r.rows_before + r.added == r.rows_after
        assert r.changed == 0 or r.table_name == "video_fact"


def test_rankings_from_the_star_equal_those_from_the_snapshots(spark):
    root = tables_dir("odd")
    ranked = refresh.published_star_rankings(spark, root).collect()
    got = {(r.dimension, r.measure, r.rank): (r.member, r.value) for r in ranked}
    for r in reports.top_videos_by_views(spark, root).collect():
        assert got["video", "views", r["rank"]] == (r.video_id, r.views)
    for r in reports.top_channels_by_views(spark, root).collect():
        assert got["channel", "views", r["rank"]] == (r.channel_title, r.views)
    for r in reports.top_categories_by_dislikes(spark, root).collect():
        assert got["category", "dislikes", r["rank"]] == (r.category_title, r.dislikes)


def test_view_gains_channel_categories_and_tags(spark):
    # Made-up rows, some of them repeated.
    rows = [
        ("a", "US", "Music", "c", "18.01.01", 5, '"x"|" y "||"x"'), ("a", "US", "Music", "c", "18.03.01", 9, '"x"'),
        ("a", "US", "Music", "c", "18.03.01", 9, '"x"'), ("b", "US", "Music", "c", "18.03.01", 7, "[none]"),
        ("b", "US", "Film", "c", "18.04.01", 2, None),
    ]
    frame = spark.createDataFrame(
        rows, "video_id string, region string, category_title string, channel_title string, trending_date string, views long, tags string"
    )
    assert [tuple(r) for r in videos.daily_view_gains(frame).collect()] == [("US", "Music", "18.03.01", 1, 4)]
    assert [tuple(r) for r in videos.channel_category_consistency(frame).collect()] == [("c", 2, "Music", 2, 1.0)]
    assert sorted(map(tuple, videos.tag_reach_by_region(frame).collect())) == [("US", "x", 1, 9), ("US", "y", 1, 5)]
    assert frame.where(F.col("views") < 0).transform(videos.daily_view_gains).count() == 0
