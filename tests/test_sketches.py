"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sql_checks import tables_dir
from trendmart.operators import sketches
from trendmart.plans import reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_videos_within_five_percent(spark, folder):
    snaps = reports.cleansed_snapshots(spark, tables_dir(folder))
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in snaps.groupBy("region", F.year("trending_date"), F.month("trending_date"))
        .agg(F.count_distinct("video_id"))
        .collect()
    }
    approx = {(r[0], r[1], r[2]): r[3] for r in sketches.approx_distinct_videos(snaps).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    snaps = reports.cleansed_snapshots(spark, tables_dir(folder))
    peaks = {}
    for r in snaps.groupBy("category_title", "video_id").agg(F.max("views").alias("v")).collect():
        peaks.setdefault(r["category_title"], []).append(r["v"])
    out = {r["category_title"]: r for r in sketches.approx_peak_view_quantiles(snaps).collect()}
    assert set(out) == set(peaks)
    for cat, values in peaks.items():
        n = len(values)
        assert out[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[cat][col]
            assert v in values
            # The value's rank fraction interval must come within 0.01 of q.
            below = sum(x < v for x in values) / n
            at_most = sum(x <= v for x in values) / n
            assert below - 0.01 <= q <= at_most + 0.01 or abs(at_most - q) <= 0.01


def test_heavy_hitters_against_exact_counts(spark):
    # Made-up channel names: one hot value, a few around the 1% line, a long tail.
    values = ["hot"] * 3000 + ["c12"] * 120 + ["c10"] * 100 + ["c08"] * 80
    values += [f"tail{i}" for i in range(9700 - 3300)] + [None] * 300
    df = spark.createDataFrame([(v,) for v in values], "channel_title string").repartition(9)
    n = len(values)
    out = {r["channel_title"]: r["rows"] for r in sketches.heavy_hitters(df, "channel_title").collect()}
    exact = Counter(values)
    for v, c in exact.items():
        if c >= 0.011 * n:
            assert v in out
    for v, est in out.items():
        assert exact[v] >= 0.009 * n
        assert abs(est - exact[v]) <= 0.002 * n
    assert "hot" in out and "c08" not in out and not any(str(k).startswith("tail") for k in out)
    assert math.isclose(out["hot"], 3000, abs_tol=0.002 * n)


def test_heavy_hitters_keep_the_type_of_their_column(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 60, 7).otherwise(F.col("id")).alias("n"))
    assert [tuple(r) for r in sketches.heavy_hitters(df, "n").collect()] == [(7, 60)]
    assert sketches.heavy_hitters(df.limit(0), "n").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitter_channels_on_cleansed_rows(spark, folder):
    snaps = reports.cleansed_snapshots(spark, tables_dir(folder))
    exact = {r["channel_title"]: r["count"] for r in snaps.groupBy("channel_title").count().collect()}
    n = sum(exact.values())
    out = {r["channel_title"]: r["rows"] for r in reports.approx_heavy_hitter_channels(spark, tables_dir(folder)).collect()}
    assert {c for c, k in exact.items() if k >= 0.011 * n} <= set(out)
    assert all(exact[c] >= 0.009 * n and abs(out[c] - exact[c]) <= 0.002 * n for c in out)
