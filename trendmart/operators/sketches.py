"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All use Spark's built-in aggregates: HyperLogLog++, Greenwald-Khanna and the
frequent-items sketch behind ``approx_top_k``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.ranking import video_peaks


def approx_distinct_videos(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct video ids per region and trending year and month."""
    return snapshots.groupBy(
        "region",
        F.year("trending_date").alias("trend_year"),
        F.month("trending_date").alias("trend_month"),
    ).agg(F.approx_count_distinct("video_id", rsd).alias("videos"))


def approx_peak_view_quantiles(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of per-video peak views per category.

    ``percentile_approx`` returns sample values with rank error at most
    1 / ``accuracy`` of the sample size.
    """
    peaks = video_peaks(snapshots, ["category_title"], ["views"])
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (
        peaks.groupBy("category_title")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "category_title",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values of ``column`` holding at least about ``share`` of all rows.

    ``rows`` is an estimate within ``error`` / 2 x n. A value is listed when its
    estimate reaches (share - error / 2) x n, so every value at or above
    ``share`` x n is listed and none below (share - error) x n.
    """
    # So many values at most can hold (share - error) x n rows each.
    k = math.ceil(1 / (share - error))
    # The sketch's error is at most 3.5 x n / (values tracked).
    tracked = max(k, math.ceil(7 / error))
    top = F.expr(f"approx_top_k(_value, {k}, {tracked})")
    found = df.select(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"), top.alias("_top"))
    return (
        found.select("_n", F.inline("_top"))
        .where(F.col("count") >= (share - error / 2) * F.col("_n"))
        .select(F.col("item").alias(column), F.col("count").alias("rows"))
    )
