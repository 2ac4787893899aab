"""Forecasting a listed video's views one day ahead.

One example per video, region and day whose preceding day is also listed. Views
multiply from day to day, so the model learns the logarithm of that growth, from
what was known before the day: how fast the video has grown so far on this list,
how fast on its last day, how many views it has and for how long it is listed.
A video seen for one day only has no growth yet and gets that of the average video.

Whole videos are held out by a hash of their id. The error is the mean absolute
logarithm of forecast over truth, so that being off by half counts the same for a
small video as for a large one.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5
FEATURES = ("known", "growth_so_far", "last_growth", "log_views", "log_days")


def _log(views: Column | str) -> Column:
    return F.log1p(F.col(views).cast("double") if isinstance(views, str) else views.cast("double"))


def examples(snapshots: DataFrame) -> DataFrame:
    """Views, the preceding day's views, and features from before the day."""
    days = snapshots.groupBy("video_id", "region", "trending_date").agg(F.max("views").alias("views"))
    list_days = Window.partitionBy("video_id", "region").orderBy("trending_date")
    past = list_days.rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str, n: int = 1) -> Column:
        return F.lag(column, n).over(list_days)

    seen = days.select(
        "*",
        before("trending_date").alias("previous_day"),
        before("views").alias("previous_views"),
        before("trending_date", 2).alias("day_before_that"),
        before("views", 2).alias("views_before_that"),
        F.first("trending_date").over(past).alias("first_day"),
        F.first("views").over(past).alias("first_views"),
    ).where(F.date_add("previous_day", 1) == F.col("trending_date"))

    def growth(since: str, views: str) -> Column:
        """Mean daily growth from an earlier day to the preceding one, 0 if unknown."""
        span = F.date_diff("previous_day", since)
        return F.when(span > 0, (_log("previous_views") - _log(views)) / span).otherwise(0.0)

    return seen.select(
        "video_id",
        "region",
        "trending_date",
        "previous_views",
        "views",
        F.when(F.col("first_day") < F.col("previous_day"), 1.0).otherwise(0.0).alias("known"),
        growth("first_day", "first_views").alias("growth_so_far"),
        growth("day_before_that", "views_before_that").alias("last_growth"),
        _log("previous_views").alias("log_views"),
        _log(F.date_diff("previous_day", "first_day")).alias("log_days"),
        (_log("views") - _log("previous_views")).alias("growth"),
        (F.pmod(F.xxhash64("video_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
    )


def forecast(data: DataFrame) -> DataFrame:
    """Learn from the videos that are not held out; forecast every example. With
    nothing to learn from, views are forecast to stay."""
    learned = data.where(~F.col("held_out"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(data)
    if learned.isEmpty():
        rows = rows.withColumn("predicted_growth", F.lit(0.0))
    else:
        model = LinearRegression(labelCol="growth", predictionCol="predicted_growth", regParam=1e-6)
        rows = model.fit(rows.where(~F.col("held_out"))).transform(rows)
    views = F.exp(_log("previous_views") + F.col("predicted_growth")) - 1
    return rows.select(
        "video_id", "region", "trending_date", "previous_views", "views",
        F.greatest(F.lit(0.0), views).alias("predicted_views"), "held_out",
    )


def held_out_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the error over the held-out videos (``forecast_error``), what the
    preceding day's views would give (``no_change_error``), and the rows compared."""

    def error(guess: str) -> Column:
        return F.avg(F.abs(_log(guess) - _log("views")))

    return forecasts.where("held_out").agg(
        error("predicted_views").alias("forecast_error"), error("previous_views").alias("no_change_error"), F.count("*").alias("rows")
    )
