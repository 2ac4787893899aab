"""Forecasts of the next day's views: what they may know, and how good they are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from sql_checks import tables_dir

from trendmart.models import next_day_views
from trendmart.plans.reports import cleansed_snapshots

DAY = dt.date(2018, 1, 1)
COLUMNS = "video_id string, region string, trending_date date, views long"


def listed(spark, video, views):
    """A made-up video's rows, one for each day that has views."""
    rows = [(video, "US", DAY + dt.timedelta(days=i), v) for i, v in enumerate(views) if v is not None]
    return spark.createDataFrame(rows, COLUMNS)


def test_later_days_are_not_known(spark):
    short = next_day_views.examples(listed(spark, "a", [10, 20, 40])).where(F.col("trending_date") == DAY + dt.timedelta(days=2))
    longer = next_day_views.examples(listed(spark, "a", [10, 20, 999, 5, 7])).where(F.col("trending_date") == DAY + dt.timedelta(days=2))
    known = ["previous_views", "held_out", *next_day_views.FEATURES]
    assert short.select(known).collect() == longer.select(known).collect()


def test_only_days_after_a_listed_day_repeated_rows_change_nothing(spark):
    once = listed(spark, "a", [10, 20, None, 40, 80, 70])
    twice = next_day_views.examples(once.unionAll(once.withColumn("views", F.col("views") - 1)).unionAll(once))
    assert sorted((r.trending_date.day, r.previous_views, r.views) for r in twice.collect()) == [(2, 10, 20), (5, 40, 80), (6, 80, 70)]


def test_nothing_to_learn_from(spark):
    none = next_day_views.forecast(next_day_views.examples(listed(spark, "a", [1])))
    assert none.collect() == []
    held = next_day_views.examples(listed(spark, "a", [0, 0])).withColumn("held_out", F.lit(True))
    assert [r.predicted_views for r in next_day_views.forecast(held).collect()] == [0.0]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_error_is_at_most_half_of_expecting_no_change(spark, folder):
    forecasts = next_day_views.forecast(next_day_views.examples(cleansed_snapshots(spark, tables_dir(folder))))
    errors = next_day_views.held_out_errors(forecasts).first()
    print(errors)
    assert errors.rows > 500 and errors.forecast_error <= errors.no_change_error / 2
    assert forecasts.where("predicted_views IS NULL OR predicted_views < 0 OR isnan(predicted_views)").count() == 0
