"""Learning jobs over the landed feed: category from text, trend length, next day's views."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from trendmart.models import category_text, next_day_views, trend_length
from trendmart.models.view_factors import view_factors as fit_view_factors
from trendmart.operators import cleanse
from trendmart.operators import star as star_ops
from trendmart.session import materialize, new_run
from trendmart.sources import tables


def category_from_text_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on rows whose category resolves; predict a category title for
    every raw row whose category id its region does not resolve."""
    labelled, unresolved = category_text.labelled_and_unresolved(
        tables.raw_snapshots(spark, root), tables.category_documents(spark, root)
    )
    model = category_text.train(labelled)
    return category_text.predict(model, unresolved)


def trend_length_model(spark: SparkSession, root: str) -> DataFrame:
    """Train a trending-length regressor; predict days for every video and region."""
    run = new_run(spark, "trend_length_model")
    snapshots = cleanse.cleanse(tables.raw_snapshots(spark, root), tables.category_documents(spark, root))
    data = materialize(trend_length.examples(snapshots), run.sub("examples"))
    return trend_length.predict(trend_length.train(data, run.sub("training")))


def next_day_views_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each listed video's views from what was known the day before. The
    error on held-out videos is logged and kept beside the forecasts, together with
    that of expecting no change."""
    run = new_run(spark, "next_day_views_forecast")
    snapshots = cleanse.cleanse(tables.raw_snapshots(spark, root), tables.category_documents(spark, root))
    data = materialize(next_day_views.examples(snapshots), run.sub("examples"))
    forecasts = materialize(next_day_views.forecast(data), run.sub("forecasts"))
    errors = materialize(next_day_views.held_out_errors(forecasts), run.sub("held_out_errors"))
    logging.getLogger(__name__).info("held-out videos: %s", errors.first().asDict())
    return forecasts


def view_factors(spark: SparkSession, root: str) -> DataFrame:
    """Fit how title length, weekend publishing and days until trending go with views,
    on the fact whose rows count only for the title they carry."""
    snapshots = cleanse.cleanse(tables.raw_snapshots(spark, root), tables.category_documents(spark, root))
    return fit_view_factors(star_ops.natural_fact(snapshots, title_match=True))
