"""Cleansing of raw snapshot rows into the snapshot table's rows.

Rules, per raw row:

* ``title`` loses leading and trailing U+0020 spaces (tabs and other spaces stay);
* ``publish_time`` becomes the UTC calendar date of its ISO-8601 instant;
* ``trending_date`` is read from two-digit ``yy.dd.MM`` text (year 2000 + yy);
* the category title comes from the row's own region's document, matched on
  the integer id: an unknown id drops the row, an id listed twice doubles it;
* ``year`` and ``month`` are those of the publish date (the partition columns);
* any NULL among the kept columns drops the row. Repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions.fields import calendar_key, parse_trending_day, trim_spaces, utc_publish_date
from trendmart.operators.categories import resolvable_categories
from trendmart.operators.joins import broadcast_if_small
from trendmart.schemas import COUNTERS, SNAPSHOT_COLUMNS

# Columns that must be present in a raw row for it to survive cleansing.
REQUIRED_RAW = ("video_id", "title", "channel_title") + COUNTERS


def normalize_snapshot_fields(raw: DataFrame) -> DataFrame:
    """Every raw row with its text fields parsed; no row is dropped."""
    publish_date = utc_publish_date("publish_time")
    return raw.select(
        "video_id",
        "region",
        "ingested_at",
        F.col("trending_date").alias("raw_trending_date"),
        F.col("publish_time").alias("raw_publish_time"),
        trim_spaces("title").alias("title"),
        publish_date.alias("publish_date"),
        parse_trending_day("trending_date").alias("trending_day"),
    ).select(
        "*",
        F.year("publish_date").alias("year"),
        F.month("publish_date").alias("month"),
        calendar_key("publish_date").alias("publish_time_key"),
    )


def _parsed(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        *keep,
        "video_id",
        trim_spaces("title").alias("title"),
        "channel_title",
        "category_id",
        utc_publish_date("publish_time").alias("publish_time"),
        parse_trending_day("trending_date").alias("trending_date"),
        *COUNTERS,
        "region",
    )


def _all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def cleanse(raw: DataFrame, documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleansed snapshot rows with the snapshot table's 13 columns (plus the
    raw columns named in ``keep``, carried along unchanged).

    The category lookup is one row per region and listed id, bounded by the
    size of the category documents, so it is broadcast after a size check and
    the raw rows are never shuffled for the join.
    """
    categories = broadcast_if_small(resolvable_categories(documents))
    rows = _parsed(raw, keep).where(
        _all_present(REQUIRED_RAW + ("category_id", "publish_time", "trending_date", "region"))
    )
    return (
        rows.join(categories, ["region", "category_id"], "inner")
        .withColumn("year", F.year("publish_time"))
        .withColumn("month", F.month("publish_time"))
        .select(*SNAPSHOT_COLUMNS, *keep)
    )


def rejected_rows(raw: DataFrame, documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw row that cleansing drops, with the first reason it fails (plus the
    raw columns named in ``keep``).

    Reasons, in order: ``missing_field`` (video id, title, channel or a counter
    is NULL), ``bad_publish_time``, ``bad_trending_date``, ``unknown_category``
    (NULL id, or no item of the row's region with that id and a title).
    """
    known = broadcast_if_small(
        resolvable_categories(documents).select("region", "category_id").distinct().withColumn("_known", F.lit(True))
    )
    columns = ("video_id", "region", "trending_date", "category_id", "source_file", "ingested_at")
    parsed = raw.select(
        *dict.fromkeys((*columns, "channel_title", *COUNTERS, *keep)),
        trim_spaces("title").alias("_title"),
        utc_publish_date("publish_time").alias("_publish"),
        parse_trending_day("trending_date").alias("_trending"),
    )
    missing = ~_all_present(("video_id", "_title", "channel_title") + COUNTERS)
    reason = (
        F.when(missing, "missing_field")
        .when(F.col("_publish").isNull(), "bad_publish_time")
        .when(F.col("_trending").isNull(), "bad_trending_date")
        .when(F.col("_known").isNull(), "unknown_category")
    )
    return (
        parsed.join(known, ["region", "category_id"], "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*columns, "reason", *keep)
    )
