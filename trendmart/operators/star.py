"""The star schema: five keyed dimensions and the peak-metric fact.

Grain of the fact: video version (id and title) x category x channel x publish
date x region. Measures are each counter's maximum over the group's snapshot
rows, taken independently, plus the first and last trending day.

By default a snapshot row counts for *every* title its video id carries (the
retitle fan-out): the dimension has one row per (id, title) while the lookup
matches on the id alone. ``title_match=True`` matches on id and title instead.

Plan shape: the snapshot rows are first rolled up to one row per natural group
(partial aggregation on the map side absorbs repeated rows and hot keys), the
bounded dimensions are joined by broadcast, and only then is the rollup fanned
out to titles by a shuffle join on ``video_id``, whose skewed keys adaptive
execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.fields import calendar_key
from trendmart.operators.joins import broadcast_if_small
from trendmart.operators.keys import dense_keys
from trendmart.schemas import (
    CATEGORY_DIM,
    CHANNEL_DIM,
    COUNTERS,
    DATE_DIM,
    REGION_DIM,
    STAR_TABLES,
    VIDEO_DIM,
    VIDEO_FACT,
)

FACT_GROUP = ("video_id", "category_title", "channel_title", "publish_time", "region")


def peak_groups(snapshots: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group: each counter's maximum and the first and last trending day."""
    return snapshots.groupBy(*group_cols).agg(
        *[F.max(c).alias(c) for c in COUNTERS],
        F.min("trending_date").alias("start_trending_date"),
        F.max("trending_date").alias("end_trending_date"),
    )


def dimension_members(snapshots: DataFrame) -> dict[str, DataFrame]:
    """Distinct natural keys of the five dimensions (no surrogate keys yet)."""
    return {
        VIDEO_DIM.name: snapshots.select("video_id", F.col("title").alias("video_title")).distinct(),
        CHANNEL_DIM.name: snapshots.select("channel_title").distinct(),
        CATEGORY_DIM.name: snapshots.select("category_title").distinct(),
        REGION_DIM.name: snapshots.select("region").distinct(),
        DATE_DIM.name: snapshots.select("publish_time").distinct(),
    }


def date_dim_from_dates(dates: DataFrame) -> DataFrame:
    """Date dimension rows for distinct publish dates, keyed by yyyyMMdd."""
    return dates.select(
        calendar_key("publish_time").alias("publish_time_key"),
        "publish_time",
        F.year("publish_time").alias("year"),
        F.month("publish_time").alias("month"),
        F.dayofmonth("publish_time").alias("day"),
    )


# Dimensions whose members come from a bounded catalogue (the category
# documents, the configured regions): numbered with one ordinary window.
BOUNDED_DIMENSIONS = (CATEGORY_DIM.name, REGION_DIM.name)


def number_members(members: DataFrame, name: str, scratch: str) -> DataFrame:
    """Dense keys for one dimension's distinct members, in published column order.

    Members of the dimensions that come from a bounded catalogue are numbered by
    one ordinary window, all others over range partitions.
    """
    table = {t.name: t for t in STAR_TABLES}[name]
    key = table.primary_key[0]
    order = [c for c in table.columns if c != key]
    if name in BOUNDED_DIMENSIONS:
        numbered = members.withColumn(key, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    else:
        numbered = dense_keys(members, order, key, f"{scratch}/{name}_members")
    return numbered.select(*table.columns)


def keyed_dimensions(snapshots: DataFrame, scratch: str) -> dict[str, DataFrame]:
    """The five dimensions with dense keys, in their published column order.

    ``scratch`` is a folder of the current run for the key computation.
    """
    members = dimension_members(snapshots)
    out = {
        t.name: number_members(members[t.name], t.name, scratch)
        for t in (VIDEO_DIM, CHANNEL_DIM, CATEGORY_DIM, REGION_DIM)
    }
    out[DATE_DIM.name] = date_dim_from_dates(members[DATE_DIM.name])
    return out


TITLES_PER_BLOCK = 500


def fan_out_to_titles(groups: DataFrame, titles: DataFrame, title_col: str) -> DataFrame:
    """Join rollup rows with every title of their ``video_id``.

    An id that stands for many unrelated videos makes groups x titles rows from
    little input, which adaptive execution can't see. Its titles are dealt into
    blocks and its groups repeated for each, so that several tasks make the rows.
    """
    blocks = titles.groupBy("video_id").agg(F.ceil(F.count(F.lit(1)) / TITLES_PER_BLOCK).cast("int").alias("_blocks"))
    blocks = broadcast_if_small(blocks.where("_blocks > 1"))
    count = F.coalesce("_blocks", F.lit(1))
    spread = groups.join(blocks, "video_id", "left").withColumn(
        "_block", F.explode(F.sequence(F.lit(0), count - 1))
    )
    dealt = titles.join(blocks, "video_id", "left").withColumn("_block", F.pmod(F.xxhash64(title_col), count).cast("int"))
    return spread.drop("_blocks").join(dealt.drop("_blocks"), ["video_id", "_block"]).drop("_block")


def video_fact(snapshots: DataFrame, dims: dict[str, DataFrame], title_match: bool = False) -> DataFrame:
    """The fact table keyed by the given (materialised) dimensions."""
    group = FACT_GROUP + (("title",) if title_match else ())
    groups = peak_groups(snapshots, group)
    with_small_keys = (
        groups.join(broadcast_if_small(dims[CATEGORY_DIM.name]), "category_title")
        .join(broadcast_if_small(dims[REGION_DIM.name]), "region")
        .join(broadcast_if_small(dims[CHANNEL_DIM.name]), "channel_title")
        .withColumn("publish_time_key", calendar_key("publish_time"))
    )
    videos = dims[VIDEO_DIM.name]
    if title_match:
        fanned = with_small_keys.join(
            videos.withColumnRenamed("video_title", "title"), ["video_id", "title"], "inner"
        )
    else:
        fanned = fan_out_to_titles(with_small_keys, videos.drop("video_title"), "video_key")
    return fanned.select(*VIDEO_FACT.columns)


def natural_fact(snapshots: DataFrame, title_match: bool = False) -> DataFrame:
    """The fact with every surrogate key replaced by the member it names.

    Without ``title_match`` each rollup row of a video id is repeated for every
    title the id carries, exactly as the keyed fact does.
    """
    if title_match:
        return peak_groups(snapshots, FACT_GROUP + ("title",)).withColumnRenamed("title", "video_title")
    groups = peak_groups(snapshots, FACT_GROUP)
    titles = snapshots.select("video_id", F.col("title").alias("video_title")).distinct()
    return fan_out_to_titles(groups, titles, "video_title")


def natural_fact_columns() -> list[str]:
    return [
        "video_id",
        "video_title",
        "category_title",
        "channel_title",
        "publish_time",
        "region",
        *COUNTERS,
        "start_trending_date",
        "end_trending_date",
    ]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write one star table as Parquet at ``path`` (a folder of this run) and
    read it back with its declared column order."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_star(snapshots: DataFrame, folder: str, title_match: bool = False) -> dict[str, DataFrame]:
    """Build and write all six star tables under ``folder``; the fact is keyed
    by the dimensions as written, so every fact key names a written member."""
    dims = {
        name: write_table(df, f"{folder}/{name}")
        for name, df in keyed_dimensions(snapshots, f"{folder}/_keys").items()
    }
    fact = write_table(video_fact(snapshots, dims, title_match), f"{folder}/{VIDEO_FACT.name}")
    star = dict(dims)
    star[VIDEO_FACT.name] = fact
    return {t.name: star[t.name] for t in STAR_TABLES}


def resolve_natural_keys(star: dict[str, DataFrame]) -> DataFrame:
    """The fact with its keys replaced by natural keys from its dimensions.

    Fact rows with few distinct keys are small on disk and large in memory. The video
    dimension asks for a sorted join, or Spark would broadcast such a fact by its file size.
    """
    fact = star[VIDEO_FACT.name]
    return (
        fact.join(star[VIDEO_DIM.name].hint("merge"), "video_key")
        .join(broadcast_if_small(star[CATEGORY_DIM.name]), "category_key")
        .join(broadcast_if_small(star[CHANNEL_DIM.name]), "channel_key")
        .join(broadcast_if_small(star[REGION_DIM.name]), "region_key")
        .join(broadcast_if_small(star[DATE_DIM.name].select("publish_time_key", "publish_time")), "publish_time_key")
        .select(*natural_fact_columns())
    )


def keyed_dimension(snapshots: DataFrame, name: str, scratch: str) -> DataFrame:
    """One dimension with dense keys (the date dimension needs no numbering)."""
    members = dimension_members(snapshots)[name]
    if name == DATE_DIM.name:
        return date_dim_from_dates(members)
    return number_members(members, name, scratch)


def extend_dimension(existing: DataFrame, members: DataFrame, name: str, scratch: str) -> DataFrame:
    """Add members not yet in ``existing`` with keys after its largest key.

    Existing members keep their keys; new members are numbered densely from
    max(key) + 1 in ascending natural-key order. Returns the whole dimension
    with an ``is_new`` flag.
    """
    table = {t.name: t for t in STAR_TABLES}[name]
    key = table.primary_key[0]
    natural = [c for c in table.columns if c != key]
    top = existing.agg(F.max(key)).first()[0] or 0
    fresh = members.select(*natural).distinct().join(existing.select(*natural), natural, "left_anti")
    if name in BOUNDED_DIMENSIONS:
        numbered = fresh.withColumn(key, (F.row_number().over(Window.orderBy(*natural)) + F.lit(top)).cast("bigint"))
    else:
        numbered = dense_keys(fresh, natural, key, f"{scratch}/{name}_new_members", start=top + 1)
    return existing.select(*table.columns, F.lit(False).alias("is_new")).unionByName(
        numbered.select(*table.columns, F.lit(True).alias("is_new"))
    )
