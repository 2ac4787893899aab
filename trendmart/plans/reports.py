"""Report jobs: rankings, summaries and data-quality findings over a feed.

Each job takes a SparkSession and the folder holding the landed feed tables
(``trending_rows``, ``category_docs``), cleanses the raw rows with the same
rules as the snapshot-table load, and returns the report as a DataFrame
without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmart.operators import categories, cleanse, ranking, sketches, videos
from trendmart.sources import tables


def cleansed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed snapshot rows of every region, computed from the landed tables."""
    return cleanse.cleanse(tables.raw_snapshots(spark, root), tables.category_documents(spark, root))


def category_views_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Which categories draw the most views: every category ranked by the sum
    of its videos' peak views, from raw feeds through cleansing."""
    return ranking.category_views_ranking(cleansed_snapshots(spark, root))


def top_videos_by_views(spark: SparkSession, root: str) -> DataFrame:
    """The ten videos with the highest peak views."""
    return ranking.top_videos(cleansed_snapshots(spark, root), "views")


def top_videos_by_likes(spark: SparkSession, root: str) -> DataFrame:
    """The ten videos with the highest peak likes."""
    return ranking.top_videos(cleansed_snapshots(spark, root), "likes")


def top_videos_by_dislikes(spark: SparkSession, root: str) -> DataFrame:
    """The ten videos with the highest peak dislikes."""
    return ranking.top_videos(cleansed_snapshots(spark, root), "dislikes")


def top_categories_by_views(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with the highest sum of per-video peak views."""
    return ranking.top_members(cleansed_snapshots(spark, root), "category_title", "views")


def top_categories_by_likes(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with the highest sum of per-video peak likes."""
    return ranking.top_members(cleansed_snapshots(spark, root), "category_title", "likes")


def top_categories_by_dislikes(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with the highest sum of per-video peak dislikes."""
    return ranking.top_members(cleansed_snapshots(spark, root), "category_title", "dislikes")


def top_channels_by_views(spark: SparkSession, root: str) -> DataFrame:
    """The ten channels with the highest sum of per-video peak views."""
    return ranking.top_members(cleansed_snapshots(spark, root), "channel_title", "views")


def top_regions_by_views(spark: SparkSession, root: str) -> DataFrame:
    """The ten regions with the highest sum of per-video peak views."""
    return ranking.top_members(cleansed_snapshots(spark, root), "region", "views")


def top_publish_dates_by_views(spark: SparkSession, root: str) -> DataFrame:
    """The ten publish dates with the highest sum of per-video peak views."""
    return ranking.top_members(cleansed_snapshots(spark, root), "publish_time", "views")


def category_leaders_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the three categories drawing the most views."""
    return ranking.leaders_per_region(cleansed_snapshots(spark, root), "category_title", 3)


def channel_leaders_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the five channels drawing the most views."""
    return ranking.leaders_per_region(cleansed_snapshots(spark, root), "channel_title", 5)


def monthly_category_views(spark: SparkSession, root: str) -> DataFrame:
    """Views and videos per category and publish month."""
    return ranking.monthly_category_views(cleansed_snapshots(spark, root))


def category_like_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of likes among likes and dislikes per category."""
    return ranking.category_like_ratio(cleansed_snapshots(spark, root))


def approx_distinct_videos_per_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct trending videos per region and trending month."""
    return sketches.approx_distinct_videos(cleansed_snapshots(spark, root))


def approx_peak_view_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of per-video peak views per category."""
    return sketches.approx_peak_view_quantiles(cleansed_snapshots(spark, root))


def approx_heavy_hitter_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels holding about one percent or more of all cleansed rows."""
    return sketches.heavy_hitters(cleansed_snapshots(spark, root), "channel_title")


def retitled_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos carrying more than one title, the cause of fact fan-out."""
    return videos.retitled_videos(cleansed_snapshots(spark, root))


def duplicate_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw entries delivered more than once for one video, region and day."""
    return videos.duplicate_snapshot_rows(tables.raw_snapshots(spark, root))


def unknown_category_ids(spark: SparkSession, root: str) -> DataFrame:
    """Category ids used by a region's rows that its document does not resolve."""
    return videos.unknown_category_ids(tables.raw_snapshots(spark, root), tables.category_documents(spark, root))


def category_title_id_map(spark: SparkSession, root: str) -> DataFrame:
    """Per category title, the ids and regions that carry it."""
    return categories.category_title_id_map(tables.category_documents(spark, root))


def validate_category_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every item of a category document that cannot resolve cleanly."""
    return categories.validate_category_documents(tables.category_documents(spark, root))


def counter_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Trending days on which a video's counter falls below the previous day's."""
    return videos.counter_regressions(cleansed_snapshots(spark, root))


def video_trending_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per video and region: trending run, days listed and missed, titles, peak."""
    return videos.video_trending_summary(cleansed_snapshots(spark, root))


def time_to_trend(spark: SparkSession, root: str) -> DataFrame:
    """Days from publishing to first trending, per video and region."""
    return videos.time_to_trend(cleansed_snapshots(spark, root))


def multi_region_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos trending in more than one region."""
    return videos.multi_region_videos(cleansed_snapshots(spark, root))


def daily_trending_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per region and day: distinct videos, rows, and list overflow."""
    return videos.daily_trending_volume(cleansed_snapshots(spark, root))


def latest_vs_peak_views(spark: SparkSession, root: str) -> DataFrame:
    """Views on the last trending day beside peak views, per video and region."""
    return videos.latest_vs_peak_views(cleansed_snapshots(spark, root))


def region_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of regions, the number of videos trending in both."""
    return videos.region_overlap(cleansed_snapshots(spark, root))


def category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every region's category document flattened to (region, id, title)."""
    return categories.category_lookup(tables.category_documents(spark, root))


def normalize_snapshot_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with its text fields parsed (no row dropped)."""
    return cleanse.normalize_snapshot_fields(tables.raw_snapshots(spark, root))


def category_views_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Summed per-video peak views per region, category and trending month."""
    return videos.category_views_by_region_month(cleansed_snapshots(spark, root))


def trending_list_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per region and listed day: videos listed, entering and leaving."""
    return videos.trending_list_churn(cleansed_snapshots(spark, root))


def daily_view_gains(spark: SparkSession, root: str) -> DataFrame:
    """Views newly gained per region, category and trending day; the feed's
    running counters can't be summed over days."""
    return videos.daily_view_gains(cleansed_snapshots(spark, root))


def channel_category_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the share of its videos filed under its most common category."""
    return videos.channel_category_consistency(cleansed_snapshots(spark, root))


def tag_reach_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Which tags draw the most interest in each region."""
    rows = cleanse.cleanse(tables.raw_snapshots(spark, root), tables.category_documents(spark, root), keep=("tags",))
    return videos.tag_reach_by_region(rows)


def video_title_history(spark: SparkSession, root: str) -> DataFrame:
    """Each video's titles per region with the days on which they were valid."""
    return videos.video_title_history(cleansed_snapshots(spark, root))
