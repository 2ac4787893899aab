"""Per-video and per-day views of the cleansed snapshots.

Every aggregate here is grouped on a video, a region or a trending day and
uses combinable aggregates (min, max, count, distinct counts that Spark plans
in two phases), so a hot key — the junk id shared by many videos, or the
channel with a tenth of all rows — is folded on the map side before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.operators.categories import resolvable_categories
from trendmart.operators.joins import broadcast_if_small
from trendmart.operators.star import FACT_GROUP
from trendmart.schemas import COUNTERS


def retitled_videos(snapshots: DataFrame) -> DataFrame:
    """Video ids carrying more than one title, with the fact rows they cause.

    A video's fact rows are its rollup groups times its titles (the fan-out),
    so they are counted without building the fanned-out fact.
    """
    per_video = snapshots.groupBy("video_id").agg(
        F.count_distinct("title").alias("title_count"),
        F.min_by("title", F.struct("trending_date", "title")).alias("first_title"),
    )
    groups = (
        snapshots.select(*FACT_GROUP)
        .distinct()
        .groupBy("video_id")
        .agg(F.count(F.lit(1)).alias("_groups"))
    )
    return (
        per_video.where(F.col("title_count") >= 2)
        .join(groups, "video_id")
        .select(
            "video_id",
            "title_count",
            "first_title",
            (F.col("_groups") * F.col("title_count")).cast("bigint").alias("fact_rows"),
        )
    )


def duplicate_snapshot_rows(raw: DataFrame) -> DataFrame:
    """Raw entries delivered more than once for one video, region and day text.

    Whether a group's rows are identical (apart from the delivery columns) is
    decided on a SHA-256 digest of the other columns, NULLs included: the
    smallest and largest digest of the group agree exactly when all rows do.
    Min and max are combinable, so long descriptions never enter a distinct
    aggregate or a shuffle.
    """
    keys = ["video_id", "region", "trending_date"]
    others = [c for c in raw.columns if c not in keys + ["source_file", "ingested_at"]]
    digest = F.sha2(F.to_json(F.struct(*others), {"ignoreNullFields": "false"}), 256)
    return (
        raw.where(F.col("video_id").isNotNull() & F.col("region").isNotNull() & F.col("trending_date").isNotNull())
        .select(*keys, "ingested_at", digest.alias("_digest"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("ingested_at").alias("loads"),
            (F.min("_digest") == F.max("_digest")).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )


def unknown_category_ids(raw: DataFrame, documents: DataFrame) -> DataFrame:
    """Category ids a region's rows use that its document does not resolve."""
    known = broadcast_if_small(resolvable_categories(documents).select("region", "category_id").distinct())
    return (
        raw.where(F.col("category_id").isNotNull())
        .groupBy("region", "category_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(known, ["region", "category_id"], "left_anti")
    )


def counter_regressions(snapshots: DataFrame) -> DataFrame:
    """Days on which a counter falls below its value on the previous listed day.

    Rows are first rolled up to one row per video, region and day, so each
    window group holds at most one row per trending day.
    """
    daily = snapshots.groupBy("video_id", "region", "trending_date").agg(*[F.max(c).alias(c) for c in COUNTERS])
    w = Window.partitionBy("video_id", "region").orderBy("trending_date")
    with_prev = daily.select(
        "video_id",
        "region",
        "trending_date",
        *COUNTERS,
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in COUNTERS],
    )
    steps = with_prev.select(
        "video_id",
        "region",
        "trending_date",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("counter"),
                        F.col(f"_prev_{c}").alias("previous_value"),
                        F.col(c).alias("value"),
                    )
                    for c in COUNTERS
                ]
            )
        ).alias("m"),
    )
    return steps.select("video_id", "region", "trending_date", "m.*").where(
        F.col("value") < F.col("previous_value")
    )


def video_trending_summary(snapshots: DataFrame) -> DataFrame:
    """Per video and region: run, days listed, days missed, titles, peak views."""
    agg = snapshots.groupBy("video_id", "region").agg(
        F.min("trending_date").alias("first_day"),
        F.max("trending_date").alias("last_day"),
        F.count_distinct("trending_date").alias("days_listed"),
        F.count_distinct("title").alias("titles"),
        F.max("views").alias("peak_views"),
    )
    return agg.select(
        "video_id",
        "region",
        "first_day",
        "last_day",
        "days_listed",
        (F.datediff("last_day", "first_day") + 1 - F.col("days_listed")).cast("bigint").alias("missing_days"),
        "titles",
        "peak_views",
    )


def time_to_trend(snapshots: DataFrame) -> DataFrame:
    """Days from the earliest publish date to the first trending day."""
    agg = snapshots.groupBy("video_id", "region").agg(
        F.min("publish_time").alias("publish_date"), F.min("trending_date").alias("first_trending_date")
    )
    return agg.select(
        "video_id",
        "region",
        "publish_date",
        "first_trending_date",
        F.datediff("first_trending_date", "publish_date").cast("int").alias("days_to_trend"),
    )


def multi_region_videos(snapshots: DataFrame) -> DataFrame:
    """Videos trending in two or more regions (region lists are bounded by the
    number of feeds)."""
    return (
        snapshots.groupBy("video_id")
        .agg(
            F.count_distinct("region").alias("region_count"),
            F.array_sort(F.collect_set("region")).alias("regions"),
            F.min_by("region", F.struct("trending_date", "region")).alias("first_region"),
        )
        .where(F.col("region_count") >= 2)
    )


def daily_trending_volume(snapshots: DataFrame, list_size: int = 200) -> DataFrame:
    """Per region and day: distinct videos, rows, and whether the list overflowed."""
    return snapshots.groupBy("region", "trending_date").agg(
        F.count_distinct("video_id").alias("videos"),
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("video_id") > list_size).alias("over_limit"),
    )


def latest_vs_peak_views(snapshots: DataFrame) -> DataFrame:
    """Views on the last trending day beside the peak views, per video and region."""
    agg = snapshots.groupBy("video_id", "region").agg(
        F.max(F.struct("trending_date", "views")).alias("_last"),
        F.max("views").alias("peak_views"),
    )
    return agg.select(
        "video_id",
        "region",
        F.col("_last.trending_date").alias("last_day"),
        F.col("_last.views").alias("latest_views"),
        "peak_views",
        (F.col("peak_views") - F.col("_last.views")).alias("drop"),
    )


def region_overlap(snapshots: DataFrame) -> DataFrame:
    """Per pair of regions, the number of videos trending in both.

    Videos are counted per set of regions they trend in; only these few distinct
    sets are expanded into the pairs they contain, so no pairs are made per video.
    """

    def pairs_of(regions: Column) -> Column:
        def with_later(a: Column) -> Column:
            later = F.filter(regions, lambda b: b > a)
            return F.transform(later, lambda b: F.struct(a.alias("region_a"), b.alias("region_b")))

        return F.explode(F.flatten(F.transform(regions, with_later))).alias("p")

    shared = (
        snapshots.groupBy("video_id")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
        .groupBy("regions")
        .agg(F.count(F.lit(1)).alias("_videos"))
        .select(pairs_of(F.col("regions")), "_videos")
        .groupBy("p.region_a", "p.region_b")
        .agg(F.sum("_videos").cast("bigint").alias("shared_videos"))
    )
    every_pair = (
        snapshots.agg(F.collect_set("region").alias("regions")).select(pairs_of(F.col("regions"))).select("p.*")
    )
    return every_pair.join(shared, ["region_a", "region_b"], "left").fillna(0, ["shared_videos"])


def category_views_by_region_month(snapshots: DataFrame) -> DataFrame:
    """Per region, category and trending month: distinct videos and the sum of
    each video's peak views there."""
    keyed = snapshots.select(
        "region",
        "category_title",
        F.year("trending_date").alias("trend_year"),
        F.month("trending_date").alias("trend_month"),
        "video_id",
        "views",
    )
    peaks = keyed.groupBy("region", "category_title", "trend_year", "trend_month", "video_id").agg(
        F.max("views").alias("views")
    )
    return peaks.groupBy("region", "category_title", "trend_year", "trend_month").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").cast("bigint").alias("views")
    )


def trending_list_churn(snapshots: DataFrame) -> DataFrame:
    """Per region and listed day: videos on the list, videos that entered it
    (not listed on the region's previous listed day) and videos that left it
    (listed on the previous listed day, not on this one).

    Listed days are numbered per region (one row per region and day, bounded by
    the calendar); every (region, video, day) then looks one step back and
    forward along that video's own listed days (a window group holds one
    video's days in one region), so no two days' lists are joined.
    The first listed day of a region has no previous day: entered and left
    are NULL there.
    """
    listed = snapshots.select("region", "trending_date", "video_id").distinct()
    days = listed.select("region", "trending_date").distinct()
    numbered = days.withColumn(
        "_day_no", F.row_number().over(Window.partitionBy("region").orderBy("trending_date"))
    )
    seen = listed.join(broadcast_if_small(numbered), ["region", "trending_date"])
    per_video = Window.partitionBy("region", "video_id").orderBy("_day_no")
    steps = seen.select(
        "region",
        "_day_no",
        (F.coalesce(F.lag("_day_no").over(per_video), F.lit(-1)) != F.col("_day_no") - 1).alias("_entered"),
        (F.coalesce(F.lead("_day_no").over(per_video), F.lit(-1)) != F.col("_day_no") + 1).alias("_leaves_next"),
    )
    on_day = steps.groupBy("region", "_day_no").agg(
        F.count(F.lit(1)).alias("videos"), F.count_if("_entered").alias("entered")
    )
    left = (
        steps.where("_leaves_next")
        .groupBy("region", (F.col("_day_no") + 1).alias("_day_no"))
        .agg(F.count(F.lit(1)).alias("left"))
    )
    return (
        numbered.join(on_day, ["region", "_day_no"])
        .join(left, ["region", "_day_no"], "left")
        .select(
            "region",
            "trending_date",
            "videos",
            F.when(F.col("_day_no") == 1, F.lit(None)).otherwise(F.col("entered")).cast("bigint").alias("entered"),
            F.when(F.col("_day_no") == 1, F.lit(None)).otherwise(F.coalesce("left", F.lit(0))).cast("bigint").alias("left"),
        )
    )


def daily_view_gains(snapshots: DataFrame) -> DataFrame:
    """Per region, category and trending day: views gained since each video's
    previous listed day, and how many videos have such a day."""
    keys = ["region", "category_title", "video_id"]
    days = snapshots.groupBy(*keys, "trending_date").agg(F.max("views").alias("views"))
    before = F.lag("views").over(Window.partitionBy(*keys).orderBy("trending_date"))
    gains = days.withColumn("gain", F.col("views") - before).where("gain IS NOT NULL")
    return gains.groupBy("region", "category_title", "trending_date").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("gain").cast("bigint").alias("views_gained")
    )


def channel_category_consistency(snapshots: DataFrame) -> DataFrame:
    """Per channel: its videos, its most common category title (the smallest of
    equals), and the share of its videos filed there."""
    filed = snapshots.select("channel_title", "category_title", "video_id").distinct()
    counts = filed.groupBy("channel_title", "category_title").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("channel_title").agg(F.max("n").alias("main_videos"))
    main = counts.join(main, "channel_title").where("n = main_videos").groupBy("channel_title", "main_videos")
    videos = filed.select("channel_title", "video_id").distinct().groupBy("channel_title").agg(F.count(F.lit(1)).alias("videos"))
    return videos.join(main.agg(F.min("category_title").alias("main_category")), "channel_title").select(
        "channel_title", "videos", "main_category", "main_videos", (F.col("main_videos") / F.col("videos")).alias("share")
    )


def tag_reach_by_region(snapshots: DataFrame) -> DataFrame:
    """Per region and tag: the videos that carry it and the sum of their peak
    views, from rows with their ``tags`` text."""
    tag = F.btrim(F.regexp_replace("tag", '"', ""), F.lit(" "))
    rows = snapshots.where("tags <> '[none]'").select("region", "video_id", "views", F.explode(F.split("tags", r"\|")).alias("tag"))
    peaks = rows.withColumn("tag", tag).where("tag <> ''").groupBy("region", "tag", "video_id").agg(F.max("views").alias("views"))
    return peaks.groupBy("region", "tag").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").cast("bigint").alias("views")
    )


def video_title_history(snapshots: DataFrame) -> DataFrame:
    """Each video's titles per region as dated periods without gaps or overlaps.

    The title of a day is the smallest of that day's rows. A period lasts until the
    day before the next listed day with another title; the last one is open. A title
    that returns starts a new period. Days are aggregated before the windows, so a
    window holds one row per listed day, whatever was delivered.
    """
    listed = Window.partitionBy("video_id", "region").orderBy("trending_date")
    days = snapshots.groupBy("video_id", "region", "trending_date").agg(F.min("title").alias("title"))
    starts = days.withColumn("_before", F.lag("title").over(listed)).where(~F.col("title").eqNullSafe(F.col("_before")))
    following = F.lead("trending_date").over(listed)
    return starts.select(
        "video_id",
        "region",
        "title",
        F.col("trending_date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
    )
