"""Rankings over cleansed snapshots: peaks per video, summed per member, top k.

Every ranking counts a video once per member: first the highest value of the
measure per (member, video_id) — a combinable aggregate, so repeated rows, hot
channels and the junk id are folded on the map side — then the sum of those
peaks per member. Ties break on the member, ascending by bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def video_peaks(snapshots: DataFrame, member_cols: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Highest value of each measure per member and video_id."""
    return snapshots.groupBy(*member_cols, "video_id").agg(*[F.max(m).alias(m) for m in measures])


def summed_peaks(snapshots: DataFrame, member_cols: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum over videos of each video's peak, per member."""
    return (
        video_peaks(snapshots, member_cols, measures)
        .groupBy(*member_cols)
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    )


def _order(value: str, tie_cols: Sequence[str]) -> list[Column]:
    return [F.col(value).desc()] + [F.col(c).asc() for c in tie_cols]


def top_k(df: DataFrame, value: str, tie_cols: Sequence[str], k: int) -> DataFrame:
    """The k rows first by ``value`` descending then ``tie_cols`` ascending, with
    ``rank`` 1..k. The sort-limit runs as a per-partition top k and a merge of k
    rows per partition, never a full sort."""
    order = _order(value, tie_cols)
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one task is bounded.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_all(df: DataFrame, value: str, tie_cols: Sequence[str]) -> DataFrame:
    """``rank`` 1..n over all rows of a small, bounded table (one row per
    category, region or similar catalogue member)."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*_order(value, tie_cols))).cast("int"))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], value: str, tie_cols: Sequence[str], k: int
) -> DataFrame:
    """Per group, the k rows first by ``value`` descending then ``tie_cols``.

    A ``row_number() <= k`` filter is planned with a partial window-group limit
    before the shuffle, so each task sends at most k rows per group and a hot
    group never lands whole in one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_order(value, tie_cols))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_videos(snapshots: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """The k video ids with the highest peak ``measure`` over all their rows."""
    peaks = snapshots.groupBy("video_id").agg(F.max(measure).alias(measure))
    return top_k(peaks, measure, ["video_id"], k).select("rank", "video_id", measure)


def top_members(snapshots: DataFrame, member: str, measure: str, k: int = 10) -> DataFrame:
    """The k members with the highest sum of per-video peak ``measure``."""
    sums = summed_peaks(snapshots, [member], [measure])
    return top_k(sums, measure, [member], k).select("rank", member, measure)


def category_views_ranking(snapshots: DataFrame) -> DataFrame:
    """Every category ranked by the sum of its videos' peak views.

    The fact's retitle fan-out only repeats a rollup row per title, which
    cannot change a maximum, so the peaks are taken from the rolled-up rows
    directly. Categories come from the category documents, so the ranked table
    is small and bounded.
    """
    sums = summed_peaks(snapshots, ["category_title"], ["views"])
    return rank_all(sums, "views", ["category_title"]).select("rank", "category_title", "views")


def leaders_per_region(snapshots: DataFrame, member: str, k: int) -> DataFrame:
    """Per region, the k members drawing the most views."""
    sums = summed_peaks(snapshots, ["region", member], ["views"])
    return top_k_per_group(sums, ["region"], "views", [member], k).select("region", "rank", member, "views")


def monthly_category_views(snapshots: DataFrame) -> DataFrame:
    """Per category and publish month: distinct videos and summed peak views."""
    peaks = video_peaks(snapshots, ["category_title", "year", "month"], ["views"])
    return peaks.groupBy("category_title", "year", "month").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").cast("bigint").alias("views")
    )


def category_like_ratio(snapshots: DataFrame) -> DataFrame:
    """Per category: summed peak likes and dislikes and the likes' share."""
    sums = summed_peaks(snapshots, ["category_title"], ["likes", "dislikes"])
    total = F.col("likes") + F.col("dislikes")
    return sums.select(
        "category_title",
        "likes",
        "dislikes",
        F.when(total == 0, F.lit(None).cast("double"))
        .otherwise(F.col("likes").cast("double") / total.cast("double"))
        .alias("like_share"),
    )


STAR_MEMBERS = {
    "video": "video_id",
    "category": "category_title",
    "channel": "channel_title",
    "region": "region",
    "publish_date": "publish_time",
}


def star_rankings(natural_fact: DataFrame, k: int = 10) -> DataFrame:
    """Per dimension and measure, the k members with the highest sum of per-video
    peaks, from the fact in natural keys. A retitled video's fact rows repeat its
    peaks, so taking the highest per video counts it once."""
    measures = ("views", "likes", "dislikes")
    members = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("member")) for d, c in STAR_MEMBERS.items()]
    )
    rows = natural_fact.select("video_id", *measures, F.explode(members).alias("m")).select("m.*", "video_id", *measures)
    sums = summed_peaks(rows, ["dimension", "member"], measures)
    values = sums.unpivot(["dimension", "member"], list(measures), "measure", "value")
    top = top_k_per_group(values, ["dimension", "measure"], "value", ["member"], k)
    return top.select("dimension", "measure", "rank", "member", "value")
