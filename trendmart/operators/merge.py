"""Folding new snapshot rows into an existing star, in place.

The fact's measures are maxima and minima per natural group, which merge exactly:
the rollup of old and new rows is the max/min of the two rollups. An existing star
plus a batch of new cleansed rows therefore gives the same fact as a rebuild over
all rows, without old snapshots.

The fact lies in parts by publish month and by a hash of the video id. A batch mostly
holds recently published videos, so it touches few of them; a new title of a known
video also touches the parts with that video's history, since the title receives it.
Only these parts are read and replaced. Dimensions keep every row they have and get
new members added, numbered after the largest key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.fields import calendar_key
from trendmart.operators import star as star_ops
from trendmart.operators.joins import broadcast_if_small
from trendmart.schemas import COUNTERS, DATE_DIM, DIMENSIONS, VIDEO_DIM, VIDEO_FACT
from trendmart.session import Steps

PARTS = ("publish_month", "video_part")
VIDEO_PARTS = 4
KEYED_GROUP = ("video_id", "category_key", "channel_key", "publish_time_key", "region_key")


def regroup_rollups(rollups: DataFrame, group: tuple[str, ...] = star_ops.FACT_GROUP) -> DataFrame:
    """Rollup rows of the same groups merged into one row per group."""
    return rollups.groupBy(*group).agg(
        *[F.max(c).alias(c) for c in COUNTERS],
        F.min("start_trending_date").alias("start_trending_date"),
        F.max("end_trending_date").alias("end_trending_date"),
    )


class StarFolder:
    """A star whose six tables are Parquet folders under one path."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def tables(self) -> dict[str, DataFrame]:
        """The six tables in their published columns."""
        return {t.name: self.read(t.name).select(*t.columns) for t in (*DIMENSIONS, VIDEO_FACT)}

    def create(self, snapshots: DataFrame) -> None:
        """Write the star of cleansed rows."""
        for name, dim in star_ops.keyed_dimensions(snapshots, f"{self.folder}/_keys").items():
            star_ops.write_table(dim, f"{self.folder}/{name}")
        self._write_fact(self._fact(self._keyed(snapshots)))

    def merge(self, batch: DataFrame, log: str) -> None:
        """Merge cleansed rows. Steps are recorded under ``log``, so that the same
        merge can be repeated after a stop."""
        steps = Steps(self.spark, log)
        members = star_ops.dimension_members(batch)
        for table in DIMENSIONS:
            steps.replace(f"new_{table.name}", lambda t=table: self._new_members(t.name, members[t.name], f"{log}/_keys"),
                          lambda rows, t=table: self._add(t.name, rows))
        groups = steps.record("groups", lambda: self._keyed(batch))
        touched = steps.record("touched", lambda: self._touched(groups))
        parts = [tuple(r) for r in touched.select(*PARTS).collect()]  # parts are few

        def merged() -> DataFrame:
            old = self.read(VIDEO_FACT.name).where(in_parts(parts)).drop(*PARTS)
            old = old.join(self.read(VIDEO_DIM.name).select("video_key", "video_id"), "video_key").drop("video_key")
            return self._fact(regroup_rollups(old.unionByName(groups), KEYED_GROUP))

        steps.replace(VIDEO_FACT.name, merged, self._write_fact)

    def _new_members(self, name: str, members: DataFrame, scratch: str) -> DataFrame:
        known = self.read(name)
        if name == DATE_DIM.name:
            return star_ops.date_dim_from_dates(members.join(known, "publish_time", "left_anti"))
        return star_ops.extend_dimension(known, members, name, scratch).where("is_new").drop("is_new")

    def _add(self, name: str, rows: DataFrame) -> None:
        """Append members; those that a stopped attempt has added already stay as they are."""
        key = rows.columns[0]
        rows.join(self.read(name).select(key), key, "left_anti").select(*rows.columns).write.mode("append").parquet(f"{self.folder}/{name}")

    def _keyed(self, snapshots: DataFrame) -> DataFrame:
        """One row per natural group with the keys of its members, but the video's id."""
        groups = star_ops.peak_groups(snapshots, star_ops.FACT_GROUP).withColumn("publish_time_key", calendar_key("publish_time"))
        for name, column in (("category", "category_title"), ("channel", "channel_title"), ("region", "region")):
            groups = groups.join(broadcast_if_small(self.read(f"{name}_dim")), column)
        return groups.select(*KEYED_GROUP, *COUNTERS, "start_trending_date", "end_trending_date")

    def _touched(self, groups: DataFrame) -> DataFrame:
        """Parts of the batch's groups, and those with older rows of videos in it that
        have titles which the fact does not know yet."""
        own = groups.select(*_parts()).distinct()
        fact = self.read(VIDEO_FACT.name)
        videos = self.read(VIDEO_DIM.name).join(broadcast_if_small(groups.select("video_id").distinct()), "video_id", "left_semi")
        untold = videos.join(fact.select("video_key"), "video_key", "left_anti").select("video_id").distinct()
        retitled = videos.join(untold, "video_id", "left_semi").select("video_key")
        return own.union(fact.join(broadcast_if_small(retitled), "video_key", "left_semi").select(*PARTS).distinct()).distinct()

    def _fact(self, groups: DataFrame) -> DataFrame:
        videos = self.read(VIDEO_DIM.name).drop("video_title")
        fanned = star_ops.fan_out_to_titles(groups.select("*", *_parts()), videos, "video_key")
        return fanned.select(*VIDEO_FACT.columns, *PARTS)

    def _write_fact(self, rows: DataFrame) -> None:
        rows = rows.hint("rebalance", *PARTS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rows.partitionBy(*PARTS).parquet(f"{self.folder}/{VIDEO_FACT.name}")


def _parts() -> list[Column]:
    month = F.floor(F.col("publish_time_key") / 100).cast("int")
    return [month.alias(PARTS[0]), F.pmod(F.xxhash64("video_id"), F.lit(VIDEO_PARTS)).cast("int").alias(PARTS[1])]


def in_parts(parts: list[tuple[int, int]]) -> Column:
    """A condition on the fact's partition columns alone, made of literals."""
    months = [(F.col(PARTS[1]) == v) & F.col(PARTS[0]).isin([m for m, p in parts if p == v]) for v in sorted({p for _, p in parts})]
    return reduce(Column.__or__, months, F.lit(False))
