"""Building the fact one trending day at a time, on tables that last.

Two Parquet tables lie in the target folder:

* ``daily_rollups``, with one partition per trending day: that day's counters per
  natural group and title, and how many raw rows the day had been delivered with;
* ``members``: every dimension member with its surrogate key. Rows are only added,
  so a key never changes.

A day is cleansed, rolled up and replaced as a whole, and its new members are added.
Days whose raw rows are all in the table are skipped, so that a repeated run changes
nothing, a stopped one goes on with the first day missing, and a day that receives
late rows is merged anew. Maxima and minima of days are those of all rows, so the
fact is one aggregation over the daily rollups.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.fields import calendar_key, parse_trending_day
from trendmart.operators import cleanse
from trendmart.operators import star as star_ops
from trendmart.operators.joins import BROADCAST_ROW_LIMIT
from trendmart.operators.merge import regroup_rollups
from trendmart.schemas import COUNTERS, NATURAL_FACT
from trendmart.session import Markers, RunFolder, new_run
from trendmart.sources import tables

MEMBER = ("dimension", "value", "title")
MEMBERS = "dimension string, value string, title string, key long"
_TYPES = {f.name: f.dataType.simpleString() for f in NATURAL_FACT}
ROLLUP_KEY = (*star_ops.FACT_GROUP, "title")
ROLLUPS = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in (*ROLLUP_KEY, *COUNTERS)) + ", delivered long, trending_date date"


class DailyFact:
    """The daily rollups and dimension members under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.rollups_path, self.members_path = f"{folder}/daily_rollups", f"{folder}/members"

    def _read(self, path: str, schema: str) -> DataFrame:
        written = Markers(self.spark, path).exists("")
        return self.spark.read.schema(schema).parquet(path) if written else self.spark.createDataFrame([], schema)

    def rollups(self) -> DataFrame:
        return self._read(self.rollups_path, ROLLUPS)

    def rollup_of(self, day: dt.date) -> DataFrame:
        """One day's rollup, read from its own folder."""
        return self._read(f"{self.rollups_path}/trending_date={day}", ROLLUPS)

    def members(self) -> DataFrame:
        """Members of all dimensions: a video has its id as ``value`` and a title."""
        return self._read(self.members_path, MEMBERS)

    def delivered(self) -> dict[dt.date, int]:
        """Raw rows per merged day, when it was merged."""
        return dict(map(tuple, self.rollups().groupBy("trending_date").agg(F.max("delivered")).collect()))  # one row per day

    def merge_day(self, rows: DataFrame, delivered: int) -> None:
        """Replace one day's rollup by that of its cleansed rows."""
        rollup = rows.groupBy(*ROLLUP_KEY, "trending_date").agg(*[F.max(c).alias(c) for c in COUNTERS], F.lit(delivered).cast("long").alias("delivered"))
        (
            rollup.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trending_date")
            .parquet(self.rollups_path)
        )

    def extend_members(self, rows: DataFrame, last_key: int, few: bool = False) -> int:
        """Add the members that are new in cleansed or rolled-up rows, with keys after
        the last one; returns the last key then. Members of ``few`` rows are looked for
        among the known ones without a shuffle of those."""

        def member(dimension: str, value, title=None):
            text = F.lit(None).cast("string") if title is None else F.col(title)
            return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"), text.alias("title"))

        every = F.array(
            member("video_dim", F.col("video_id"), "title"),
            *[member(f"{c.split('_')[0]}_dim", F.col(c)) for c in ("channel_title", "category_title", "region")],
            member("date_dim", calendar_key("publish_time").cast("string")),
        )
        found = rows.select(F.explode(every).alias("m")).select("m.*").distinct()
        known = self.members().select(*[F.col(c).alias(f"known_{c}") for c in MEMBER])
        same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in MEMBER]
        if few:
            known = known.join(F.broadcast(found), same, "left_semi")
        keyed = found.join(known, same, "left_anti").withColumn("key", F.monotonically_increasing_id() + F.lit(last_key + 1))
        seen = Observation()
        keyed.observe(seen, F.max("key").alias("last")).write.mode("append").parquet(self.members_path)
        return seen.get["last"] or last_key

    def natural_fact(self) -> DataFrame:
        """The fact in natural keys: every title of a video has its whole history."""
        rollups = self.rollups()
        days = rollups.withColumns({"start_trending_date": F.col("trending_date"), "end_trending_date": F.col("trending_date")})
        titles = rollups.select("video_id", F.col("title").alias("video_title")).distinct()
        return star_ops.fan_out_to_titles(regroup_rollups(days), titles, "video_title").select(*NATURAL_FACT.fieldNames())


def merge_days(raw: DataFrame, documents: DataFrame, folder: str) -> list[dt.date]:
    """Merge every trending day that has raw rows not merged yet, in ascending
    order, into the tables under ``folder``; returns these days."""
    fact = DailyFact(raw.sparkSession, folder)
    raw = raw.withColumn("day", parse_trending_day("trending_date")).where("day IS NOT NULL")
    merged = fact.delivered()
    now = dict(map(tuple, raw.groupBy("day").count().collect()))  # one row per day
    pending = sorted(day for day, count in now.items() if merged.get(day) != count)
    last_key = fact.members().agg(F.max("key")).first()[0] or 0
    if merged:  # a stop may have left the last day's members out
        last_key = fact.extend_members(fact.rollups(), last_key)
    if not pending:
        return []
    # Raw rows arrive in no order of days: sort them into folders once, so that each
    # day then reads its own only.
    columns = [*cleanse.REQUIRED_RAW, "category_id", "publish_time", "trending_date", "region", "day"]
    landed = f"{folder}/landed/{uuid.uuid4().hex[:12]}"
    due = raw.where(F.col("day").between(pending[0], pending[-1]) & F.col("day").isin(pending))
    due.select(*columns).hint("rebalance", "day").write.partitionBy("day").parquet(landed)
    rows = cleanse.cleanse(raw.sparkSession.read.parquet(landed), documents, keep=("day",))

    def extend(day: dt.date) -> None:
        nonlocal last_key
        last_key = fact.extend_members(fact.rollup_of(day), last_key, few=now[day] <= BROADCAST_ROW_LIMIT)

    # A day's members are added, day after day, while the next day is merged.
    with ThreadPoolExecutor(1) as members:
        added = []
        for day in pending:
            fact.merge_day(rows.where(F.col("day") == F.lit(day)), now[day])
            added.append(members.submit(extend, day))
        for one in added:
            one.result()  # raises what went wrong
    return pending


def incremental_daily_fact_merge(spark: SparkSession, root: str, target: RunFolder | None = None) -> DataFrame:
    """Build the fact day by day from the landed feed, in ``target`` or a fresh run
    folder; return it in natural keys."""
    folder = (target or new_run(spark, "incremental_daily_fact_merge")).path
    merge_days(tables.raw_snapshots(spark, root), tables.category_documents(spark, root), folder)
    return DailyFact(spark, folder).natural_fact()
