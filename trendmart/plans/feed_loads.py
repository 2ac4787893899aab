"""Carrying newly landed feed files through the snapshot table into the star.

A load takes the ``.csv`` objects that no earlier load has taken; a streaming
checkpoint keeps account of them. Their cleansed rows are added to the snapshot table
and merged into the star, both of which last from load to load. Every step of a load is
recorded, so that after a stop the next call finishes that load, with the same files,
before anything else.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.operators import cleanse
from trendmart.operators.merge import StarFolder
from trendmart.plans.refresh import SNAPSHOT_TABLE, fold_in_rows
from trendmart.schemas import VIDEO_DIM, VIDEO_FACT
from trendmart.session import Markers, RunFolder, Steps, materialize
from trendmart.sources import feed_files, snapshot_table
from trendmart.streaming import snapshots as streams


class FeedTarget:
    """The snapshot table and the star that feed files are loaded into."""

    def __init__(self, spark: SparkSession, target: RunFolder):
        self.spark, self.folder = spark, target.path
        self.snapshots = target.table(SNAPSHOT_TABLE)
        snapshot_table.create_snapshot_table(spark, self.snapshots, target.sub(SNAPSHOT_TABLE))

    def star(self) -> StarFolder | None:
        """The star, once a load has brought rows."""
        markers = Markers(self.spark, self.folder)
        return StarFolder(self.spark, markers.read("star_folder")) if markers.exists("star_folder") else None

    def report(self) -> DataFrame:
        """One row per load."""
        return self.spark.read.parquet(f"{self.folder}/report").drop("load")

    def load(self, landing: str, documents: DataFrame, month: dt.date) -> None:
        """Load what has newly landed under ``landing``, reported as the load of ``month``."""
        files = feed_files.with_relative_paths(streams.landed_file_stream(self.spark, landing), landing)
        writer = files.writeStream.foreachBatch(lambda batch, n: self._load(batch, n, documents, month))
        streams.run_available(
            writer.option("checkpointLocation", f"{self.folder}/checkpoint").trigger(availableNow=True).start()
        )

    def _load(self, files: DataFrame, number: int, documents: DataFrame, month: dt.date) -> None:
        log = f"{self.folder}/loads/{number}"
        steps = Steps(self.spark, log)
        rows = steps.record("rows", lambda: cleanse.cleanse(feed_files.feed_records(files), documents))
        brought = steps.record("brought", lambda: self._brought(files, rows, month))
        if not rows.isEmpty():
            fold_in_rows(self.spark, self.snapshots, rows, log, "fold")
            self._merge(rows, f"{log}/star")
        star = self.star()
        fact_rows = star.read(VIDEO_FACT.name).count() if star else 0
        report = brought.withColumn("fact_rows", F.lit(fact_rows).cast("bigint"))
        materialize(report, f"{self.folder}/report/load={number}", replace=True)

    def _brought(self, files: DataFrame, rows: DataFrame, month: dt.date) -> DataFrame:
        videos, star = rows.select("video_id").distinct(), self.star()
        if star:
            videos = videos.join(star.read(VIDEO_DIM.name), "video_id", "left_anti")
        counts = (files.select("file_path").count(), rows.count(), videos.count())
        return self.spark.createDataFrame(
            [(month, *counts)], "run_month date, files bigint, rows_loaded bigint, new_videos bigint"
        )

    def _merge(self, rows: DataFrame, log: str) -> None:
        """Merge rows into the star, or build it from them. A load that is repeated may
        merge its rows into a star that has them, which changes nothing."""
        star = self.star()
        if star:
            star.merge(rows, log)
        else:
            path = f"{self.folder}/star-{uuid.uuid4().hex[:12]}"
            StarFolder(self.spark, path).create(rows)
            Markers(self.spark, self.folder).write("star_folder", path)
