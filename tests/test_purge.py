"""Purging removed videos: keys stay, a repeated or resumed purge ends the same."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sql_checks import tables_dir

from trendmart.operators import star as star_ops
from trendmart.plans import purge, refresh
from trendmart.session import Markers, Steps, new_run
from trendmart.sinks.warehouse import LOAD_ORDER, CatalogWarehouse
from trendmart.sources import snapshot_table


def published(spark, job):
    run = new_run(spark, job)
    name = refresh.load_snapshots(spark, tables_dir("odd"), run)
    warehouse = CatalogWarehouse(spark, f"{run.database}_dw", run.sub("warehouse"))
    warehouse.publish(star_ops.build_star(spark.read.table(name), run.sub("star")))
    return run, name, warehouse


def bags(spark, name, warehouse):
    frames = {"snapshot_table": snapshot_table.read_snapshot_table(spark, name)} | {n: warehouse.read(n) for n in LOAD_ORDER}
    return {n: Counter(map(tuple, df.collect())) for n, df in frames.items()}


def files_of(spark, name):
    """Data files of the snapshot table with the time they were written."""
    paths = spark.read.table(name).select(F.input_file_name()).distinct().collect()
    return {p: os.stat(p.removeprefix("file://")).st_mtime_ns for (p,) in paths}


def test_a_purge_stopped_after_any_table_ends_like_a_whole_one(spark, monkeypatch):
    run, name, warehouse = published(spark, "test_purge")
    before, files = bags(spark, name, warehouse), files_of(spark, name)
    rows = spark.read.table(name)
    # All videos of one small partition, so that it is emptied, and one more.
    region, year, month = rows.groupBy("region", "year", "month").count().orderBy("count", "region", "year", "month").first()[:3]
    small = rows.where((F.col("region") == region) & (F.col("year") == year) & (F.col("month") == month))
    removed = small.select("video_id").union(rows.select("video_id").orderBy("video_id").limit(1))
    removed = spark.createDataFrame(removed.distinct().collect(), "video_id string")
    ids = {r.video_id for r in removed.collect()}

    whole = Steps.replace

    def stopping(self, step, rows, write):
        """Stop where a table was replaced for the first time, before that is recorded."""

        def write_and_stop(frame):
            write(frame)
            raise KeyboardInterrupt

        again = Markers(self.spark, f"{self.folder}/{step}").exists("_ready")
        whole(self, step, rows, write if again else write_and_stop)

    for _ in range(7):  # each call gets one table further
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Steps, "replace", stopping)
            purge.purge_videos(spark, name, warehouse, removed, run.sub("purge"))
    report = {r.table_name: (r.rows_before, r.rows_after) for r in purge.purge_videos(spark, name, warehouse, removed, run.sub("purge")).collect()}
    after = bags(spark, name, warehouse)
    assert report == {n: (before[n].total(), after[n].total()) for n in before}

    kept = Counter({r: n for r, n in before["snapshot_table"].items() if r[0] not in ids})
    assert after["snapshot_table"] == kept and kept.total() < before["snapshot_table"].total()
    for table in LOAD_ORDER:
        assert after[table] <= before[table], table  # members and facts keep their keys
    rebuilt = star_ops.build_star(spark.read.table(name), run.sub("rebuilt"))
    natural = refresh.natural_tables({n: warehouse.read(n) for n in LOAD_ORDER})
    for table, frame in refresh.natural_tables(rebuilt).items():
        assert Counter(map(tuple, frame.collect())) == Counter(map(tuple, natural[table].collect())), table

    untouched = {p: t for p, t in files_of(spark, name).items() if p in files}
    assert untouched and all(files[p] == t for p, t in untouched.items())
    purge.purge_videos(spark, name, warehouse, removed, run.sub("purge_again"))
    assert bags(spark, name, warehouse) == after
