"""Streams over many small batches in any order, with restarts, and what they keep."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sql_checks import tables_dir

from trendmart.operators import cleanse
from trendmart.session import Markers
from trendmart.sources import tables
from trendmart.streaming import snapshots as streams

DAYS = ["17.14.11", "17.15.11", "17.16.11", "18.01.06"]


@pytest.fixture(scope="module")
def feed(spark):
    """Raw rows of a few trending days, some delivered late, and the documents."""
    root = tables_dir("odd")
    raw = tables.raw_snapshots(spark, root).where(F.col("trending_date").isin(DAYS))
    return raw, tables.category_documents(spark, root)


def land(rows, landing, name):
    rows.coalesce(1).write.parquet(f"{landing}/{name}")


def stats_of(rows):
    return rows.groupBy("video_id", "region").agg(
        F.max("views"), F.max("likes"), F.max("dislikes"), F.max("comment_count"),
        F.min("trending_date"), F.max("trending_date"), F.count("*"),
    )


def test_statistics_hold_one_row_per_key_after_every_batch(spark, feed, tmp_path, monkeypatch):
    raw, docs = feed
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "stats", "checkpoint"))
    part = F.pmod(F.xxhash64("video_id", "trending_date"), F.lit(3))

    def run():
        streams.run_available(streams.start_stats_stream(spark, landing, docs, table, checkpoint, max_files_per_trigger=1))

    for i in range(3):
        land(raw.where(part == i), landing, f"file{i}")
        if i == 1:  # stop after the table's partitions were replaced, before that is recorded
            write = Markers.write
            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped here"):

                def stopping(self, name, text=""):
                    if name == "_done":
                        raise RuntimeError("stopped here")
                    write(self, name, text)

                patch.setattr(Markers, "write", stopping)
                run()
        run()
        got = streams.current_stats(spark, table).collect()
        assert Counter(map(tuple, got)) == Counter(map(tuple, stats_of(cleanse.cleanse(raw.where(part <= i), docs)).collect()))
        assert len({(r.video_id, r.region) for r in got}) == len(got)


@pytest.mark.parametrize("in_order", [True, False])
def test_closed_days_keep_counts_only(spark, feed, tmp_path, in_order):
    raw, docs = feed
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "volume", "checkpoint"))
    if in_order:
        cuts = [F.lit(f"2017-11-{d} 12:00:00").cast("timestamp") for d in (16, 19)]
        part = F.when(F.col("ingested_at") < cuts[0], 0).when(F.col("ingested_at") < cuts[1], 1).otherwise(2)
    else:
        part = F.pmod(F.xxhash64("video_id", "source_file"), F.lit(3))
    for i in range(3):
        land(raw.where(part == i), landing, f"file{i}")
        streams.run_available(streams.start_daily_volume_stream(spark, landing, docs, table, checkpoint, max_files_per_trigger=1))
    rows = cleanse.cleanse(raw, docs, keep=("ingested_at",))
    on_time = F.col("ingested_at") < F.date_add("trending_date", 4).cast("timestamp")
    expected = rows.groupBy("region", "trending_date").agg(F.count_distinct(F.when(on_time, F.col("video_id"))), F.count_if(~on_time))
    assert Counter(map(tuple, streams.daily_volume(spark, table).collect())) == Counter(map(tuple, expected.collect()))
    state = streams.StateTable(spark, table, streams.VOLUME, "trending_date").read()
    last = rows.agg(F.max("ingested_at")).first()[0]
    closed = state.where(F.date_add("trending_date", 4).cast("timestamp") <= F.lit(last))
    assert closed.count() > 0 and closed.where("video_id IS NOT NULL").count() == 0
    assert closed.groupBy("region", "trending_date").count().where("count > 1").count() == 0
