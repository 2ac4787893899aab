"""Merging a batch into a star in place: what changes, what stays, and stops."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from trendmart.operators import merge
from trendmart.operators import star as star_ops
from trendmart.schemas import DIMENSIONS, NATURAL_FACT, SNAPSHOT, VIDEO_FACT
from trendmart.session import Markers


def row(video, title, published, day, views, channel="c"):
    """A made-up cleansed row."""
    date = dt.date.fromisoformat(published)
    return (video, title, channel, "Music", date, dt.date(2018, 5, day), views, 1, 1, 1, "US", date.year, date.month)


OLD = [row(f"v{i}", "t", f"2018-0{1 + i % 4}-10", 1, i) for i in range(40)] + [row("many", "one", "2017-03-01", 1, 5)]
NEW = [
    row("v0", "t", "2018-01-10", 2, 99), row("v0", "t", "2018-01-10", 2, 99), row("v1", "t", "2018-02-10", 2, 0),
    row("new", "t", "2018-05-01", 2, 7, "another"), row("many", "two", "2018-05-02", 2, 3),  # a new title: it gets the history too
]


def facts(frame):
    return Counter(tuple(r[c] for c in NATURAL_FACT.fieldNames()) for r in frame.collect())


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("stopped_at", [None, "new_video_dim", "video_fact"])
def test_a_merged_star_equals_a_rebuilt_one(spark, tmp_path, monkeypatch, stopped_at):
    old, new = spark.createDataFrame(OLD, SNAPSHOT), spark.createDataFrame(NEW, SNAPSHOT)
    star, log = merge.StarFolder(spark, str(tmp_path / "star")), str(tmp_path / "log")
    star.create(old)
    members = {t.name: Counter(map(tuple, star.tables()[t.name].collect())) for t in DIMENSIONS}
    before = files(f"{tmp_path}/star/{VIDEO_FACT.name}")
    if stopped_at:
        write = Markers.write
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):

            def stopping(self, name, text=""):
                if name == "_done" and self.folder.endswith(f"/{stopped_at}"):
                    raise KeyboardInterrupt
                write(self, name, text)

            patch.setattr(Markers, "write", stopping)
            star.merge(new, log)
    star.merge(new, log)
    assert facts(star_ops.resolve_natural_keys(star.tables())) == facts(star_ops.natural_fact(old.union(new)))
    for t in DIMENSIONS:
        now = Counter(map(tuple, star.tables()[t.name].collect()))
        assert members[t.name] <= now and max(now.values()) == 1
        assert len({m[0] for m in now}) == len(now)
    after = files(f"{tmp_path}/star/{VIDEO_FACT.name}")
    untouched = {f for f in before if after.get(f) == before[f]}
    assert len(untouched) > len(before) / 2  # three videos' parts and the retitled one's are new
    assert not any("publish_month=201703" in f for f in untouched)


def test_only_touched_parts_are_read(spark, tmp_path):
    star = merge.StarFolder(spark, str(tmp_path / "star"))
    star.create(spark.createDataFrame(OLD, SNAPSHOT))
    part = star.read(VIDEO_FACT.name).where("publish_month = 201703").select("publish_month", "video_part").first()
    read = star.read(VIDEO_FACT.name).where(merge.in_parts([tuple(part)]))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "DataFilters: []" in plan and f"= {part.video_part})" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert read.count() == 1
