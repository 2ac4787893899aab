"""Day-by-day fact merges on one target: stopped, repeated, and with late rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sql_checks import tables_dir

from trendmart.operators import cleanse
from trendmart.operators import star as star_ops
from trendmart.plans.incremental import DailyFact, merge_days
from trendmart.schemas import NATURAL_FACT
from trendmart.sources import tables

DAYS = ["17.14.11", "17.15.11", "17.16.11", "17.17.11", "17.18.11", "17.19.11"]


def bag(df):
    return Counter(tuple(r[c] for c in NATURAL_FACT.fieldNames()) for r in df.collect())


def test_stops_repeats_and_late_rows(spark, tmp_path, monkeypatch):
    root, folder = tables_dir("odd"), str(tmp_path)
    docs = tables.category_documents(spark, root)
    raw = tables.raw_snapshots(spark, root).where(F.col("trending_date").isin([*DAYS, "n/a"]) | F.col("trending_date").isNull())
    first_day = F.col("trending_date") == DAYS[0]
    late = first_day & (F.xxhash64("video_id") % 2 == 0)  # these rows of the first day arrive later
    fact = DailyFact(spark, folder)

    def whole(rows):
        return bag(star_ops.natural_fact(cleanse.cleanse(rows, docs)).select(*NATURAL_FACT.fieldNames()))

    merge_day = DailyFact.merge_day
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        calls = []

        def stopping(self, rows, delivered):
            calls.append(delivered)
            merge_day(self, rows, delivered)
            if len(calls) == 3:
                raise KeyboardInterrupt  # the third day is merged, its members are not added

        patch.setattr(DailyFact, "merge_day", stopping)
        merge_days(raw.where(~F.coalesce(late, F.lit(False))), docs, folder)
    assert len(fact.delivered()) == 3
    keys = set(map(tuple, fact.members().collect()))

    early = raw.where(~F.coalesce(late, F.lit(False)))
    assert merge_days(early, docs, folder) == [dt.date(2017, 11, d) for d in (17, 18, 19)]
    assert bag(fact.natural_fact()) == whole(early)
    assert merge_days(early, docs, folder) == []
    assert merge_days(raw, docs, folder) == [dt.date(2017, 11, 14)]
    assert bag(fact.natural_fact()) == whole(raw) != whole(early)

    members = fact.members().collect()
    assert keys and keys <= set(map(tuple, members))  # keys given before the stop are kept
    assert len({(m.dimension, m.key) for m in members}) == len({m[:3] for m in members}) == len(members)
    expected = star_ops.dimension_members(cleanse.cleanse(raw, docs))
    assert Counter(m.dimension for m in members) == {name: df.count() for name, df in expected.items()}


def test_no_rows(spark, tmp_path):
    root = tables_dir("odd")
    none = tables.raw_snapshots(spark, root).where("video_id = ''")
    assert merge_days(none, tables.category_documents(spark, root), str(tmp_path)) == []
    assert DailyFact(spark, str(tmp_path)).natural_fact().collect() == []


def test_members_of_few_rows_are_found_without_a_shuffle_of_the_known(spark, tmp_path):
    row = "'v1' AS video_id, 't1' AS title, 'c' AS channel_title, 'k' AS category_title, 'GB' AS region, DATE'2018-01-01' AS publish_time"
    rows = spark.sql(f"SELECT {row}")
    fact = DailyFact(spark, str(tmp_path))
    last = fact.extend_members(rows, 0, few=True)
    before = set(map(tuple, fact.members().collect()))
    assert len(before) == 5
    fact.extend_members(rows.unionByName(rows.withColumn("title", F.lit("t2"))), last, few=True)
    new = set(map(tuple, fact.members().collect())) - before
    assert [m[:3] for m in new] == [("video_dim", "v1", "t2")] and fact.members().count() == 6
