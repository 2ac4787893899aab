"""Replaying quarantined rows and withdrawing faulty files, stopped midway and repeated."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sql_checks import tables_dir

from trendmart.operators import cleanse
from trendmart.operators import star as star_ops
from trendmart.plans import corrections, refresh
from trendmart.session import Markers, Steps, new_run
from trendmart.sinks.warehouse import LOAD_ORDER, CatalogWarehouse
from trendmart.sources import snapshot_table, tables

ITEMS = "array<struct<id string, snippet struct<title string>>>"


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def stop_once_per_table(monkeypatch):
    """Make every step stop where it has replaced its table for the first time, before
    that is recorded; returns a function that runs a job until it ends."""
    whole = Steps.replace

    def stopping(self, step, rows, write):
        def write_and_stop(frame):
            write(frame)
            Markers(self.spark, f"{self.folder}/{step}").write("_stopped")
            raise KeyboardInterrupt

        again = Markers(self.spark, f"{self.folder}/{step}").exists("_stopped")
        whole(self, step, rows, write if again else write_and_stop)

    def run(job):
        stops = 0
        with monkeypatch.context() as patch:
            patch.setattr(Steps, "replace", stopping)
            while True:
                try:
                    return job(), stops
                except KeyboardInterrupt:
                    stops += 1

    return run


def test_documents_take_only_items_they_do_not_resolve(spark):
    def item(id_, title):
        return (id_, (title,) if title is not None else None)

    documents = spark.createDataFrame(
        [
            ("US", [item("1", "Film"), item("2", "Cars"), item("x", "No number"), item("3", None), item("29", "Good works")]),
            ("KR", [item("01", "Movies"), item("2", None), item(None, "No id")]),
            ("MX", None),
        ],
        f"region string, items {ITEMS}",
    )
    found = {r.region: [i.id for i in r["items"]] for r in corrections.complete_documents(documents).collect()}
    assert found == {"US": ["1", "2", "x", "3", "29"], "KR": ["01", "2", None, "2", "29"], "MX": ["1", "2", "29"]}
    alone = documents.where("region <> 'US'")
    assert bag(corrections.complete_documents(alone).select("region")) == bag(alone.select("region"))


def test_a_replay_moves_what_now_passes(spark, stop_once_per_table):
    run, root = new_run(spark, "test_replay"), tables_dir("odd")
    name, quarantine = corrections.load_with_quarantine(spark, root, run)
    raw, documents = tables.raw_snapshots(spark, root), tables.category_documents(spark, root)
    before, rejected = bag(spark.read.table(name)), spark.read.table(quarantine).count()
    corrected = corrections.complete_documents(documents)

    gained, stops = stop_once_per_table(lambda: corrections.replay_rows(spark, name, quarantine, corrected, run.sub("replay")))
    assert stops == 2 and gained.count() > 0
    after = bag(spark.read.table(name))
    assert after == before + bag(gained) == bag(cleanse.cleanse(raw, corrected))
    left = spark.read.table(quarantine)
    assert left.count() < rejected
    assert bag(left.drop(*corrections.RAW_FIELDS)) == bag(cleanse.rejected_rows(raw, corrected))

    assert corrections.replay_rows(spark, name, quarantine, corrected, run.sub("again")).count() == 0
    assert bag(spark.read.table(name)) == after


def test_a_withdrawal_leaves_what_the_other_files_give(spark, stop_once_per_table):
    run, root = new_run(spark, "test_withdrawal"), tables_dir("odd")
    raw, documents = tables.raw_snapshots(spark, root), tables.category_documents(spark, root)
    # The region and month that brought most rows.
    month = F.substring("source_file", 1, len("raw/GB/201802"))
    prefix = raw.groupBy(month.alias("m")).count().orderBy(F.desc("count"), "m").first().m
    name = refresh.load_snapshots(spark, root, run)
    warehouse = CatalogWarehouse(spark, f"{run.database}_dw", run.sub("warehouse"))
    warehouse.publish(star_ops.build_star(spark.read.table(name), run.sub("star")))

    def star():
        return {n: warehouse.read(n) for n in LOAD_ORDER}

    def facts():
        rows = star_ops.resolve_natural_keys(star()).collect()
        return {tuple(r[c] for c in corrections.FACT_KEY): tuple(r)[6:] for r in rows}

    members, old = {n: bag(df) for n, df in star().items() if n != "video_fact"}, facts()

    def withdraw(log):
        return corrections.withdraw_files(spark, name, warehouse, raw, documents, prefix, run.sub(log))

    report, stops = stop_once_per_table(lambda: withdraw("withdrawal"))
    assert stops == 7
    remaining = cleanse.cleanse(raw.where(~F.col("source_file").startswith(prefix)), documents)
    assert bag(snapshot_table.read_snapshot_table(spark, name)) == bag(remaining)
    rebuilt = refresh.natural_tables(star_ops.build_star(remaining, run.sub("rebuilt")))
    natural = refresh.natural_tables(star())
    for table, frame in rebuilt.items():
        assert bag(frame) == bag(natural[table]), table
    for table, rows in members.items():
        assert bag(warehouse.read(table)) <= rows, table  # members keep their keys

    new, none = facts(), (None,) * 6
    expected = {k: ("changed" if k in new else "removed", *new.get(k, none)) for k, v in old.items() if new.get(k) != v}
    found = {tuple(r[c] for c in corrections.FACT_KEY): tuple(r)[6:] for r in report.collect()}
    assert found == expected and {"changed", "removed"} == {v[0] for v in found.values()}

    state = {n: bag(df) for n, df in star().items()}
    assert withdraw("again").count() == 0
    assert {n: bag(df) for n, df in star().items()} == state
