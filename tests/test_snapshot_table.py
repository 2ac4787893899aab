"""The partitioned snapshot table: loads replace only the partitions they touch."""

from __future__ import annotations

from pyspark.sql import functions as F

from sql_checks import tables_dir
from trendmart.operators import cleanse
from trendmart.plans import refresh
from trendmart.session import new_run
from trendmart.sources import snapshot_table, tables


def _counts(spark, name):
    return {tuple(r[:3]): r["row_count"] for r in snapshot_table.partition_counts(spark, name).collect()}


def test_region_reload_leaves_other_regions(spark):
    root = tables_dir("sf0.01")
    run = new_run(spark, "test_reload")
    name = refresh.load_snapshots(spark, root, run)
    before = _counts(spark, name)
    refresh.load_snapshots(spark, root, run, raw_filter=F.col("trending_date").startswith("18"), region="US")
    after = _counts(spark, name)
    assert set(after) == set(before)
    assert {k: v for k, v in after.items() if k[0] != "US"} == {k: v for k, v in before.items() if k[0] != "US"}
    assert any(after[k] < before[k] for k in after if k[0] == "US")


def test_rerun_gives_the_same_table(spark):
    root = tables_dir("odd")
    run = new_run(spark, "test_rerun")
    name = refresh.load_snapshots(spark, root, run)
    first = sorted(spark.read.table(name).collect())
    refresh.load_snapshots(spark, root, run)
    assert sorted(spark.read.table(name).collect()) == first


def test_pruned_read_touches_one_partition(spark):
    root = tables_dir("sf0.01")
    run = new_run(spark, "test_pruned")
    name = refresh.load_snapshots(spark, root, run)
    df = snapshot_table.read_snapshot_table(spark, name, "US", 2018, 1)
    files = df.inputFiles()
    assert files and all("region=US/year=2018/month=1/" in f for f in files)


def test_late_rows_fold_matches_full_load(spark):
    root = tables_dir("odd")
    out = {tuple(r[:3]): r["row_count"] for r in refresh.late_row_partition_reload(spark, root).collect()}
    full = cleanse.cleanse(tables.raw_snapshots(spark, root), tables.category_documents(spark, root))
    expected = {tuple(r[:3]): r["count"] for r in full.groupBy("region", "year", "month").count().collect()}
    assert out == expected


def test_folding_the_same_batch_twice_changes_nothing(spark):
    root = tables_dir("odd")
    run = new_run(spark, "test_fold_twice")
    cutoff = refresh._instant(refresh.LATE_BATCH_CUTOFF)
    name = refresh.load_snapshots(spark, root, run, raw_filter=F.col("ingested_at") < cutoff)
    late = cleanse.cleanse(
        tables.raw_snapshots(spark, root).where(F.col("ingested_at") >= cutoff), tables.category_documents(spark, root)
    )
    first = refresh.fold_in_rows(spark, name, late, run.sub("folds"), "late")
    after_first = _counts(spark, name)
    second = refresh.fold_in_rows(spark, name, late, run.sub("folds"), "late")
    assert _counts(spark, name) == after_first
    assert sorted(first.collect()) == sorted(second.collect())


def test_folding_reads_only_the_touched_partitions(spark):
    run = new_run(spark, "test_fold_pruned")
    name = refresh.load_snapshots(spark, tables_dir("odd"), run)
    touched = spark.createDataFrame([("US", 2018, 1), ("CA", 2017, 12)], "region string, year int, month int")
    rows = refresh.snapshot_rows_in(spark, name, touched)
    assert {f.rsplit("/", 4)[1] + "/" + "/".join(f.rsplit("/", 4)[2:4]) for f in rows.inputFiles()} == {
        "region=US/year=2018/month=1", "region=CA/year=2017/month=12",
    }
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "(region#" in plan.split("PartitionFilters: [")[1].split("]")[0]
