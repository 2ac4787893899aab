"""Refresh jobs: load the snapshot table, build and stage the star, publish it.

Each job takes a SparkSession and the folder holding the landed feed tables.
Jobs that write take a fresh run folder (and catalog database) under the
shared workspace, write only there, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.operators import cleanse, constraints, merge, ranking
from trendmart.operators import star as star_ops
from trendmart.schemas import CHANNEL_DIM, COUNTERS, SNAPSHOT, SNAPSHOT_PARTITIONS, STAR_TABLES
from trendmart.session import RunFolder, Steps, materialize, new_run
from trendmart.sinks import csv as csv_sink
from trendmart.sinks.warehouse import LOAD_ORDER, CatalogWarehouse, row_counts
from trendmart.sources import snapshot_table, tables

SNAPSHOT_TABLE = "video_snapshots"

# Ingestion instant that splits the feed into an initial load and a later batch.
LATE_BATCH_CUTOFF = dt.datetime(2018, 4, 1, tzinfo=dt.timezone.utc)
# Trending day before which channels form the existing channel dimension.
CHANNEL_BASELINE_DAY = dt.date(2018, 3, 1)


def _instant(moment: dt.datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the session zone."""
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))


# Loading the snapshot table ------------------------------------------------


def load_snapshots(
    spark: SparkSession,
    root: str,
    run: RunFolder,
    raw_filter: Column | None = None,
    region: str | None = None,
) -> str:
    """Cleanse raw rows (optionally one region or a filtered subset) into the
    run's snapshot table, creating it if absent; returns the table name."""
    name = run.table(SNAPSHOT_TABLE)
    snapshot_table.create_snapshot_table(spark, name, run.sub(SNAPSHOT_TABLE))
    raw = tables.raw_snapshots(spark, root)
    docs = tables.category_documents(spark, root)
    if region is not None:
        raw = raw.where(F.col("region") == region)
        docs = docs.where(F.col("region") == region)
    if raw_filter is not None:
        raw = raw.where(raw_filter)
    snapshot_table.overwrite_partitions(cleanse.cleanse(raw, docs), name)
    return name


def cleanse_all_regions(spark: SparkSession, root: str) -> DataFrame:
    """Cleanse every region into a new snapshot table and return its rows."""
    run = new_run(spark, "cleanse_all_regions")
    return snapshot_table.read_snapshot_table(spark, load_snapshots(spark, root, run))


def cleanse_region(spark: SparkSession, root: str, region: str = "US") -> DataFrame:
    """Cleanse one region, replacing only that region's partitions."""
    run = new_run(spark, "cleanse_region")
    name = load_snapshots(spark, root, run, region=region)
    return snapshot_table.read_snapshot_table(spark, name, region=region)


def read_snapshot_table_pruned(
    spark: SparkSession, root: str, region: str = "US", year: int = 2018, month: int = 1
) -> DataFrame:
    """Load all regions, then read one region and publish month, touching only
    the matching partition folders."""
    run = new_run(spark, "read_snapshot_table_pruned")
    name = load_snapshots(spark, root, run)
    return snapshot_table.read_snapshot_table(spark, name, region, year, month)


def load_twice(spark: SparkSession, root: str, run: RunFolder, region: str) -> str:
    """Load all regions, then one region from its rows of 2018 trending days only,
    which replaces just the partitions that these rows touch."""
    load_snapshots(spark, root, run)
    return load_snapshots(spark, root, run, raw_filter=F.col("trending_date").startswith("18"), region=region)


def overwrite_snapshot_partitions(spark: SparkSession, root: str, region: str = "US") -> DataFrame:
    """Load all regions, then reload one region from its rows of 2018 trending
    days only; report rows per partition afterwards."""
    run = new_run(spark, "overwrite_snapshot_partitions")
    return snapshot_table.partition_counts(spark, load_twice(spark, root, run, region))


def fold_in_rows(spark: SparkSession, name: str, rows: DataFrame, log: str, batch: str) -> DataFrame:
    """Add cleansed ``rows`` (one batch, named ``batch``) to the snapshot table,
    reading and rewriting only the partitions they touch; returns those partitions.

    Steps are recorded under ``log``, so folding the same batch again is safe: it
    changes nothing once done, and finishes a replacement that was stopped.
    """
    steps = Steps(spark, f"{log}/{batch}")
    new = steps.record("new_rows", lambda: rows.select(*SNAPSHOT.fieldNames()))
    touched = steps.record("touched", lambda: new.select(*SNAPSHOT_PARTITIONS).distinct())
    steps.replace(
        "merged",
        lambda: snapshot_rows_in(spark, name, touched).unionByName(new),
        lambda merged: snapshot_table.overwrite_partitions(merged, name),
    )
    return touched


def snapshot_rows_in(spark: SparkSession, name: str, touched: DataFrame) -> DataFrame:
    """The snapshot table's rows in the given partitions."""
    partitions = snapshot_table.partitions_of(touched)
    return snapshot_table.read_snapshot_table(spark, name).where(snapshot_table.in_partitions(partitions))


def late_row_partition_reload(spark: SparkSession, root: str) -> DataFrame:
    """Load rows ingested before the cutoff, then fold in the later rows;
    report rows per partition and whether the fold rewrote it."""
    run = new_run(spark, "late_row_partition_reload")
    cutoff = _instant(LATE_BATCH_CUTOFF)
    name = load_snapshots(spark, root, run, raw_filter=F.col("ingested_at") < cutoff)
    raw = tables.raw_snapshots(spark, root).where(F.col("ingested_at") >= cutoff)
    late = cleanse.cleanse(raw, tables.category_documents(spark, root))
    batch = f"ingested-from-{LATE_BATCH_CUTOFF:%Y%m%dT%H%M%SZ}"
    touched = fold_in_rows(spark, name, late, run.sub("late_folds"), batch).withColumn("rewritten", F.lit(True))
    return (
        snapshot_table.partition_counts(spark, name)
        .join(F.broadcast(touched), list(SNAPSHOT_PARTITIONS), "left")
        .fillna(False, ["rewritten"])
    )


def rejected_rows_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load the snapshot table and write every dropped raw row, with the first
    reason it fails, to a quarantine table beside it."""
    run = new_run(spark, "rejected_rows_quarantine")
    load_snapshots(spark, root, run)
    rejected = cleanse.rejected_rows(tables.raw_snapshots(spark, root), tables.category_documents(spark, root))
    return materialize(rejected, run.sub(f"{SNAPSHOT_TABLE}_rejected"))


def export_snapshots_partitioned_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export cleansed rows as header CSV in region/year/month folders and
    count the rows read back per folder."""
    run = new_run(spark, "export_snapshots_partitioned_csv")
    rows = cleanse.cleanse(tables.raw_snapshots(spark, root), tables.category_documents(spark, root))
    target = run.sub("snapshots_csv")
    csv_sink.write_csv(rows.hint("rebalance", *SNAPSHOT_PARTITIONS), target, list(SNAPSHOT_PARTITIONS))
    back = csv_sink.read_partitioned_csv(spark, target, SNAPSHOT)
    return back.groupBy(*SNAPSHOT_PARTITIONS).agg(F.count(F.lit(1)).alias("row_count"))


# The star -------------------------------------------------------------------


def snapshots_from_root(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.cleanse(tables.raw_snapshots(spark, root), tables.category_documents(spark, root))


def star_from_root(spark: SparkSession, root: str, run: RunFolder, title_match: bool = False) -> dict[str, DataFrame]:
    """Cleanse the landed rows once into the run folder, then build and write
    the six star tables from that copy."""
    snapshots = materialize(snapshots_from_root(spark, root), run.sub("cleansed"))
    return star_ops.build_star(snapshots, run.sub("star"), title_match)


def _dimension_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    run = new_run(spark, name)
    dim = star_ops.keyed_dimension(snapshots_from_root(spark, root), name, run.sub("_keys"))
    return star_ops.write_table(dim, run.sub(name))


def video_dim(spark: SparkSession, root: str) -> DataFrame:
    """Video dimension: a dense key per distinct (video id, title)."""
    return _dimension_job(spark, root, "video_dim")


def channel_dim(spark: SparkSession, root: str) -> DataFrame:
    """Channel dimension: a dense key per distinct channel title."""
    return _dimension_job(spark, root, "channel_dim")


def category_dim(spark: SparkSession, root: str) -> DataFrame:
    """Category dimension: a dense key per distinct category title."""
    return _dimension_job(spark, root, "category_dim")


def region_dim(spark: SparkSession, root: str) -> DataFrame:
    """Region dimension: a dense key per region with cleansed rows."""
    return _dimension_job(spark, root, "region_dim")


def date_dim(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: one row per observed publish date, keyed yyyyMMdd."""
    return _dimension_job(spark, root, "date_dim")


def video_fact(spark: SparkSession, root: str) -> DataFrame:
    """The peak-metric fact, with the retitle fan-out."""
    return star_from_root(spark, root, new_run(spark, "video_fact"))["video_fact"]


def video_fact_title_match(spark: SparkSession, root: str) -> DataFrame:
    """The fact where each row counts only for the title it carries."""
    return star_from_root(spark, root, new_run(spark, "video_fact_title_match"), title_match=True)["video_fact"]


def build_star(spark: SparkSession, root: str) -> DataFrame:
    """Build all six star tables; report each table's row count."""
    return row_counts(star_from_root(spark, root, new_run(spark, "build_star")))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the declared rules over a freshly built star."""
    return constraints.check_constraints(star_from_root(spark, root, new_run(spark, "check_constraints")))


def star_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Orphan fact keys and unused members per dimension of a fresh star."""
    return constraints.referential_integrity(star_from_root(spark, root, new_run(spark, "star_referential_integrity")))


# Staging and publishing -----------------------------------------------------


def stage_star(star: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each star table as header CSV to ``folder/<table>`` and read the
    folders back with their declared types."""
    out = {}
    for t in STAR_TABLES:
        path = f"{folder}/{t.name}"
        csv_sink.write_csv(star[t.name], path)
        out[t.name] = csv_sink.read_staged_parts(star[t.name].sparkSession, path, t.schema)
    return out


def stage_star_csv(spark: SparkSession, root: str) -> DataFrame:
    """Stage the six star tables as CSV; report the rows read back."""
    run = new_run(spark, "stage_star_csv")
    return row_counts(stage_star(star_from_root(spark, root, run), run.sub("staging")))


def load_staged(spark: SparkSession, staging: str, warehouse: CatalogWarehouse) -> DataFrame:
    """Read every table's staged parts, check the rules, and load the warehouse."""
    staged = {t.name: csv_sink.read_staged_parts(spark, f"{staging}/{t.name}", t.schema) for t in STAR_TABLES}
    return warehouse.publish(staged)


def load_staged_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Stage the star, then load the staged parts into warehouse tables."""
    run = new_run(spark, "load_staged_to_warehouse")
    stage_star(star_from_root(spark, root, run), run.sub("staging"))
    warehouse = CatalogWarehouse(spark, f"{run.database}_dw", run.sub("warehouse"))
    return load_staged(spark, run.sub("staging"), warehouse)


def publish_star_direct(spark: SparkSession, root: str) -> DataFrame:
    """Build the star and write it straight into warehouse tables."""
    run = new_run(spark, "publish_star_direct")
    warehouse = CatalogWarehouse(spark, f"{run.database}_dw", run.sub("warehouse"))
    return warehouse.publish(star_from_root(spark, root, run))


def publish_star_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the six star tables as catalog tables after the rule check."""
    run = new_run(spark, "publish_star_catalog")
    warehouse = CatalogWarehouse(spark, f"{run.database}_catalog", run.sub("catalog_tables"))
    return warehouse.publish(star_from_root(spark, root, run))


def staged_vs_direct_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Load one warehouse through staging and one directly from the same star;
    count rows present in one copy and not the other (with multiplicity)."""
    run = new_run(spark, "staged_vs_direct_agreement")
    star = star_from_root(spark, root, run)
    stage_star(star, run.sub("staging"))
    staged = CatalogWarehouse(spark, f"{run.database}_staged", run.sub("warehouse_staged"))
    load_staged(spark, run.sub("staging"), staged)
    direct = CatalogWarehouse(spark, f"{run.database}_direct", run.sub("warehouse_direct"))
    direct.publish(star)
    parts = []
    for name in LOAD_ORDER:
        a, b = staged.read(name), direct.read(name)
        parts.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                F.lit(a.exceptAll(b).count()).cast("bigint").alias("only_staged"),
                F.lit(b.exceptAll(a).count()).cast("bigint").alias("only_direct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_warehouse(
    spark: SparkSession, root: str, target: RunFolder, raw_filter: Column | None = None
) -> tuple[str, CatalogWarehouse]:
    """Raw rows to snapshot table, star, staging and warehouse, all in ``target``;
    the snapshot table's name and the warehouse.

    The target may hold an earlier refresh, finished or stopped at any stage:
    loaded partitions, staging folders and warehouse tables are replaced, and the
    star is built in a folder of this attempt. Repeating a refresh on the same
    rows gives the same tables.
    """
    name = load_snapshots(spark, root, target, raw_filter=raw_filter)
    attempt = target.sub(f"attempts/{uuid.uuid4().hex[:12]}")
    star = star_ops.build_star(snapshot_table.read_snapshot_table(spark, name), attempt)
    stage_star(star, target.sub("staging"))
    warehouse = CatalogWarehouse(spark, f"{target.database}_dw", target.sub("warehouse"))
    load_staged(spark, target.sub("staging"), warehouse)
    return name, warehouse


def run_full_refresh(spark: SparkSession, root: str, target: RunFolder | None = None) -> DataFrame:
    """The whole refresh in one run, into ``target`` or a fresh run folder; rows
    left in each stage's target."""
    name, warehouse = refresh_warehouse(spark, root, target or new_run(spark, "run_full_refresh"))
    snapshot_rows = spark.read.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("snapshot_table").alias("stage"), "row_count"
    )
    return snapshot_rows.unionByName(warehouse.row_counts().withColumnRenamed("table_name", "stage"))


def natural_tables(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six star tables with natural keys in place of surrogate keys."""
    keys = {
        "video_dim": ["video_id", "video_title"], "channel_dim": ["channel_title"], "category_dim": ["category_title"],
        "region_dim": ["region"], "date_dim": ["publish_time"],
    }
    return {n: star[n].select(*c) for n, c in keys.items()} | {"video_fact": star_ops.resolve_natural_keys(star)}


def refresh_same_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Refresh from the files of the first months, refresh again into the same
    targets after all have landed, and report what each star table gained."""
    run = new_run(spark, "refresh_same_warehouse")
    early = F.col("ingested_at") < _instant(LATE_BATCH_CUTOFF)
    _, warehouse = refresh_warehouse(spark, root, run, early)
    first = natural_tables({n: warehouse.read(n) for n in LOAD_ORDER})
    first = {n: materialize(df, run.sub(f"before/{n}")) for n, df in first.items()}
    refresh_warehouse(spark, root, run)
    second = natural_tables({n: warehouse.read(n) for n in LOAD_ORDER})
    reports = []
    for name in LOAD_ORDER:
        columns = first[name].columns
        measures = [*COUNTERS, "start_trending_date", "end_trending_date"] if name == "video_fact" else []
        key = [c for c in columns if c not in measures]
        old = first[name].select(*key, F.struct(F.lit(1), *measures).alias("old"))
        new = second[name].select(*key, F.struct(F.lit(1), *measures).alias("new"))
        both = F.col("old").isNotNull() & F.col("new").isNotNull()
        reports.append(
            old.join(new, key, "full").agg(
                F.lit(name).alias("table_name"),
                F.count("old").alias("rows_before"),
                F.count("new").alias("rows_after"),
                F.count_if(F.col("old").isNull()).alias("added"),
                F.count_if(both & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def star_from_snapshot_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the star from a snapshot table that two earlier loads left behind,
    without going back to the raw rows; the fact in natural keys."""
    run = new_run(spark, "star_from_snapshot_table")
    name = load_twice(spark, root, run, "US")
    star = star_ops.build_star(snapshot_table.read_snapshot_table(spark, name), run.sub("star"))
    return star_ops.resolve_natural_keys(star)


def published_star_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star, then rank its members by views, likes and dislikes from
    the warehouse tables alone."""
    run = new_run(spark, "published_star_rankings")
    warehouse = CatalogWarehouse(spark, f"{run.database}_dw", run.sub("warehouse"))
    warehouse.publish(star_from_root(spark, root, run))
    return ranking.star_rankings(star_ops.resolve_natural_keys({n: warehouse.read(n) for n in LOAD_ORDER}))


# Incremental maintenance ----------------------------------------------------


def key_stable_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Channels before the baseline day form the existing dimension; all
    cleansed rows are upserted, new channels numbered after the existing."""
    run = new_run(spark, "key_stable_dimension_upsert")
    snapshots = snapshots_from_root(spark, root)
    baseline = snapshots.where(F.col("trending_date") < F.lit(CHANNEL_BASELINE_DAY))
    existing = star_ops.write_table(
        star_ops.keyed_dimension(baseline, CHANNEL_DIM.name, run.sub("_keys")), run.sub("channel_dim_v1")
    )
    members = star_ops.dimension_members(snapshots)[CHANNEL_DIM.name]
    extended = star_ops.extend_dimension(existing, members, CHANNEL_DIM.name, run.sub("_keys_v2"))
    return star_ops.write_table(extended, run.sub("channel_dim_v2"))


def fact_merge_new_batch(spark: SparkSession, root: str) -> DataFrame:
    """Build the star from rows ingested before the cutoff, merge the later
    rows into it, and return the merged fact in natural keys."""
    run = new_run(spark, "fact_merge_new_batch")
    cutoff = _instant(LATE_BATCH_CUTOFF)
    raw = tables.raw_snapshots(spark, root)
    docs = tables.category_documents(spark, root)
    early = materialize(cleanse.cleanse(raw.where(F.col("ingested_at") < cutoff), docs), run.sub("cleansed"))
    star = merge.StarFolder(spark, run.sub("star"))
    star.create(early)
    star.merge(materialize(cleanse.cleanse(raw.where(F.col("ingested_at") >= cutoff), docs), run.sub("batch")), run.sub("merge"))
    return star_ops.resolve_natural_keys(star.tables())

