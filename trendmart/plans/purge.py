"""Deleting videos that the platform has removed, from every table that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.operators import star as star_ops
from trendmart.operators.joins import broadcast_if_small
from trendmart.plans import refresh
from trendmart.schemas import DIMENSIONS, SNAPSHOT_PARTITIONS, STAR_BY_NAME, VIDEO_DIM, VIDEO_FACT
from trendmart.session import Steps, new_run
from trendmart.sinks.warehouse import LOAD_ORDER, CatalogWarehouse, row_counts
from trendmart.sources import snapshot_table, tables


def purge_videos(spark: SparkSession, name: str, warehouse: CatalogWarehouse, removed: DataFrame, log: str) -> DataFrame:
    """Delete the videos of ``removed`` (video_id) from snapshot table ``name`` and
    from the star tables of ``warehouse``; rows per table before and after.

    The snapshot table goes first, and only its partitions with removed videos are
    rewritten. The fact loses the removed videos' rows while the video dimension can
    still name them. Then each dimension loses the members that no remaining snapshot
    row carries; all others keep their keys. Every table is a step recorded under
    ``log``: after a stop, the same call goes on where it stopped.
    """
    steps = Steps(spark, log)

    def current() -> dict[str, DataFrame]:
        return {"snapshot_table": spark.read.table(name)} | {n: warehouse.read(n) for n in LOAD_ORDER}

    before = steps.record("rows_before", lambda: row_counts(current()))
    ids = steps.record("removed", lambda: removed.select("video_id").where("video_id IS NOT NULL").distinct())
    ids = broadcast_if_small(ids)
    touched = steps.record(
        "touched", lambda: spark.read.table(name).join(ids, "video_id", "left_semi").select(*SNAPSHOT_PARTITIONS).distinct()
    )
    steps.replace(
        "snapshot_table",
        lambda: refresh.snapshot_rows_in(spark, name, touched).join(ids, "video_id", "left_anti"),
        lambda rows: snapshot_table.replace_partitions(rows, name, snapshot_table.partitions_of(touched)),
    )

    def kept_facts() -> DataFrame:
        keys = warehouse.read(VIDEO_DIM.name).join(ids, "video_id", "left_semi").select("video_key")
        return warehouse.read(VIDEO_FACT.name).join(broadcast_if_small(keys), "video_key", "left_anti")

    steps.replace(VIDEO_FACT.name, kept_facts, lambda rows: warehouse.replace(VIDEO_FACT.name, rows))
    for table in DIMENSIONS:

        def kept_members(table=table) -> DataFrame:
            members = star_ops.dimension_members(spark.read.table(name))[table.name]
            return warehouse.read(table.name).join(members, members.columns, "left_semi").select(*STAR_BY_NAME[table.name].columns)

        steps.replace(table.name, kept_members, lambda rows, table=table: warehouse.replace(table.name, rows))
    after = row_counts(current()).withColumnRenamed("row_count", "rows_after")
    return before.withColumnRenamed("row_count", "rows_before").join(after, "table_name")


def removed_videos(raw: DataFrame) -> DataFrame:
    """Ids of videos that any delivered row reports as removed."""
    return raw.where(F.col("video_error_or_removed")).select("video_id")


def purge_removed_videos(spark: SparkSession, root: str) -> DataFrame:
    """Load the snapshot table and publish its star, then delete from all seven
    tables what belongs only to removed videos."""
    run = new_run(spark, "purge_removed_videos")
    name = refresh.load_snapshots(spark, root, run)
    warehouse = CatalogWarehouse(spark, f"{run.database}_dw", run.sub("warehouse"))
    warehouse.publish(star_ops.build_star(snapshot_table.read_snapshot_table(spark, name), run.sub("star")))
    return purge_videos(spark, name, warehouse, removed_videos(tables.raw_snapshots(spark, root)), run.sub("purge"))
