"""Correcting what earlier loads brought: rows that category documents wrongly
rejected, and deliveries that turn out faulty.

Every correction is a row of steps recorded under its ``log`` folder. After a stop, the
same call goes on where it stopped; a correction made again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.fields import digits_to_int
from trendmart.operators import cleanse
from trendmart.operators import star as star_ops
from trendmart.operators.joins import broadcast_if_small
from trendmart.plans import refresh
from trendmart.schemas import COUNTERS, DIMENSIONS, VIDEO_DIM, VIDEO_FACT
from trendmart.session import Steps, new_run
from trendmart.sinks.warehouse import LOAD_ORDER, CatalogWarehouse
from trendmart.sources import snapshot_table, tables

# What cleansing needs of a raw row beyond the columns that every quarantine has.
RAW_FIELDS = ("title", "channel_title", "publish_time", *COUNTERS)
FACT_KEY = (*star_ops.FACT_GROUP, "video_title")


# Quarantined rows -----------------------------------------------------------


def complete_documents(documents: DataFrame, source: str = "US") -> DataFrame:
    """The category documents, each with the items of region ``source`` added whose
    ids it doesn't resolve. Items without a number or title are not handed on."""

    def titled(items: Column) -> Column:
        return F.filter(items, lambda x: digits_to_int(x["id"]).isNotNull() & x["snippet"]["title"].isNotNull())

    offered = documents.where(F.col("region") == source).select(
        F.col("region").alias("_source"), titled(F.col("items")).alias("_offered")
    )
    known = F.transform(titled(F.col("items")), lambda x: digits_to_int(x["id"]))
    added = F.filter("_offered", lambda x: ~F.array_contains("_known", digits_to_int(x["id"])))
    return (
        documents.withColumns({"_source": F.lit(source), "_known": F.coalesce(known, F.array().cast("array<int>"))})
        .join(offered, "_source", "left")
        .withColumn("items", F.when(F.col("_offered").isNull(), F.col("items")).otherwise(
            F.concat(F.coalesce("items", F.slice("_offered", 1, 0)), added)))
        .select(*documents.columns)
    )


def replay_rows(spark: SparkSession, name: str, quarantine: str, documents: DataFrame, log: str) -> DataFrame:
    """Cleanse the rows of table ``quarantine`` again and move those that now pass to
    snapshot table ``name``; returns the rows gained. The others stay, each with the
    reason it fails now."""
    steps = Steps(spark, log)
    gained = steps.record("gained", lambda: cleanse.cleanse(spark.read.table(quarantine), documents))
    refresh.fold_in_rows(spark, name, gained, log, "fold")
    steps.replace(
        "quarantine",
        lambda: cleanse.rejected_rows(spark.read.table(quarantine), documents, RAW_FIELDS),
        lambda rows: rows.write.mode("overwrite").insertInto(quarantine),
    )
    return gained


def load_with_quarantine(spark: SparkSession, root: str, run) -> tuple[str, str]:
    """Load the snapshot table and keep every row that cleansing drops, whole, in a
    table beside it; the names of both."""
    name, quarantine = refresh.load_snapshots(spark, root, run), run.table("quarantined_rows")
    rejected = cleanse.rejected_rows(tables.raw_snapshots(spark, root), tables.category_documents(spark, root), RAW_FIELDS)
    rejected.write.format("parquet").saveAsTable(quarantine)
    return name, quarantine


def replay_quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load the snapshot table and its quarantine, then replay the quarantine with
    category documents that the US document completes."""
    run = new_run(spark, "replay_quarantined_rows")
    name, quarantine = load_with_quarantine(spark, root, run)
    return replay_rows(spark, name, quarantine, complete_documents(tables.category_documents(spark, root)), run.sub("replay"))


# Faulty deliveries ----------------------------------------------------------


def withdraw_files(
    spark: SparkSession, name: str, warehouse: CatalogWarehouse, raw: DataFrame, documents: DataFrame, prefix: str, log: str
) -> DataFrame:
    """Take what files starting with ``prefix`` brought out of snapshot table ``name``
    and the star tables of ``warehouse``; returns the fact rows removed or changed.

    Partitions that hold withdrawn rows are filled anew from the other files' rows in
    ``raw``, so equal rows of other files stay. Fact rows are worked out again for the
    videos of withdrawn rows alone. Members that no row carries any more go; all
    others keep their keys.
    """
    steps = Steps(spark, log)
    faulty = F.col("source_file").startswith(prefix)
    withdrawn = steps.record("withdrawn", lambda: cleanse.cleanse(raw.where(faulty), documents))
    partitions = snapshot_table.partitions_of(withdrawn)
    steps.replace(
        "snapshot_table",
        lambda: cleanse.cleanse(raw.where(~faulty), documents).where(snapshot_table.in_partitions(partitions)),
        lambda rows: snapshot_table.replace_partitions(rows, name, partitions),
    )

    videos = broadcast_if_small(steps.record("videos", lambda: withdrawn.select("video_id").distinct()))
    members = star_ops.dimension_members(spark.read.table(name))

    def kept_members(table: str) -> DataFrame:
        dim = warehouse.read(table)
        return dim.join(members[table], members[table].columns, "left_semi").select(*dim.columns)

    kept = {t.name: steps.record(t.name, lambda t=t: kept_members(t.name)) for t in DIMENSIONS}

    def facts_of(dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
        own = dims | {VIDEO_DIM.name: dims[VIDEO_DIM.name].join(videos, "video_id", "left_semi")}
        return star_ops.resolve_natural_keys(own | {VIDEO_FACT.name: fact})

    old = steps.record("facts_before", lambda: facts_of({t.name: warehouse.read(t.name) for t in DIMENSIONS}, warehouse.read(VIDEO_FACT.name)))
    new = steps.record(
        "facts_after",
        lambda: star_ops.video_fact(
            spark.read.table(name).join(videos, "video_id", "left_semi"),
            kept | {VIDEO_DIM.name: kept[VIDEO_DIM.name].join(videos, "video_id", "left_semi")},
        ),
    )

    def corrected() -> DataFrame:
        keys = warehouse.read(VIDEO_DIM.name).join(videos, "video_id", "left_semi").select("video_key")
        return warehouse.read(VIDEO_FACT.name).join(broadcast_if_small(keys), "video_key", "left_anti").unionByName(new)

    # The fact goes first, while the video dimension still names the withdrawn titles.
    steps.replace(VIDEO_FACT.name, corrected, lambda rows: warehouse.replace(VIDEO_FACT.name, rows))
    for table in DIMENSIONS:
        steps.replace(table.name, lambda t=table: kept[t.name], lambda rows, t=table: warehouse.replace(t.name, rows))
    return changed_facts(old, facts_of(kept, new))


def changed_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``old`` that ``new`` lacks or holds with other measures, with those of
    ``new``; both in natural keys."""
    measures = [c for c in star_ops.natural_fact_columns() if c not in FACT_KEY]
    both = old.select(*FACT_KEY, F.struct(*measures).alias("_old")).join(
        new.select(*FACT_KEY, F.struct(*measures).alias("_new")), list(FACT_KEY), "left"
    )
    outcome = F.when(F.col("_new").isNull(), "removed").otherwise("changed").alias("outcome")
    columns = ["video_id", "video_title", "category_title", "channel_title", "publish_time", "region"]
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*columns, outcome, "_new.*")


def withdraw_faulty_files(spark: SparkSession, root: str, prefix: str = "raw/GB/201802") -> DataFrame:
    """Load the snapshot table and publish its star, then withdraw the files of one
    region and month from both."""
    run = new_run(spark, "withdraw_faulty_files")
    name = refresh.load_snapshots(spark, root, run)
    warehouse = CatalogWarehouse(spark, f"{run.database}_dw", run.sub("warehouse"))
    warehouse.publish(star_ops.build_star(snapshot_table.read_snapshot_table(spark, name), run.sub("star")))
    raw, documents = tables.raw_snapshots(spark, root), tables.category_documents(spark, root)
    return withdraw_files(spark, name, warehouse, raw, documents, prefix, run.sub("withdrawal"))
