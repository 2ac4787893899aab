"""Keeping the snapshot table quick to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.operators import cleanse
from trendmart.plans.refresh import SNAPSHOT_TABLE
from trendmart.schemas import SNAPSHOT_PARTITIONS
from trendmart.session import RunFolder, Steps, new_run
from trendmart.sources import snapshot_table, tables

ROWS_PER_FILE = 1_000_000


def compact(spark: SparkSession, name: str, log: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge the files of each partition of snapshot table ``name`` that has more than
    one and another per ``rows_per_file`` rows; rows and files per partition, before
    and after. Other partitions are neither read nor written.

    Steps are recorded under ``log``: after a stop, the same call finishes the rewrite
    from the recorded rows.
    """
    steps = Steps(spark, log)
    before = steps.record("files_before", lambda: snapshot_table.file_counts(spark, name))
    allowed = (1 + F.floor(F.col("row_count") / rows_per_file)).cast("int")
    crowded = before.where(F.col("files") > allowed).select(*SNAPSHOT_PARTITIONS, allowed.alias("_files"))
    partitions = snapshot_table.partitions_of(crowded)

    def write(rows: DataFrame) -> None:
        # One task may write several files, but each file comes from one task.
        dealt = rows.join(F.broadcast(crowded), list(SNAPSHOT_PARTITIONS)).withColumn(
            "_file", F.pmod(F.xxhash64(*rows.columns), "_files")
        )
        dealt.repartition(*SNAPSHOT_PARTITIONS, "_file").select(*rows.columns).write.mode("overwrite").insertInto(name)

    if partitions:
        whole = snapshot_table.read_snapshot_table(spark, name)
        steps.replace("compacted", lambda: whole.where(snapshot_table.in_partitions(partitions)), write)
    after = snapshot_table.file_counts(spark, name).withColumnRenamed("files", "files_after")
    return after.join(F.broadcast(before.drop("row_count").withColumnRenamed("files", "files_before")), list(SNAPSHOT_PARTITIONS)).select(
        *SNAPSHOT_PARTITIONS, "row_count", "files_before", "files_after"
    )


def load_by_month(spark: SparkSession, root: str, run: RunFolder) -> str:
    """Fill the run's snapshot table by one append per month in which rows arrived;
    its name."""
    name = run.table(SNAPSHOT_TABLE)
    snapshot_table.create_snapshot_table(spark, name, run.sub(SNAPSHOT_TABLE))
    raw, documents = tables.raw_snapshots(spark, root), tables.category_documents(spark, root)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    month = F.year(day) * 100 + F.month(day)
    for (m,) in raw.select(month.alias("month")).distinct().orderBy("month").collect():
        snapshot_table.append_rows(cleanse.cleanse(raw.where(month == m), documents), name)
    return name


def compact_snapshot_table(spark: SparkSession, root: str) -> DataFrame:
    """Append the feed month by month, then merge the small files this leaves."""
    run = new_run(spark, "compact_snapshot_table")
    return compact(spark, load_by_month(spark, root, run), run.sub("compaction"))
