"""The partitioned snapshot table: create, replace partitions, read with pruning.

The table is Parquet, partitioned by region and publish year and month. Loads
replace only the partitions present in the loaded rows (dynamic partition
overwrite, set on the table itself so ``insertInto`` honours it), so reloading
one region, or a few months, leaves every other partition as it was, and a
rerun of the same load gives the same table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.schemas import SNAPSHOT, SNAPSHOT_COLUMNS, SNAPSHOT_PARTITIONS, ddl


def create_snapshot_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the snapshot table at ``location`` unless it already exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(SNAPSHOT)}) USING parquet "
        f"PARTITIONED BY ({', '.join(SNAPSHOT_PARTITIONS)}) "
        f"LOCATION '{location}' OPTIONS ('partitionOverwriteMode' = 'dynamic')"
    )


def overwrite_partitions(rows: DataFrame, name: str) -> None:
    """Replace the partitions of table ``name`` that ``rows`` touch.

    Rows are rebalanced on the partition columns before writing, so each
    partition gets few, evenly sized files; adaptive execution splits a hot
    partition across several tasks instead of one.
    """
    (
        rows.select(*SNAPSHOT_COLUMNS)
        .hint("rebalance", *SNAPSHOT_PARTITIONS)
        .write.mode("overwrite")
        .insertInto(name)
    )


def append_rows(rows: DataFrame, name: str) -> None:
    """Add ``rows`` to table ``name`` in files of their own."""
    rows.select(*SNAPSHOT_COLUMNS).hint("rebalance", *SNAPSHOT_PARTITIONS).write.mode("append").insertInto(name)


def partitions_of(rows: DataFrame) -> list[tuple[str, int, int]]:
    """The partitions that rows belong to; there are few, so they come to the driver."""
    return sorted(map(tuple, rows.select(*SNAPSHOT_PARTITIONS).distinct().collect()))


def in_partitions(partitions: Iterable[tuple[str, int, int]]) -> Column:
    """A condition on the partition columns alone, made of literals, so that a scan
    lists and reads only these partitions."""
    months = defaultdict(list)
    for region, year, month in partitions:
        months[region].append(year * 100 + month)
    parts = [(F.col("region") == r) & (F.col("year") * 100 + F.col("month")).isin(m) for r, m in sorted(months.items())]
    return reduce(Column.__or__, parts, F.lit(False))


def replace_partitions(rows: DataFrame, name: str, partitions: Iterable[tuple[str, int, int]]) -> None:
    """Make ``rows`` the whole content of the given partitions; those without rows
    are emptied."""
    overwrite_partitions(rows, name)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in SNAPSHOT if f.name not in SNAPSHOT_PARTITIONS)
    for region, year, month in sorted(set(partitions) - set(partitions_of(rows))):
        rows.sparkSession.sql(
            f"INSERT OVERWRITE {name} PARTITION (region = :region, year = {year}, month = {month}) "
            f"SELECT {nothing} WHERE false",
            {"region": region},
        )


def read_snapshot_table(
    spark: SparkSession,
    name: str,
    region: str | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Read the table; filters on partition columns prune whole partitions."""
    df = spark.read.table(name)
    if region is not None:
        df = df.where(F.col("region") == F.lit(region))
    if year is not None:
        df = df.where(F.col("year") == F.lit(year))
    if month is not None:
        df = df.where(F.col("month") == F.lit(month))
    return df.select(*SNAPSHOT_COLUMNS)


def partition_counts(spark: SparkSession, name: str) -> DataFrame:
    """Rows per partition of the table."""
    return spark.read.table(name).groupBy(*SNAPSHOT_PARTITIONS).agg(F.count(F.lit(1)).alias("row_count"))


def file_counts(spark: SparkSession, name: str) -> DataFrame:
    """Rows and data files per partition of the table."""
    files = spark.read.table(name).select(*SNAPSHOT_PARTITIONS, F.col("_metadata.file_path").alias("file"))
    files = files.groupBy(*SNAPSHOT_PARTITIONS, "file").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(*SNAPSHOT_PARTITIONS).agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"))
