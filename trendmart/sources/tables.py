"""Readers for the feed's landed tables (Parquet copies of the raw inputs).

``root`` is a folder holding ``trending_rows.parquet``, ``feed_files.parquet``
and ``category_docs.parquet``. Only the columns a job needs are selected, so
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Raw snapshot rows, one per video, region feed and trending day, as delivered."""
    return spark.read.parquet(table_path(root, "trending_rows"))


def category_documents(spark: SparkSession, root: str) -> DataFrame:
    """One category document per region (region, kind, etag, items, fetched_at)."""
    return spark.read.parquet(table_path(root, "category_docs"))


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed objects with their full text (file_path, region, modified_at, body)."""
    return spark.read.parquet(table_path(root, "feed_files"))
