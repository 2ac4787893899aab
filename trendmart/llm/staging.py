"""Intermediate tables in the cluster's shared folder, and safe row carriers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.session import materialize, workspace_root


def fresh_folder(df: DataFrame, name: str) -> str:
    """A new folder name under the shared folder, for this run only."""
    return f"{workspace_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a fresh shared folder and read it back."""
    return materialize(df, fresh_folder(df, name))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_text(docs: DataFrame, **more) -> DataFrame:
    """The documents with ``text`` (and other named columns) replaced, in their
    column order, and ``n_chars`` kept in step where the table has it."""
    out = docs.withColumns(more)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
