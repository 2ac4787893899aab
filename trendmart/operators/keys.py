"""Dense surrogate keys: 1..N in ascending natural-key order.

A plain ``row_number() OVER (ORDER BY ...)`` moves every member into one task.
Here the members are range-partitioned on the natural key, so partition *i*
holds only keys smaller than those of partition *i + 1*; the tagged members
are materialised once, each partition's size is counted (one row per
partition), and a member's key is the number of members in earlier partitions
plus its position within its own partition. The result equals the global row
number and does not depend on partitioning or input order, because the keys are
unique and strings compare by their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.session import materialize


def dense_keys(
    members: DataFrame,
    order_cols: Sequence[str],
    key_name: str,
    scratch_path: str,
    partitions: int | None = None,
    start: int = 1,
) -> DataFrame:
    """Number distinct ``members`` from ``start`` in ascending ``order_cols`` order.

    ``members`` must already be distinct on ``order_cols``. They are written
    once to ``scratch_path`` (a folder of the current run), so every later use
    reads the same keys, and numbered in parallel over range partitions.
    """
    spark = members.sparkSession
    cols = list(order_cols)
    staged = materialize(members, f"{scratch_path}/members")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(
        staged.repartitionByRange(n, *cols).withColumn("_part", F.spark_partition_id()),
        f"{scratch_path}/ranged",
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition: small by construction, so one task is fine.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    local = Window.partitionBy("_part").orderBy(*cols)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(key_name, (F.col("_before") + F.row_number().over(local) + F.lit(start - 1)).cast("bigint"))
        .drop("_part", "_before")
    )
