"""Near-duplicate embeddings of the same label.

Equal vectors count as one with a weight. Each table of random hyperplanes turns
a vector into a code of signs, and vectors that share a code of any table are
compared by exact cosine. A pair is counted in the first table where its codes
agree, so counts need no list of pairs; what leaves a task is one row per vector.
A bucket with many vectors is compared block by block, each pair of blocks a
group of its own.

Vectors that are null, zero or hold null or non-finite components, and those
without a label, link with nothing. Vectors that repeat a vec_id keep one row
each. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.components import component_ids, local_components
from trendmart.llm.staging import staged

BITS, TABLES = 16, 48  # a pair at cosine 0.93 shares a code with probability 0.998
BLOCK = 512  # vectors of a bucket compared at once with as many others


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not zero."""
    infinite = float("inf")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _codes(distinct: DataFrame) -> DataFrame:
    """(rep, codes): one 16-bit code per table."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = [np.array(v, dtype=np.float32) for v in batch[1].to_pylist()]
            codes = []
            for v in vectors:
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng(17).normal(size=(TABLES * BITS, len(v))).astype(np.float32)
                bits = (planes[len(v)] @ v > 0).reshape(TABLES, BITS)
                codes.append((bits @ (1 << np.arange(BITS))).tolist())
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(codes, pa.list_(pa.int32()))], names=["rep", "codes"])

    return distinct.select("rep", "vector").mapInArrow(code, "rep long, codes array<int>")


def _compare(groups: DataFrame, threshold: float) -> DataFrame:
    """Per vector of each group: how many others it links with for the first time,
    and the smallest vector its links in the group lead to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                members = sorted(row["members"], key=lambda m: (m["block"], m["rep"]))
                reps = np.array([m["rep"] for m in members])
                blocks = np.array([m["block"] for m in members])
                codes = np.array([m["codes"] for m in members])
                unit = np.array([m["vector"] for m in members], dtype=np.float64)
                unit /= np.abs(unit).max(1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                linked = unit @ unit.T >= threshold
                if row["low"] != row["high"]:
                    linked &= blocks[:, None] != blocks
                np.fill_diagonal(linked, False)
                a, b = np.nonzero(linked)
                if not len(a):
                    continue
                new = ~(codes[a, : row["slot"]] == codes[b, : row["slot"]]).any(1)
                weights = np.array([m["weight"] for m in members])
                counts = np.bincount(a[new], weights=weights[b[new]], minlength=len(reps)).astype(np.int64)
                place = local_components(len(reps), a, b)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reps), pa.array(reps[place]), pa.array(counts)], names=["a", "b", "n"]
                )

    return groups.mapInArrow(compare, "a long, b long, n long")


def link_embeddings(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Per row of (vec_id, embedding, label): n_links, component_id, and kept,
    whether it is the one of its component to keep."""
    key = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    rows = vectors.select("vec_id", "label", *key, (F.col("label").isNotNull() & usable(F.col("embedding"))).alias("ok"))
    distinct = staged(
        vectors.where(F.col("label").isNotNull() & usable(F.col("embedding")))
        .groupBy("label", *key)
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight"), F.first("embedding").alias("vector")),
        "distinct-vectors",
    )
    codes = staged(_codes(distinct), "codes")
    full = distinct.select("rep", "label", "weight", "vector").join(codes, "rep")
    places = full.select("rep", "label", F.posexplode("codes").alias("slot", "code"))
    bucket = ["label", "slot", "code"]
    shared = places.groupBy(*bucket).count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    members = places.join(shared, bucket).select("rep", *bucket, own.alias("block"), blocks.alias("blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    member = F.struct("block", "rep", "weight", "vector", "codes").alias("member")
    groups = (
        members.drop("label", "other", "blocks")
        .join(full, "rep")
        .groupBy(*bucket, "low", "high")
        .agg(F.collect_list(member).alias("members"))
    )
    found = staged(_compare(groups, threshold), "vector-links")
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    components = component_ids(found).withColumnRenamed("node", "rep")
    known = distinct.select("label", "h1", "h2", "rep", "weight").join(counts, "rep", "left").join(components, "rep", "left")
    known = known.withColumn("ok", F.lit(True))
    component = F.coalesce("component_id", "rep", "vec_id")
    return rows.join(known, ["label", "h1", "h2", "ok"], "left").select(
        "vec_id",
        F.coalesce(F.coalesce("n", F.lit(0)) + F.col("weight") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
