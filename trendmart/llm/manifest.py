"""A Merkle manifest of a dataset: one root digest for all rows, a proof for each.

Rows are leaves. The leaves of a branch (a language, say) ascend by key; every run
of ``arity`` neighbours is hashed into a node, level by level, until one is left,
and the branches' last nodes are joined into the root in the same way.

The tree is stored as records from a node's digest to its children's digests,
in segments of several levels: a segment covers up to 1024 neighbouring nodes, so
it is built and searched in one task whatever a branch's size, and each tier of
segments has a thousandth of the rows below it. A proof is found by descending
from the root by the digits of the leaf's rank: at each level the children not
taken are its siblings. Each segment adds a part of the path, and the parts are
put together in reverse, from leaf to root.

Null keys and branches come first. Rows that repeat a key are leaves of their own,
in the order of their digests. An empty table has no proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.staging import staged

SIZE = 32  # bytes of a digest
SEGMENT = 1024  # nodes below one segment, at most


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns' values, each as its length in UTF-8 bytes, a colon
    and its text; a null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def joined_digest(digests: bytes) -> bytes:
    """SHA-256 over digests written one after another as lowercase hex text."""
    return hashlib.sha256(digests.hex().encode()).digest()


class Shape:
    """How a segment's nodes are joined: in runs of ``arity``, over so many levels."""

    def __init__(self, arity: int):
        self.arity = arity
        self.levels = self._above(SEGMENT + 1) - 1
        self.width = arity**self.levels

    def _above(self, nodes: int) -> int:
        levels = 0
        while nodes > 1:
            nodes, levels = -(-nodes // self.arity), levels + 1
        return levels

    def depth(self, nodes: int) -> int:
        """Levels of a segment where its tier has so many nodes: the last tier ends
        when one is left."""
        return min(self.levels, self._above(nodes))

    def siblings(self, children: dict[bytes, bytes], node: bytes, rank: int, depth: int) -> bytes:
        """Descend from a segment's top by the digits of the rank, keeping the
        children not taken; those of the lowest level come first."""
        passed = []
        for level in reversed(range(depth)):
            run = children[node]
            at = rank // self.arity**level % self.arity * SIZE
            node = run[at : at + SIZE]
            passed.append(run[:at] + run[at + SIZE :])
        return b"".join(reversed(passed))


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their rank among those of the same tree, and how many these are.

    Ranges of the order are sorted apart and written; what precedes each is summed.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = staged(dealt.withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    dealt = dealt.withColumn("part", F.shiftright("at", 33))  # the id's upper bits
    runs = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    so_far = F.sum("n").over(tree.orderBy("part"))
    runs = runs.select("tree", "part", (so_far - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return dealt.join(runs, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


class _Tree:
    """The trees over nodes (tree, rank, total, digest), in tiers of segments."""

    def __init__(self, nodes: DataFrame, arity: int):
        self.shape = Shape(arity)
        width = self.shape.width
        self.tiers: list[DataFrame] = []
        while nodes is not None:
            self.tiers.append(staged(self._segments(nodes), "manifest-records"))
            more = self.tiers[-1].where(F.col("total") > width)
            above = F.ceil(F.col("total") / width).alias("total")
            nodes = None if more.isEmpty() else more.select("tree", F.col("block").alias("rank"), above, F.col("top").alias("digest"))
        tops = [t.where(F.col("total") <= width).select("tree", "top") for t in self.tiers]
        self.tops = reduce(DataFrame.unionAll, tops)

    def _block(self) -> Column:
        return F.floor(F.col("rank") / self.shape.width).alias("block")

    def _segments(self, nodes: DataFrame) -> DataFrame:
        """(tree, block, total, top, children): the records of each block of nodes."""
        shape = self.shape

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tops, records = [], []
                for total, level in zip(batch["total"].to_pylist(), batch["digests"].to_pylist()):
                    children: dict[bytes, bytes] = {}
                    for _ in range(shape.depth(total)):
                        runs = [b"".join(level[i : i + shape.arity]) for i in range(0, len(level), shape.arity)]
                        level = [joined_digest(run) for run in runs]
                        children.update(zip(level, runs))
                    tops.append(level[0])
                    records.append(list(children.items()))
                yield pa.RecordBatch.from_arrays(
                    [batch["tree"], batch["block"], batch["total"], pa.array(tops, pa.binary()),
                     pa.array(records, pa.map_(pa.binary(), pa.binary()))],
                    names=["tree", "block", "total", "top", "children"],
                )

        in_order = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        grouped = nodes.groupBy("tree", self._block()).agg(
            F.first("total").alias("total"), F.transform(in_order, lambda n: n["digest"]).alias("digests")
        )
        return grouped.mapInArrow(build, "tree string, block long, total long, top binary, children map<binary,binary>")

    def paths(self, leaves: DataFrame) -> DataFrame:
        """The requested leaves (tree, rank and other columns) with ``path``, their
        siblings from the lowest level to the top."""
        found = None
        for tier in reversed(range(len(self.tiers))):
            asked = leaves
            if tier:
                asked = leaves.select("tree", F.floor(F.col("rank") / self.shape.width**tier).alias("rank")).distinct()
            found = self._descend(self.tiers[tier], found, asked)
        return found

    def _descend(self, segments: DataFrame, above: DataFrame | None, asked: DataFrame) -> DataFrame:
        shape, carried = self.shape, [c for c in asked.columns if c != "tree"]

        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                flat, of, paths = batch["asked"].flatten(), [], []
                ranks, sizes = flat.field("rank").to_pylist(), pc.list_value_length(batch["asked"]).to_pylist()
                at = 0
                for i, size in enumerate(sizes):
                    children, top = dict(batch["children"][i].as_py()), batch["top"][i].as_py()
                    depth, rest = shape.depth(batch["total"][i].as_py()), batch["above"][i].as_py()
                    paths += [shape.siblings(children, top, r, depth) + rest for r in ranks[at : at + size]]
                    of += [i] * size
                    at += size
                yield pa.RecordBatch.from_arrays(
                    [batch["tree"].take(pa.array(of, pa.int32())), *[flat.field(c) for c in carried], pa.array(paths, pa.binary())],
                    names=["tree", *carried, "path"],
                )

        groups = asked.groupBy("tree", self._block()).agg(F.collect_list(F.struct(*carried)).alias("asked"))
        if above is None:
            segments = segments.withColumn("above", F.lit(b""))
        else:
            above = above.select("tree", F.col("rank").alias("block"), F.col("path").alias("above"))
            segments = segments.join(above, ["tree", "block"], "left").withColumn("above", F.coalesce("above", F.lit(b"")))
        kinds = ", ".join(f"`{c}` {kind}" for c, kind in asked.dtypes if c != "tree")
        return groups.join(segments, ["tree", "block"]).mapInArrow(walk, f"tree string, {kinds}, path binary")


def prove_rows(rows: DataFrame, key: str, branch: str, arity: int = 2) -> DataFrame:
    """A proof for every row of (key, branch, leaf and other columns), ``leaf``
    being its digest: the row with ``subroot`` (its branch's last node), ``root``,
    ``proof`` (its siblings' digests, leaf to root), and the ``places`` (rank and
    number of nodes, in the branch and among branches) that folding needs. Columns of
    these names are replaced."""
    named = F.coalesce(F.concat(F.lit("="), F.col(branch).cast("string")), F.lit("-"))  # keeps the order, nulls first
    given = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    leaves = _ranked(rows.select(named.alias("tree"), F.col(key).alias("key"), F.col("leaf").alias("digest"), given), "key", "digest")
    branches = _Tree(leaves, arity)
    subroots = branches.tops.select(F.lit("").alias("tree"), F.col("tree").alias("branch"), F.col("top").alias("digest"))
    subroots = _ranked(subroots, "branch")
    crown = _Tree(subroots, arity)
    tops = crown.paths(subroots).join(crown.tops, "tree").select(
        F.col("branch").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"),
        F.col("path").alias("rest"), F.struct("rank", "total").alias("place"),
    )
    paths = branches.paths(leaves.select("tree", "rank", "total", "row"))
    return paths.join(staged(tops, "manifest-branches"), "tree").select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof", "places")], "subroot", "root", F.concat("path", "rest").alias("proof"),
        F.array(F.struct("rank", "total"), "place").alias("places"),
    )


def folded_root(leaf: str, proof: str = "proof", places: str = "places", arity: int = 2) -> Column:
    """The root that a leaf's digest gives when hashed with the siblings of a proof;
    it equals the dataset's root only if the leaf is the one that was proven."""

    @F.pandas_udf("binary")
    def fold(leaves: pd.Series, proofs: pd.Series, where: pd.Series) -> pd.Series:
        out = []
        for digest, siblings, steps in zip(leaves, proofs, where):
            at = 0
            for step in steps:
                rank, total = step["rank"], step["total"]
                while total > 1:
                    start = rank - rank % arity
                    own, end = at + SIZE * (rank - start), at + SIZE * (min(arity, total - start) - 1)
                    digest = joined_digest(siblings[at:own] + digest + siblings[own:end])
                    at, rank, total = end, rank // arity, -(-total // arity)
            out.append(digest)
        return pd.Series(out, dtype=object)

    return fold(leaf, proof, places)
