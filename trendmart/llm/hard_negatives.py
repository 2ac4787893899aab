"""Hard negatives for contrastive training, by cover trees over all candidates.

For an anchor's closest rows of its own label (its positives) this finds rows of
other labels that score nearly as high. A score is the inner product of vectors
of whole numbers.

Each candidate gets one more component, which gives all the same length. They then
lie on a sphere, where the angle between an anchor and a node's centre, and the
node's covering radius, bound every inner product below the node. Candidates are
dealt to cells around rows of a bounded sample, and a cell to trees of bounded
size. Each level of a tree halves the radius; what no centre covers goes to leaves
of its own. A search takes the most promising nodes first, skips those outside all
of its windows of scores, and verifies leaves exactly. Anchors first look into
their own cell, so that later trees know what they have to beat.

Rows with a null id, label or vector, or with null or non-finite components, take
no part. Of rows that repeat a vec_id one counts, by smallest label, then vector. A
shorter vector counts as filled up with zeros. Equal scores go by vec_id. Scores
must fit 64 bits. With fewer partners than asked for, all return; an empty table
gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.staging import staged

TREE, LEAF, CELLS, BLOCK = 4096, 64, 256, 1024
LEAST, MOST = -(1 << 63), (1 << 63) - 1
REQUEST = "anchor_id long, label long, vector array<long>, lows array<long>, highs array<long>"


class Sphere:
    """Vectors as points of a sphere; ``radius`` is the greatest length of any."""

    def __init__(self, width: int, radius: float):
        self.width, self.radius = width, max(radius, 1.0)

    def matrix(self, vectors: list[list[int]]) -> np.ndarray:
        out = np.zeros((len(vectors), self.width), dtype=np.int64)
        for row, v in zip(out, vectors):
            row[: len(v)] = v
        return out

    def points(self, vectors: np.ndarray) -> np.ndarray:
        flat = vectors / self.radius
        return np.hstack([flat, np.sqrt(np.maximum(0, 1 - (flat**2).sum(1, keepdims=True)))])

    def bounds(self, query: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of the query with points around centres."""
        length = np.linalg.norm(query.astype(float))
        angle = np.arccos(np.clip(centres[:, :-1] @ (query / max(length, 1.0)), -1, 1))
        reach, spare = length * self.radius, 1e-6 * length * self.radius + 1e-6
        least = reach * np.cos(np.minimum(np.pi, angle + radii)) - spare
        return least, reach * np.cos(np.maximum(0, angle - radii)) + spare


class CoverTree:
    """Nodes are rows of (begin, end, centre, first child, last child) and a radius;
    a node's points lie next to each other."""

    def __init__(self, sphere: Sphere, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, nodes=None, radii=None):
        self.sphere, self.ids, self.labels, self.vectors = sphere, ids, labels, vectors
        self.points = sphere.points(vectors)
        if nodes is None:
            order, nodes, radii = self._cover()
            self.ids, self.labels, self.vectors, self.points = ids[order], labels[order], vectors[order], self.points[order]
        self.nodes, self.radii = nodes, radii
        small = float(np.abs(self.vectors).max(initial=0)) ** 2 * self.sphere.width < 2**52
        self.exact = self.vectors.astype(float) if small else self.vectors  # doubles hold small whole numbers

    def _angles(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.arccos(np.clip(self.points[rows] @ self.points[centre], -1, 1))

    def _cover(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order, nodes, radii = np.arange(len(self.ids)), [[0, len(self.ids), 0, 0, 0]], []
        for node in nodes:  # grows while it is walked, level by level
            begin, end, centre = node[:3]
            rows = order[begin:end]
            radii.append(float(self._angles(rows, centre).max()))
            if len(rows) <= LEAF or radii[-1] < 1e-6:
                continue
            node[3] = len(nodes)
            groups, alone = [], []
            while len(rows) and len(alone) < LEAF:
                near = self._angles(rows, rows[0]) <= radii[-1] / 2
                near[0] = True
                if near.sum() > LEAF // 8:
                    groups.append((rows[0], rows[near]))
                else:
                    alone.append(rows[near])
                rows = rows[~near]
            rest = np.concatenate([*alone, rows])
            groups += [(centre, rest[i : i + LEAF]) for i in range(0, len(rest), LEAF)]
            order[begin:end] = np.concatenate([g for _, g in groups])
            for middle, group in groups:
                nodes.append([begin, begin + len(group), middle, 0, 0])
                begin += len(group)
            node[4] = len(nodes)
        table = np.array(nodes, dtype=np.int64)
        table[:, 2] = np.argsort(order)[table[:, 2]]  # where the centre lies now
        return order, table, np.array(radii)

    def best(self, own: int, label: int, query: np.ndarray, lows, highs, same: bool, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores the k highest and their ids, among rows with
        the same label or with another one."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in lows]
        beat, highs = np.array(lows, dtype=float), np.array(highs, dtype=float)
        nodes, upper, lower, taken = np.array([0]), np.array([np.inf]), np.array([-np.inf]), 1
        asked = query.astype(self.exact.dtype)
        while True:
            hopeful = ((upper[:, None] >= beat) & (lower[:, None] <= highs)).any(1)
            nodes, upper, lower = nodes[hopeful], upper[hopeful], lower[hopeful]
            if not len(nodes):
                return found
            first = np.argsort(-upper)
            now, later = nodes[first[:taken]], first[taken:]
            nodes, upper, lower, taken = nodes[later], upper[later], lower[later], taken * 2
            leaf = self.nodes[now, 3] == 0
            if leaf.any():
                rows = np.concatenate([np.arange(b, e) for b, e in self.nodes[now[leaf], :2]])
                rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != own)]
                scores, ids = (self.exact[rows] @ asked).astype(np.int64), self.ids[rows]
                for i, (low, high) in enumerate(zip(lows, highs)):
                    fits = (scores >= max(low, beat[i])) & (scores <= high)
                    if fits.any():
                        s, who = np.append(found[i][0], scores[fits]), np.append(found[i][1], ids[fits])
                        top = np.lexsort((who, -s))[:k]
                        found[i] = s[top], who[top]
                        if len(top) == k:
                            beat[i] = max(beat[i], float(s[top[-1]]))
            if not leaf.all():
                below = np.concatenate([np.arange(b, e) for b, e in self.nodes[now[~leaf], 3:]])
                least, greatest = self.sphere.bounds(query, self.points[self.nodes[below, 2]], self.radii[below])
                nodes, upper, lower = np.append(nodes, below), np.append(upper, greatest), np.append(lower, least)


class CandidateIndex:
    """Cover trees over rows (vec_id, label, vector), written to the shared folder."""

    def __init__(self, rows: DataFrame):
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        n, width, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
        self.sphere = sphere = Sphere(width or 0, (longest or 0.0) ** 0.5)
        # The sample only shapes the cells. It is bounded, whatever the table's size.
        sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(CELLS, n // TREE + 1)).collect()
        self.centres = sphere.points(sphere.matrix([r[0] for r in sample]))
        placed = staged(self._placed(rows), "placed-candidates")
        cells = placed.groupBy("cell").agg(F.max("away"), F.count("*")).collect()  # one row per cell
        self.radii = np.full(len(sample), -np.inf)
        for cell, away, _ in cells:
            self.radii[cell] = away
        self.parts = [0] * len(sample)
        for cell, _, count in cells:
            self.parts[cell] = -(-count // TREE)
        self.trees = staged(self._planted(placed), "candidate-trees")

    def _placed(self, rows: DataFrame) -> DataFrame:
        sphere, centres = self.sphere, self.centres

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                near = np.clip(sphere.points(sphere.matrix(batch["vector"].to_pylist())) @ centres.T, -1, 1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(near.argmax(1).astype(np.int32)), pa.array(np.arccos(near.max(1)))],
                    names=["vec_id", "label", "vector", "cell", "away"],
                )

        return rows.select("vec_id", "label", "vector").mapInArrow(
            place, "vec_id long, label long, vector array<long>, cell int, away double"
        )

    def _part(self, cell: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, self.parts or [0])), cell + 1)

    def _planted(self, placed: DataFrame) -> DataFrame:
        sphere = self.sphere

        def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    rows = batch["rows"][i].values
                    vectors = sphere.matrix(rows.field("vector").to_pylist())
                    tree = CoverTree(sphere, rows.field("vec_id").to_numpy(), rows.field("label").to_numpy(), vectors)
                    parts = [tree.ids, tree.labels, tree.vectors, tree.nodes, tree.radii]
                    yield pa.RecordBatch.from_arrays(
                        [batch["cell"].slice(i, 1), batch["part"].slice(i, 1), *[pa.array([x.tobytes()]) for x in parts]],
                        names=["cell", "part", "ids", "labels", "vectors", "nodes", "radii"],
                    )

        part = F.pmod(F.xxhash64("vec_id"), self._part(F.col("cell"))).cast("int").alias("part")
        grouped = placed.groupBy("cell", part).agg(F.collect_list(F.struct("vec_id", "label", "vector")).alias("rows"))
        return grouped.mapInArrow(
            plant, "cell int, part int, ids binary, labels binary, vectors binary, nodes binary, radii binary"
        )

    def _cells_for(self, requests: DataFrame, own: bool | None) -> DataFrame:
        """Requests with each cell whose bounds meet a window of theirs: only the most
        promising one (``own``), all but that, or all (None)."""
        sphere, centres, radii = self.sphere, self.centres, self.radii

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = []
                lows, highs = batch["lows"].to_pylist(), batch["highs"].to_pylist()
                for query, low, high in zip(sphere.matrix(batch["vector"].to_pylist()), lows, highs):
                    least, greatest = sphere.bounds(query, centres, np.maximum(radii, 0))
                    fits = ((greatest[:, None] >= low) & (least[:, None] <= high)).any(1) & (radii >= 0)
                    nearest = int(np.argmax(np.where(radii >= 0, centres[:, :-1] @ query, -np.inf)))
                    if own is not None:
                        fits = fits & ((np.arange(len(fits)) == nearest) == own)
                    cells.append(np.flatnonzero(fits).tolist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], names=[*batch.schema.names, "cells"])

        chosen = requests.mapInArrow(choose, f"{REQUEST}, cells array<int>")
        return chosen.withColumn("cell", F.explode("cells")).drop("cells")

    def search(self, requests: DataFrame, same: bool, k: int, own: bool | None = None) -> DataFrame:
        """(anchor_id, slot, vec_id, score): per window of each request the k best
        rows of every tree that may hold any."""
        sphere = self.sphere

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    raw = [batch[c][i].as_py() for c in ("ids", "labels", "vectors", "nodes", "radii")]
                    ids, labels, vectors, nodes = (np.frombuffer(x, np.int64) for x in raw[:4])
                    tree = CoverTree(sphere, ids, labels, vectors.reshape(len(ids), -1), nodes.reshape(-1, 5), np.frombuffer(raw[4]))
                    out: list[tuple] = []
                    for r in batch["asked"][i].as_py():
                        query = sphere.matrix([r["vector"]])[0]
                        best = tree.best(r["anchor_id"], r["label"], query, r["lows"], r["highs"], same, k)
                        out += [(r["anchor_id"], slot, v, s) for slot, (scores, who) in enumerate(best) for s, v in zip(scores, who)]
                    columns = zip(*out) if out else [[]] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "slot", "vec_id", "score"])

        sent = self._cells_for(requests, own)
        sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0), self._part(F.col("cell")) - 1)))
        blocks = requests.count() // BLOCK + 1  # decides how finely to deal, never what is compared
        block = F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).alias("block")
        one = F.struct("anchor_id", "label", "vector", "lows", "highs")
        asked = sent.groupBy("cell", "part", block).agg(F.collect_list(one).alias("asked"))
        return asked.join(self.trees, ["cell", "part"]).mapInArrow(look, "anchor_id long, slot long, vec_id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor of (vec_id, embedding, label) and each of its first positives,
    the first rows of other labels that score at least ``least_percent`` of the
    positive's score and no more than it. Components count as floor(scale * x).

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    infinite = float("inf")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("anchor")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row")
    )
    rows = staged(rows.select("vec_id", "anchor", "row.*"), "whole-vectors")
    # Of equal vectors with one label, only so many can be among the first.
    copies = Window.partitionBy("label", "vector").orderBy("vec_id")
    kept = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives + 1, negatives))
    index = CandidateIndex(staged(kept.select("vec_id", "label", "vector"), "candidates"))

    anchors = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    every = anchors.withColumns({"lows": F.array(F.lit(LEAST)), "highs": F.array(F.lit(MOST))})
    near = staged(_first(index.search(every, True, positives, own=True), positives).drop("rank"), "near-positives")
    reached = near.groupBy("anchor_id").agg(F.when(F.count("*") == positives, F.min("score")).alias("reached"))
    known = anchors.join(reached, "anchor_id", "left").select(
        *anchors.columns, F.array(F.coalesce("reached", F.lit(LEAST))).alias("lows"), F.array(F.lit(MOST)).alias("highs")
    )
    found = near.unionByName(index.search(known, True, positives, own=False))
    best = staged(_first(found, positives).select("anchor_id", "rank", "vec_id", "score"), "positives")

    score = F.col("score")
    window = F.struct("rank", F.ceil(score * least_percent / F.lit(100)).cast("long").alias("low"), score.alias("high"))
    windows = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(window)).alias("windows"))
    sought = anchors.join(windows, "anchor_id").select(
        *anchors.columns,
        F.transform("windows", lambda w: w["low"]).alias("lows"),
        F.transform("windows", lambda w: w["high"]).alias("highs"),
    )
    near_misses = _first(index.search(sought, False, negatives), negatives)
    pairs = best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near_misses.join(pairs, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
