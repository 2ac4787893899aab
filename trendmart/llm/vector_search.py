"""Nearest neighbours by vantage-point trees over shards of the vectors.

Rows are dealt into shards of bounded size. Each shard's tree splits its vectors
by their distance to a vantage point, and a block of queries walks it together.
A branch is skipped when the triangle inequality shows that it holds nothing
nearer than what a query has; ``factor`` below one skips more and may miss some,
and one restores exact search.

Vectors that are null, zero or hold null or non-finite components take no part.
Equal distances go by vec_id. With fewer candidates than asked for, all return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.embedding_dedup import usable

SHARD, QUERY_BLOCK, LEAF = 4096, 256, 64
QUERIES = 64 * QUERY_BLOCK  # most queries that meet a shard in one task


class VantageTree:
    """A tree over vectors; leaves hold up to 64 of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        point = self.vectors[rows[len(rows) // 2]]
        far = distances(point[None], self.vectors[rows])[0]
        radius = float(np.median(far))
        inside = far <= radius
        if inside.all():  # too many equal distances to split by
            return rows
        return point, radius, self._build(rows[inside]), self._build(rows[~inside])

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        """For each query the distances and ids of the k nearest, nearest first."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def look(rows: np.ndarray, who: np.ndarray) -> None:
            for at in range(0, len(rows), LEAF):
                part = rows[at : at + LEAF]
                away = distances(queries[who], self.vectors[part])
                ids = np.broadcast_to(self.ids[part], away.shape)
                away[ids == query_ids[who, None]] = np.inf
                away, ids = np.hstack([best[who], away]), np.hstack([found[who], ids])
                order = np.lexsort((ids, away))[:, :k]
                best[who], found[who] = np.take_along_axis(away, order, 1), np.take_along_axis(ids, order, 1)

        def walk(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                look(node, who)
                return
            point, radius, inner, outer = node
            past = distances(queries[who], point[None])[:, 0] - radius  # over 0: outside
            walk(inner, who[past <= 0])
            walk(outer, who[past > 0])
            reach = factor * best[who, -1] * (1 + 1e-9)
            walk(inner, who[(past > 0) & (past <= reach)])
            walk(outer, who[(past <= 0) & (-past <= reach)])

        walk(self.root, np.arange(len(queries)))
        return best, found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b) ** 2).sum(2))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The k nearest other rows of (vec_id, embedding) for each row that is a
    query: query_id, rank, vec_id and score, their Euclidean distance."""
    fine = vectors.where(usable(F.col("embedding")))
    # Counts decide how finely to deal, never what is compared.
    total, asked = fine.agg(F.count("*"), F.count_if(is_query)).first()
    n_shards, n_blocks = total // SHARD + 1, asked // QUERIES + 1

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    pair = ["shard", "block"]
    shards = fine.select("vec_id", "embedding", part(n_shards).alias("shard"), every(n_blocks).alias("block"))
    blocks = fine.where(is_query).select("vec_id", "embedding", every(n_shards).alias("shard"), part(n_blocks).alias("block"))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        if shard.num_rows and block.num_rows:
            tree = VantageTree(*_arrays(shard))
            for at in range(0, block.num_rows, QUERY_BLOCK):
                ids, queries = _arrays(block.slice(at, QUERY_BLOCK))
                best, found = tree.nearest(ids, queries, k, factor)
                real = np.isfinite(best)
                for column, values in zip(out, (np.repeat(ids, real.sum(1)), found[real], best[real])):
                    column.append(values)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))

    # Each vector crosses to Python once per shard and block, never once per query.
    found = shards.groupBy(*pair).cogroup(blocks.groupBy(*pair)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = rows["vec_id"].to_numpy()
    vectors = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, vectors.reshape(len(ids), -1).astype(np.float64)
