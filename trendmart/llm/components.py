"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.llm.staging import staged


def _directed(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.where("a <> b").distinct()


def component_ids(edges: DataFrame) -> DataFrame:
    """Per node of the links (a, b) that is not the smallest of its component:
    ``node`` and ``component_id``, that smallest node.

    Every round hangs the larger neighbours of each node on its smallest one, then
    the smaller neighbours, until only stars are left; the rounds grow with the
    logarithm of the graph. A round's links are written to the shared folder.
    Minima are written before they are joined back: only then can Spark split the
    links of a node with very many neighbours over tasks.
    """
    links, before = staged(_directed(edges), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = staged(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "minima")
        large = _directed(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = staged(large, "links")
        least = staged(large.groupBy("a").agg(F.min("b").alias("m")), "minima")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = staged(_directed(small.unionAll(least.select("a", F.col("m").alias("b")))), "links")


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per node 0..n-1 the least node that the links, given both ways, lead to."""
    place = np.arange(n)
    while True:
        least = place.copy()
        np.minimum.at(least, a, place[b])
        least = least[least]
        if (least == place).all():
            return place
        place = least
