"""A quality classifier on random-indexing word vectors.

Words (runs of letters, digits or signs) fall into a fixed number of buckets,
each with a sparse random index vector. One pass over the whole corpus adds up
the index vectors around every word; a document is the mean of its words'
context vectors, with its length and variety of words. A two-layer network,
trained in numpy on a bounded sample of labelled documents, scores it, and a
temperature fitted on labelled rows left out of training calibrates the score.

Null and empty texts get the score that the network gives no words. Rows that
repeat a doc_id are scored one by one. Labels that are null, or of documents
that do not exist, are not used; without labels of both kinds every score is the
labelled share of good documents, or a half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.llm.staging import staged
from trendmart.llm.word_hashes import RUNS, hash_words

BUCKETS, WIDTH, REACH = 8192, 32, 2
FEATURES = WIDTH + 2
_RNG = np.random.default_rng(5)
_PLACES = _RNG.integers(0, WIDTH, (BUCKETS, 2))
_SIGNS = _RNG.choice([-1, 1], (BUCKETS, 2))


def _buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    hashes, starts = hash_words(texts, RUNS)
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), starts


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of all word buckets, over every document of the corpus.
    Tasks add up their own texts, so what meets in the shuffle, and the table
    that comes back, are bounded by the number of buckets."""
    columns = [f"v{i}" for i in range(WIDTH)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * WIDTH)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                words, starts = _buckets(batch.slice(at, 256)[0].to_pylist())
                text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                for reach in range(REACH + 1):
                    near = text[reach:] == text[: len(text) - reach]
                    left, right = words[: len(words) - reach][near], words[reach:][near]
                    for a, b in ((left, right), (right, left))[: 1 + (reach > 0)]:
                        for k in range(2):
                            total += np.bincount(
                                a * WIDTH + _PLACES[b, k], weights=_SIGNS[b, k], minlength=len(total)
                            )
        total = total.reshape(BUCKETS, WIDTH).astype(np.int64)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(total[used, i]) for i in range(WIDTH))], names=["bucket", *columns]
        )

    schema = "bucket long, " + ", ".join(f"{c} long" for c in columns)
    added = docs.select("text").mapInArrow(sums, schema).groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns))
    table = np.zeros((BUCKETS, WIDTH))
    for row in added.toPandas().to_numpy():
        table[int(row[0])] = row[1:]
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_features(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Per document the mean vector of its words, its length and word variety."""

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                words, starts = _buckets(part[1].to_pylist())
                out = np.zeros((part.num_rows, FEATURES), dtype=np.float32)
                for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
                    if b > a:
                        used, times = np.unique(words[a:b], return_counts=True)
                        out[i, :WIDTH] = times @ vectors[used] / (b - a)
                        out[i, WIDTH:] = np.log1p(b - a) / 10, len(used) / (b - a) ** 0.8
                flat = pa.array(out.ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, FEATURES, dtype=np.int32)), flat)
                yield pa.RecordBatch.from_arrays([part[0], lists], names=["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(pool, "doc_id long, features array<float>")


@dataclass
class Network:
    """Two layers of weights, the features' scale, and the temperature."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0
    constant: float | None = None

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.spread @ w1 + b1) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(x), self.constant)
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 600) -> Network:
    """Fit the network on three quarters of the rows (full-batch Adam), and the
    temperature on the rest."""
    if len(np.unique(y)) < 2 or len(y) < 8:
        return Network(None, None, [], constant=float(y.mean()) if len(y) else 0.5)
    rng = np.random.default_rng(3)
    aside = np.arange(len(y)) % 4 == 3
    net = Network(x.mean(0), x.std(0) + 1e-3, [
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, hidden**-0.5, hidden), np.zeros(1),
    ])
    fit, goal = (x[~aside] - net.mean) / net.spread, y[~aside]
    first, second = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = net.layers
        inner = np.tanh(fit @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -40, 40))) - goal) / len(goal)
        back = np.outer(error, w2) * (1 - inner**2)
        slopes = [fit.T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
        for p, g, m, v in zip(net.layers, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    logits, sign = net.logits(x[aside]), 2 * y[aside] - 1
    heats = np.geomspace(0.3, 10, 60)
    net.temperature = float(heats[np.argmin([np.logaddexp(0, -sign * logits / t).sum() for t in heats])])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000) -> DataFrame:
    """Score every document of (doc_id, text) from 0 to 1, learning from
    ``labels`` (doc_id, quality 0 or 1): at most ``max_labelled`` of them, taken
    by a hash of doc_id. The corpus itself is read whole."""
    features = staged(document_features(docs, word_vectors(docs)), "quality-features")
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = (
        features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).toPandas()
    )
    x = np.array(sample["features"].tolist(), dtype=np.float64).reshape(-1, FEATURES)
    net = train(x, sample["quality"].to_numpy(dtype=np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch[1].flatten().to_numpy().reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(net.scores(x))], names=["doc_id", "score"])

    return features.mapInArrow(score, "doc_id long, score double")
