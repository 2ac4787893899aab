"""Proofs of a dataset's rows against a tree built step by step."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from trendmart.llm import manifest

COLUMNS = "doc_id long, lang string, text string, root string"


def text_digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(level, arity):
    """The last node of a tree, and each leaf's siblings from the lowest level up."""
    places, siblings = list(range(len(level))), [""] * len(level)
    while len(level) > 1:
        for leaf, at in enumerate(places):
            start = at - at % arity
            siblings[leaf] += "".join(d for i, d in enumerate(level[start : start + arity], start) if i != at)
            places[leaf] = at // arity
        level = [text_digest("".join(level[i : i + arity])) for i in range(0, len(level), arity)]
    return level[0], siblings


def proofs(spark, rows, arity=2):
    docs = spark.createDataFrame(rows, COLUMNS)
    leaves = docs.withColumn("leaf", manifest.row_digest("doc_id", "lang", "text"))
    return manifest.prove_rows(leaves, "doc_id", "lang", arity)


@pytest.mark.parametrize("arity, segment", [(2, 1024), (2, 4), (3, 9)])
def test_proofs_equal_a_tree_built_step_by_step(spark, monkeypatch, arity, segment):
    monkeypatch.setattr(manifest, "SEGMENT", segment)  # small segments make several tiers
    rows = [(i, "en" if i % 5 else "de", f"text {i}", "own") for i in range(60)]
    rows += [(7, None, None, None), (None, None, "", None), (3, "é", "x" * 100_000, None), (3, "z", "ß", None), (3, "z", "ß", None)]
    branches = {}
    for doc_id, lang, text, _ in rows:
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)]
        branches.setdefault(lang, []).append((doc_id is not None, doc_id or 0, text_digest("".join(parts))))
    names = sorted(branches, key=lambda n: (n is not None, (n or "").encode()))
    below = {n: tree([d for *_, d in sorted(branches[n])], arity) for n in names}
    root, above = tree([below[n][0] for n in names], arity)
    expected = sorted(
        (leaf, below[n][0], root, siblings + rest)
        for n, rest in zip(names, above)
        for (*_, leaf), siblings in zip(sorted(branches[n]), below[n][1])
    )
    found = proofs(spark, rows, arity).withColumn("folded", manifest.folded_root("leaf", arity=arity)).collect()
    assert sorted((r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.proof.hex()) for r in found) == expected
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    found = proofs(spark, [(i, "en", str(i), None) for i in range(5)])
    changed = found.withColumn("other", manifest.row_digest("doc_id", "lang", F.lit("changed")))
    assert changed.where(manifest.folded_root("other") == F.col("root")).count() == 0


def test_one_row_is_its_own_root_and_no_rows_have_no_proofs(spark):
    (only,) = proofs(spark, [(1, "en", "a", None)]).collect()
    assert only.leaf == only.subroot == only.root and only.proof == b""
    assert proofs(spark, []).collect() == []
