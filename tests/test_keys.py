"""Dense surrogate keys equal the global row number in byte order, whatever
the partitioning."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trendmart.operators.keys import dense_keys
from trendmart.operators.star import extend_dimension


def _utf8_sorted(values):
    return sorted(values, key=lambda s: s.encode("utf-8"))


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_keys_are_row_numbers_in_byte_order(spark, tmp_path, partitions):
    rng = random.Random(7)
    alphabet = "aZ #?é日本🎵 \t"
    values = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(3000)}
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(7)
    keyed = dense_keys(df, ["name"], "k", str(tmp_path / "m"), partitions=partitions).collect()
    got = [r["name"] for r in sorted(keyed, key=lambda r: r["k"])]
    assert [r["k"] for r in sorted(keyed, key=lambda r: r["k"])] == list(range(1, len(values) + 1))
    assert got == _utf8_sorted(values)


@settings(max_examples=8, deadline=None)
@given(st.sets(st.tuples(st.sampled_from(["#NAME?", "a", "b", "Zz"]), st.text(max_size=4)), min_size=1, max_size=40))
def test_two_column_keys(spark, tmp_path_factory, pairs):
    df = spark.createDataFrame(list(pairs), "video_id string, video_title string")
    keyed = dense_keys(df, ["video_id", "video_title"], "video_key", str(tmp_path_factory.mktemp("k") / "m"), partitions=3)
    order = sorted(pairs, key=lambda p: (p[0].encode(), p[1].encode()))
    assert [(r["video_id"], r["video_title"]) for r in keyed.orderBy("video_key").collect()] == order


def test_extension_keeps_existing_keys(spark, tmp_path):
    existing = spark.createDataFrame([(1, "b"), (2, "d")], "channel_key long, channel_title string")
    members = spark.createDataFrame([("a",), ("b",), ("e",), ("d",), ("c",)], "channel_title string")
    out = sorted(tuple(r) for r in extend_dimension(existing, members, "channel_dim", str(tmp_path)).collect())
    assert out == [(1, "b", False), (2, "d", False), (3, "a", True), (4, "c", True), (5, "e", True)]


def test_single_task_path_equals_parallel_path(spark, tmp_path):
    rng = random.Random(11)
    values = {"".join(rng.choice("abcXYZ日🎵") for _ in range(5)) for _ in range(500)}
    df = spark.createDataFrame([(v,) for v in values], "name string")
    small = dense_keys(df, ["name"], "k", str(tmp_path / "a")).collect()
    big = dense_keys(df, ["name"], "k", str(tmp_path / "b"), partitions=5).collect()
    assert sorted(tuple(r) for r in small) == sorted(tuple(r) for r in big)
