"""Joins of the star keep large tables out of broadcasts."""

from __future__ import annotations

from trendmart.operators import star as star_ops
from trendmart.schemas import STAR_TABLES


def test_a_fact_that_is_small_on_disk_is_not_broadcast(spark, tmp_path):
    star = {}
    for t in STAR_TABLES:
        spark.createDataFrame([], t.schema).write.parquet(str(tmp_path / t.name))
        star[t.name] = spark.read.parquet(str(tmp_path / t.name))
    plan = star_ops.resolve_natural_keys(star)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [video_key" in plan and "BuildLeft" not in plan
