"""Publishing: the rule check guards every load; staged and direct agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sql_checks import tables_dir
from trendmart.operators.constraints import ConstraintViolation, check_constraints, referential_integrity
from trendmart.plans import refresh
from trendmart.session import new_run
from trendmart.sinks.warehouse import CatalogWarehouse


@pytest.fixture(scope="module")
def star(spark):
    return refresh.star_from_root(spark, tables_dir("odd"), new_run(spark, "test_star"))


def test_clean_star_has_no_violations(star):
    assert all(r["violations"] == 0 for r in check_constraints(star).collect())
    assert all(r["orphan_fact_rows"] == 0 and r["unused_members"] == 0 for r in referential_integrity(star).collect())


def test_planted_violation_stops_the_load(spark, star):
    bad = dict(star)
    dup = star["channel_dim"].limit(1)
    bad["channel_dim"] = star["channel_dim"].unionByName(dup)
    long_title = star["video_dim"].limit(1).withColumn("video_title", F.lit("x" * 256)).withColumn("video_key", F.lit(-1).cast("bigint"))
    bad["video_dim"] = star["video_dim"].unionByName(long_title)
    report = {(r["table_name"], r["rule"]): r["violations"] for r in check_constraints(bad).collect()}
    assert report[("channel_dim", "primary_key")] == 2
    assert report[("video_dim", "max_length_255")] == 1
    run = new_run(spark, "test_planted")
    warehouse = CatalogWarehouse(spark, f"{run.database}_dw", run.sub("dw"))
    with pytest.raises(ConstraintViolation):
        warehouse.publish(bad)
    assert not any(warehouse.exists(t) for t in ("video_dim", "video_fact"))


def test_existing_table_is_left_alone(spark, star):
    run = new_run(spark, "test_existing")
    warehouse = CatalogWarehouse(spark, f"{run.database}_dw", run.sub("dw"))
    warehouse.create_tables()
    warehouse.replace("video_dim", star["video_dim"])
    before = warehouse.read("video_dim").count()
    assert warehouse.create_tables() == []
    assert warehouse.read("video_dim").count() == before
    cols = {(r["table_name"], r["column_name"]): r for r in warehouse.describe().collect()}
    assert cols[("video_fact", "video_key")]["in_primary_key"] and not cols[("video_fact", "views")]["in_primary_key"]
    assert all(not r["nullable"] for r in cols.values())
    assert {r["data_type"] for r in cols.values()} == {"BIGINT", "INT", "STRING", "DATE"}


def test_staged_and_direct_agree(spark):
    rows = refresh.staged_vs_direct_agreement(spark, tables_dir("odd")).collect()
    assert len(rows) == 6 and all(r["only_staged"] == 0 and r["only_direct"] == 0 for r in rows)
