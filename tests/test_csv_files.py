"""Staged CSV comes in files that a task can read whole."""

from __future__ import annotations

from pyspark.sql import types as T

from trendmart.sinks import csv


def test_files_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    rows = spark.range(25).selectExpr("id", "concat('line\n', id) AS text").coalesce(1)
    csv.write_csv(rows, str(tmp_path / "staged"))
    assert len(list((tmp_path / "staged").glob("*.csv"))) == 3
    back = csv.read_staged_parts(spark, str(tmp_path / "staged"), rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_columns_of_a_part_are_looked_up_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,x\n")
    (tmp_path / "b.csv").write_text("a\n\"\"\n")
    rows = csv.read_parts_by_header(spark, str(tmp_path), T.StructType.fromDDL("a string, b int"))
    assert sorted(map(tuple, rows.collect())) == [("", None), ("x", 1)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "array_position" not in plan.split("Join")[0]
    assert "array_position" in plan.split("Join")[1]
