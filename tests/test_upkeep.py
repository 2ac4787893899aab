"""Compaction: rows stay, only crowded partitions are rewritten, a stop loses nothing."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sql_checks import tables_dir

from trendmart.plans import upkeep
from trendmart.session import Steps, new_run
from trendmart.sources import snapshot_table


def files_of(spark, name):
    rows = spark.read.table(name).select("_metadata.file_path", "_metadata.file_modification_time")
    return set(map(tuple, rows.distinct().collect()))


def test_compaction_changes_files_only(spark, monkeypatch):
    run = new_run(spark, "test_compaction")
    name = upkeep.load_by_month(spark, tables_dir("odd"), run)
    rows, files = Counter(map(tuple, spark.read.table(name).collect())), files_of(spark, name)
    counts = {r[:3]: r[3:] for r in map(tuple, snapshot_table.file_counts(spark, name).collect())}
    whole, limit = Steps.replace, 40

    def stopped_in_the_middle(self, step, recorded, write):
        """Half of the partitions are replaced, then the job ends."""

        def half(frame):
            write(frame.where(F.col("month") % 2 == 0))
            raise KeyboardInterrupt

        whole(self, step, recorded, half)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Steps, "replace", stopped_in_the_middle)
        upkeep.compact(spark, name, run.sub("compaction"), rows_per_file=limit)
    report = upkeep.compact(spark, name, run.sub("compaction"), rows_per_file=limit).collect()

    assert Counter(map(tuple, spark.read.table(name).collect())) == rows
    assert {tuple(r)[:3]: (r.row_count, r.files_before) for r in report} == counts
    crowded = {k for k, (n, f) in counts.items() if f > 1 + n // limit}
    assert crowded and crowded != set(counts)
    for r in report:
        assert r.files_after <= min(r.files_before, 1 + r.row_count // limit)
    now = files_of(spark, name)
    assert len(files & now) == sum(f for k, (_, f) in counts.items() if k not in crowded)

    upkeep.compact(spark, name, run.sub("again"), rows_per_file=limit)
    assert files_of(spark, name) == now
