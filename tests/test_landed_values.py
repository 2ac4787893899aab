"""Values that pass through CSV: inferred types of landed files, partitioned exports."""

from __future__ import annotations

from collections import Counter

from sql_checks import tables_dir

from trendmart.plans import refresh
from trendmart.schemas import SNAPSHOT, SNAPSHOT_COLUMNS, SNAPSHOT_PARTITIONS
from trendmart.sinks import csv


def test_partitioned_export_keeps_every_value(spark, tmp_path):
    rows = refresh.snapshots_from_root(spark, tables_dir("odd"))
    csv.write_csv(rows, str(tmp_path / "export"), list(SNAPSHOT_PARTITIONS))
    back = csv.read_partitioned_csv(spark, str(tmp_path / "export"), SNAPSHOT)
    assert Counter(map(tuple, back.select(*SNAPSHOT_COLUMNS).collect())) == Counter(map(tuple, rows.select(*SNAPSHOT_COLUMNS).collect()))
