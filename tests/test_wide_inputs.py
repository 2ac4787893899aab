"""Inputs wider or longer than usual: many columns, regions and titles. All rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendmart.functions.fields import csv_fields, digits_to_int, parse_trending_day, utc_publish_date
from trendmart.operators.star import TITLES_PER_BLOCK, fan_out_to_titles
from trendmart.operators.videos import region_overlap
from trendmart.sinks.csv import read_parts_by_header


def test_staged_parts_may_have_any_number_of_columns(spark, tmp_path):
    names = [f"c{i}" for i in range(90)]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(map(str, range(90))) + "\n")
    (tmp_path / "narrow.csv").write_text('c89\n"two\nlines"\n')
    rows = read_parts_by_header(spark, str(tmp_path), T.StructType.fromDDL("c89 string, c1 int")).collect()
    assert sorted(map(tuple, rows)) == [("89", 1), ("two\nlines", None)]


def test_csv_fields_keep_empty_text_apart_from_nothing(spark):
    rows = spark.createDataFrame([(' a ,"",, "x""y" ',), ("",)], "r string").select(csv_fields(F.col("r"))).collect()
    assert [r[0] for r in rows] == [["a ", "", None, 'x"y'], [None]]


def test_a_trailing_line_end_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("10\n", "17.14.11\n", "2017-11-13T17:13:01.000Z\n")], "a string, b string, c string")
    assert tuple(row.select(digits_to_int("a"), parse_trending_day("b"), utc_publish_date("c")).first()) == (None,) * 3


def test_any_number_of_regions_overlap(spark):
    rows = [("v", f"r{i:03}") for i in range(70)] + [("w", "r000"), ("w", "r069"), ("w", "r069"), ("u", "r070")]
    pairs = {(r.region_a, r.region_b): r.shared_videos for r in region_overlap(spark.createDataFrame(rows, "video_id string, region string")).collect()}
    assert len(pairs) == 71 * 70 // 2
    assert (pairs["r000", "r069"], pairs["r000", "r001"], pairs["r000", "r070"]) == (2, 1, 0)


def test_an_id_of_many_titles_is_fanned_out_by_several_tasks(spark):
    n = 5 * TITLES_PER_BLOCK
    groups = spark.createDataFrame([("junk", g) for g in range(20)] + [("one", 99)], "video_id string, g int")
    titles = spark.range(n).select(F.lit("junk").alias("video_id"), F.concat(F.lit("t"), "id").alias("title"))
    titles = titles.unionAll(spark.createDataFrame([("one", "t")], titles.schema))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        fanned = fan_out_to_titles(groups, titles, "title").withColumn("task", F.spark_partition_id())
        counts = fanned.groupBy("video_id").agg(F.count("*"), F.count_distinct("g", "title"), F.count_distinct("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    junk, one = sorted(counts)
    assert tuple(one)[:3] == ("one", 1, 1)
    assert tuple(junk)[:3] == ("junk", 20 * n, 20 * n) and junk[3] > 1


def test_daily_volume_counts_rows_in_any_order_of_arrival(spark, tmp_path):
    from trendmart.schemas import RAW_SNAPSHOT
    from trendmart.streaming.snapshots import daily_volume, start_daily_volume_stream

    documents = spark.createDataFrame(
        [("US", [("1", ("Music",))])], "region string, items array<struct<id string, snippet struct<title string>>>"
    )

    def row(video, day, ingested):
        known = {
            "video_id": video, "trending_date": f"18.{day:02}.01", "title": "t", "channel_title": "c", "category_id": 1,
            "publish_time": "2018-01-01T00:00:00.000Z", "views": 1, "likes": 1, "dislikes": 1, "comment_count": 1,
            "region": "US", "source_file": "f", "ingested_at": dt.datetime(2018, 1, ingested, 12),
        }
        return tuple(known.get(f.name) for f in RAW_SNAPSHOT.fields)

    landing = str(tmp_path / "landing")
    for batch in ([row("a", 20, 21)], [row("b", 2, 3), row("a", 2, 3)], [row("a", 2, 4), row("c", 2, 28)]):
        spark.createDataFrame(batch, RAW_SNAPSHOT).coalesce(1).write.mode("append").parquet(landing)
        paths = [str(tmp_path / "table"), str(tmp_path / "progress")]
        start_daily_volume_stream(spark, landing, documents, *paths, max_files_per_trigger=1).awaitTermination()
    got = {r.trending_date.day: (r.videos, r.late_rows) for r in daily_volume(spark, paths[0]).collect()}
    assert got == {20: (1, 0), 2: (2, 1)}
