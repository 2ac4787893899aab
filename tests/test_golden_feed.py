"""A hand-made feed whose every row exercises one cleansing or star rule."""

from __future__ import annotations

import datetime as dt

import pytest

from trendmart.operators import cleanse, ranking
from trendmart.operators import star as star_ops
from trendmart.schemas import RAW_SNAPSHOT

D = dt.date
INGESTED = dt.datetime(2018, 1, 1)

# Made-up feed for the test: (region, video_id, trending_date, title, channel,
# category_id, publish_time, views, likes, dislikes, comments, purpose).
FEED = [
    ("US", "a", "17.14.11", "Alpha", "Ch1", 10, "2017-11-13T17:13:01.000Z", 100, 10, 1, 5, ""),
    ("US", "a", "17.15.11", "Alpha  ", "Ch1", 10, "2017-11-13T17:13:01.000Z", 250, 8, 2, 7, "padded title; likes fall"),
    ("US", "a", "17.16.11", "Alpha v2", "Ch1", 10, "2017-11-13T17:13:01.000Z", 300, 9, 2, 6, "retitled"),
    ("US", "b", "18.02.01", 'Say "hi", 日本', "Ch2", 23, "2017-12-31T23:30:00.000Z", 50, 5, 0, 1, "quotes\nyear boundary"),
    ("US", "c", "18.01.02", "NA", "Ch2", 34, "2018-01-30T08:00:00.000Z", 70, 7, 3, 2, "title NA; second Comedy id"),
    ("US", "d", "17.14.11", "Delta", "Ch3", 29, "2017-11-13T00:00:00.000Z", 10, 1, 0, 0, "category known in US"),
    ("US", "e", "17.14.11", "Echo", None, 10, "2017-11-13T00:00:00.000Z", 10, 1, 0, 0, "dropped: no channel"),
    ("US", "f", "18.31.02", "Foxtrot", "Ch1", 10, "2017-11-13T00:00:00.000Z", 10, 1, 0, 0, "dropped: 31 February"),
    ("CA", "d", "17.14.11", "Delta", "Ch3", 29, "2017-11-13T00:00:00.000Z", 10, 1, 0, 0, "dropped: unknown in CA"),
    ("CA", "a", "17.15.11", "Alpha", "Ch1", 10, "2017-11-13T17:13:01.000Z", 250, 8, 2, 7, "duplicate"),
    ("CA", "a", "17.15.11", "Alpha", "Ch1", 10, "2017-11-13T17:13:01.000Z", 250, 8, 2, 7, "duplicate"),
]

ITEMS = [("10", "Music"), ("23", "Comedy"), ("34", "Comedy"), ("x", "Bad id")]


def _docs(spark):
    def item(i, t):
        return {"kind": "k", "etag": "e", "id": i, "snippet": {"channelId": "c", "title": t, "assignable": True}}

    rows = [
        ("US", "list", "e1", [item(i, t) for i, t in ITEMS + [("29", "Nonprofits")]]),
        ("CA", "list", "e2", [item(i, t) for i, t in ITEMS]),
    ]
    return spark.createDataFrame(
        rows,
        "region string, kind string, etag string, items array<struct<kind:string,etag:string,id:string,"
        "snippet:struct<channelId:string,title:string,assignable:boolean>>>",
    )


def _raw(spark):
    rows = []
    for region, vid, td, title, ch, cat, pub, v, l, d, c, desc in FEED:
        rows.append(
            (vid, td, title, ch, cat, pub, None, v, l, d, c, None, False, False, False, desc, region,
             f"raw/{region}/f.csv", INGESTED)
        )
    return spark.createDataFrame(rows, RAW_SNAPSHOT)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    snapshots = cleanse.cleanse(_raw(spark), _docs(spark))
    folder = str(tmp_path_factory.mktemp("star"))
    return snapshots, star_ops.build_star(snapshots, folder)


def test_cleansed_rows_and_partitions(golden):
    snapshots, _ = golden
    rows = snapshots.collect()
    assert len(rows) == 8
    parts = {(r["region"], r["year"], r["month"]) for r in rows}
    assert parts == {("CA", 2017, 11), ("US", 2017, 11), ("US", 2017, 12), ("US", 2018, 1)}
    assert sorted({r["title"] for r in rows if r["video_id"] == "a"}) == ["Alpha", "Alpha v2"]


def test_dimensions(golden):
    _, star = golden
    assert sorted(tuple(r) for r in star["video_dim"].collect()) == [
        (1, "a", "Alpha"), (2, "a", "Alpha v2"), (3, "b", 'Say "hi", 日本'), (4, "c", "NA"), (5, "d", "Delta")]
    assert sorted(tuple(r) for r in star["category_dim"].collect()) == [(1, "Comedy"), (2, "Music"), (3, "Nonprofits")]
    assert sorted(tuple(r) for r in star["channel_dim"].collect()) == [(1, "Ch1"), (2, "Ch2"), (3, "Ch3")]
    assert sorted(tuple(r) for r in star["region_dim"].collect()) == [(1, "CA"), (2, "US")]
    assert sorted(r["publish_time_key"] for r in star["date_dim"].collect()) == [20171113, 20171231, 20180130]


def test_fact_with_retitle_fan_out(golden):
    _, star = golden
    got = sorted(tuple(r) for r in star["video_fact"].collect())
    assert got == [
        (1, 2, 1, 20171113, 1, 250, 8, 2, 7, D(2017, 11, 15), D(2017, 11, 15)),
        (1, 2, 1, 20171113, 2, 300, 10, 2, 7, D(2017, 11, 14), D(2017, 11, 16)),
        (2, 2, 1, 20171113, 1, 250, 8, 2, 7, D(2017, 11, 15), D(2017, 11, 15)),
        (2, 2, 1, 20171113, 2, 300, 10, 2, 7, D(2017, 11, 14), D(2017, 11, 16)),
        (3, 1, 2, 20171231, 2, 50, 5, 0, 1, D(2018, 1, 2), D(2018, 1, 2)),
        (4, 1, 2, 20180130, 2, 70, 7, 3, 2, D(2018, 2, 1), D(2018, 2, 1)),
        (5, 3, 3, 20171113, 2, 10, 1, 0, 0, D(2017, 11, 14), D(2017, 11, 14)),
    ]


def test_title_match_gives_one_row_per_title(golden, spark, tmp_path):
    snapshots, _ = golden
    star = star_ops.build_star(snapshots, str(tmp_path / "star"), title_match=True)
    assert star["video_fact"].count() == 6


def test_category_ranking(golden):
    snapshots, _ = golden
    got = [tuple(r) for r in ranking.category_views_ranking(snapshots).orderBy("rank").collect()]
    assert got == [(1, "Music", 300), (2, "Comedy", 120), (3, "Nonprofits", 10)]


def test_rejected_rows_reasons(spark):
    reasons = sorted(r["reason"] for r in cleanse.rejected_rows(_raw(spark), _docs(spark)).collect())
    assert reasons == ["bad_trending_date", "missing_field", "unknown_category"]
