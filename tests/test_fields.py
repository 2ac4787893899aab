"""Field parsers: exact values on odd text, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from trendmart.functions.fields import (
    calendar_key,
    digits_to_int,
    digits_to_long,
    parse_trending_day,
    trim_spaces,
    utc_publish_date,
)

D = dt.date

PUBLISH = [
    ("2017-11-13T17:13:01.000Z", D(2017, 11, 13)),
    ("2017-11-13T17:13:01Z", D(2017, 11, 13)),
    ("2017-11-13T23:59:59.999999", D(2017, 11, 13)),
    ("2012-05-04T03:11:45+09:00", D(2012, 5, 3)),
    ("2017-12-31T23:30:00-05:00", D(2018, 1, 1)),
    ("02/01/2018 04:40", None),
    ("2017-13-13T00:00:00Z", None),
    ("2017-02-30T00:00:00Z", None),
    ("2017-11-13", None),
    (" 2017-11-13T17:13:01Z", None),
    (None, None),
]

TRENDING = [
    ("17.14.11", D(2017, 11, 14)),
    ("18.31.02", None),
    ("18.29.02", None),
    ("16.29.02", D(2016, 2, 29)),
    ("99.01.01", D(2099, 1, 1)),
    ("17.4.1", None),
    ("2017-11-21", None),
    ("n/a", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_publish_date_is_the_utc_date_in_any_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s, _ in PUBLISH], "s string")
        got = [r[0] for r in df.select(utc_publish_date("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [d for _, d in PUBLISH]


def test_trending_day_reads_year_day_month(spark):
    df = spark.createDataFrame([(s,) for s, _ in TRENDING], "s string")
    assert [r[0] for r in df.select(parse_trending_day("s")).collect()] == [d for _, d in TRENDING]


def test_digits_only_numbers(spark):
    values = ["10", " 10", "010", "-1", "1.5", "12.3K", "", "99999999999", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(digits_to_int("s"), digits_to_long("s")).collect()
    assert [r[0] for r in rows] == [10, None, 10, None, None, None, None, None, None, None]
    assert [r[1] for r in rows] == [10, None, 10, None, None, None, None, 99999999999, None, None]


def test_trim_keeps_tabs_and_other_spaces(spark):
    # Made-up titles with padding of several kinds.
    values = ["  Alpha  ", "\tAlpha ", " Alpha\u00a0", "NA", "   ", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["Alpha", "\tAlpha", "Alpha\u00a0", "NA", "", None]


def test_calendar_key(spark):
    df = spark.createDataFrame([(D(2017, 11, 13),), (D(2018, 1, 2),), (None,)], "d date")
    assert [r[0] for r in df.select(calendar_key("d")).collect()] == [20171113, 20180102, None]
