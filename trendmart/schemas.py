"""Schemas, keys and declared constraints of every layer.

One place defines what each table holds, so readers, writers and the
constraint check agree on column names, order and types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

COUNTERS = ("views", "likes", "dislikes", "comment_count")

# Header of a landed feed file, from video_id to description, in this order.
FEED_HEADER = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
)

RAW_SNAPSHOT = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("trending_date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("publish_time", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("thumbnail_link", T.StringType()),
        T.StructField("comments_disabled", T.BooleanType()),
        T.StructField("ratings_disabled", T.BooleanType()),
        T.StructField("video_error_or_removed", T.BooleanType()),
        T.StructField("description", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CATEGORY_ITEM = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField("channelId", T.StringType()),
                    T.StructField("title", T.StringType()),
                    T.StructField("assignable", T.BooleanType()),
                ]
            ),
        ),
    ]
)

CATEGORY_DOCUMENT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("items", T.ArrayType(CATEGORY_ITEM)),
    ]
)

SNAPSHOT_PARTITIONS = ("region", "year", "month")

SNAPSHOT = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("category_title", T.StringType()),
        T.StructField("publish_time", T.DateType()),
        T.StructField("trending_date", T.DateType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

SNAPSHOT_COLUMNS = tuple(f.name for f in SNAPSHOT.fields)


@dataclass(frozen=True)
class StarTable:
    """A published star table: its schema, primary key and declared rules."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    max_string_length: int = 255

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, False) for n, t in pairs])


VIDEO_DIM = StarTable(
    "video_dim",
    _fields(("video_key", T.LongType()), ("video_id", T.StringType()), ("video_title", T.StringType())),
    ("video_key",),
)
CHANNEL_DIM = StarTable(
    "channel_dim",
    _fields(("channel_key", T.LongType()), ("channel_title", T.StringType())),
    ("channel_key",),
)
CATEGORY_DIM = StarTable(
    "category_dim",
    _fields(("category_key", T.LongType()), ("category_title", T.StringType())),
    ("category_key",),
)
REGION_DIM = StarTable(
    "region_dim",
    _fields(("region_key", T.LongType()), ("region", T.StringType())),
    ("region_key",),
)
DATE_DIM = StarTable(
    "date_dim",
    _fields(
        ("publish_time_key", T.IntegerType()),
        ("publish_time", T.DateType()),
        ("year", T.IntegerType()),
        ("month", T.IntegerType()),
        ("day", T.IntegerType()),
    ),
    ("publish_time_key",),
)
VIDEO_FACT = StarTable(
    "video_fact",
    _fields(
        ("video_key", T.LongType()),
        ("category_key", T.LongType()),
        ("channel_key", T.LongType()),
        ("publish_time_key", T.IntegerType()),
        ("region_key", T.LongType()),
        ("views", T.LongType()),
        ("likes", T.LongType()),
        ("dislikes", T.LongType()),
        ("comment_count", T.LongType()),
        ("start_trending_date", T.DateType()),
        ("end_trending_date", T.DateType()),
    ),
    ("video_key", "category_key", "channel_key", "publish_time_key", "region_key"),
)

DIMENSIONS = (VIDEO_DIM, CHANNEL_DIM, CATEGORY_DIM, REGION_DIM, DATE_DIM)
STAR_TABLES = DIMENSIONS + (VIDEO_FACT,)
STAR_BY_NAME = {t.name: t for t in STAR_TABLES}

# The fact in natural keys: every surrogate key replaced by the member it names.
NATURAL_FACT_KEYS = ("video_id", "video_title", "category_title", "channel_title", "publish_time", "region")
NATURAL_FACT = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("video_title", T.StringType()),
        T.StructField("category_title", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("publish_time", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("start_trending_date", T.DateType()),
        T.StructField("end_trending_date", T.DateType()),
    ]
)


def ddl(schema: T.StructType, not_null: bool = False) -> str:
    """Column list of a schema as Spark SQL DDL text."""
    parts = []
    for f in schema.fields:
        parts.append(f"`{f.name}` {f.dataType.simpleString().upper()}" + (" NOT NULL" if not_null else ""))
    return ", ".join(parts)
