"""Category documents: flatten, validate and map titles to ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.fields import DIGITS_PATTERN, digits_to_int


def category_lookup(documents: DataFrame) -> DataFrame:
    """One row per listed item of every region's document.

    ``category_id`` is the item's id when it is digits-only text, else NULL;
    ``category_title`` is ``snippet.title`` as written (NULL when the snippet is
    missing). A NULL or empty item list gives no rows; repeated items repeat.
    """
    item = F.col("item")
    return documents.select("region", F.explode("items").alias("item")).select(
        "region",
        digits_to_int(item["id"]).alias("category_id"),
        item["snippet"]["title"].alias("category_title"),
    )


def resolvable_categories(documents: DataFrame) -> DataFrame:
    """Items that can resolve a snapshot row: integer id and a title."""
    return category_lookup(documents).where(
        F.col("category_id").isNotNull() & F.col("category_title").isNotNull()
    )


def validate_category_documents(documents: DataFrame) -> DataFrame:
    """Every problem of every item: ``bad_id``, ``no_title`` or ``repeated_id``.

    Positions are 0-based within the document. An id repeats when a digits-only
    id equal as an integer appears at an earlier position of the same document.
    """
    items = documents.select("region", F.posexplode("items").alias("position", "item"))
    raw_id = F.col("item")["id"]
    id_ok = raw_id.isNotNull() & raw_id.rlike(DIGITS_PATTERN)
    # Leading zeros dropped, so equal text means an equal integer of any length.
    int_id = F.when(id_ok, F.regexp_replace(raw_id, r"^0+(?=.)", ""))
    by_id = Window.partitionBy("region", "_int_id").orderBy("position")
    flagged = (
        items.withColumn("_int_id", int_id)
        .withColumn("_first", F.min("position").over(by_id.rowsBetween(Window.unboundedPreceding, 0)))
        .select(
            "region",
            F.col("position").cast("int").alias("position"),
            raw_id.alias("id"),
            F.array_compact(
                F.array(
                    F.when(~id_ok | raw_id.isNull(), F.lit("bad_id")),
                    F.when(
                        F.col("item")["snippet"].isNull() | F.col("item")["snippet"]["title"].isNull(),
                        F.lit("no_title"),
                    ),
                    F.when(F.col("_int_id").isNotNull() & (F.col("_first") < F.col("position")), F.lit("repeated_id")),
                )
            ).alias("problems"),
        )
    )
    return flagged.select("region", "position", "id", F.explode("problems").alias("problem"))


def category_title_id_map(documents: DataFrame) -> DataFrame:
    """Per category title: the distinct ids and the regions that carry it."""
    return (
        category_lookup(documents)
        .where(F.col("category_id").isNotNull() & F.col("category_title").isNotNull())
        .groupBy("category_title")
        .agg(
            F.array_sort(F.collect_set("category_id")).alias("ids"),
            F.array_sort(F.collect_set("region")).alias("regions"),
        )
    )
