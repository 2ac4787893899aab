"""Dropping lines that many documents repeat.

Lines are compared without white space at their ends and with A-Z in lower
case. Each document's distinct long lines are exploded as 128-bit hashes, and
one aggregation counts the documents of each hash and finds the last of them.
Lines over the threshold go everywhere but there. Only hashes travel; texts are
shuffled once, to meet the hashes they lose, and put together by position.

Null and empty texts are one empty line. Rows that repeat a doc_id count as
documents of their own, all of which keep what the largest doc_id keeps. An empty
table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.staging import staged, with_text

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def _line_hashes(text: Column, min_chars: int) -> Column:
    """Per line of a text its hash, or null for a line that is too short."""

    def line_hash(line: Column) -> Column:
        key = F.btrim(line, F.lit(BLANKS))
        two = F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))
        return F.when(F.length(key) >= min_chars, two)

    return F.transform(F.split(F.translate(text, UPPER, LOWER), "\n", -1), line_hash)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """The documents with their repeated lines dropped from ``text``, and
    ``n_lines`` (before dropping) and ``n_dropped`` added in place of any columns
    of those names."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = staged(
        docs.select("doc_id", F.explode(F.array_compact(F.array_distinct(_line_hashes(text, min_chars)))).alias("line")),
        "lines",
    )
    # Written before they are joined back: Spark can then split the rows of a very common
    # line over tasks, which it can't where the join follows the aggregation in one stage.
    repeated = staged(
        lines.groupBy("line")
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents),
        "repeated-lines",
    )
    lost = (
        lines.join(repeated, "line")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias("lost_from"))
        .agg(F.collect_set("line").alias("lost"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("lost_id"))
    met = rows.join(lost, F.col("lost_id") == F.col("lost_from"), "left")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    all_lines = F.split(text, "\n", -1)
    hashes = _line_hashes(text, min_chars)
    kept = F.when(F.col("lost").isNull(), all_lines).otherwise(
        F.transform(
            F.filter(
                F.arrays_zip(all_lines.alias("line"), hashes.alias("hash")),
                lambda x: x["hash"].isNull() | ~F.array_contains(F.col("lost"), x["hash"]),
            ),
            lambda x: x["line"],
        )
    )
    met = met.select("doc", kept.alias("kept"), F.size(all_lines).cast("long").alias("n_lines"))
    more = {
        "text": F.array_join("kept", "\n"),
        "n_lines": F.col("n_lines"),
        "n_dropped": F.col("n_lines") - F.size("kept"),
    }
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c not in more]
    out = met.select(*columns, *(c.alias(name) for name, c in more.items()))
    order = [*docs.columns, *(c for c in more if c not in docs.columns)]
    return with_text(out.select(*order)) if "n_chars" in docs.columns else out.select(*order)
