"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a written table,
and returns documents with the same columns; the last one returns the pieces of
the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trendmart.llm import line_dedup, ngram_join, packing, personal_data, quality
from trendmart.llm.staging import staged
from trendmart.sources.tables import table_path

END_ID = 2
LEAST_QUALITY = 0.3  # far from the clean documents' scores, so that few of them go


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality.score_quality(docs, spark.read.parquet(table_path(root, "labels")))
    rejected = scores.where(scores["score"] < LEAST_QUALITY).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop long lines that five documents share from all but the last of them."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of documents with nearly the same words."""
    return ngram_join.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, vocabulary, END_ID)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on a written table."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
