"""Jobs that apply each operator to a whole table of a folder.

Texts are long and the vocabularies public, so the jobs report digests (hashes,
checksums, counts) of what the operators make.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.llm import (
    embedding_dedup,
    hard_negatives,
    line_dedup,
    manifest,
    merge_codec,
    packing,
    personal_data,
    pieces,
    quality,
    token_files,
    toxicity,
    vector_search,
)
from trendmart.llm.staging import fresh_folder
from trendmart.sources.tables import table_path

END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps when lines of at least 40 characters that five
    documents share stay only in the last of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as bit-packed token files and report where each document
    lies in them, as read back."""
    docs = _table(spark, root, "documents")
    path = fresh_folder(docs, "token-files")
    token_files.write_token_files(docs, _vocabulary("byte_bpe_50k.json"), END_ID, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the corpus into sequences of 4096 tokens with little padding."""
    docs = _table(spark, root, "documents")
    pieces = packing.pack_documents(docs, _vocabulary("word_bpe_49k.json"), END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode the corpus to SentencePiece ids and decode them again."""
    model = _vocabulary("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(_table(spark, root, "documents"), model)
    return pieces.decode_pieces(encoded, model).select(
        "doc_id",
        F.when(F.col("numbers") == "", 0).otherwise(F.size(F.split("numbers", ","))).cast("long").alias("n_tokens"),
        F.sha2("numbers", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _held_out() -> Column:
    """Every fifth document, by a checksum of its id, stays out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _verdicts(scores: DataFrame, least: float) -> DataFrame:
    return scores.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out."""
    labels = _table(spark, root, "labels").where(~_held_out())
    return _verdicts(quality.score_quality(_table(spark, root, "documents"), labels), 0.3)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels is held out."""
    labels = _table(spark, root, "labels").where(~_held_out())
    return _verdicts(toxicity.score_toxicity(_table(spark, root, "documents"), labels), 0.5)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and digest of what the patterns
    find, and all spans."""
    spans = personal_data.find_personal_data(_table(spark, root, "documents"))

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = F.filter("spans", lambda s: s["pattern"])
    return spans.select(
        "doc_id",
        *map(count_of, personal_data.KINDS),
        F.sha2(listed(found), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label whose cosine is at least 0.93, in components."""
    return embedding_dedup.link_embeddings(_table(spark, root, "embeddings"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return vector_search.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle proof for every document, checked against a copy of the table in
    which every seventh document, by a checksum of its id, has one character more
    in its ``n_chars``."""
    docs = _table(spark, root, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    before, after = ("doc_id", "source", "lang"), ("text",)
    leaf = manifest.row_digest(*before, "n_chars", *after)
    copied = F.when(altered, manifest.row_digest(*before, F.col("n_chars") + 1, *after))
    proofs = manifest.prove_rows(docs.select("doc_id", "lang", leaf.alias("leaf"), copied.alias("copied")), "doc_id", "lang")
    proofs = proofs.withColumn("copied", F.coalesce("copied", "leaf"))

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))

    return proofs.withColumn("folded_root", manifest.folded_root("copied")).select(
        "doc_id",
        *[text(c).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(text("proof"), 256).alias("proof_sha256"),
        text("folded_root").alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def word_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode the corpus to the ids of a vocabulary of lower-case words and decode
    them again."""
    vocabulary = _vocabulary("word_bpe_49k.json")
    encoded = merge_codec.encode_words(_table(spark, root, "documents"), vocabulary)
    return merge_codec.decode_words(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. Every seventh row is given the
    next of the ten labels, so that close rows of other labels exist."""
    vectors = _table(spark, root, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    )
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
