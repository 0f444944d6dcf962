"""The text operators applied to the stored tables.

Each job is a function of the session and the folder that holds one Parquet
table per name. Fixed splits of the documents by id keep held-out rows out of
every fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm import (byte_bpe, jaccard_join, language_id, license_scan, line_dedup, packing, quality_rules,
                          token_counts, top_k, toxicity, whitening)
from velocast.llm.batches import id_bucket, read_table, tokenizer_file

VOCABULARY, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document. A fourth of them is held out."""
    docs = read_table(spark, base_dir, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicate_components(read_table(spark, base_dir, "documents"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document mentions."""
    return license_scan.scan_licences(read_table(spark, base_dir, "documents"))


def boilerplate_free_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_dedup.remove_boilerplate(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.judge(read_table(spark, base_dir, "documents"))


def packed_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with
    a checksum of its ids."""
    pieces = packing.pack(read_table(spark, base_dir, "documents"), tokenizer_file(VOCABULARY, tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_section_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_token_counts(read_table(spark, base_dir, "documents"),
                                             tokenizer_file(VOCABULARY, tokenizer_dir))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return top_k.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document. A fifth of them is held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = id_bucket("doc_id", 5) == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score_documents(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def document_token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(read_table(spark, base_dir, "documents"), tokenizer_file(RANKS, tokenizer_dir))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector, one row each."""
    rows = whitening.whiten(read_table(spark, base_dir, "embeddings"))
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "pair")
    return rows.select("vec_id", "n", "deviation", "identity_error", pairs).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "pair.whitened", "pair.explained",
        "identity_error")
