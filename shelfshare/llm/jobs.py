"""Corpus jobs with production parameters: each takes ``(spark, base)``.

``base`` is the folder that holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.llm import (
    byte_bpe,
    chat_format,
    exact_dedup,
    jaccard_join,
    language_mixture,
    license_scan,
    mixing,
    nearest,
    ranked_search,
    sharding,
    token_alignment,
    toxicity,
)
from shelfshare.llm.common import written
from shelfshare.llm.license_notices import NOTICES
from shelfshare.session import scratch_path

SHARDS = 40
BPE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the identical document that stays for it."""
    return exact_dedup.exact_groups(_table(spark, base, "documents")).drop("doc_key")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its class of near copies and the number of its links."""
    return jaccard_join.near_classes(_table(spark, base, "documents")).drop("doc_key")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixing.mix(_table(spark, base, "documents")).drop("doc_key")


def shard_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Shard and place of every document, with shards nearly equal in bytes."""
    assigned = sharding.assign_shards(_table(spark, base, "documents"), SHARDS,
                                      scratch_path(spark, "slot-map"))
    return assigned.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                           F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                           "virtual_slot")


def token_round_trip(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every whole text.

    ``tokenizer_dir`` holds the vocabulary; it defaults to ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BPE_RANKS)
    docs = _table(spark, base, "documents").select("doc_id", "text")
    rows = byte_bpe.decoded(byte_bpe.encoded(docs, ranks), ranks)
    return rows.select("doc_id", byte_bpe.n_tokens(F.col("token_ids")).alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels no model learns from: a fifth, chosen by their identifier."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the held-out ones marked."""
    docs = _table(spark, base, "documents")
    model = toxicity.train(docs, _table(spark, base, "labels").where(~held_out()))
    return toxicity.scored(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    return nearest.nearest_neighbours(_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def chat_transcripts(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation with legal turns, rendered for training."""
    return chat_format.transcripts(_table(spark, base, "conversations"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Public licence notices found in every document."""
    return license_scan.find_notices(_table(spark, base, "documents"),
                                     license_scan.notice_table(spark, NOTICES))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The fifty best documents for every benchmark item, to find what leaked into the corpus."""
    return ranked_search.search(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def aligned_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are.

    ``tokenizer_dir`` holds both vocabularies; it defaults to ``TOKENIZER_DIR``.
    """
    files = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f) for f in (BYTE_VOCABULARY, PIECE_MODEL))
    rows = token_alignment.aligned(_table(spark, base, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = token_alignment.with_link_counts(
        written(rows.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_mixture.train(docs.where(~held_out))
    return language_mixture.with_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.main").alias("lang_pred"),
        F.col("language.share").alias("score"), "language.languages")
