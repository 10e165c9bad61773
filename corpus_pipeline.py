"""From raw documents to an encoded training mix, in five stages.

Each stage takes ``(spark, docs, base)``, where ``base`` is the folder with the
input tables, and works on everything the stage before it kept. ``run`` writes
every stage's result as Parquet and reads it again for the next one, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.llm import byte_bpe, exact_dedup, jaccard_join, mixing, toxicity
from shelfshare.llm.common import free_name
from shelfshare.llm.jobs import BPE_RANKS, held_out
from shelfshare.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out())
    score = free_name(docs, "toxicity")
    return toxicity.scored(docs, toxicity.train(docs, labels)).where(F.col(score) < 0.5).drop(score)


def without_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each class of near copies."""
    return jaccard_join.without_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents of the mix; one that the mix takes twice comes twice."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mix with the token ids of every text (32 bits each, little-endian)."""
    return byte_bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], BPE_RANKS))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    out = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
