"""Language mixtures against a search over proportions, planted mixtures and held-out labels."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfshare.llm import jobs, language_mixture
from tests.llm.rows import odd_documents


def test_proportions_are_the_likeliest():
    draw = np.random.default_rng(4)
    like = draw.uniform(0.01, 1, (60, 2)) ** 3
    text, uses = np.repeat([0, 1, 2], 20), draw.integers(1, 9, 60).astype(float)
    parts = language_mixture.mixtures(like, text, uses, 3)
    for i in range(3):
        own, n = like[text == i], uses[text == i]

        def fit(share, own=own, n=n):
            return (n * np.log(own @ np.array([share, 1 - share]))).sum()

        best = max(fit(s) for s in np.linspace(0, 1, 1001))
        one = max(fit(0.0), fit(1.0))
        penalty = language_mixture.PENALTY * np.log(n.sum() + 1)
        assert fit(parts[i, 0]) >= (one if best - one < penalty else best - 0.5)


@pytest.fixture(scope="module")
def learned(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    return docs, language_mixture.train(docs.where("doc_id % 2 = 0"))


def test_planted_mixtures(learned):
    docs, model = learned
    by_language = {r.lang: r.texts for r in docs.where("doc_id % 2 = 1 and n_chars > 1500").groupBy("lang").agg(
        F.sort_array(F.collect_list("text")).alias("texts")).collect()}
    for other in ("fr", "es"):
        pairs = [a[:1000] + "\n" + b[:1000] for a, b in zip(by_language["de"], by_language[other], strict=False)]
        found = language_mixture.told(model, pairs)
        mixed = (found > 0.2).sum(axis=1) == 2
        assert mixed.mean() > 0.9
    alone = language_mixture.told(model, [t[:1000] for t in by_language["de"]])
    assert (alone[:, model.languages.index("de")] > 0.9).mean() > 0.9


def test_held_out_documents(spark, sf001):
    rows = jobs.document_languages(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    right = rows.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98
    assert rows.where("score < 0 or score > 1 or score is null or lang_pred is null").count() == 0


def test_odd_rows(spark, learned):
    docs = odd_documents(spark).withColumn("language", F.lit(1))
    rows = language_mixture.with_languages(docs, learned[1]).select("text", "language_.*").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.main == "und") == (r.share == 0.0) == (not any(c.isalpha() for c in r.text or ""))
    unlabelled = language_mixture.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.language_.main for r in language_mixture.with_languages(docs, unlabelled).collect()} == {"und"}
    assert language_mixture.with_languages(docs.limit(0), learned[1]).count() == 0
