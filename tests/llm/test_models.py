"""Toxicity, secrets, licence notices and nearest neighbours."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from shelfshare.llm import license_scan, nearest, secret_scan, toxicity
from shelfshare.llm.jobs import held_out
from shelfshare.llm.license_notices import NOTICES
from tests.llm.rows import odd_documents, prose


def test_held_out_toxicity(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = toxicity.train(docs, labels.where(~held_out()))
    rows = (toxicity.scored(docs, model).join(labels.where(held_out()), "doc_id")
            .groupBy("toxic", (F.col("toxicity") >= 0.5).alias("found")).count().collect())
    n = {(r.toxic, r.found): r["count"] for r in rows}
    assert n[1, True] / (n[1, True] + n[0, True]) > 0.9
    assert n[1, True] / (n[1, True] + n[1, False]) > 0.85


def test_short_words_are_judged_as_wholes(spark):
    # Made-up words: "zug" and "ox" only stand in texts labelled toxic, longer words that begin alike
    # in others, and the words around them in both.
    said = ["you zug", "such an ox!", "you zugor", "such an oxen"]
    docs = spark.createDataFrame([(i, f"{said[i % 4]} {i}") for i in range(400)], "doc_id long, text string")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 4 < 2) toxic"))
    assert {"zug ", "ox "} <= set(model.stems)
    new = spark.createDataFrame([("Zug",), ("such an ox",), ("zugor",), ("oxen",), ("",)], "text string")
    assert [r.toxicity >= 0.5 for r in toxicity.scored(new, model).collect()] == [True, True, False, False, False]


def test_toxicity_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = docs.selectExpr("doc_id", "cast(null as int) toxic")
    model = toxicity.train(docs, labels)
    scores = toxicity.scored(docs, model).collect()
    assert len(scores) == docs.count() and all(0 < r.toxicity_ < 0.5 for r in scores)
    assert toxicity.scored(docs.limit(0), model).count() == 0


def test_correlated_voters_share_their_evidence():
    draw = np.random.default_rng(0)
    truth = (draw.random(4000) < 0.2).astype(int)
    vote = np.where(draw.random(4000) < 0.8, truth, 1 - truth).astype(float)[:, None]
    alone = toxicity.posterior_labels(vote, truth, np.ones(4000))
    repeated = toxicity.posterior_labels(np.repeat(vote, 6, axis=1), truth, np.ones(4000))
    assert np.abs(alone - repeated).max() < 0.05


def test_license_notices(spark):
    table = license_scan.notice_table(spark, NOTICES)
    rows, wanted = [], set()
    for i, (license_, notice, wording) in enumerate(NOTICES):
        words = wording.split()
        if len(words) > 40:
            words[20] = "changed"
        rows.append((i, " ".join([*prose(i, 50 + i), *words, *prose(i + 50, 30)])))
        wanted.add((i, license_, notice))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.license, r.notice) for r in license_scan.find_notices(docs, table).collect()}
    assert wanted <= found
    assert all((i, license_) in {(a, b) for a, b, _ in wanted} for i, license_, _ in found)
    assert license_scan.find_notices(odd_documents(spark), table).count() == 0
    assert license_scan.find_notices(docs.limit(0), table).count() == 0


def test_verbatim_notices_name_their_own_license(spark):
    docs = spark.createDataFrame([(i, f"first words {wording} and last") for i, (_, _, wording) in enumerate(NOTICES)]
                                 + [(999, f"{NOTICES[0][2]} {NOTICES[-1][2]}")], "doc_id long, text string")
    found = {}
    for r in license_scan.find_notices(docs, license_scan.notice_table(spark, NOTICES)).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    assert found.pop(999) == {NOTICES[0][0], NOTICES[-1][0]}
    assert found == {i: {license_} for i, (license_, _, _) in enumerate(NOTICES)}


@pytest.fixture(scope="module")
def secret_model(spark):
    """Credentials and look-alikes made up for the test."""
    draw = random.Random(5)
    rows = []
    for i in range(900):
        value = "".join(draw.choices("0123456789abcdef", k=40))
        letters = "".join(draw.choices("bcdfghjklmnpqrstvwxz", k=24))
        secrets = [value, letters, value[:draw.randint(8, 12)] + "X", letters[:9]]
        others = [value, f"{letters[:3]}more" * 4, "v2beta" + value[:2], "morecolour"]
        if i % 2:
            rows.append((i, f"here is password = {draw.choice(secrets)} so", 1))
        else:
            rows.append((i, f"{draw.choice(['see commit', 'note:', 'for'])} {draw.choice(others)} for more", 0))
    texts = spark.createDataFrame(rows, "doc_id long, text string, is_secret int").withColumn("source", F.lit("a"))
    findings = secret_scan.candidates(texts).join(texts.select("doc_id", "is_secret"), "doc_id")
    return secret_scan.train(findings, ("more", "colour"), trees=20)


def found_secrets(spark, model, texts):
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    return sorted((r.doc_id, r.secret_sha256) for r in secret_scan.find_secrets(docs, model).collect())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_secrets(spark, secret_model):
    # made-up credential
    value = "0123456789abcdef0123456789abcdef01234567"
    docs = spark.createDataFrame([(1, f"x\npassword = {value}\ny", None), (2, f"fixed by commit {value} for", "a"),
                                  (3, "for averymoreverylongword more", "a")], "doc_id long, text string, source string")
    found = secret_scan.find_secrets(docs, secret_model).collect()
    assert [(r.doc_id, r.word_no, r.shown, r.length) for r in found] == [(1, 3, "0123", 40)]
    assert secret_scan.find_secrets(odd_documents(spark), secret_model).count() == 0
    assert secret_scan.find_secrets(docs.limit(0), secret_model).count() == 0


def test_short_and_lower_case_secrets(spark, secret_model):
    # credentials and look-alikes made up for the test
    secrets = {'so password = "hunter2Xk9!" is': "hunter2Xk9", "password = qwxzvbnmkjhgfdsrtplkcvbn so": "qwxzvbnmkjhgfdsrtplkcvbn",
               "password = zxkwqvbr so": "zxkwqvbr"}
    others = ["note: v2beta17 for more", "note: morecolour for more", "an ordinary sentence: nothing else"]
    assert found_secrets(spark, secret_model, [*secrets, *others]) == [
        (i, sha256(value)) for i, value in enumerate(secrets.values())]


def test_every_secret_of_a_word(spark, secret_model):
    # credentials made up for the test
    one, two = "0123456789abcdef0123456789abcdef01234567", "fedcba9876543210fedcba9876543210fedcba98"
    texts = [f"use AWS_SECRET_ACCESS_KEY_password={one} here",
             f'{{"first_service_password":"{one}","日本","other_service_password":"{two}"}}',
             f"https://example.com/a/long/path/to/some/page?password={two}"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {(r.doc_id, r.candidate): r.beside for r in secret_scan.candidates(docs).collect()}
    for key in ((0, one), (1, one), (1, two), (2, two)):
        assert "password" in found[key]
        assert (key[0], sha256(key[1])) in found_secrets(spark, secret_model, texts)


def test_probability_equals_the_fitted_forest(spark, secret_model, monkeypatch):
    fitted = []
    real = secret_scan._nodes
    monkeypatch.setattr(secret_scan, "_nodes", lambda s, forest: fitted.append(forest) or real(s, forest))
    docs = spark.range(400).selectExpr("id doc_id", "concat('key = ', sha1(cast(id as string)), ' or v2', id * 7919) text",
                                       "'a' source")
    found = secret_scan.candidates(docs)
    model = secret_scan.train(found.withColumn("is_secret", (F.length("candidate") + F.col("doc_id")).cast("int") % 2), ())
    vectors = secret_scan._measured(found, ()).withColumn("p", model.probability()).withColumn(
        "features", array_to_vector("features"))
    gaps = fitted[0].transform(vectors).select(F.abs(vector_to_array("probability")[1] - F.col("p")).alias("gap"))
    assert gaps.agg(F.max("gap")).first()[0] < 1e-9


def test_nearest_neighbours(spark, monkeypatch):
    for name, value in (("PART_VECTORS", 300), ("PART_QUERIES", 7), ("LEAF_SAMPLE", 50)):
        monkeypatch.setattr(nearest, name, value)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 16))
    vectors = (centres[draw.integers(0, 20, 3000)] + 0.6 * draw.normal(size=(3000, 16))).astype(np.float32)
    vectors[:900] = vectors[0]  # a third are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert len(found) == len(got) == 60 * 5
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5]
        hits += len({got[q, k][0] for k in range(1, 6)} & set(best.tolist()))
        if q < 900:  # ties go to the smaller identifier
            assert [got[q, k][0] for k in range(1, 6)] == best.tolist()
    assert hits / 300 >= 0.9
    few = nearest.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert [r.vec_id for r in few] == [1, 2]
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest_neighbours(table, F.lit(False)).count() == 0


def test_repeated_vectors_push_no_neighbour_out(spark):
    draw = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(300, 8)))]
    schema = "vec_id long, embedding array<float>"
    once, often = (sorted(map(tuple, nearest.nearest_neighbours(spark.createDataFrame(r, schema), F.col("vec_id") % 50 == 0)
                              .collect())) for r in (rows, rows + rows[50:200] * 3))
    assert once == often and len(once) == 30
