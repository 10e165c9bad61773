"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from shelfshare.llm import ranked_search
from tests.llm.rows import odd_documents

TERM = re.compile(ranked_search.TERM)


def terms(text):
    """The terms of a text; ``bytes.lower`` changes ASCII letters only."""
    return [t.encode().lower().decode() for t in TERM.findall(text or "")]


def scored_one_by_one(docs, items, k):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    held = [c for _, c in counts if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for c in held)
    n_with = Counter(t for c in held for t in c)
    found = []
    for item, text in items:
        rows = []
        for doc_id, count in counts:
            length = 50 + 50 * sum(count.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_with[t] + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + 20 * length))
                        for t in set(terms(text)) if count[t])
            if score > 0:
                rows.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(rows)[:k], 1)]
    return found


@pytest.mark.parametrize(("blocks_of", "k"), [(7, 3), (10_000, 50)])
def test_equals_scoring_one_by_one(spark, monkeypatch, blocks_of, k):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", blocks_of)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 4)
    draw = random.Random(3)
    # frequent and rare words, with capitals that only sometimes have a small letter
    words = [w for n, w in enumerate(["the", "THE", "École", "école", "Kelvin", "a1", "12", "日本", *"bcdefghij"])
             for _ in range(1 + 40 // (n + 1))]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 30)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "?! _"), (203, docs[5][1]), (204, docs[5][1])]
    items = [(i, ", ".join(draw.choices(words, k=6))) for i in range(12)] + [(50, None), (51, "absent"), (52, "j")]
    got = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"), k).collect()
    assert sorted(map(tuple, got)) == sorted(scored_one_by_one(docs, items, k))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame(
        [(None, "two words"), (1, "same"), (1, "other, edited"), (1, "same")],
        "item_id long, text string")
    got = [tuple(r) for r in ranked_search.search(docs, items).orderBy("item_id", "rank").collect()]
    assert [(i, r, d) for i, r, d, _ in got] == [(None, 1, 7), (1, 1, 20), (1, 2, 20), (1, 3, 11)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
