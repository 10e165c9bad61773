"""Exact and near copies against brute force."""

from collections import Counter, defaultdict

import pytest

from shelfshare.llm import exact_dedup, jaccard_join
from tests.llm.rows import odd_documents, prose


def test_exact_groups(spark):
    docs = odd_documents(spark).repartition(5)
    rows = docs.collect()
    ids, sizes = {}, Counter(r.text or "" for r in rows)
    for r in rows:
        ids.setdefault(r.text or "", set()).add(-1 if r.doc_id is None else r.doc_id)
    largest = {(text, i): max(group) for text, group in ids.items() for i in group}
    found = exact_dedup.exact_groups(docs, round_bits=1).collect()
    assert len(found) == len(rows)
    assert sum(r.kept for r in found) == len(sizes)
    assert sorted(r.group_size for r in found) == sorted(sizes[r.text or ""] for r in rows)
    keeps = Counter((-1 if r.doc_id is None else r.doc_id, -1 if r.keep_id is None else r.keep_id) for r in found)
    assert keeps == Counter((i, largest[r.text or "", i]) for r in rows
                            for i in [-1 if r.doc_id is None else r.doc_id])
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_without_copies_keeps_whole_rows(spark):
    docs = odd_documents(spark)
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in docs.collect()})


def brute_links(texts):
    sets = []
    for text in texts:
        w = (text or "").split()
        n = min(5, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    return [[j for j, b in enumerate(sets) if i != j and a | b and len(a & b) / len(a | b) >= 0.8]
            for i, a in enumerate(sets)]


def families(spark):
    """Texts with more and more words changed, so that chains of links form."""
    texts = []
    for family in range(12):
        words = prose(100 + family, 40 + 30 * family)
        for copy in range(8):
            texts.append(" ".join(words))
            words[(copy * 17) % len(words)] = f"new{copy}"
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("block_shingles", [jaccard_join.BLOCK_SHINGLES, 300])
def test_links_are_complete(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block_shingles)
    docs = families(spark)
    links = brute_links([r.text for r in docs.orderBy("doc_id").collect()])
    label = list(range(len(links)))
    for _ in label:
        label = [min([label[i], *(label[j] for j in near)]) for i, near in enumerate(links)]
    found = {r.doc_id: r for r in jaccard_join.near_classes(docs).collect()}
    assert [found[i].links for i in range(len(links))] == [len(near) for near in links]
    assert [found[i].class_id for i in range(len(links))] == label


def test_many_short_texts_are_checked_in_blocks(spark, monkeypatch):
    verify = jaccard_join._verify

    def bounded(threshold):
        pieces = verify(threshold)

        def check(rows):
            assert rows.groupby(["cluster", "low", "high"]).size().max() < 4500
            return pieces(rows)

        return check

    monkeypatch.setattr(jaccard_join, "_verify", bounded)
    start = " ".join(prose(3, 9))
    docs = spark.range(5000).selectExpr("id doc_id", f"concat('{start} ', id) text")
    near = spark.range(5000, 5002).selectExpr("id doc_id", f"concat('{start} 7 8 9 10 11 12 13 14 15 16 17 ', id) text")
    found = jaccard_join.near_classes(docs.union(near)).collect()
    assert sorted(r.doc_id for r in found if r.links) == [5000, 5001]


def test_near_classes_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = docs.collect()
    found = jaccard_join.near_classes(docs).collect()
    wanted = Counter((r.doc_id, len(near)) for r, near in zip(rows, brute_links([r.text for r in rows]),
                                                              strict=True))
    assert Counter((r.doc_id, r.links) for r in found) == wanted
    left = jaccard_join.without_near_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == sum(r.kept for r in found)
    assert jaccard_join.near_classes(docs.limit(0)).count() == 0


def test_prefix_is_as_long_as_recall_allows():
    depth = jaccard_join.prefix_depth(0.8, trees=32, deepest=12, recall=0.999)
    recall = defaultdict(float, {d: 1 - (1 - 0.8 ** d) ** 32 for d in (depth, depth + 1)})
    assert recall[depth] >= 0.999 > recall[depth + 1]
