"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is learned on a bounded sample and indexes every vector: each one
belongs to the leaf it descends to. A query visits leaves best bin first: a
priority queue always opens the node whose centre is nearest to the query. How
many leaves a query visits is calibrated: for a few queries the true
neighbours are found by comparing with all vectors, and the visits widen until
they reach the wanted share of them.

Leaves hold very different numbers of vectors, so a leaf's vectors and the
queries that visit it are cut into parts of bounded size before they meet.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.llm.common import stored

SAMPLE_VECTORS = 20_000
CALIBRATION_QUERIES = 200
BRANCHES = 16
LEAF_SAMPLE = 100
TARGET_RECALL = 0.97
PART_VECTORS = 4096
PART_QUERIES = 512


@dataclass
class Node:
    """A cluster: its children with their centres, or the number of a leaf."""

    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def fit_tree(vectors: np.ndarray, seed: int = 0) -> tuple[Node, int]:
    """A tree over unit vectors and its number of leaves."""
    draw, leaves = np.random.default_rng(seed), 0

    def grow(part: np.ndarray) -> Node:
        nonlocal leaves
        if len(part) > LEAF_SAMPLE:
            centres, nearest = _k_means(part, BRANCHES, draw)
            if len(centres) > 1:
                return Node(centres, [grow(part[nearest == i]) for i in range(len(centres))])
        leaves += 1
        return Node(leaf=leaves - 1)

    return grow(vectors), leaves


def _k_means(vectors: np.ndarray, k: int, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = np.unique(vectors[draw.choice(len(vectors), k, replace=False)], axis=0)
    for _ in range(12):
        nearest = (vectors @ centres.T).argmax(axis=1)
        used = np.unique(nearest)
        centres = _unit(np.stack([vectors[nearest == i].mean(axis=0) for i in used]))
    nearest = (vectors @ centres.T).argmax(axis=1)
    used, nearest = np.unique(nearest, return_inverse=True)
    return centres[used], nearest


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def leaf_of(tree: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector descends to."""
    if tree.centres is None:
        return np.full(len(vectors), tree.leaf)
    nearest, found = (vectors @ tree.centres.T).argmax(axis=1), np.empty(len(vectors), np.int64)
    for i in np.unique(nearest):
        found[nearest == i] = leaf_of(tree.children[i], vectors[nearest == i])
    return found


def best_bins(tree: Node, query: np.ndarray) -> Iterator[int]:
    """All leaves, the most promising first."""
    queue, pushed = [(0.0, 0, tree)], 0
    while queue:
        _, _, node = heapq.heappop(queue)
        if node.centres is None:
            yield node.leaf
            continue
        for closeness, child in zip(node.centres @ query, node.children, strict=True):
            pushed += 1
            heapq.heappush(queue, (-closeness, pushed, child))


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision; a pair's value doesn't depend on its neighbours."""

    def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.zeros(np.broadcast_shapes(a.shape[1:], b.shape[1:]))
        for x, y in zip(a, b, strict=True):
            total += x * y
        return total

    q, v = queries.T.copy(), vectors.T.copy()
    return products(q[:, :, None], v[:, None, :]) / (
        np.sqrt(products(q, q))[:, None] * np.sqrt(products(v, v))[None, :])


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
             k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of each query, its own left out."""
    found = []
    for query, scores in zip(query_ids, cosines(queries, vectors), strict=True):
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            close = scores[others]
            others = others[close >= np.partition(close, -k)[-k]]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
    return pd.concat(found)


FOUND = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows with a finite, non-zero vector of the usual length.

    Of rows with the same ``vec_id`` one is left, that of the smallest vector.
    """
    v = F.col("vector")
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & v.isNotNull()
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0))
    lengths = good.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), "length").first()
    usual = good.where(F.size(v) == (lengths.length if lengths else 0))
    return usual.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5,
                       recall: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``is_query`` marks, by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores are ranked by the smaller ``vec_id``.

    * Vectors that are null, zero, of an unusual length or hold a null or
      non-finite component take no part, nor do rows without a ``vec_id``.
    * Repeated rows, and rows that share a ``vec_id``, count as one vector.
    * With fewer than ``k`` other vectors, all of them are returned.
    * An empty table or one without queries gives an empty result.
    """
    spark = vectors.sparkSession
    points = stored(usable(vectors))
    by_chance = [F.xxhash64("vec_id"), F.col("vec_id")]
    sample = points.orderBy(*by_chance).limit(SAMPLE_VECTORS).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree, _ = fit_tree(_unit(_matrix(sample["vector"])))

    @F.pandas_udf("int")
    def leaf(column: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(tree, _unit(_matrix(column))))

    indexed = stored(points.withColumn("leaf", leaf("vector")))
    filled = {r.leaf: r["count"] for r in indexed.groupBy("leaf").count().collect()}  # one per leaf
    queries = indexed.where(is_query)
    visits = _calibrated_visits(tree, indexed, queries.orderBy(*by_chance), k, recall)

    @F.pandas_udf("array<int>")
    def leaves(column: pd.Series) -> pd.Series:
        def visited(query: np.ndarray) -> list[int]:
            chosen, seen = [], 0
            for number, bin_ in enumerate(best_bins(tree, query)):
                if number >= visits and seen > k:
                    break
                chosen.append(bin_)
                seen += filled.get(bin_, 0)
            return chosen

        return pd.Series([visited(q) for q in _unit(_matrix(column))])

    asked = stored(queries.select("vec_id", "vector", F.explode(leaves("vector")).alias("leaf")))
    parts = indexed.groupBy("leaf").agg(F.ceil(F.count("*") / PART_VECTORS).alias("parts")).join(
        asked.groupBy("leaf").agg(F.ceil(F.count("*") / PART_QUERIES).alias("query_parts")), "leaf")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        return (rows.select("leaf", "vec_id", "vector").toDF("leaf", "vec_id", "vector").join(F.broadcast(parts), "leaf")
                .withColumn(f"{own[:-1]}", F.pmod(F.xxhash64("vec_id"), own))
                .withColumn(f"{other[:-1]}", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .drop("parts", "query_parts"))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(there):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _nearest(asked["vec_id"].to_numpy(), _matrix(asked["vector"]),
                        there["vec_id"].to_numpy(), _matrix(there["vector"]), k)

    piece = ["leaf", "part", "query_part"]
    found = (dealt(asked, "query_parts", "parts").groupBy(*piece)
             .cogroup(dealt(indexed, "parts", "query_parts").groupBy(*piece)).applyInPandas(search, FOUND))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(tree: Node, indexed: DataFrame, queries: DataFrame, k: int,
                       recall: float) -> int:
    """Leaves to visit so that the wanted share of true neighbours is found."""
    trial = queries.limit(CALIBRATION_QUERIES).toPandas()
    if not len(trial):
        return 1
    ids, asked = trial["vec_id"].to_numpy(), _matrix(trial["vector"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), PART_VECTORS):
                part = rows[at:at + PART_VECTORS]
                yield _nearest(ids, asked, part["vec_id"].to_numpy(), _matrix(part["vector"]), k)

    true = _ranked(indexed.mapInPandas(compare, FOUND), k).join(
        indexed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    order = {i: {leaf: n for n, leaf in enumerate(best_bins(tree, q), 1)}
             for i, q in zip(ids, _unit(asked), strict=True)}
    needed = np.sort([order[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"], strict=True)])
    visits = 1
    while len(needed) and (needed <= visits).mean() < recall:
        visits += 1
    return visits
