"""Similarity join of documents on word shingles with MinHash bands.

1. Every text becomes a set of shingles and a MinHash signature: for each of
   ``TREES`` bands, a path of minimum hashes. Documents with the same set of
   shingles form one class and go on as one.
2. Two classes are candidates if they share a band. All bands have the same
   length, the longest at which two documents at the threshold meet with the
   target probability.
3. Candidates are grouped into clusters, and all pairs inside a cluster are
   verified on their exact shingle sets. A large cluster is cut into blocks,
   and each pair of blocks is a piece of work of bounded size. Only link
   counts and component labels leave a piece, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from shelfshare.llm.common import document_key, free_name, rows_with_keys, stored, whole_text
from shelfshare.llm.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 32
MAX_DEPTH = 12
RECALL = 0.999
BLOCK_SHINGLES = 250_000
BLOCK_SETS = 2000  # checking a pair of blocks takes memory for the square of its sets


def prefix_depth(threshold: float = THRESHOLD, trees: int = TREES, deepest: int = MAX_DEPTH,
                 recall: float = RECALL) -> int:
    """The longest prefix at which documents at the threshold meet with the wanted recall."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, which white space separates.

    32 bits keep whole texts small on their way to Python; five of them make a
    shingle, so different shingles all but never look alike.
    """
    return F.transform(F.filter(F.split(text, r"\s+"), lambda w: w != ""), lambda w: F.hash(w))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return np.empty(0, np.uint64)
    words = words.astype(np.int64).view(np.uint64) * np.uint64(0xFF51AFD7ED558CCD)
    size = min(size, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i:len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class Forest:
    """Turns shingle sets into one key per trie, a hash of the path's prefix."""

    def __init__(self, trees: int = TREES, depth: int | None = None, seed: int = 7):
        self.trees, self.depth = trees, depth or prefix_depth(trees=trees)
        draw = np.random.default_rng(seed)
        n = trees * self.depth
        self.factors = draw.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.masks = draw.integers(0, 2**32, n, dtype=np.uint32)
        self.fold = draw.integers(0, 2**63, self.depth, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        low = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for at in range(0, len(low), 2048):  # long texts in parts
            part = low[at:at + 2048]
            np.minimum(least, ((part ^ self.masks[:, None]) * self.factors[:, None]).min(axis=1),
                       out=least)
        paths = least.reshape(self.trees, self.depth).astype(np.uint64) + np.uint64(1)
        keys = (paths * self.fold).sum(axis=1, dtype=np.uint64) + np.arange(self.trees, dtype=np.uint64)
        return ((keys ^ (keys >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _signatures(forest: Forest):
    @F.pandas_udf("struct<set_a:long,set_b:long,n_shingles:int,keys:array<long>>")
    def sign(words: pd.Series) -> pd.DataFrame:
        rows = []
        for w in words:
            grams = shingles(w)
            again = grams * np.uint64(0xC2B2AE3D27D4EB4F)
            again ^= again >> np.uint64(32)
            rows.append((int(grams.sum(dtype=np.uint64).view(np.int64)),
                         int(again.sum(dtype=np.uint64).view(np.int64)), len(grams),
                         forest.keys(grams) if len(grams) else []))
        return pd.DataFrame(rows, columns=["set_a", "set_b", "n_shingles", "keys"])

    return sign


@F.pandas_udf(ArrayType(LongType()))
def _shingle_sets(words: pd.Series) -> pd.Series:
    return words.map(lambda w: shingles(w).view(np.int64))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    sizes = np.array([len(s) for s in sets])
    grams, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    new = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), sizes)
    keep = shared[column]
    row, column = row[keep], new[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, 4_000_000 // len(sets))
    for at in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(sets), min(width, int(shared.sum()) - at)), np.float32)
        has[row[lo:hi], column[lo:hi] - at] = 1
        common += has @ has.T
    return common


def _verify(threshold: float):
    """Links and local components of the pairs that one piece of work has to check."""

    def verify(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        rows = rows.drop_duplicates("node")
        sets, side = rows["grams"].tolist(), rows["side"].to_numpy()
        sizes = np.array([len(s) for s in sets], np.float64)
        common = _overlaps(sets).astype(np.float64)
        linked = common / (sizes[:, None] + sizes - common) >= threshold
        np.fill_diagonal(linked, False)
        if rows["low"].iat[0] != rows["high"].iat[0]:  # pairs inside a block are checked elsewhere
            linked &= side[:, None] != side
        nodes = rows["node"].to_numpy()
        label, before = nodes.copy(), None
        far = np.iinfo(np.int64).max
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(linked, label, far).min(axis=1))
        return nodes, linked @ rows["weight"].to_numpy(), label

    def pieces(rows: pd.DataFrame) -> pd.DataFrame:
        found = [verify(piece) for _, piece in rows.groupby(["cluster", "low", "high"], sort=False)
                 if len(piece) > 1]
        nodes, links, labels = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)])
                                for i in range(3))
        return pd.DataFrame({"node": nodes, "links": links, "label": labels})

    return pieces


def near_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Classes of documents linked by a shingle similarity of ``threshold`` or more.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` that links lead to), ``links`` (the number of other documents at
    or above the threshold, copies included), ``n_shingles``, ``kept`` (true
    for one row of each class) and ``doc_key``.

    * Texts with fewer words than a shingle are one shingle; they match copies only.
    * Null texts and texts without words have no shingles, no links and a class each.
    * Repeated rows are copies of each other; one of them is kept.
    * Links between documents are complete up to the forest's recall.
    """
    forest = Forest(depth=prefix_depth(threshold))
    text = whole_text()
    signed = stored(docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", document_key().alias("doc_key"),
        _signatures(forest)(word_hashes(text)).alias("s")).select("row_id", "doc_id", "doc_key", "s.*"))
    same_set = ["set_a", "set_b", "n_shingles"]
    sets = stored(signed.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min(F.struct("row_id", "doc_key", "keys")).alias("first"), F.count("*").alias("weight"))
        .select(*same_set, F.col("first.row_id").alias("node"), "first.doc_key", "first.keys", "weight"))

    # documents that share a prefix meet at the smallest of them
    paths = sets.select("node", F.explode("keys").alias("key"))
    hubs = paths.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    meetings = paths.join(hubs, "key").where("node != hub").select("node", "hub")
    clusters = connected_components(meetings).withColumnRenamed("root", "cluster")

    # a small set takes up as much of a block as one of so many that fill it
    load = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    members = clusters.join(sets.select("node", "doc_key", "weight", load.alias("load")), "node")
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.sum("load") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    members = stored(members.join(blocks, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int")))
    work = members.agg(F.sum(F.col("load") * F.col("n_blocks"))).first()[0] or 0

    key = free_name(docs, "doc_key")
    texts = docs.select(document_key().alias(key), text.alias("text"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    pieces = (members.join(texts, members["doc_key"] == texts[key])
              .select("node", "weight", "cluster", "block", "n_blocks",
                      _shingle_sets(word_hashes(F.col("text"))).alias("grams"))
              .withColumn("other", other)
              .select("node", "weight", "cluster", "grams", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"),
                      (F.col("block") > F.col("other")).alias("side"))
              .withColumn("bin", F.pmod(F.xxhash64("cluster", "low", "high"),
                                        F.lit(work // BLOCK_SHINGLES + 1))))
    found = stored(pieces.groupBy("bin").applyInPandas(
        _verify(threshold), "node long, links long, label long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("node", "label"))
    classes = (sets.join(links, "node", "left").join(roots, "node", "left")
               .select(*same_set, F.coalesce("root", "node").alias("root"),
                       (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links")))
    rows = stored(signed.drop("keys").join(classes, same_set, "left")
                  .withColumn("root", F.coalesce("root", "row_id")))
    first = rows.groupBy("root").agg(F.min(F.struct("doc_id", "row_id")).alias("first"))
    return rows.join(first, "root").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"),
        "n_shingles", (F.col("row_id") == F.col("first.row_id")).alias("kept"), "doc_key")


def without_near_copies(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row for each class of near copies."""
    return rows_with_keys(docs, near_classes(docs, threshold).where("kept").select("doc_key"))
