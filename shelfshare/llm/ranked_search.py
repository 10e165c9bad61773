"""Ranked lexical search with pipelined term partitioning.

The terms of all items are divided among owners, the rarest terms first. Items
travel in bundles from owner to owner. A bundle carries an accumulator for each
document that a term has reached so far, and every owner adds the integer
contributions of its posting lists. After the last owner the accumulators are
scores, and the best documents of each item are selected.

Bundles and posting lists are cut into blocks of documents, so a term that
stands in every document is never one group. An accumulator is dropped once
the terms still to come can't lift it above as many documents of its own block
as an item returns, which never changes the result.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.common import stored, whole_text, written
from shelfshare.operators.ranking import top_k

# Runs of ASCII letters, ASCII digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# An owner's terms stand in a smaller part of the documents than this; the last owner has the rest.
OWNERS = (0.01, 0.1)
BUNDLE_ITEMS = 256
BLOCK_DOCUMENTS = 2048
# No term frequency gives more than this per unit of a term's weight.
FULL_FREQUENCY = 1_000_000
LENGTH_PERCENT = 50  # how much a document's length counts
STATE = "bundle int, block int, item_no long, rest long, docs array<long>, scores array<long>"


def lower_ascii(term: Column) -> Column:
    """``term`` with A to Z in lower case and all other characters untouched."""
    return F.when(F.octet_length(term) == F.length(term), F.lower(term)).otherwise(
        F.translate(term, string.ascii_uppercase, string.ascii_lowercase))


def item_terms(items: DataFrame) -> DataFrame:
    """``item_no``, ``item_id`` and each different ``term``; rows of one ``item_id`` are one item."""
    numbered = stored(items.select("item_id").distinct().withColumn("item_no", F.monotonically_increasing_id()))
    words = items.select(F.col("item_id").alias("id"),
                         F.explode(F.regexp_extract_all(whole_text(), F.lit(TERM), 0)).alias("word"))
    return stored(words.join(numbered, F.col("id").eqNullSafe(F.col("item_id")))
                  .select("item_no", "item_id", lower_ascii(F.col("word")).alias("term")).distinct())


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` stands in each document.

    Columns: ``row_id``, ``doc_id``, ``length`` (all terms of the document),
    ``term`` and ``frequency``. Each document also has a row with an empty
    term, which no text contains, so that documents without a match count too.
    """
    words = F.regexp_extract_all(whole_text(), F.lit(TERM), 0)
    no_term = docs.sparkSession.range(1).select(F.lit("").alias("term"))
    wanted = written(terms.select("term").distinct().unionByName(no_term), "wanted-terms")
    return (docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", words.alias("words"))
            .select("row_id", "doc_id", F.size("words").cast("long").alias("length"),
                    F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
            .select("row_id", "doc_id", "length", lower_ascii(F.col("word")).alias("term"))
            .join(wanted, "term").groupBy("row_id", "doc_id", "length", "term")
            .agg(F.count("*").alias("frequency")))


def _weighted(terms: DataFrame, found: DataFrame, n_docs: int) -> DataFrame:
    """Terms with ``weight``, ``owner``, and per bundle the ``items`` that want them.

    With an item comes the most that its terms at later owners can add.
    """
    n = F.lit(n_docs)
    weight = F.floor(F.log((2 * n + 2) / (2 * F.col("n_with") + 1)) * 1000)
    owner = sum((F.col("n_with") >= n * share).cast("int") for share in OWNERS)
    weighed = (found.where("term != ''").groupBy("term").agg(F.count("*").alias("n_with"))
               .select("term", weight.alias("weight"), owner.alias("owner")))
    n_items = terms.agg(F.count_distinct("item_no")).first()[0]
    bundle = F.pmod(F.xxhash64("item_no"), F.lit(n_items // BUNDLE_ITEMS + 1)).cast("int")
    asked = terms.join(weighed, "term").withColumn("bundle", bundle)
    later = [F.sum(F.when(F.col("owner") > own, F.col("weight")).otherwise(0)) * FULL_FREQUENCY
             for own in range(len(OWNERS) + 1)]
    rest = asked.groupBy("item_no").agg(F.array(*later).alias("later"))
    return (asked.join(rest, "item_no").groupBy("bundle", "term", "weight", "owner")
            .agg(F.collect_list("item_no").alias("items"),  # at most a bundle
                 F.collect_list(F.get("later", F.col("owner"))).alias("rests")))


def _add_lists(k: int):
    """One owner's step: its posting lists are added to the accumulators of a bundle."""

    def add(carried: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        rows = carried if len(carried) else lists
        bundle, block = rows["bundle"].iat[0], rows["block"].iat[0]
        docs = np.unique(np.concatenate([*carried["docs"], *lists["docs"]]))
        items = np.unique(np.concatenate([carried["item_no"].to_numpy(np.int64), *lists["items"]]))
        scores, rest = np.zeros((len(items), len(docs)), np.int64), np.zeros(len(items), np.int64)
        for item, left, at, score in zip(*(carried[c] for c in ("item_no", "rest", "docs", "scores")), strict=True):
            row = np.searchsorted(items, item)
            rest[row] = left
            scores[row, np.searchsorted(docs, at)] = score
        for wanted, left, weight, at, gains in zip(
                *(lists[c] for c in ("items", "rests", "weight", "docs", "gains")), strict=True):
            row = np.searchsorted(items, wanted)
            rest[row] = left
            scores[np.ix_(row, np.searchsorted(docs, at))] += weight * gains
        least = np.ones(len(items), np.int64)
        if len(docs) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k] - rest)
        kept = [np.flatnonzero(s >= low) for s, low in zip(scores, least, strict=True)]
        return pd.DataFrame({"bundle": bundle, "block": block, "item_no": items, "rest": rest,
                             "docs": [docs[i] for i in kept], "scores": [s[i] for s, i in zip(scores, kept, strict=True)]})

    return add


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of ``docs`` that score highest for each item of ``items``.

    A term weighs more the fewer documents hold it, and its occurrences count
    less the more there are and the longer the document is. Scores are whole
    numbers, so they don't depend on the order of addition.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal
    scores are ranked by the smaller ``doc_id``.

    * Only documents with a score above 0 are returned, which may be none.
    * Null and empty texts have no terms; a null ``item_id`` is an item of its own.
    * Rows with the same ``item_id`` are one item with the terms of all.
    * Repeated documents are ranked each by itself.
    """
    terms = item_terms(items)
    found = stored(postings(docs, terms))
    sizes = found.where("term = ''")
    n_docs, n_terms = sizes.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    n_blocks = sizes.count() // BLOCK_DOCUMENTS + 1
    length = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * length * {n_docs}L) div {n_terms or 1}L")
    gain = F.expr("(1000000000 * frequency) div (1000 * frequency + 20 * relative_length)")
    lists = stored(
        found.where("term != ''").withColumn("relative_length", length)
        .select(F.pmod(F.xxhash64("row_id"), F.lit(n_blocks)).cast("int").alias("block"), "term",
                F.struct("row_id", gain.alias("gain")).alias("posting"))
        .repartition("block", "term")  # lists begun in many places would take up more than their postings
        .groupBy("block", "term").agg(F.collect_list("posting").alias("list"))  # at most a block
        .join(written(_weighted(terms, found, n_docs), "weighted-terms"), "term")
        .select("owner", "bundle", "block", "items", "rests", "weight", F.col("list.row_id").alias("docs"),
                F.col("list.gain").alias("gains")))

    carried = docs.sparkSession.createDataFrame([], STATE)
    for owner in range(len(OWNERS) + 1):
        carried = (carried.groupBy("bundle", "block")
                   .cogroup(lists.where(F.col("owner") == owner).groupBy("bundle", "block"))
                   .applyInPandas(_add_lists(k), STATE))
    scored = (carried.select("item_no", F.explode(F.arrays_zip("docs", "scores")).alias("x"))
              .select("item_no", F.col("x.docs").alias("row_id"), F.col("x.scores").alias("score"))
              .join(sizes.select("row_id", "doc_id"), "row_id"))
    best = top_k(scored, ["item_no"], [F.desc("score"), F.asc("doc_id"), F.asc("row_id")], k)
    return best.join(terms.select("item_no", "item_id").distinct(), "item_no").select(
        "item_id", "rank", "doc_id", "score")
