"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often
as its target needs. A document's virtual finish time is the number of words
its source has sent up to and including it, divided by the source's target.
Sorting all documents by finish time interleaves the sources in proportion to
their targets, and the mix is cut where the total budget is spent.

Running totals over a source that may hold a third of the corpus, and over the
whole mix, are made in two steps: totals of narrow buckets of the sort order,
then running sums inside each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.llm.common import document_key, free_name, stored, whole_text

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 20_000
MAX_REPEATS = 2


def with_running_total(rows: DataFrame, value: str, into: str, bucket: Column, order: list[str],
                       groups: list[str]) -> DataFrame:
    """Add ``into``: the sum of ``value`` up to and including each row, per group.

    ``bucket`` must grow with ``order``. Only bucket totals are summed across
    a whole group; the rows of one bucket are all that one task sorts.
    """
    rows = rows.withColumn("_bucket", bucket)
    keys = [*groups, "_bucket"]
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.sum(value).alias("_sum")).select(
        *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_inside", F.sum(value).over(inside)).join(starts, keys)
            .withColumn(into, F.col("_start") + F.col("_inside"))
            .drop("_bucket", "_inside", "_start"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """Words to take from each source: ``source_no``, ``source_size``, ``target``.

    The sources, in code point order with null last, get the weights in turn
    and divide ``share`` times the words of all sources. A target stops at
    ``MAX_REPEATS`` times its source's size; the excess goes to the other
    sources by weight until no target is above. That ends with a common level
    of words per unit of weight for all sources below their limit. The table
    has one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    limit = F.col("source_size") * F.lit(float(MAX_REPEATS))
    # sources by how soon they reach their limit; those before a row are full at its level
    fills = Window.orderBy("full_at", "source_no")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sizes.withColumn("source_no", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
            .withColumn("limit", limit).withColumn("full_at", limit / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(everything) * F.lit(share))
            .withColumn("level", level)
            # the first source that its level doesn't fill sets the level of all after it,
            # whose own levels are lower
            .withColumn("common", F.max(F.when(F.col("level") < F.col("full_at"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("limit", F.coalesce(
                F.col("common") * F.col("weight"), F.col("limit"))))
            .select("source", "source_no", "source_size", "target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
        seed: int = 0) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from its source), ``taken`` (words the mix takes,
    repeats counted), ``repeats`` and ``doc_key``.

    * A document is taken whole, at most ``MAX_REPEATS`` times.
    * Null and empty texts have size 0 and are never taken.
    * A null source is a source of its own.
    * Repeated rows count as documents of their own.
    * The order depends on ``seed``, ``doc_id`` and text alone, so reruns agree.
    """
    sized = stored(docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", document_key().alias("doc_key"),
        F.col("source").cast("string"),
        F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    n_rows = sizes.agg(F.sum("n")).first()[0] or 0
    bits = max(1, (n_rows // ROWS_PER_BUCKET).bit_length())

    targets = stored(source_targets(sizes, weights, share))
    queued = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
              .drop("source").withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_key")))
    # the top bits of the shuffled order, moved so that they grow with it
    bucket = F.shiftright("shuffled", 64 - bits)
    sent = with_running_total(queued, "size", "sent", bucket, ["shuffled", "doc_key", "row_id"],
                              ["source_no"])
    entries = stored(
        sent.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
        .withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("sent")) / F.col("target"))
        .select("row_id", "source_no", "turn", "size", "finish"))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    slice_no = F.floor(F.col("finish") / (F.col("finish") + 1) * F.lit(float(1 << bits)))
    taken = (with_running_total(entries, "size", "spent", slice_no,
                                ["finish", "source_no", "turn", "row_id"], [])
             .where(F.col("spent") <= F.lit(budget))
             .groupBy("row_id").agg(F.count("*").alias("repeats")))
    return (queued.join(taken, "row_id", "left")
            .withColumn("repeats", F.coalesce("repeats", F.lit(0)))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("repeats")).alias("taken"), "repeats", "doc_key"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them.

    Rows with the same ``doc_id`` and text stand for each other.
    """
    times, key = free_name(docs, "repeats"), free_name(docs, "mixed_key")
    chosen = (mix(docs, **settings).where("repeats > 0").groupBy(F.col("doc_key").alias(key))
              .agg(F.sum("repeats").cast("int").alias(times)))
    return (docs.withColumn(key, document_key()).dropDuplicates([key]).join(chosen, key)
            .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns))
