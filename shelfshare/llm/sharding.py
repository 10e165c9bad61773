"""Shards of nearly equal bytes through fixed virtual slots.

A record's identifier and text are hashed into one of a fixed number of virtual slots.
Bytes are totalled per slot, and a small versioned table maps slots to shards.
Rebalancing edits that table: slots that fit their shard stay where they are,
the others are dealt, largest first, to the emptiest shard. Records never
need to be compared with each other, and the table has ``N_SLOTS`` rows
whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.llm.common import free_name, stored, whole_text

N_SLOTS = 4096
RECORD_OVERHEAD = 16


def virtual_slot(n_slots: int = N_SLOTS) -> Column:
    """The slot of a document; it stays the same as long as the document and ``n_slots`` do.

    The text counts too, so that documents without an identifier are spread.
    """
    return F.pmod(F.xxhash64("doc_id", whole_text()), F.lit(n_slots)).cast("int")


def slot_totals(records: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """Bytes and records of every virtual slot, empty ones included."""
    filled = records.groupBy("virtual_slot").agg(
        F.sum("size").alias("slot_bytes"), F.count("*").alias("slot_rows"))
    every = records.sparkSession.range(n_slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(filled, "virtual_slot", "left").na.fill(0)


def _dealt(slots: DataFrame, loads: DataFrame, n_shards: int) -> DataFrame:
    """Deal slots, largest first, each to the shard with the fewest bytes so far.

    ``loads`` has the bytes and slots that shards hold already. Both tables are
    bounded by the number of slots, so one row can carry the whole deal.
    """
    shards = slots.sparkSession.range(n_shards).select(F.col("id").cast("int").alias("shard"))
    start = shards.join(loads, "shard", "left").na.fill(0).select(
        F.struct("held_bytes", "held_slots", "shard").alias("load"))
    queue = slots.select(F.struct("slot_bytes", "virtual_slot").alias("slot"))
    table = start.unionByName(queue, allowMissingColumns=True).agg(
        F.collect_list("load").alias("loads"),
        F.sort_array(F.collect_list("slot"), asc=False).alias("queue"))

    def deal(state: Column, slot: Column) -> Column:
        emptiest = F.array_min(state["loads"])
        loads = F.transform(state["loads"], lambda x: F.when(
            x["shard"] == emptiest["shard"],
            F.struct((x["held_bytes"] + slot["slot_bytes"]).alias("held_bytes"),
                     (x["held_slots"] + 1).alias("held_slots"), x["shard"].alias("shard")),
        ).otherwise(x))
        placed = F.struct(slot["virtual_slot"].alias("virtual_slot"),
                          emptiest["shard"].alias("shard"))
        return F.struct(loads.alias("loads"), F.array_append(state["placed"], placed).alias("placed"))

    nothing = F.array().cast("array<struct<virtual_slot:int,shard:int>>")
    return table.select(F.explode(F.aggregate(
        "queue", F.struct(F.col("loads"), nothing.alias("placed")), deal,
        lambda state: state["placed"])).alias("x")).select("x.*")


def rebalanced(totals: DataFrame, n_shards: int, current: DataFrame | None = None) -> DataFrame:
    """The slot-to-shard map for ``n_shards`` shards: ``virtual_slot``, ``shard``.

    With a ``current`` map, each shard keeps its largest slots up to an equal
    part of all bytes; only the surplus and the slots of removed shards move.
    """
    if current is None:
        current = totals.select("virtual_slot", F.lit(None).cast("int").alias("shard"))
    by_size = Window.partitionBy("shard").orderBy(F.desc("slot_bytes"), "virtual_slot")
    placed = (totals.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
              .withColumn("even", F.sum("slot_bytes").over(Window.partitionBy()) / n_shards)
              .withColumn("stays", F.coalesce(
                  (F.col("shard") < n_shards)
                  & (F.sum("slot_bytes").over(by_size.rowsBetween(Window.unboundedPreceding, 0))
                     <= F.col("even")), F.lit(False))))
    staying = placed.where("stays")
    loads = staying.groupBy("shard").agg(F.sum("slot_bytes").alias("held_bytes"),
                                         F.count("*").alias("held_slots"))
    return staying.select("virtual_slot", "shard").unionByName(
        _dealt(placed.where("not stays"), loads, n_shards))


def write_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store one version of the map beside the earlier ones."""
    slot_map.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def sized_records(docs: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` of every document.

    A record takes the UTF-8 bytes of its text, none for a null text, and a
    fixed overhead.
    """
    text = whole_text()
    return docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       virtual_slot(n_slots).alias("virtual_slot"))


def assign_shards(docs: DataFrame, n_shards: int, map_path: str, version: int = 1,
                  previous: int | None = None, n_slots: int = N_SLOTS) -> DataFrame:
    """Give every document a shard and a place in it; store the map that decides.

    Returns one row per input row: ``doc_id``, ``size``, ``text_crc32``,
    ``shard``, ``place`` (numbered from 0 without gaps within a shard) and
    ``virtual_slot``. ``previous`` names the stored version to edit.

    * Shards come out nearly equal in bytes; one record is never split.
    * Repeated rows are records of their own and share a slot. Rows that have
      only the ``doc_id`` in common, or none, do not.
    * An empty table gives an empty result and a map all the same.
    """
    spark = docs.sparkSession
    records = stored(sized_records(docs, n_slots))
    totals = stored(slot_totals(records, n_slots))
    current = None if previous is None else read_map(spark, map_path, previous)
    write_map(rebalanced(totals, n_shards, current), map_path, version)

    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = totals.join(read_map(spark, map_path, version), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), "virtual_slot")  # one row per slot
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).alias("place"), "virtual_slot"))


def write_shards(docs: DataFrame, map_path: str, version: int, path: str, n_slots: int = N_SLOTS) -> None:
    """Write every row of ``docs`` into one folder of Parquet files per shard, by a stored map.

    The slot is computed from the row itself, so no row depends on a match elsewhere.
    """
    slot, shard = free_name(docs, "virtual_slot"), free_name(docs, "shard")
    slots = read_map(docs.sparkSession, map_path, version).toDF(slot, shard)
    (docs.withColumn(slot, virtual_slot(n_slots)).join(F.broadcast(slots), slot)  # one row per slot
     .drop(slot).write.partitionBy(shard).parquet(path))
