"""Exact duplicates found by a tree merge of sorted digest runs.

Every input partition turns its documents into a run: one entry per distinct
text digest with the identifier that stays and the number of copies. The
partitions then exchange their runs in rounds, as in a binomial exchange: in
round *j* the *j*-th group of bits of an entry's run number is replaced by the
same bits of its digest, so entries of the same text from up to
``2 ** round_bits`` runs meet and merge. After the last round the run number
depends on the digest alone, and every text has one entry.

A text that fills a third of the corpus collapses to one entry per partition
before anything moves, and no merge sees more than ``2 ** round_bits`` entries
of one text. The answers travel back down the same tree, so the joins that
bring them to the documents are as even as the merges were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.common import document_key, rows_with_keys, stored, whole_text

TEXT_KEY = ["digest", "n_bytes", "second_hash"]


def _exchanged(run: Column, shift: int, bits: int) -> Column:
    """``run`` with ``bits`` bits from ``shift`` on taken from the text's hash."""
    mask = ((1 << bits) - 1) << shift
    return run.bitwiseAND(F.lit(~mask)).bitwiseOR(F.col("second_hash").bitwiseAND(F.lit(mask)))


def _merged(entries: DataFrame, run: str) -> DataFrame:
    """One entry per run and text: the largest identifier and the number of copies."""
    return entries.groupBy(F.col(run).alias("run"), *TEXT_KEY).agg(
        F.max("keep").alias("keep"), F.sum("copies").alias("copies"))


def exact_groups(docs: DataFrame, round_bits: int = 3) -> DataFrame:
    """Group the documents whose texts are identical; nothing is normalised.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` of its group), ``group_size``, ``kept``,
    ``text_sha256`` and ``doc_key``.

    * A null text counts as empty; all empty texts form one group.
    * A null ``doc_id`` is smaller than any other.
    * Of repeated rows with the same ``doc_id`` and text, exactly one is kept.
    * An empty table gives an empty result.
    * Texts count as equal if SHA-256, length and a second hash all agree.
    """
    text = whole_text()
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", document_key().alias("doc_key"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("second_hash")))
    # the upper bits of a row's number are its partition
    rows = rows.withColumn("run", F.shiftright("row_id", 33))
    last_run = rows.agg(F.max("run")).first()[0] or 0

    levels = [stored(_merged(rows.select(
        "run", *TEXT_KEY, F.struct("doc_id", "row_id").alias("keep"), F.lit(1).alias("copies")),
        "run"))]
    for shift in range(0, last_run.bit_length(), round_bits):
        sent = levels[-1].withColumn("next_run", _exchanged(F.col("run"), shift, round_bits))
        levels[-1] = sent
        levels.append(stored(_merged(sent, "next_run")))

    answers = levels.pop()
    while levels:
        answers = (levels.pop().select("run", *TEXT_KEY, "next_run")
                   .join(answers.withColumnRenamed("run", "next_run"), ["next_run", *TEXT_KEY])
                   .drop("next_run"))
    return rows.join(answers, ["run", *TEXT_KEY]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row_id") == F.col("keep.row_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "doc_key")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the largest ``doc_id``."""
    return rows_with_keys(docs, exact_groups(docs).where("kept").select("doc_key"))
