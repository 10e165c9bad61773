"""Alignment of two tokenizers' tokens on the same text, by interval coalescing.

Both tokenizers cut a text into tokens that are ranges of its bytes. All ranges
of both are sorted by their start, and the running maximum of their ends tells
how far the ranges so far reach. Where a range starts at that point or beyond,
a group of overlapping tokens ends: both tokenizers have a border there. The
last tokens of the two sides, which end a group together, are linked.

How often two tokens are linked in the whole corpus tells how well they match.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.byte_bpe import TreeCodec
from shelfshare.llm.common import whole_text, written

ID_BITS = 20  # of a token's id in a link
CHUNK_CHARS = 500_000  # texts aligned at once, unless one is longer
ALIGNED = ("row_id long, doc_id long, n_a long, n_b long, n_groups long, groups string, "
           "links array<long>, uses array<long>")


def rank_lines(vocabulary: bytes) -> bytes:
    """The entries of a byte-level BPE vocabulary in JSON, as lines of base64 bytes and rank.

    Such a file writes each byte as a character: printable ones as themselves,
    the others in order as the characters from 256 on.
    """
    content = json.loads(vocabulary)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {token["content"] for token in content["added_tokens"]}
    return b"\n".join(base64.b64encode(bytes(byte[c] for c in token)) + b" %d" % rank
                      for token, rank in content["model"]["vocab"].items() if token not in special)


class Aligner:
    """Encodes texts with both tokenizers and groups the tokens.

    ``a`` is the content of a byte-level BPE vocabulary in JSON, ``b`` that of a
    SentencePiece model that puts a space before each text.
    """

    def __init__(self, a: bytes, b: bytes):
        self.a, self.b = TreeCodec(rank_lines(a)), sentencepiece.SentencePieceProcessor(model_proto=b)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.vocab_size())]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        # every id in decimal digits, with room for the sign after it
        ids = [b"%d" % i for i in range(max(len(self.a.token_bytes), len(self.b_bytes)))]
        width = len(ids[-1]) + 1
        self.n_digits = np.array([len(x) for x in ids])
        self.digits = np.frombuffer(b"".join(x.ljust(width) for x in ids), np.uint8).reshape(-1, width)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both; none if the text is empty or a tokenizer changes it."""
        b = self.b.encode(text) if text else []
        spaced = " " + text
        if b"".join([self.b_bytes[i] for i in b]) != spaced.encode():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return self.a.encode(spaced).astype(np.int64), np.array(b, np.int64)

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` from ``n_a`` on, for several texts at once."""
        encoded = [self.encode(text) for text in texts]
        n_a, n_b = (np.array([len(x[side]) for x in encoded], np.int64) for side in (0, 1))
        a, b = (np.concatenate([x[side] for x in encoded]) for side in (0, 1))
        # both sides have the same bytes, so the texts can follow each other as one
        group_a, group_b = coalesced(self.a.token_bytes[a], self.b_sizes[b])
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        last_a, last_b = np.cumsum(size_a), np.cumsum(size_b)  # one beyond each group's last token

        text_ends = np.cumsum(n_a)
        groups_before = np.concatenate([[0], np.searchsorted(last_a, text_ends, "right")])
        shown, ends = self._shown(a, b, group_a, group_b, last_a, last_b, np.cumsum(n_a + n_b))

        linked = (a[last_a - 1] << ID_BITS) | b[last_b - 1]
        text = np.repeat(np.arange(len(texts)), np.diff(groups_before))
        order = np.lexsort((linked, text))
        linked, text = linked[order], text[order]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(linked) != 0) | (np.diff(text) != 0)])[:len(text)])
        starts = pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32))
        return [pa.array(n_a), pa.array(n_b), pa.array(np.diff(groups_before)),
                pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(shown)),
                pa.ListArray.from_arrays(starts, pa.array(linked[first])),
                pa.ListArray.from_arrays(starts, pa.array(np.diff(first, append=len(text))))]

    def _shown(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
               last_a: np.ndarray, last_b: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The groups of all texts as ``a1,a2|b1;a3|b2,b3`` in bytes, and where each text ends."""
        at_a = np.arange(len(a)) + (last_b - np.bincount(group_b))[group_a]
        at_b = np.arange(len(b)) + last_a[group_b]
        ids, sign = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[at_a], ids[at_b] = a, b
        sign[at_a[last_a - 1]], sign[at_b[last_b - 1]] = ord("|"), ord(";")
        n, row = self.n_digits[ids], np.arange(len(ids))
        signs = self.digits[ids]
        signs[row, n] = sign
        n[text_ends[text_ends > 0] - 1] -= 1  # no sign after a text's last group
        shown = signs[np.arange(signs.shape[1]) <= n[:, None]]
        return shown, np.concatenate([[0], np.concatenate([[0], np.cumsum(n + 1)])[text_ends]])


def coalesced(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group that each token of either side belongs to, from their sizes in bytes."""
    ends = np.concatenate([np.cumsum(sizes_a), np.cumsum(sizes_b)])
    starts = ends - np.concatenate([sizes_a, sizes_b])
    order = np.argsort(starts, kind="stable")
    reach = np.maximum.accumulate(ends[order])
    breaks = np.zeros(len(starts), np.int64)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(starts), np.int64)
    group[order] = np.cumsum(breaks)
    return group[:len(sizes_a)], group[len(sizes_a):]


@lru_cache(maxsize=2)
def _aligner(a: bytes, b: bytes) -> Aligner:
    return Aligner(a, b)  # once per Python worker


def aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Encode every whole text with both tokenizers and group their tokens.

    Returns one row per input row: ``row_id``, ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``groups`` (ids in order, as ``a1,a2|b1;a3|b2,b3``),
    ``links`` (different pairs of tokens that end together, see ``ID_BITS``) and
    ``uses`` (how often each occurs).

    * Null and empty texts have no tokens, nor have texts that a tokenizer
      changes, as their bytes can't be compared.
    * Strings that stand for special tokens elsewhere are ordinary text.
    * Repeated rows are aligned each by itself.
    """
    with open(a_path, "rb") as a_file, open(b_path, "rb") as b_file:
        a, b = a_file.read(), b_file.read()
    names = [part.split()[0] for part in ALIGNED.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a, b)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            at = 0
            while at < len(texts):
                end, chars = at + 1, len(texts[at])
                while end < len(texts) and chars + len(texts[end]) <= CHUNK_CHARS:
                    chars += len(texts[end])
                    end += 1
                ids = [batch.column(name).slice(at, end - at) for name in ("row_id", "doc_id")]
                yield pa.RecordBatch.from_arrays([*ids, *aligner.align(texts[at:end])], names)
                at = end

    return docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"),
                       whole_text().alias("text")).mapInArrow(align, ALIGNED)


def link_counts(rows: DataFrame) -> DataFrame:
    """How often each ``link`` holds in all ``rows``; ``best``: no other with its B token is more frequent."""
    b_token = F.col("link").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    counts = _single_links(rows).groupBy("link").agg(F.sum("uses").alias("count"))
    highest = counts.groupBy(b_token.alias("b_token")).agg(F.max("count").alias("highest"))
    return (counts.withColumn("b_token", b_token).join(highest, "b_token")
            .select("link", "count", (F.col("count") == F.col("highest")).alias("best")))


def _single_links(rows: DataFrame) -> DataFrame:
    return rows.select("row_id", F.explode(F.arrays_zip("links", "uses")).alias("x")).select(
        "row_id", F.col("x.links").alias("link"), "x.uses")


def with_link_counts(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` of :func:`aligned` with how well their links match in the whole corpus.

    Adds ``n_links``, ``n_best`` (links whose count is the highest of their B
    token) and ``count_sum`` (the counts of all links), 0 without links.
    """
    known = written(link_counts(rows), "link-counts")
    uses = F.col("uses")
    sums = (_single_links(rows).join(known, "link").groupBy("row_id")
            .agg(F.sum(uses).alias("n_links"), F.sum(F.when(F.col("best"), uses).otherwise(0)).alias("n_best"),
                 F.sum(uses * F.col("count")).alias("count_sum")))
    return rows.join(sums, "row_id", "left").na.fill(0, ["n_links", "n_best", "count_sum"])
