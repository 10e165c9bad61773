"""Byte-level BPE encoding and decoding as a monoid tree reduction.

A long text is halved until its pieces are short. Pieces are encoded alone,
and neighbours are joined by encoding a window around their border again. The
window grows on both sides until it starts and ends where a word is followed
by white space. No match of the split pattern reaches across such a place,
whatever stands around it, so the tokens outside the window are final. Joining
is associative, and the result equals encoding the whole text at once.
Decoding concatenates the bytes of the pieces up the same kind of tree.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.common import free_name, whole_text

# How a text is split before its pieces are encoded; part of the vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
PIECE_CHARS = 16_384


class TreeCodec:
    """Encodes and decodes with one vocabulary of token ranks."""

    def __init__(self, ranks_file: bytes, piece_chars: int = PIECE_CHARS):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
        self.piece_chars = piece_chars

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``, as 32-bit little-endian numbers."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.piece_chars:
            return self._plain(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle),
                          self._encode(text, middle, end))

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray,
              right: np.ndarray) -> np.ndarray:
        first, last = middle - 1, middle + 1
        while first > start and not _word_ends(text, first):
            first -= 1
        while last < end and not _word_ends(text, last):
            last += 1
        first, last = max(first, start), min(last, end)
        # a token has a byte at least, so the tokens to replace are among so many
        n_left, n_right = (len(x.encode()) for x in (text[first:middle], text[middle:last]))
        tail = np.cumsum(self.token_bytes[left[-n_left:][::-1]])
        head = np.cumsum(self.token_bytes[right[:n_right]])
        return np.concatenate([left[:len(left) - np.searchsorted(tail, n_left) - 1],
                               self._plain(text[first:last]),
                               right[np.searchsorted(head, n_right) + 1:]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= self.piece_chars:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _word_ends(text: str, at: int) -> bool:
    """Whether white space at ``at`` follows something else."""
    return text[at] in " \n" and not text[at - 1].isspace()


@lru_cache(maxsize=4)
def _codec(ranks_file: bytes) -> TreeCodec:
    return TreeCodec(ranks_file)  # once per Python worker


def encoder(ranks_path: str):
    """A column function from text to packed token ids (32 bits each, little-endian)."""
    with open(ranks_path, "rb") as f:
        ranks_file = f.read()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:  # one text at a time becomes a Python object
        codec = _codec(ranks_file)
        return pa.array((codec.encode(text.as_py()).tobytes() for text in texts), pa.binary())

    return encode


def decoder(ranks_path: str):
    """A column function from packed token ids to the bytes of the text."""
    with open(ranks_path, "rb") as f:
        ranks_file = f.read()

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        codec = _codec(ranks_file)
        return pa.array((codec.decode(np.frombuffer(ids.as_buffer(), "<u4")) for ids in packed), pa.binary())

    return decode


def n_tokens(packed: Column) -> Column:
    return F.floor(F.octet_length(packed) / 4).cast("long")


def encoded(docs: DataFrame, ranks_path: str, into: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of every whole text in a column ``into``.

    * Null and empty texts have no tokens: an empty value, not null.
    * Strings that stand for special tokens elsewhere are ordinary text.
    * Rows are never merged or split, so repeated rows stay repeated.
    * If ``docs`` has a column of that name already, underscores are appended.
    """
    return docs.withColumn(free_name(docs, into), encoder(ranks_path)(whole_text()))


def decoded(rows: DataFrame, ranks_path: str, ids: str = "token_ids",
            into: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that the packed ids stand for; null ids give null."""
    empty = F.lit(b"")
    text = decoder(ranks_path)(F.coalesce(F.col(ids), empty))
    return rows.withColumn(free_name(rows, into), F.when(F.col(ids).isNotNull(), text))
