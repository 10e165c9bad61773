"""The tree codec against encoding whole texts at once."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfshare.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as f:
        return byte_bpe.TreeCodec(f.read(), piece_chars=3)


PIECES = st.sampled_from(["'", "'ll", "re", " ", "  ", "\n", "\t", "\x1c", " ", "　", "word",
                          "Überß", "12", "٣", "?!", "日本語", "🎉", "<|endoftext|>", "é"])


@settings(max_examples=500, deadline=None)
@given(st.lists(PIECES, max_size=30).map("".join) | st.text(max_size=60))
def test_equals_encoding_at_once(codec, text):
    ids = codec.encode(text)
    assert ids.tolist() == codec.encoding.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_odd_rows(spark):
    texts = [None, "", "", " \n ", "a" * 50_000, "it's  a test \n" * 5_000, "it's  a test \n" * 5_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string")
    rows = byte_bpe.decoded(byte_bpe.encoded(docs, RANKS), RANKS, "token_ids_").orderBy("doc_id").collect()
    with open(RANKS, "rb") as f:
        whole = byte_bpe.TreeCodec(f.read()).encoding
    for row, text in zip(rows, texts, strict=True):
        assert row.decoded == (text or "").encode()
        assert row.token_ids_ == np.array(whole.encode_ordinary(text or ""), "<u4").tobytes()
    assert byte_bpe.encoded(docs.limit(0), RANKS).count() == 0
