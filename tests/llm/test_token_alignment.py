"""Token alignment against comparing borders one by one."""

import json
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from shelfshare.llm import token_alignment
from tests.llm.rows import odd_documents

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def aligner():
    with open(A, "rb") as a, open(B, "rb") as b:
        return token_alignment.Aligner(a.read(), b.read())


@pytest.fixture(scope="module")
def one_by_one():
    """Groups of a text's tokens, from the tokenizers' own encodings and a walk over both."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    with open(A, "rb") as f:
        lines = token_alignment.rank_lines(f.read()).splitlines()
    size = {int(rank): len(token) * 3 // 4 - token.count(b"=") for token, rank in map(bytes.split, lines)}

    def b_size(i):
        return 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())

    def groups(text):
        left, right = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        joined = b"".join(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                          else b.id_to_piece(i).replace("▁", " ").encode() for i in right)
        if not text or joined != (" " + text).encode():
            return []
        found, own, other, at, reach = [], [], [], 0, 0
        for i in left:
            own.append(i)
            at += size[i]
            while reach < at:
                other.append(right[0])
                reach += b_size(right.pop(0))
            if reach == at:
                found.append((own, other))
                own, other = [], []
        return found

    return groups


def shown(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


PIECES = st.sampled_from([" ", "  ", "\n", "word", "Überß", "12", "?!", "日本語", "🎉", "<|endoftext|>", "<s>", "é",
                          "ﬁ", "▁", "<0x41>", "the ", "ing"])
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join) | st.text(max_size=20), min_size=1, max_size=5)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_equals_comparing_one_by_one(aligner, one_by_one, texts):
    n_a, n_b, n_groups, groups, links, uses = (x.to_pylist() for x in aligner.align(texts))
    for i, expected in enumerate(map(one_by_one, texts)):
        assert groups[i] == shown(expected)
        assert (n_a[i], n_b[i]) == tuple(sum(len(g[side]) for g in expected) for side in (0, 1))
        pairs = Counter((a[-1] << token_alignment.ID_BITS) | b[-1] for a, b in expected)
        assert dict(zip(links[i], uses[i], strict=True)) == pairs and n_groups[i] == len(expected)


def test_printable_bytes_of_the_vocabulary():
    with open(A, "rb") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    with open(A, "rb") as f:
        ranks = dict(map(bytes.split, token_alignment.rank_lines(f.read()).splitlines()))
    assert len(ranks) == len(vocabulary)
    for token in ("Ġthe", "Ã©", "Ċ"):
        text = ByteLevel().decode([token]).encode()
        assert ranks[token_alignment.base64.b64encode(text)] == b"%d" % vocabulary[token]


def test_counts_over_all_documents(spark, one_by_one):
    docs = odd_documents(spark)
    rows = token_alignment.written(token_alignment.aligned(docs, A, B), "aligned")
    got = token_alignment.with_link_counts(rows).collect()
    texts = [r.text or "" for r in docs.collect()]
    links = [[(a[-1], b[-1]) for a, b in one_by_one(t)] for t in texts]
    counts = Counter(x for found in links for x in found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = [(len(f), sum(counts[x] == highest[x[1]] for x in f), sum(counts[x] for x in f)) for f in links]
    assert sorted((r.n_links, r.n_best, r.count_sum) for r in got) == sorted(expected)
    assert token_alignment.with_link_counts(rows.limit(0)).count() == 0
