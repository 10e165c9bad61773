"""Columns, types and digests of the corpus jobs, worked out one document at a time."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfshare.llm import byte_bpe, jobs
from tests.llm.rows import prose

# Made up for the test: copies, odd spaces, other scripts, a null and an empty text.
TEXTS = ["one two", "one two", None, "", " \x1c\t ", "<|endoftext|> it's", "日本語 🎉", "x" * 3000,
         *(" ".join(prose(seed, 30 + seed)) for seed in range(12)), " ".join(prose(3, 33))]
DOCS = [(3 * i + 1, text, [None, "web", "Books", "é"][i % 4]) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(DOCS, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def by_id(df, schema):
    """Rows by document, after checking the first columns and their types."""
    assert df.dtypes[:len(schema.split(", "))] == [tuple(c.split()) for c in schema.split(", ")]
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == [d[0] for d in DOCS]
    return {r.doc_id: r for r in rows}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_exact_copies(spark, base):
    found = by_id(jobs.exact_copies(spark, base),
                  "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string")
    groups = defaultdict(list)
    for i, text, _ in DOCS:
        groups[text or ""].append(i)
    for i, text, _ in DOCS:
        same = groups[text or ""]
        assert tuple(found[i])[1:5] == (max(same), len(same), i == max(same), sha256((text or "").encode()))


def test_token_round_trip(spark, base):
    found = by_id(jobs.token_round_trip(spark, base),
                  "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BPE_RANKS), "rb") as f:
        encoding = byte_bpe.TreeCodec(f.read()).encoding
    for i, text, _ in DOCS:
        ids = encoding.encode_ordinary(text or "")
        assert tuple(found[i])[1:4] == (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256((text or "").encode()))


def test_mixed_sources(spark, base):
    found = by_id(jobs.mixed_sources(spark, base),
                  "doc_id bigint, size bigint, source_size bigint, target double, taken bigint")
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, _ in DOCS}
    of_source, taken, target = Counter(), Counter(), {}
    for i, _, source in DOCS:
        of_source[source] += size[i]
        taken[source] += found[i].taken
        target[source] = found[i].target
    assert all((found[i].size, found[i].source_size) == (size[i], of_source[source]) for i, _, source in DOCS)
    assert all(found[i].taken <= 2 * size[i] for i in size)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * of_source[s] + 1e-6 for s in target)
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in target)


def test_shard_assignment(spark, base):
    found = by_id(jobs.shard_assignment(spark, base),
                  "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int")
    places = defaultdict(list)
    for i, text, _ in DOCS:
        data = (text or "").encode()
        assert tuple(found[i])[1:4] == (len(data) + 16, zlib.crc32(data), "bytes")
        places[found[i].shard].append(found[i].slot)
    assert set(places) <= set(range(jobs.SHARDS))
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())


def test_aligned_tokens(spark, base):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    found = by_id(jobs.aligned_tokens(spark, base),
                  "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                  "count_sum bigint, groups_sha256 string")
    folder = os.environ["TOKENIZER_DIR"]
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, jobs.PIECE_MODEL))
    whole = Tokenizer.from_file(os.path.join(folder, jobs.BYTE_VOCABULARY))
    for i, text, _ in DOCS:
        if not text:
            assert tuple(found[i])[1:] == (0, 0, 0, 0, 0, 0, "")
        elif re.fullmatch("[a-z]+( [a-z]+)*", text):  # both vocabularies give such texts back unchanged
            assert found[i].n_a == len(whole.encode(" " + text, add_special_tokens=False).ids)
            assert found[i].n_b == len(pieces.encode(text))
            assert 0 < found[i].n_groups <= min(found[i].n_a, found[i].n_b)
            assert found[i].count_sum >= found[i].n_links >= found[i].n_best
            assert re.fullmatch("[0-9a-f]{64}", found[i].groups_sha256)


def test_near_copies(spark, base):
    found = by_id(jobs.near_copies(spark, base), "doc_id bigint, class_id bigint, links bigint")
    same = defaultdict(list)
    for i, text, _ in DOCS:
        words = tuple((text or "").split())
        same[words or i].append(i)
    assert {i: (r.class_id, r.links) for i, r in found.items()} == {
        i: (min(group), len(group) - 1) for group in same.values() for i in group}
