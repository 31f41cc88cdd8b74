"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from tests.llm.corpus import evaluate_on_texts
from yardbook.llm import bpe, queries
from yardbook.llm.perfect_hash import PerfectHash

CHARACTERS = st.sampled_from("ae 'st\n\r\x1c\x85\xa01.") | st.characters(codec="utf-8")


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return bpe.Vocabulary.read(rank_file)


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    entries = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


@given(st.lists(st.binary(), min_size=1, unique=True))
def test_hash_is_perfect_and_minimal(keys):
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(len(keys)))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(CHARACTERS)))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(texts)
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_for_all_assigned_characters(
    vocabulary, expected_ids
):
    """The two libraries may use different Unicode versions, both newer than Python's."""
    characters = map(chr, range(sys.maxunicode))
    cases = [
        f"{char}'s"
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    texts = ["".join(cases[i : i + 16]) for i in range(0, len(cases), 16)]
    actual = vocabulary.encode(texts).to_pylist()
    assert [
        hex(ord(t[0])) for t, ids in zip(texts, actual) if ids != expected_ids(t)
    ] == []


def test_rank_ties_merge_leftmost_first_and_exact_matches_skip_merging():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    assert bpe.MergeTable(ranks).apply(b"aaa") == [256, 97]
    assert bpe.MergeTable(ranks).apply(b"xyz") == list(b"xyz")
    assert np.frombuffer(bpe.Vocabulary(ranks).encode(["xyz"])[0].as_py(), "<u4") == [
        257
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc", max_size=40),
)
def test_merges_match_tiktoken_for_arbitrary_vocabularies(entries, text):
    """A generated token may rank before its parts or be reachable through multiple merges."""
    tokens = [*map(str.encode, entries), *(bytes([byte]) for byte in range(256))]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    ids = np.frombuffer(bpe.Vocabulary(ranks).encode([text])[0].as_py(), "<u4")
    assert ids.tolist() == encoding.encode_ordinary(text)


def test_columns_round_trip_and_invalid_ids_decode_to_null(spark, vocabulary):
    decoded = bpe.decode(bpe.encode(F.col("text"), vocabulary), vocabulary)
    texts = ["<|endoftext|> \N{COW}", None]
    assert evaluate_on_texts(spark, texts, decoded) == [texts[0].encode(), b""]
    invalid_df = spark.createDataFrame(
        [(None,), (b"\x01",), (b"\xff" * 4,)], "ids binary"
    )
    assert_rows(
        invalid_df.select(bpe.decode(F.col("ids"), vocabulary).alias("bytes")),
        [(None,)] * 3,
    )


@pytest.mark.parametrize("corpus", ["sample_tables", "odd_corpus"])
def test_token_digests_match_tiktoken(spark, request, expected_ids, corpus):
    data_dir = request.getfixturevalue(corpus)
    expected = []
    for row in queries.read_corpus_table(spark, data_dir).collect():
        ids, text = expected_ids(row.text or ""), (row.text or "").encode()
        digests = (hashlib.sha256(value).hexdigest() for value in (ids, text))
        expected.append((row.doc_id, len(ids) // 4, *digests))
    assert_rows(queries.token_digests(spark, data_dir), expected)
