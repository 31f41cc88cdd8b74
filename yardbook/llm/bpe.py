"""Byte-level BPE encoding and decoding of a text column, in one scan and without a shuffle.

Text is split into pre-tokens, and each distinct pre-token is encoded in one of two ways. Exact
vocabulary matches are looked up with a minimal perfect hash. The rest go through BPE merges, lowest
rank first, using a heap over a linked list of their bytes. The letter and number classes used for
pre-tokenisation depend on the Unicode version of the installed ``regex`` package.

Token ids are packed into a binary value as little-endian unsigned 32-bit integers, so training
data loaders can read them directly with ``numpy.frombuffer(ids, "<u4")``.
"""

import base64
import struct
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.llm.arrays import to_list_array, lengths_to_offsets
from yardbook.llm.perfect_hash import PerfectHash
from yardbook.llm.texts import map_texts

# Pre-tokenisation pattern for the public 50,000-entry byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MEMO_ENTRIES, _MEMO_LENGTH = 500_000, 32


class MergeTable:
    """Lookup table from a pair of token ranks to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._joins: list[dict[int, int]] = [{} for _ in range(max(ranks.values()) + 1)]
        for token, rank in ranks.items():
            for split_pos in range(1, len(token)):
                if token[:split_pos] in ranks and token[split_pos:] in ranks:
                    self._joins[ranks[token[:split_pos]]][
                        ranks[token[split_pos:]]
                    ] = rank

    def apply(self, pretoken: bytes) -> list[int]:
        """Encode a pre-token by merging the leftmost lowest-rank pair until no merges remain.

        Takes O(n log n) time for n bytes. Each token is indexed by the offset of its first byte,
        and each heap entry is packed into one integer as ``rank * n + offset``.
        """
        size = len(pretoken)
        merges = self._joins
        byte_ids = self._byte_ids
        ids = [byte_ids[byte] for byte in pretoken] + [None]
        next_offsets = list(range(1, size + 1))
        prev_offsets = list(range(-1, size))
        pair_ranks = [merges[left].get(right) for left, right in pairwise(ids)]
        heap = [
            rank * size + start
            for start, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, start = entry // size, entry % size
            if pair_ranks[start] != rank:
                continue
            right_start = next_offsets[start]
            end = next_offsets[start] = next_offsets[right_start]
            prev_offsets[end], ids[start] = start, rank
            ids[right_start] = pair_ranks[right_start] = None
            merge_rank = pair_ranks[start] = merges[rank].get(ids[end])
            if merge_rank is not None:
                heappush(heap, merge_rank * size + start)
            if start:
                prev_start = prev_offsets[start]
                merge_rank = pair_ranks[prev_start] = merges[ids[prev_start]].get(rank)
                if merge_rank is not None:
                    heappush(heap, merge_rank * size + prev_start)
        return [token_id for token_id in ids if token_id is not None]


def _concat_bytes(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(parts, offsets), b"")


class Vocabulary:
    """A byte-level BPE vocabulary and its pre-tokenisation pattern. Ranks are used as token ids."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte.")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if len(tokens_by_rank) < len(ranks):
            raise ValueError("No two tokens may share a rank.")
        self._merges = MergeTable(ranks)
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._hash = PerfectHash(list(ranks))
        self._slot_ids = np.empty(len(ranks), _TOKEN_ID_DTYPE)
        self._slot_ids[self._hash.slots(list(ranks))] = list(ranks.values())
        self._memo: dict[bytes, bytes] = {}

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a local file with one base64 token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def _merged(self, pretoken: bytes) -> bytes:
        ids = self._merges.apply(pretoken)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(self._memo) >= _MEMO_ENTRIES:
            self._memo.clear()
        if len(pretoken) <= _MEMO_LENGTH:
            self._memo[pretoken] = packed_ids
        return packed_ids

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text as packed token ids."""
        # By default, regex releases and reacquires the GIL for every match.
        split_texts = [self._pattern.findall(text, concurrent=False) for text in texts]
        pretokens = pa.array(
            list(chain.from_iterable(split_texts)), pa.binary()
        ).dictionary_encode()
        unique_pretokens = pretokens.dictionary.to_numpy(zero_copy_only=False)

        ids = self._slot_ids[self._hash.slots(unique_pretokens)]
        miss_mask = pc.not_equal(self._tokens.take(ids), pretokens.dictionary)
        lookup_misses = unique_pretokens[miss_mask.to_numpy(zero_copy_only=False)]
        merged_ids = [
            self._memo.get(pretoken) or self._merged(pretoken)
            for pretoken in lookup_misses
        ]
        lookup_ids = (
            pa.array(ids).view(pa.binary(_TOKEN_ID_DTYPE.itemsize)).cast(pa.binary())
        )
        packed_ids = pc.replace_with_mask(
            lookup_ids, miss_mask, pa.array(merged_ids, pa.binary())
        )
        return _concat_bytes(
            packed_ids.take(pretokens.indices),
            lengths_to_offsets(list(map(len, split_texts))),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence to bytes. Null, truncated or unknown ids yield null."""
        sequences = packed_ids.to_pylist()
        valid_mask = [
            seq is not None and len(seq) % _TOKEN_ID_DTYPE.itemsize == 0
            for seq in sequences
        ]
        sequences = [
            seq if is_valid else b"" for seq, is_valid in zip(sequences, valid_mask)
        ]
        ids = np.frombuffer(b"".join(sequences), _TOKEN_ID_DTYPE)
        tokens = self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        decoded = _concat_bytes(
            tokens,
            lengths_to_offsets(list(map(len, sequences))) // _TOKEN_ID_DTYPE.itemsize,
        )
        return pc.if_else(pa.array(valid_mask, pa.bool_()), decoded, None)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode the full text as packed token ids, treating special tokens as ordinary text.

    Encoding is deterministic. Null or empty text produces no ids.
    """
    return map_texts(text, lambda texts: [vocabulary.encode(texts)], "ids binary")[
        "ids"
    ]


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to UTF-8 bytes. Null, truncated or unknown ids yield null."""

    @F.arrow_udf("binary")
    def decoded(packed_ids: pa.Array) -> pa.Array:
        return vocabulary.decode(packed_ids)

    return decoded(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode then decode the text, returning a struct of packed ``ids`` and ``decoded`` bytes."""

    def encode_and_decode(texts: list[str]) -> tuple[pa.Array, pa.Array]:
        ids = vocabulary.encode(texts)
        return ids, vocabulary.decode(ids)

    return map_texts(text, encode_and_decode, "ids binary, decoded binary")


def token_count(ids: Column) -> Column:
    """Return the number of token ids in a packed value."""
    return (F.octet_length(ids) / _TOKEN_ID_DTYPE.itemsize).cast("long")
