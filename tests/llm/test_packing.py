"""Tests for packing documents into sequences of different capacities."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import final_plan, table
from tests.comparison import assert_rows
from yardbook.llm.packing import best_fit, pack_sequences, pack_tokens

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"
COSTS = {4: 6.0, 10: 11.0, 20: 30.0}
PAD_ID = 2**32 - 1


def test_best_fit_opens_bins_at_lowest_unit_cost_fills_tightest_first_and_shrinks():
    assert best_fit([12, 9, 7, 3, 1], COSTS) == [
        (0, 20, 0),
        (1, 10, 0),
        (0, 20, 12),
        (2, 4, 0),
        (0, 20, 19),
    ]


@given(st.lists(st.integers(1, 20)))
def test_best_fit_matches_linear_scan_of_bins(sizes):
    sizes, free_space, expected = sorted(sizes, reverse=True), [], []
    for size in sizes:
        if max(free_space, default=0) < size:
            free_space.append(10 if size <= 10 else 20)
        best_bin = free_space.index(min(space for space in free_space if space >= size))
        free_space[best_bin] -= size
        expected.append(best_bin)
    assert [bin_id for bin_id, _, _ in best_fit(sizes, COSTS)] == expected


def test_places_each_token_once_in_smallest_sequence_that_fits(spark, like_large_data):
    rng = Random(1)
    lengths = {doc_id: rng.randint(1, 50) for doc_id in range(900)}
    lengths_df = table(spark, LENGTHS_SCHEMA, lengths.items())
    packed = pack_sequences(lengths_df, COSTS, pieces_per_shard=300)
    doc_positions = defaultdict(list)
    sequence_offsets = defaultdict(list)
    for row in packed.collect():
        doc_positions[row.doc_id] += range(
            row.first_token, row.first_token + row.n_tokens
        )
        sequence_offsets[row.sequence_id, row.capacity] += range(
            row.offset, row.offset + row.n_tokens
        )
    assert all(
        sorted(doc_positions[doc_id]) == list(range(n)) for doc_id, n in lengths.items()
    )
    assert len({sequence_id for sequence_id, _ in sequence_offsets}) == len(
        sequence_offsets
    )
    for (_, capacity), offsets in sequence_offsets.items():
        assert sorted(offsets) == list(range(len(offsets)))
        assert capacity == min(size for size in COSTS if size >= len(offsets))
    assert sum(lengths.values()) > 0.97 * sum(
        capacity for _, capacity in sequence_offsets
    )
    assert_rows(
        pack_sequences(lengths_df.repartition(7), COSTS, pieces_per_shard=300), packed
    )


def test_handles_invalid_lengths_and_duplicate_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), (4, 3), (4, 3), (None, 3), (5, 20)]
    assert_rows(
        pack_sequences(table(spark, LENGTHS_SCHEMA, rows), COSTS).drop(
            "piece", "first_token"
        ),
        [
            *((doc_id, 0, 0, None, None, None) for doc_id in (1, 2, 3)),
            (5, 0, 20, 0, 20, 0),
            (4, 0, 3, 1, 10, 0),
            (4, 1, 3, 1, 10, 3),
            (None, 0, 3, 1, 10, 6),
        ],
    )


def encoded_table(spark, rows):
    encoded_rows = [
        (doc_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    return spark.createDataFrame(encoded_rows, "doc_id long, ids binary")


def count_packed_tokens(sequences):
    """Validate sequence sizes and padding, and count each (doc_id, position, token_id)."""
    counts = Counter()
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        positions = [
            (p.doc_id, p.first_token + i) for p in row.pieces for i in range(p.n_tokens)
        ]
        assert (
            len(ids)
            == row.capacity
            == min(size for size in COSTS if size >= len(positions))
        )
        assert set(ids[len(positions) :]) <= {PAD_ID}
        counts.update(
            (*position, token_id) for position, token_id in zip(positions, ids)
        )
    return counts


def test_packs_each_token_once_for_normal_and_edge_case_rows(spark, like_large_data):
    rng = Random(2)
    rows = [
        (doc_id, rng.sample(range(PAD_ID), rng.randint(1, 50))) for doc_id in range(300)
    ]
    rows += [
        rows[0],
        (1, [7]),
        (None, [8, 9]),
        (300, None),
        (301, []),
        (302, list(range(5_000))),
    ]
    conflicting_columns = dict.fromkeys(
        ["length", "row", "piece", "shard", "n_tokens"], F.lit("other")
    )
    packed = pack_tokens(
        encoded_table(spark, rows).withColumns(conflicting_columns),
        PAD_ID,
        COSTS,
        20_000,
    )
    sequences = packed.collect()
    assert count_packed_tokens(sequences) == Counter(
        (doc_id, position, token_id)
        for doc_id, ids in rows
        for position, token_id in enumerate(ids or [])
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert final_plan(packed).count("Exchange") == 1


def test_distributes_duplicate_rows_across_shards(spark):
    sequences = pack_tokens(
        encoded_table(spark, [(1, [5] * 10)] * 400), PAD_ID, COSTS, 6_400
    ).collect()
    shard_counts = Counter(row.sequence_id >> 32 for row in sequences)
    assert shard_counts.total() == 400 and max(shard_counts.values()) < 150


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])]])
def test_input_without_tokens_returns_no_sequences(spark, rows):
    assert_rows(pack_tokens(encoded_table(spark, rows), PAD_ID), [])
