"""Tests for the prefix-tree Jaccard join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    documents_table,
    make_near_duplicate,
    generate_text,
    run_reference_sql,
)
from yardbook.llm import jaccard, queries
from yardbook.llm.arrays import lengths_to_offsets
from yardbook.llm.set_trie import Block, link_sets


def reference_components(sets, threshold, is_candidate_pair=lambda i, j: True):
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        overlap = len(sets[i] & sets[j])
        if (
            overlap
            and is_candidate_pair(i, j)
            and overlap >= threshold * len(sets[i] | sets[j])
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.booleans(), st.booleans()),
        min_size=1,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_trie_components_match_brute_force(rows, threshold):
    sets, is_indexed, is_probe = zip(*rows)
    sizes = np.array(list(map(len, sets)))
    tokens = np.concatenate([sorted(members) for members in sets])
    block = Block(
        tokens,
        lengths_to_offsets(sizes),
        sizes,
        np.array(is_indexed),
        np.array(is_probe),
    )
    assert link_sets(block, threshold).tolist() == reference_components(
        sets,
        threshold,
        lambda a, b: is_indexed[a] and is_probe[b] or is_indexed[b] and is_probe[a],
    )


@pytest.mark.parametrize("corpus", ["sample_tables", "odd_corpus"])
def test_components_match_reference_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    _, expected = run_reference_sql("jaccard_components", data_dir)
    assert_rows(queries.near_duplicate_components(spark, data_dir), expected)


@pytest.mark.parametrize(("length", "threshold"), [(1, "0.6"), (3, "0.9"), (5, "0.8")])
def test_finds_all_similar_pairs_across_small_blocks(
    spark, like_large_data, length, threshold
):
    rng = Random(length)
    texts = [generate_text(seed, rng.randint(20, 120)) for seed in range(12)]
    texts += [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 6))) for _ in range(60)
    ]
    for _ in range(300):
        base_text = rng.choice([text for text in texts if text.count(" ") > 9])
        positions = rng.sample(range(base_text.count(" ")), rng.randint(0, 3))
        texts.append(
            make_near_duplicate(base_text, positions).rsplit(" ", rng.randint(0, 2))[0]
        )
    rng.shuffle(texts)
    tokenized = [text.split() for text in texts]
    sets = [
        {tuple(w[i : i + length]) for i in range(len(w[length:]) + 1)}
        for w in tokenized
    ]
    documents = documents_table(spark, texts)
    min_similarity = Fraction(threshold)
    link_counts = [
        sum(len(a & b) >= min_similarity * len(a | b) for b in sets) - 1 for a in sets
    ]
    assert_rows(
        jaccard.near_duplicate_groups(
            documents, length, float(min_similarity), 400, count_links=True
        ),
        zip(
            range(len(sets)),
            map(len, sets),
            reference_components(sets, min_similarity),
            link_counts,
        ),
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(12)]
    texts = [" ".join(words[:count]) for count in (11, 10, 9, 8)]
    groups_df = jaccard.near_duplicate_groups(documents_table(spark, texts), 1, 0.9)
    assert_rows(groups_df, [(0, 11, 0), (1, 10, 0), (2, 9, 0), (3, 8, 3)])


def test_large_near_duplicate_group_needs_no_cross_block_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard, "_away_roles", lambda *_: pytest.fail("sets left their blocks")
    )
    texts = [
        make_near_duplicate(generate_text(0, 200), [i % 200], i) for i in range(600)
    ]
    groups_df = jaccard.near_duplicate_groups(
        documents_table(spark, texts), block_tokens=8_000
    )
    assert_rows(groups_df.groupBy("component_id").count(), [(0, 600)])


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(0, 200)
    expected = [
        (1, text, "a"),
        (4, generate_text(1), "b"),
        (5, None, "c"),
        (6, "", "d"),
    ]
    duplicates = [
        expected[0],
        (2, text.upper(), "e"),
        (3, make_near_duplicate(text, [50]), "f"),
        (None, text, "g"),
    ]
    documents = table(
        spark, "doc_id bigint, text string, component_id string", duplicates + expected
    )
    assert_rows(jaccard.drop_near_duplicates(documents), expected)
