"""Tests for the conditional random field (CRF) and toxicity scoring. Toxic words are made up."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import final_plan
from tests.llm.corpus import (
    TOXIC_WORDS,
    documents_table,
    evaluate_on_texts,
    add_toxic_words,
    labels_table,
    generate_text,
)
from yardbook.llm import crf, queries
from yardbook.llm.toxicity import fit_tagger, annotate_spans, toxicity


@given(
    st.lists(st.tuples(st.floats(-12, 12), st.floats(-5, 5)), min_size=1, max_size=9)
)
def test_marginals_match_brute_force_enumeration(token_scores):
    emissions, transitions = np.array(token_scores).T
    tag_sequences = np.array(list(product([0, 1], repeat=len(token_scores))))
    tag_pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    potentials = np.exp(tag_sequences @ emissions + tag_pairs @ transitions[1:])
    unary, pairwise = crf.marginals(emissions, transitions)
    np.testing.assert_allclose(unary, potentials @ tag_sequences / potentials.sum())
    np.testing.assert_allclose(pairwise[1:], potentials @ tag_pairs / potentials.sum())


def test_marginals_are_numerically_stable_for_long_chain_of_extreme_scores():
    emissions = np.tile([500.0, 500.0, -500.0], 100_000)
    unary, _ = crf.marginals(emissions, np.full(len(emissions), 4.0))
    np.testing.assert_allclose(unary, emissions > 0, atol=1e-9)


@pytest.fixture(scope="module")
def tagger():
    examples = [(generate_text(i), []) for i in range(60)]
    for i in range(60, 100):
        prefix = generate_text(i, 30)
        text = f"{prefix} zorgle blixnut {generate_text(-i, 30)}"
        examples.append((text, [(len(prefix) + 1, len(prefix) + 15)]))
    return fit_tagger(examples)


def test_spans_are_character_offsets_even_at_end_of_long_text(spark, tagger):
    texts = [
        f"\N{COW}é {generate_text(1, 9)} Zorgle, BLIXNUT! {generate_text(2, 9)}",
        "zorgle blixnut",
    ]
    texts += [
        f"{generate_text(3, 200_000)} zorgle blixnut",
        generate_text(3, 200_000),
        None,
        "",
        "12 !",
    ]
    results = evaluate_on_texts(spark, texts, toxicity(F.col("text"), tagger))
    span_texts = [
        [text[s.begin : s.end] for s in row.spans] for text, row in zip(texts, results)
    ]
    assert span_texts == [
        ["Zorgle, BLIXNUT"],
        ["zorgle blixnut"],
        ["zorgle blixnut"],
        [],
        [],
        [],
        [],
    ]
    assert [row.score >= 0.5 for row in results[:4]] == [True, True, True, False]
    assert [row.score for row in results[4:]] == [0, 0, 0]
    assert tagger.bond > 0


def test_derives_spans_from_document_labels_without_near_duplicate_bias(spark):
    toxic_texts = [add_toxic_words(generate_text(i), i) for i in range(20)]
    toxic_texts += [
        f"{toxic_texts[0]} harmless rarity of copies {i}" for i in range(40)
    ]
    texts = toxic_texts + [generate_text(i) for i in range(100, 400)]
    labels = labels_table(spark, [1] * len(toxic_texts) + [0] * 300)
    annotated = annotate_spans(documents_table(spark, texts), labels)
    assert {
        text[begin:end] for text, spans in annotated for begin, end in spans
    } == set(TOXIC_WORDS)


@pytest.mark.parametrize("label", [0, 1, None])
def test_tagger_trained_on_single_class_flags_nothing(spark, label):
    texts = [generate_text(i) for i in range(10)]
    labels = labels_table(spark, [label] * 10)
    tagger = fit_tagger(annotate_spans(documents_table(spark, texts), labels))
    assert (
        max(evaluate_on_texts(spark, texts, toxicity(F.col("text"), tagger)["score"]))
        < 0.5
    )


def test_held_out_accuracy(spark, larger_tables):
    scores = queries.toxicity_scores(spark, larger_tables)
    plan = final_plan(scores)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    labels = queries.read_corpus_table(spark, larger_tables, "labels")
    held_out = scores.filter("held_out").join(labels, "doc_id")
    positive_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
