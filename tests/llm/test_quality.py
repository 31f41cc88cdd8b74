"""Tests for quality scoring by weighted k-nearest-neighbour voting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import final_plan
from tests.llm.corpus import (
    documents_table,
    evaluate_on_texts,
    labels_table,
    generate_text,
)
from yardbook.llm import queries
from yardbook.llm.quality import fit_quality_model, quality, term_frequencies
from yardbook.llm.texts import NOT_SPACE, WordTokeniser


def train_quality_model(spark, texts, labels):
    return fit_quality_model(documents_table(spark, texts), labels_table(spark, labels))


def test_scores_match_brute_force_knn(spark):
    texts = [generate_text(i).replace(" ", "!! ", i % 60) for i in range(420)]
    model = train_quality_model(
        spark, texts[:120], [int(i % 60 < 30) for i in range(120)]
    )
    expected = []
    for embedding in (
        term_frequencies(WordTokeniser(NOT_SPACE)(texts[120:])) @ model.projection
    ):
        similarities = model.vectors @ embedding / np.linalg.norm(embedding)
        nearest = np.argsort(-similarities)[:7]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest] ** 2)
        )
    scores = evaluate_on_texts(
        spark, texts[120:], quality(F.col("text"), model, 7, sharpness=2)
    )
    assert scores == pytest.approx(expected, abs=1e-8)


def test_deduplicates_examples_and_includes_all_tied_neighbours(spark):
    model = train_quality_model(spark, [generate_text(0)] * 9 + [" "], [1] * 8 + [0, 1])
    texts = [generate_text(0), None, "", " "]
    assert evaluate_on_texts(spark, texts, quality(F.col("text"), model, 1)) == [
        0.5,
        0,
        0,
        0,
    ]


def test_empty_training_set_gives_neutral_score(spark):
    assert evaluate_on_texts(
        spark, ["word"], quality(F.col("text"), train_quality_model(spark, [], []))
    ) == [0.5]


def test_held_out_accuracy(spark, larger_tables):
    scores = queries.quality_scores(spark, larger_tables)
    plan = final_plan(scores)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    labels = queries.read_corpus_table(spark, larger_tables, "labels")
    held_out = scores.filter("held_out").join(labels, "doc_id")
    positive_rates = dict(held_out.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.05
