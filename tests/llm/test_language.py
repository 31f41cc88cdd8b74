"""Tests for language identification against exact n-gram sets and on held-out documents."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    documents_table,
    evaluate_on_texts,
    labels_table,
    generate_text,
)
from yardbook.llm import queries
from yardbook.llm.language import fit_filters, detect_language

TRAINING_TEXTS = {lang: generate_text(0, 3_000, lang) for lang in SYLLABLES}


def train_filters(spark, training_texts, **options):
    documents = documents_table(spark, training_texts.values())
    return fit_filters(
        documents, labels_table(spark, training_texts, "string"), **options
    )


def grams(text):
    padded = [f" {word} " for word in text.lower().split()]
    ngrams = (
        w[i : i + n] for w in padded for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_score_is_fraction_of_ngrams_seen_in_language(spark):
    training_texts = {lang: TRAINING_TEXTS[lang] for lang in ("aa", "cc")}
    texts = [
        generate_text(1, 20) + " " + generate_text(1, 60, "cc"),
        generate_text(2).upper(),
        "bake xylophone",
    ]
    predictions = evaluate_on_texts(
        spark,
        texts,
        detect_language(F.col("text"), train_filters(spark, training_texts)),
    )
    assert [row.lang for row in predictions] == ["cc", "aa", "aa"]
    for text, row in zip(texts, predictions):
        training_ngrams = set(grams(training_texts[row.lang]))
        expected_score = sum(ngram in training_ngrams for ngram in grams(text)) / len(
            grams(text)
        )
        assert row.score == pytest.approx(expected_score, abs=1e-4)


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    alphabet = [chr(code_point) for code_point in range(0x4E00, 0x5600)]
    filters = train_filters(
        spark, {"crowded": " ".join(alphabet[:600]), "small": "abc"}, slot_bits=12
    )
    assert filters.false_positive_rates()[0] > 0.5
    text = " ".join(alphabet[600:] + ["abc"] * 150)
    assert evaluate_on_texts(
        spark, [text], detect_language(F.col("text"), filters)["lang"]
    ) == ["small"]


def test_handles_more_than_eight_languages_and_ties(spark):
    training_texts = {f"l{i:02}": chr(0x4E00 + i) * 3 for i in range(20)}
    filters = train_filters(
        spark,
        training_texts
        | {"twin": training_texts["l19"], None: "unlabelled", "mute": "123"},
    )
    texts = [*training_texts.values(), None, "", "12 !", "́"]
    predictions = evaluate_on_texts(
        spark, texts, detect_language(F.col("text"), filters)
    )
    assert [row.lang for row in predictions] == [*training_texts, *["und"] * 4]
    assert [row.score for row in predictions] == [1] * 20 + [0] * 4


def test_language_is_undetermined_without_training_data(spark):
    assert evaluate_on_texts(
        spark, ["bake"], detect_language(F.col("text"), train_filters(spark, {}))
    ) == [("und", 0)]


def test_held_out_labels_are_predicted_but_excluded_from_training(spark, sample_tables):
    documents = queries.read_corpus_table(spark, sample_tables)
    predictions_df = queries.document_languages(spark, sample_tables).join(
        documents, "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert predictions_df.filter("held_out").agg(F.avg(is_correct)).first()[0] > 0.98
    masked_df = predictions_df.withColumn(
        "lang", F.when(F.col("held_out"), "secret").otherwise(F.col("lang"))
    )
    assert queries.train_language_filters(masked_df).languages == (
        "de",
        "en",
        "es",
        "fr",
    )
