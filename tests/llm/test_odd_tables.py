"""Tests that queries return one result per row, regardless of edge-case rows or extra columns."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from yardbook.llm import queries

PER_DOCUMENT_QUERIES = [
    queries.packed_sequences,
    queries.toxicity_scores,
    queries.token_digests,
    queries.document_languages,
    queries.document_licences,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.texts_without_boilerplate,
    queries.near_duplicate_components,
]


@pytest.mark.parametrize("corpus", ["odd_corpus", "keyless_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_input_row(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    result = query(spark, data_dir)
    if "piece" in result.columns:
        result = result.filter("piece = 0")
    if "score" in result.columns:
        result = result.filter(F.col("score").between(0, 1))
    documents = queries.read_corpus_table(spark, data_dir)
    assert_rows(result.select("doc_id"), documents.select("doc_id"))


def test_empty_embeddings_table_returns_no_neighbours(spark, empty_corpus):
    assert_rows(queries.similar_embeddings(spark, empty_corpus), [])
