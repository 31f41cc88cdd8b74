"""Tests for the nearest-neighbour graph and search, validated against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from yardbook.llm import neighbour_graph
from yardbook.llm.neighbour_graph import build_graph
from yardbook.llm.neighbour_search import nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def search(spark, rows, query_filter="true", beam=192, **graph_options):
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    vectors = vectors.withColumns(
        {name: F.lit("other") for name in ("node", "score", "vector")}
    )
    graph = build_graph(vectors, **graph_options)
    return graph, nearest_neighbours(graph, vectors.filter(query_filter), beam=beam)


def test_recall_with_clusters_and_one_third_duplicate_vectors(spark, like_large_data):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3_000, 12)).astype(np.float32)
    points[:800] = points[:800] / 20 + np.repeat(rng.normal(size=(8, 12)), 100, axis=0)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    graph, neighbours = search(
        spark, rows, "vec_id % 20 = 0", 40, degree=12, values_per_task=1 << 19
    )
    assert graph.size == graph.links.count() == 2_001 and graph.members.count() == 3_000

    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T).round(13)
    np.fill_diagonal(similarities, -2)
    expected_ids = np.argsort(-similarities, axis=1, kind="stable")[:, :5]
    results = sorted(neighbours.collect())
    assert [(row.query_id, row.rank) for row in results] == [
        (query_id, rank) for query_id in range(0, 3_000, 20) for rank in range(1, 6)
    ]
    assert (
        np.mean([row.vec_id in expected_ids[row.query_id] for row in results]) >= 0.97
    )
    expected_scores = [similarities[row.query_id, row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(expected_scores, abs=1e-12)
    assert [row.vec_id for row in results if row.query_id == 60] == [0, 3, 6, 9, 12]


def test_finds_hub_of_near_duplicates_with_bounded_candidate_set_membership(
    spark, monkeypatch
):
    original_descend = neighbour_graph._descend
    max_memberships = []

    def descend_spy(neighbour_lists, candidate_sets, *args):
        memberships = (
            candidate_sets.select(F.explode(F.concat("fresh", "old")))
            .groupBy("col")
            .count()
        )
        max_memberships.append(memberships.agg(F.max("count")).first()[0])
        return original_descend(neighbour_lists, candidate_sets, *args)

    monkeypatch.setattr(neighbour_graph, "_descend", descend_spy)
    points = 1 + np.random.default_rng(0).normal(size=(600, 64)) / 20
    points[0] = 1
    _, neighbours = search(
        spark, list(enumerate(points.tolist())), "vec_id % 50 = 1", degree=16
    )
    expected_ids = np.argsort(
        -points[1::50] @ points.T / np.linalg.norm(points, axis=1)
    )[:, 1]
    top_matches = neighbours.filter("rank = 1").select("query_id", "vec_id")
    assert_rows(top_matches, zip(range(1, 600, 50), expected_ids))
    assert 8 * 16 <= max(max_memberships) <= 9 * 16


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1e30]), (2, [0.0, -1e-30]), (3, [-2.0, 0.0])]
    rows += [rows[1], (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    _, neighbours = search(spark, rows, "vec_id = 0 OR vec_id >= 10")
    assert_rows(neighbours, [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)])


def test_search_with_single_distinct_vector(spark):
    _, neighbours = search(spark, [(7, [3.0, 4.0]), (8, [3.0, 4.0])])
    assert_rows(neighbours, [(7, 1, 8, 1.0), (8, 1, 7, 1.0)])
