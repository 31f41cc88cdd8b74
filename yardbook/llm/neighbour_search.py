"""Batched greedy beam search over a neighbour graph.

Each query keeps a beam of its best nodes so far. A step joins the beams' fresh nodes with their
links, routes the query to the blocks holding the linked vectors, and merges better candidates into
the beam. A beam's admission threshold never decreases, so an evicted node cannot re-enter and no
visited set is needed.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.llm.arrays import from_list_array, list_parent_indices
from yardbook.llm.expressions import bind_once
from yardbook.llm.neighbour_graph import (
    NeighbourGraph,
    sample_nodes,
    select_valid_vectors,
)
from yardbook.llm.neighbour_lists import (
    NEIGHBOUR_LISTS_SCHEMA,
    CANDIDATES_SCHEMA,
    select_top_candidates,
    admission_threshold,
    merge_candidates,
    normalise_vectors,
)
from yardbook.operators.joins import join_on
from yardbook.storage import drop_materialized, materialize, no_rows, releasing_shuffles

_VALUES_PER_BLOCK = 1 << 18
_VALUES_PER_LANE = 1 << 20


def _split_by_block(nodes: Column, block_size: int) -> Column:
    """Split a non-empty, sorted array of nodes into one (``block``, ``nodes``) struct per block."""

    def block_at(index: Column) -> Column:
        return F.floor(F.get(nodes, index) / block_size)

    def split_at(starts: Column) -> Column:
        def build_slice(start: Column, index: Column) -> Column:
            length = F.coalesce(F.get(starts, index + 1), F.size(nodes)) - start
            return F.struct(
                block_at(start).alias("block"),
                F.slice(nodes, start + 1, length).alias("nodes"),
            )

        return F.transform(starts, build_slice)

    indices = F.sequence(F.lit(0), F.size(nodes) - 1)
    return bind_once(
        F.filter(indices, lambda i: ~block_at(i).eqNullSafe(block_at(i - 1))), split_at
    )


def _score_candidates(
    probes: pa.Table, vectors: pa.Table, beam_width: int, num_groups: int
) -> pa.Table:
    """Score one block's candidates and keep the best above each query's admission threshold."""
    nodes, offsets = from_list_array(probes["nodes"])
    query_indices = list_parent_indices(offsets)
    scores = np.empty(len(nodes), np.float32)
    if len(nodes):
        vectors = vectors.sort_by("node")
        node_vectors = normalise_vectors(vectors["vector"])
        query_vectors = normalise_vectors(probes["vector"])
        node_indices = nodes - vectors["node"][0].as_py()
        batch_size = max(1, _VALUES_PER_BLOCK // node_vectors.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(nodes), batch_size)
        ):
            scores[batch] = np.einsum(
                "ij,ij->i",
                query_vectors[query_indices[batch]],
                node_vectors[node_indices[batch]],
            )
    admitted = scores > probes["bar"].to_numpy()[query_indices]
    ids = probes["owner"].to_numpy()
    return select_top_candidates(
        ids,
        query_indices[admitted],
        nodes[admitted],
        scores[admitted],
        beam_width,
        num_groups,
    )


def _beam_search(
    graph: NeighbourGraph, queries: DataFrame, beam_width: int, convergence_k: int
) -> DataFrame:
    """Return the final beams. A query stops once a step leaves its top ``convergence_k`` unchanged."""
    block_size = max(1, _VALUES_PER_BLOCK // graph.dimensions)
    num_blocks = ceil(graph.size / block_size)
    num_queries = queries.count()
    num_candidates = min(graph.size, 2 * graph.degree * beam_width)
    num_values = num_queries * (
        num_candidates + min(num_candidates, num_blocks) * graph.dimensions
    )
    num_salts = max(1, ceil(num_values / num_blocks / _VALUES_PER_LANE))
    num_groups = max(
        1,
        ceil(
            num_queries
            * min(num_candidates, num_blocks * beam_width)
            / _VALUES_PER_BLOCK
        ),
    )
    vectors = graph.nodes.select(
        F.floor(F.col("node") / block_size).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_salts - 1))).alias(
            "lane"
        ),
        "node",
        "vector",
    )

    def advance_beams(beams: DataFrame, frontier: DataFrame) -> DataFrame:
        block_slices = bind_once(
            F.sort_array("nodes"), lambda nodes: _split_by_block(nodes, block_size)
        )
        salt = F.pmod(F.xxhash64("owner"), F.lit(num_salts)).alias("lane")
        probes = frontier.select("owner", "vector", "bar", salt, F.inline(block_slices))
        candidates = (
            probes.groupBy("block", "lane")
            .cogroup(vectors.groupBy("block", "lane"))
            .applyInArrow(
                lambda probes, vectors: _score_candidates(
                    probes, vectors, beam_width, num_groups
                ),
                CANDIDATES_SCHEMA,
            )
        )
        return materialize(merge_candidates(beams, candidates, beam_width, num_groups))

    start_node = F.coalesce("node", F.pmod(F.col("fingerprint.low"), F.lit(graph.size)))
    entry_points = queries.join(
        graph.nodes.drop("vector"), "fingerprint", "left"
    ).withColumns(
        {
            "nodes": F.array_append(
                sample_nodes(start_node, graph.size, graph.degree), start_node
            ),
            "bar": F.lit(float("-inf")).cast("float"),
        }
    )
    beams = advance_beams(
        no_rows(queries.sparkSession, NEIGHBOUR_LISTS_SCHEMA), entry_points
    )
    is_improving = F.arrays_overlap(F.slice("nodes", 1, convergence_k), "fresh")
    while not beams.filter(is_improving).isEmpty():
        frontier = (
            beams.filter(is_improving)
            .select(
                "owner",
                admission_threshold(beam_width),
                F.explode("fresh").alias("node"),
            )
            .join(graph.links, "node")
            .groupBy("owner")
            .agg(
                F.max("bar").alias("bar"),
                F.array_distinct(F.flatten(F.collect_list("links"))).alias("nodes"),
            )
        )
        previous_beams, beams = beams, advance_beams(
            beams, frontier.join(queries, "owner")
        )
        drop_materialized(previous_beams)
    return beams


def _cosine_similarity(left: str, right: str) -> Column:
    def dot(first: str, second: str) -> Column:
        products = F.zip_with(
            first, second, lambda a, b: a.cast("double") * b.cast("double")
        )
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    return F.try_divide(
        dot(left, right), F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    )


def _first(
    df: DataFrame, k: int, partition_by: str, *order_by: Column | str
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def nearest_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int = 5, beam: int = 192
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each (``vec_id``, ``embedding``) query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity of the
    original vectors in double precision. Ties are broken by lowest ``vec_id``. Rows with the
    query's own id are excluded. A wider ``beam`` improves recall at a higher cost.

    Queries that ``build_graph`` would skip return no rows, as do all queries on an empty graph.
    Identical query vectors are searched once. If ids are duplicated, each pair of ids gets its
    highest score.
    """
    spark = queries.sparkSession
    if not graph.size:
        return no_rows(spark, "query_id long, rank int, vec_id long, score double")
    valid_queries = select_valid_vectors(queries).filter(
        F.size("vector") == graph.dimensions
    )
    # Beams are ranked in single precision, so over-fetch and rerank with exact scores.
    rerank_k = 2 * k + 10
    with releasing_shuffles(spark):
        deduplicated = valid_queries.drop("vec_id").dropDuplicates(["fingerprint"])
        unique_queries = materialize(
            deduplicated.withColumn("owner", F.monotonically_increasing_id())
        )
        beams = _beam_search(
            graph, unique_queries, max(beam, rerank_k), max(beam // 4, rerank_k)
        )

    query_vectors = unique_queries.withColumnsRenamed(
        {"fingerprint": "asked", "vector": "query"}
    )
    scored = (
        beams.join(query_vectors, "owner")
        .select(
            "asked", "query", F.explode(F.slice("nodes", 1, rerank_k)).alias("node")
        )
        .join(graph.nodes, "node")
        .select(
            "asked", "fingerprint", _cosine_similarity("query", "vector").alias("score")
        )
    )
    lowest_ids = _first(graph.members.distinct(), k + 1, "fingerprint", "vec_id").drop(
        "rank"
    )
    candidates = join_on(scored, lowest_ids, ["fingerprint"]).drop("fingerprint")
    matches = (
        valid_queries.select(
            F.col("vec_id").alias("query_id"), F.col("fingerprint").alias("asked")
        )
        .join(candidates, "asked")
        .filter(F.col("vec_id") != F.col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = _first(matches, k, "query_id", F.desc("score"), "vec_id")
    return ranked.select("query_id", "rank", "vec_id", "score")
