"""Build an approximate cosine k-NN graph over all vectors using NN-descent (Dong et al., 2011).

A neighbour of a neighbour is likely to be a neighbour. Each iteration joins the graph with its
reverse to form every node's neighbourhood, fetches the members' vectors, and scores pairs of
members as candidate neighbours. The cost of an iteration is linear in the number of nodes. Nothing
is broadcast or collected, and each iteration is materialized to shared scratch storage.
"""

from dataclasses import dataclass
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.llm.arrays import (
    to_list_array,
    from_list_array,
    list_parent_indices,
    list_positions,
)
from yardbook.llm.neighbour_lists import (
    NEIGHBOUR_LISTS_SCHEMA,
    CANDIDATES_SCHEMA,
    select_top_candidates,
    argsort_by_group,
    admission_threshold,
    merge_candidates,
    normalise_vectors,
)
from yardbook.operators.ordered import number_rows
from yardbook.storage import drop_materialized, materialize, no_rows, releasing_shuffles

_NEIGHBOURHOODS_PER_BATCH = 128
_LONG_LINKS = 4
_HUB_DEGREES = 8
_REQUESTS_SCHEMA = "home long, sender long, wanted array<long>"
_RESPONSES_SCHEMA = "receiver long, ids array<long>, bars array<float>, units binary"


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index stored as three DataFrames.

    ``nodes`` holds the ``size`` distinct vectors, numbered from 0. ``members`` maps each ``vec_id``
    to its node's ``fingerprint``, and ``links`` holds the adjacency list of each ``node``.
    """

    nodes: DataFrame
    members: DataFrame
    links: DataFrame
    size: int
    dimensions: int
    degree: int


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``fingerprint`` for finite, non-zero vectors with an id."""
    vector = F.col("embedding")
    as_double = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists(vector, lambda value: value != 0)
    hashes = (
        F.xxhash64(F.lit(salt), as_double).alias(salt) for salt in ("low", "high")
    )
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.struct(*hashes).alias("fingerprint"),
    )


def sample_nodes(start: Column, size: int, count: int) -> Column:
    """Sample up to ``count`` distinct nodes other than ``start``: its successor, then random ones."""
    offset_range = range(2, size)
    offsets = (
        [1, *Random(0).sample(offset_range, min(count - 1, len(offset_range)))]
        if size > 1
        else []
    )
    return F.transform(
        F.lit(offsets).cast("array<long>"), lambda offset: (start + offset) % size
    )


def _build_neighbourhoods(lists: DataFrame, degree: int) -> DataFrame:
    """Materialize each ``owner``'s forward and nearest reverse neighbours as ``fresh`` and ``old``.

    A vector with many near-duplicates appears in all their neighbour lists. To bound the work per
    node, such a hub is included only in the neighbourhoods of its nearest reverse neighbours. The
    rest record it in ``hubs``.
    """
    edges = lists.select(
        F.col("owner").alias("source"),
        "fresh",
        F.inline(F.arrays_zip("nodes", "scores")),
    ).select(
        F.col("nodes").alias("owner"),
        "source",
        (-F.col("scores")).alias("distance"),
        F.array_contains("fresh", F.col("nodes")).alias("is_fresh"),
    )
    rank = F.col("place")
    max_in_degree = _HUB_DEGREES * degree
    source = F.when(rank <= degree, F.col("source"))
    sort_key = F.struct("distance", "source")
    # Spark also applies the rank limit before the shuffle, so a hub's edges don't skew one task.
    distance_window = Window.partitionBy("owner").orderBy("distance", "source")
    reverse_lists = materialize(
        edges.withColumn("place", F.row_number().over(distance_window))
        .filter(rank <= max_in_degree)
        .groupBy("owner")
        .agg(
            F.collect_list(source).alias("sources"),
            F.collect_list(F.when(F.col("is_fresh"), source)).alias("fresh_sources"),
            F.collect_list(F.when(rank == max_in_degree, sort_key)).alias("last_seat"),
        )
    )
    pruned_hubs = (
        edges.join(
            reverse_lists.select("owner", F.explode("last_seat").alias("last_seat")),
            "owner",
        )
        .filter(sort_key > F.col("last_seat"))
        .groupBy("source")
        .agg(F.collect_list("owner").alias("hubs"))
        .withColumnRenamed("source", "owner")
    )

    def sorted_or_empty(name: str) -> Column:
        return F.coalesce(F.sort_array(name), F.array().cast("array<long>"))

    def union_neighbours(forward: str, reverse: str) -> Column:
        return F.array_union(
            F.array_except(forward, sorted_or_empty("hubs")), sorted_or_empty(reverse)
        )

    fresh = union_neighbours("fresh", "fresh_sources")
    old = F.array_except(union_neighbours("nodes", "sources"), fresh)
    joined = lists.join(reverse_lists, "owner", "left").join(
        pruned_hubs, "owner", "left"
    )
    neighbourhoods = materialize(
        joined.select(
            "owner",
            fresh.alias("fresh"),
            old.alias("old"),
            sorted_or_empty("hubs").alias("hubs"),
        )
    )
    drop_materialized(reverse_lists)
    return neighbourhoods


def _request_vectors(circles: pa.Table, blocks: int) -> pa.Table:
    """Build one request per ``home`` block for the vectors a block of neighbourhoods needs."""
    node_ids = pc.unique(pc.list_flatten(circles["members"])).to_numpy()
    order, home_blocks, offsets = argsort_by_group(node_ids, blocks)
    senders = pa.repeat(circles["block"][0], len(home_blocks))
    return pa.table(
        {
            "home": home_blocks,
            "sender": senders,
            "wanted": to_list_array(node_ids[order], offsets),
        }
    )


def _serve_vector_requests(orders: pa.Table, stock: pa.Table) -> pa.Table:
    """Look up unit vectors and admission thresholds in ``stock`` for each request in ``orders``."""
    stock = stock.sort_by("node")
    node_ids, offsets = from_list_array(orders["wanted"])
    indices = np.searchsorted(stock["node"].to_numpy(), node_ids)
    unit_vectors = normalise_vectors(stock["vector"])
    payloads = [
        unit_vectors[requested].tobytes()
        for requested in np.split(indices, offsets[1:])[:-1]
    ]
    return pa.table(
        {
            "receiver": orders["sender"],
            "ids": orders["wanted"],
            "bars": to_list_array(stock["bar"].to_numpy()[indices], offsets),
            "units": pa.array(payloads, pa.binary()),
        }
    )


def _local_join(
    circles: pa.Table, responses: pa.Table, degree: int, blocks: int
) -> pa.Table:
    """Generate candidates from the pairs in each neighbourhood with at least one fresh member.

    A member whose neighbour list isn't full has no admission threshold to limit its candidates, so
    it receives only its best match in each neighbourhood, plus all matches in its own.
    """
    ids = from_list_array(responses["ids"])[0]
    unit_vectors = np.frombuffer(
        b"".join(responses["units"].to_pylist()), np.float32
    ).reshape(len(ids), -1)
    # Pad neighbourhoods with a trailing NaN vector, whose scores never exceed a threshold.
    unit_vectors = np.vstack([unit_vectors, np.full_like(unit_vectors[:1], np.nan)])
    thresholds = np.append(from_list_array(responses["bars"])[0], np.float32(np.inf))
    members, offsets = from_list_array(circles["members"])
    positions = np.arange(np.diff(offsets).max())
    member_indices = np.full((len(circles), len(positions)), len(ids))
    member_indices[list_parent_indices(offsets), list_positions(offsets)] = pc.index_in(
        members, pa.array(ids)
    ).to_numpy()
    is_fresh = (positions > 0) & (positions <= circles["n_fresh"].to_numpy()[:, None])

    candidates = []
    for start in range(0, len(member_indices), _NEIGHBOURHOODS_PER_BATCH):
        batch, fresh = (
            rows[start : start + _NEIGHBOURHOODS_PER_BATCH]
            for rows in (member_indices, is_fresh)
        )
        vectors = unit_vectors[batch]
        threshold = thresholds[batch]
        similarities = vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
        similarities[:, positions, positions] = np.nan
        no_threshold = np.isneginf(threshold) & (positions > 0)
        threshold[no_threshold] = np.nextafter(
            np.fmax.reduce(similarities[no_threshold], axis=1), np.float32(-2)
        )
        is_new_pair = fresh[:, :, None] | fresh[:, None]
        row, src, dst = np.nonzero((similarities > threshold[:, :, None]) & is_new_pair)
        candidates.append(
            (batch[row, src], ids[batch[row, dst]], similarities[row, src, dst])
        )
    return select_top_candidates(
        ids, *map(np.concatenate, zip(*candidates)), degree, blocks
    )


def _descend(
    lists: DataFrame, circles: DataFrame, nodes: DataFrame, degree: int, blocks: int
) -> DataFrame:
    """Run one NN-descent iteration over the neighbourhoods in ``circles``.

    Each vector is sent once to each block that needs it, batched into one row per pair of blocks.
    """
    circles = circles.filter(F.size("fresh") > 0).select(
        (F.col("owner") % blocks).alias("block"),
        F.concat(F.array("owner"), "fresh", "old").alias("members"),
        F.size("fresh").alias("n_fresh"),
    )
    requests = circles.groupBy("block").applyInArrow(
        lambda block: _request_vectors(block, blocks), _REQUESTS_SCHEMA
    )
    vectors = nodes.join(lists, F.col("node") == F.col("owner"), "left").select(
        (F.col("node") % blocks).alias("shelf"),
        "node",
        "vector",
        admission_threshold(degree),
    )
    responses = (
        requests.groupBy("home")
        .cogroup(vectors.groupBy("shelf"))
        .applyInArrow(_serve_vector_requests, _RESPONSES_SCHEMA)
    )
    candidates = (
        circles.groupBy("block")
        .cogroup(responses.groupBy("receiver"))
        .applyInArrow(
            lambda block, received: _local_join(block, received, degree, blocks),
            CANDIDATES_SCHEMA,
        )
    )
    return merge_candidates(lists, candidates, degree, blocks)


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    convergence_threshold: float = 0.1,
    values_per_task: int = 1 << 23,
) -> NeighbourGraph:
    """Build a nearest-neighbour index over (``vec_id``, ``embedding``) rows.

    ``degree`` is the target number of neighbours per node. Iteration stops once the fraction of
    neighbours replaced is at most ``convergence_threshold``. ``values_per_task`` limits the vector
    components held by a task. Each node links to its neighbourhood, a few distant nodes from the
    first iteration, and its successor, which keeps the graph connected.

    Identical vectors are deduplicated into one node. A row is skipped if its id or vector is null,
    or if the vector is zero, has a null or non-finite component, or differs from the most common
    length. Other columns are ignored, and empty input produces an empty graph.
    """
    spark = vectors.sparkSession
    valid_vectors = select_valid_vectors(vectors)
    dimensions = (
        valid_vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    )
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)
    with releasing_shuffles(spark):
        deduplicated = valid_vectors.drop("vec_id").dropDuplicates(["fingerprint"])
        numbered = number_rows(deduplicated, "node", ["fingerprint"])
        nodes = materialize(numbered.withColumn("node", F.col("node") - 1))
        size = nodes.count()
        blocks = max(
            1, ceil(size * (2 * degree + 1) * max(dimensions, 64) / values_per_task)
        )

        node = F.col("node")
        empty_array = F.array().cast("array<long>")
        random_neighbours = sample_nodes(node, size, degree).alias("fresh")
        neighbourhoods = nodes.select(
            node.alias("owner"), random_neighbours, empty_array.alias("old")
        )
        lists = materialize(
            _descend(
                no_rows(spark, NEIGHBOUR_LISTS_SCHEMA),
                neighbourhoods,
                nodes,
                degree,
                blocks,
            )
        )
        farthest = F.slice("nodes", -_LONG_LINKS, _LONG_LINKS).alias("far")
        long_links = materialize(lists.select("owner", farthest))
        neighbourhoods = _build_neighbourhoods(lists, degree)
        while (
            lists.agg(F.avg(F.size("fresh"))).first()[0] or 0
        ) > convergence_threshold * degree:
            updated_lists = materialize(
                _descend(lists, neighbourhoods, nodes, degree, blocks)
            )
            drop_materialized(lists, neighbourhoods)
            lists, neighbourhoods = updated_lists, _build_neighbourhoods(
                updated_lists, degree
            )

        ring_links = sample_nodes(F.col("owner"), size, 2)
        adjacency = F.array_distinct(
            F.concat("fresh", "old", "hubs", "far", ring_links)
        ).alias("links")
        links = materialize(
            neighbourhoods.join(long_links, "owner").select(
                F.col("owner").alias("node"), adjacency
            )
        )
        drop_materialized(lists, neighbourhoods, long_links)
    return NeighbourGraph(
        nodes, valid_vectors.drop("vector"), links, size, dimensions, degree
    )
