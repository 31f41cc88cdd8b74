"""Top-k neighbour lists, shared by graph construction and beam search.

A neighbour list table has one row per ``owner``: its ``nodes`` and ``scores`` in descending score
order, and the ``fresh`` nodes added by the last update. Owners are partitioned by id modulo the
number of groups. Each task batches its candidates into one row per ``group``, where ``counts``
gives the number of entries in ``nodes`` and ``scores`` for each of the ``owners``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    list_positions,
    list_sums,
)

CANDIDATES_SCHEMA = "group long, owners array<long>, counts array<int>, nodes array<long>, scores array<float>"
NEIGHBOUR_LISTS_SCHEMA = (
    "owner long, nodes array<long>, scores array<float>, fresh array<long>"
)

_NODE_BITS = 40


def normalise_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """L2-normalise a non-empty column of finite, non-zero vectors of equal dimension."""
    rows = from_list_array(vectors)[0].reshape(len(vectors), -1)
    rows = (rows / abs(rows).max(axis=1, keepdims=True)).astype(np.float32, copy=False)
    rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows


def admission_threshold(k: int) -> Column:
    """Return the score a candidate must exceed to enter a top-``k`` list."""
    return F.coalesce(F.get("scores", k - 1), F.lit(float("-inf")).cast("float")).alias(
        "bar"
    )


def _top_k_per_owner(
    owner_indices: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the top ``k`` entries per owner, keeping only the first occurrence of each node.

    Returns the selected indices, the owners with any entries, and those owners' offsets. Ties are
    broken by lowest node id. Owner indices must be small enough to pack into an int64 with a node.
    """
    unique_indices = np.unique(owner_indices << _NODE_BITS | nodes, return_index=True)[
        1
    ]
    # Cosine similarity is in [-1, 1], so a single sort key can order by owner and then by score.
    ranked = unique_indices[
        np.argsort(
            owner_indices[unique_indices] * 4.0 - scores[unique_indices], kind="stable"
        )
    ]
    counts = np.bincount(owner_indices[ranked])
    nonempty_owners = np.flatnonzero(counts)
    selected = ranked[list_positions(lengths_to_offsets(counts)) < k]
    return (
        selected,
        nonempty_owners,
        lengths_to_offsets(np.minimum(counts[nonempty_owners], k)),
    )


def argsort_by_group(
    ids: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``ids`` by group, the distinct groups, and their offsets."""
    group_ids = ids % num_groups
    unique_groups, counts = np.unique(group_ids, return_counts=True)
    return (
        np.argsort(group_ids, kind="stable"),
        unique_groups,
        lengths_to_offsets(counts),
    )


def select_top_candidates(
    ids: np.ndarray,
    owner_indices: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    k: int,
    num_groups: int,
) -> pa.Table:
    """Select a task's top ``k`` candidates per owner. ``owner_indices`` index into ``ids``."""
    order = argsort_by_group(ids, num_groups)[0]
    selected, nonempty_owners, offsets = _top_k_per_owner(
        np.argsort(order)[owner_indices], nodes, scores, k
    )
    ids = ids[order][nonempty_owners]
    _, group_ids, group_offsets = argsort_by_group(ids, num_groups)
    return pa.table(
        {
            "group": group_ids,
            "owners": to_list_array(ids, group_offsets),
            "counts": to_list_array(np.diff(offsets).astype(np.int32), group_offsets),
            "nodes": to_list_array(nodes[selected], offsets[group_offsets]),
            "scores": to_list_array(scores[selected], offsets[group_offsets]),
        }
    )


def merge_candidates(
    lists: DataFrame, candidates: DataFrame, k: int, num_groups: int
) -> DataFrame:
    """Merge candidates into the top-``k`` neighbour lists, one group of owners at a time."""

    def merge_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("offered")
        owners, counts, scores = (
            from_list_array(rows[name])[0] for name in ("owners", "counts", "scores")
        )
        nodes, row_offsets = from_list_array(rows["nodes"])
        ids, owner_indices = np.unique(owners, return_inverse=True)
        selected, nonempty_owners, offsets = _top_k_per_owner(
            np.repeat(owner_indices, counts), nodes, scores, k
        )
        is_fresh = np.repeat(rows["offered"].to_numpy(), np.diff(row_offsets))[selected]
        return pa.table(
            {
                "owner": ids[nonempty_owners],
                "nodes": to_list_array(nodes[selected], offsets),
                "scores": to_list_array(scores[selected], offsets),
                "fresh": to_list_array(
                    nodes[selected][is_fresh],
                    lengths_to_offsets(list_sums(is_fresh, offsets)),
                ),
            }
        )

    existing = lists.select(
        (F.col("owner") % num_groups).alias("group"),
        F.array("owner").alias("owners"),
        F.array(F.size("nodes")).alias("counts"),
        "nodes",
        "scores",
        F.lit(False).alias("offered"),
    )
    combined = existing.unionByName(candidates.withColumn("offered", F.lit(True)))
    return combined.groupBy("group").applyInArrow(merge_group, NEIGHBOUR_LISTS_SCHEMA)
