"""Best-fit packing of documents into training sequences of several allowed lengths.

Documents are split only when they exceed the maximum sequence length (Ding et al., 2024). The
pieces are hash-partitioned into shards, and each shard is packed using best-fit decreasing for bins
of variable size and cost (Crainic et al., 2011). ``pack_sequences`` plans each piece's placement
and shuffles only lengths. ``pack_tokens`` builds the sequences and shuffles each token once.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.arrays import lengths_to_offsets, group_by_parent
from yardbook.storage import materialize

_PIECE_SCHEMA = "doc_id long, copy long, piece long, first_token long, n_tokens long"
_PLACEMENT_SCHEMA = "sequence_id long, capacity long, offset long"
_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity long, ids binary, "
    "pieces array<struct<doc_id: long, first_token: long, n_tokens: long>>"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
# Approximate memory overhead of placing a piece, in tokens, regardless of its length.
_MIN_WEIGHT = 64


def training_costs(
    capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Estimate the training cost of one sequence of each length, in token equivalents.

    The cost is a fixed ``overhead`` plus a linear token term and a quadratic attention term. The
    linear and quadratic terms are equal at ``attention_parity`` tokens.
    """
    return {size: overhead + size + size**2 / attention_parity for size in capacities}


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return a (bin, capacity, offset) per piece. ``sizes`` should be sorted in descending order.

    Each piece goes into the open bin with the tightest fit. If none has room, a new bin is opened
    at the capacity with the lowest cost per token that fits the piece. Finally, each bin shrinks to
    the cheapest capacity that fits its contents. Ties go to the earlier bin and smaller capacity.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    bin_loads: list[int] = []
    placements = []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            remaining, bin_id = open_bins.pop(best_index)
        else:
            remaining, bin_id = next(
                capacity for capacity in by_unit_cost if capacity >= size
            ), len(bin_loads)
            bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += size
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    capacities = [
        next(capacity for capacity in by_cost if capacity >= load) for load in bin_loads
    ]
    return [(bin_id, capacities[bin_id], offset) for bin_id, offset in placements]


def _validate_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, all of them positive.")
    return costs


def _explode_pieces(df: DataFrame, max_length: int) -> DataFrame:
    """Explode each row into one or more pieces of at most ``max_length`` tokens."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(max_length)
    )
    return df.select(
        "*", F.posexplode(starts).alias("piece", "first_token")
    ).withColumns(
        {
            "piece": F.col("piece").cast("long"),
            "n_tokens": F.least(
                F.col("length") - F.col("first_token"), F.lit(max_length)
            ),
        }
    )


def _split_documents(lengths: DataFrame, max_length: int) -> DataFrame:
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length")
    counts = lengths.groupBy(
        F.col("doc_id").cast("long").alias("doc_id"), length
    ).count()
    copies = counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    return _explode_pieces(copies, max_length).select(
        "doc_id", "copy", "piece", "first_token", "n_tokens"
    )


def _sort_longest_first(shard: pa.Table, *tie_breakers: str) -> pa.Table:
    return shard.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in tie_breakers)]
    )


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = 10_000,
) -> DataFrame:
    """Assign every token of the (``doc_id``, ``n_tokens``) rows to exactly one sequence.

    ``costs`` maps each allowed sequence length to its cost; see ``training_costs``. Returns one row
    per ``piece``: ``n_tokens`` tokens starting at ``first_token`` in the document, placed at
    ``offset`` in sequence ``sequence_id`` of length ``capacity``. The result is independent of
    input order and partitioning.

    A null, zero or negative length produces one empty, unassigned piece. A null ``doc_id`` is
    packed like any other. Duplicate rows are all packed, with ``copy`` numbering them from 0.
    Pieces of equal length are placed in ``doc_id`` order, nulls last. Other columns are ignored,
    and empty input produces an empty result.
    """
    costs = _validate_costs(costs)
    pieces = materialize(_split_documents(lengths, max(costs)))
    num_shards = max(1, ceil(pieces.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = _sort_longest_first(shard, "doc_id", "copy", "piece")
        bins, capacities, offsets = np.array(
            best_fit(shard["n_tokens"].to_pylist(), costs)
        ).T
        return (
            shard.append_column(
                "sequence_id", pa.array(shard["shard"].to_numpy() << 32 | bins)
            )
            .append_column("capacity", pa.array(capacities))
            .append_column("offset", pa.array(offsets))
            .drop_columns("shard")
        )

    placements = (
        pieces.filter(F.col("n_tokens") > 0)
        .withColumn("shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}")
    )
    return placements.unionByName(
        pieces.filter(F.col("n_tokens") == 0), allowMissingColumns=True
    )


def _build_shard_sequences(
    shard: pa.Table, costs: Mapping[int, float], pad_id: int
) -> pa.Table:
    shard = _sort_longest_first(shard, "doc_id", "row", "piece")
    bins, capacities, offsets = np.array(
        best_fit(shard["n_tokens"].to_pylist(), costs)
    ).T
    unique_bins, first_indices = np.unique(bins, return_index=True)
    sequence_offsets = lengths_to_offsets(capacities[first_indices])
    tokens = np.full(sequence_offsets[-1], pad_id, _TOKEN_ID_DTYPE)
    for start, packed_ids in zip(sequence_offsets[bins] + offsets, shard["ids"]):
        ids = np.frombuffer(packed_ids.as_buffer(), _TOKEN_ID_DTYPE)
        tokens[start : start + len(ids)] = ids

    order = np.lexsort((offsets, bins))
    pieces = (
        shard.select(["doc_id", "first_token", "n_tokens"])
        .take(order)
        .to_struct_array()
    )
    return pa.table(
        {
            "sequence_id": shard["shard"][0].as_py() << 32 | unique_bins,
            "capacity": capacities[first_indices],
            "ids": [
                sequence.tobytes()
                for sequence in np.split(tokens, sequence_offsets[1:-1])
            ],
            "pieces": group_by_parent(
                pieces.combine_chunks(), bins[order], len(unique_bins)
            ),
        }
    )


def pack_tokens(
    encoded: DataFrame,
    pad_id: int,
    costs: Mapping[int, float] | None = None,
    tokens_per_shard: int = 1 << 23,
) -> DataFrame:
    """Build training sequences from (``doc_id``, ``ids``) rows in the ``bpe.encode`` format.

    Each sequence has a ``sequence_id`` and exactly ``capacity`` token ids: its ``pieces``
    concatenated in the order listed, then padded with ``pad_id``. Each piece records its
    ``doc_id``, ``first_token`` and ``n_tokens``, which is enough for a data loader to mask
    cross-document attention. ``tokens_per_shard`` controls memory use per task.

    Rows with null or empty ``ids`` are skipped. A null ``doc_id`` is packed like any other, and
    duplicate rows are all packed. Pieces of equal length are placed in ``doc_id`` order, nulls
    last. Other columns are ignored, and empty input produces an empty result.
    """
    costs, bytes_per_token = _validate_costs(costs), _TOKEN_ID_DTYPE.itemsize
    length = F.floor(F.octet_length("ids") / bytes_per_token).alias("length")
    documents = encoded.select(F.col("doc_id").cast("long"), "ids", length)
    # Row ids spread duplicates across shards; materializing them keeps retries deterministic.
    documents = materialize(
        documents.withColumn("row", F.monotonically_increasing_id())
    )
    pieces = _explode_pieces(documents.filter(F.col("length") > 0), max(costs))
    total_weight = (
        pieces.agg(F.sum(F.greatest("n_tokens", F.lit(_MIN_WEIGHT)))).first()[0] or 1
    )
    shard_id = F.pmod(
        F.xxhash64("row", "piece"), F.lit(ceil(total_weight / tokens_per_shard))
    )
    piece_tokens = F.substring(
        "ids",
        F.col("first_token") * bytes_per_token + 1,
        F.col("n_tokens") * bytes_per_token,
    )
    return (
        pieces.withColumns({"shard": shard_id, "ids": piece_tokens})
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_shard_sequences(shard, costs, pad_id), _SEQUENCE_SCHEMA
        )
    )
