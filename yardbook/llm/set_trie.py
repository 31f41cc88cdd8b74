"""Jaccard set similarity join that indexes one block in a trie and probes it with another."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from yardbook.llm.arrays import list_parent_indices

_TOKENS_PER_STEP = 512


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


class _Trie:
    """A path-compressed prefix tree of sorted sets.

    Sets are stored in lexicographic order, so a node is the index range of the sets in its subtree.
    """

    def __init__(self, sets: list[np.ndarray], members: np.ndarray) -> None:
        self.members = np.array(
            sorted(members, key=lambda i: sets[i].astype(">u4").tobytes())
        )
        self.paths = [sets[member] for member in self.members]
        self.lengths = np.array([len(path) for path in self.paths])
        self._forks = np.array(
            list(map(_common_prefix_length, self.paths, self.paths[1:])), np.int64
        )

    def depth(self, low: int, high: int) -> int:
        """Return the length of the longest common prefix of a node's sets."""
        return (
            self.lengths[low] if high - low == 1 else self._forks[low : high - 1].min()
        )

    def children(self, low: int, high: int, depth: int) -> Iterator[tuple[int, int]]:
        split_points = (
            np.flatnonzero(self._forks[low : high - 1] == depth) + low + 1
        ).tolist()
        return zip([low, *split_points], [*split_points, high])


class _Probes:
    """Probe-side sets that traverse the trie as a batch, with a token membership bitmap."""

    def __init__(
        self, tokens: np.ndarray, bounds: np.ndarray, is_probe: np.ndarray
    ) -> None:
        self.members = np.flatnonzero(is_probe)
        set_ids = list_parent_indices(bounds)
        token_ids = tokens[is_probe[set_ids]]
        probe_ids = (np.cumsum(is_probe) - 1)[set_ids[is_probe[set_ids]]]
        self._bits = np.zeros(
            (tokens.max() + 1, (len(self.members) + 7) // 8), np.uint8
        )
        np.bitwise_or.at(
            self._bits,
            (token_ids, probe_ids >> 3),
            (128 >> (probe_ids & 7)).astype(np.uint8),
        )
        self._keys = probe_ids << 32 | token_ids
        self._ends = np.cumsum(np.diff(bounds)[self.members])

    def overlaps(self, probe_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[tokens], axis=1).sum(axis=0, dtype=np.uint16)[
            probe_ids
        ]

    def remaining(self, probe_ids: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens in each probe set that sort after ``token``."""
        return self._ends[probe_ids] - np.searchsorted(
            self._keys, probe_ids << 32 | token, "right"
        )


@dataclass(frozen=True)
class Block:
    """Sets on the build side (``stored``) of the join, the probe side (``probing``), or both.

    Each set's ``tokens`` are sorted in ascending order. Its size may exceed the number of listed
    tokens, because tokens unique to that set can be omitted.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray
    stored: np.ndarray
    probing: np.ndarray


def _find_matches(
    block: Block, threshold: Fraction, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each stored set with the differently labelled probe sets that meet the threshold.

    Probes traverse the trie as a batch, so overlap with a common prefix is computed once per
    subtree. A probe is pruned when too few tokens remain in it or in the subtree to reach the
    threshold, or when every set in the subtree shares its label. The caller may merge labels
    during iteration.
    """
    if not block.stored.any() or not block.probing.any():
        return
    tokens = np.unique(block.tokens, return_inverse=True)[1]
    sizes = block.sizes
    trie = _Trie(np.split(tokens, block.bounds[1:-1]), np.flatnonzero(block.stored))
    probes = _Probes(tokens, block.bounds, block.probing)
    numerator = threshold.numerator
    denominator = threshold.denominator

    all_probes = np.arange(len(probes.members))
    stack = [(0, len(trie.members), 0, all_probes, np.zeros(len(all_probes), np.int64))]
    while stack:
        low, high, depth, candidates, overlap = stack.pop()
        subtree = trie.members[low:high]
        label = labels[subtree[0]]
        if (labels[subtree] == label).all():
            label_differs = labels[probes.members[candidates]] != label
            candidates, overlap = candidates[label_differs], overlap[label_differs]

        node_depth, max_length = trie.depth(low, high), trie.lengths[low:high].max()
        while len(candidates):
            edge = trie.paths[low][depth : min(node_depth, depth + _TOKENS_PER_STEP)]
            depth += len(edge)
            remaining = max_length - depth
            if len(edge):
                overlap = overlap + probes.overlaps(candidates, edge)
                remaining = np.minimum(
                    remaining, probes.remaining(candidates, edge[-1])
                )
            size_sums = sizes[probes.members[candidates]] + sizes[subtree].min()
            can_match = (overlap + remaining) * (
                numerator + denominator
            ) >= numerator * size_sums
            candidates, overlap = candidates[can_match], overlap[can_match]
            if depth == node_depth:
                break

        if len(candidates) and high - low == 1:
            yield subtree[0], probes.members[candidates]
        elif len(candidates):
            stack += [
                (*child, node_depth, candidates, overlap)
                for child in trie.children(low, high, node_depth)
            ]


def link_sets(block: Block, threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component of stored-probe matches."""
    labels = np.arange(len(block.sizes))
    for stored_id, matched_ids in _find_matches(block, threshold, labels):
        labels_to_merge = np.append(labels[matched_ids], labels[stored_id])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def sum_match_weights(
    block: Block, threshold: Fraction, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of the stored sets that match each probe set, excluding self-matches."""
    totals = np.zeros_like(weights)
    for stored_id, matched_ids in _find_matches(
        block, threshold, np.arange(len(weights))
    ):
        totals[matched_ids] += weights[stored_id]
    return totals
