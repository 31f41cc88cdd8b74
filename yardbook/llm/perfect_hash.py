"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui et al., 2009)."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

_UINT64_MASK = (1 << 64) - 1


def _displaced_slot(
    key_hash: int | np.ndarray, seed: int | np.ndarray, size: int
) -> int | np.ndarray:
    multiplier = (2 * seed + 1) * 0x9E3779B97F4A7C15 & _UINT64_MASK
    return ((key_hash * multiplier & _UINT64_MASK) >> 32) % size


class PerfectHash:
    """Maps ``n`` distinct keys to slots 0 to ``n - 1`` without collisions.

    Keys are hashed into buckets. A multi-key bucket stores a seed that displaces its keys to free
    slots; a single-key bucket stores a remaining slot, encoded as a negative number. Unknown keys
    map to arbitrary slots.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = set(map(xxh3_64_intdigest, keys))
        size = len(keys)
        if not keys or len(hashes) < size:
            raise ValueError(
                "A perfect hash needs at least one key, and no two that hash alike."
            )
        buckets = defaultdict(list)
        for key_hash in sorted(hashes):
            buckets[key_hash % size].append(key_hash)

        self._seeds = np.zeros(size, np.int64)
        free_slots = set(range(size))
        for bucket, bucket_hashes in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            if len(bucket_hashes) == 1:
                self._seeds[bucket] = ~free_slots.pop()
                continue
            for seed in count():
                slots = {
                    _displaced_slot(key_hash, seed, size) for key_hash in bucket_hashes
                }
                if len(slots) == len(bucket_hashes) and slots <= free_slots:
                    break
            self._seeds[bucket] = seed
            free_slots -= slots

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot index of each key."""
        size = len(self._seeds)
        hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
        seeds = self._seeds[hashes % size]
        displaced_slots = _displaced_slot(hashes, seeds.view(np.uint64), size).astype(
            np.int64
        )
        return np.where(seeds < 0, ~seeds, displaced_slots)
