"""Minimal perfect hashing of a fixed set of byte strings, using hash-and-displace."""

from collections import defaultdict
from collections.abc import Collection
from itertools import count

import xxhash


class PerfectHash:
    """Maps each of n distinct keys to a unique slot in `range(n)`, without storing the keys.

    The first hash selects a bucket. A multi-key bucket stores the seed of a second hash that maps
    all its keys to free slots; a single-key bucket stores the bitwise complement of its slot.
    """

    def __init__(self, keys: Collection[bytes]):
        self._size = len(keys)
        self._seeds = [0] * self._size
        buckets = defaultdict(set)
        for key in keys:
            buckets[self._hash(key, 0)].add(key)
        free_slots = set(range(self._size))
        for bucket, bucket_keys in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            if len(bucket_keys) == 1:
                self._seeds[bucket] = ~free_slots.pop()
                continue
            for seed in count(1):
                slots = {self._hash(key, seed) for key in bucket_keys}
                if len(slots) == len(bucket_keys) and slots <= free_slots:
                    break
            self._seeds[bucket] = seed
            free_slots -= slots

    def _hash(self, key: bytes, seed: int) -> int:
        return xxhash.xxh64_intdigest(key, seed) % self._size

    def __call__(self, key: bytes) -> int:
        """Return the slot of `key`. Unknown keys also get a slot, so callers must verify a match."""
        seed = self._seeds[self._hash(key, 0)]
        return ~seed if seed < 0 else self._hash(key, seed)
