"""Minimal perfect hashing using hash and displace (based on Belazzougui, Botelho and Dietzfelbinger, ESA 2009).

Maps n distinct keys to slots 0 to n - 1 using two bytes per key. Keys are hashed into small buckets, and each
bucket stores one integer: the seed that hashes its keys to free slots or, for a single-key bucket, the bitwise
complement of that key's slot. A key is a row of two 64-bit integers.
"""

import numpy as np

SEED_TYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2

# The increment and multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MULTIPLIER
    values = (values ^ values >> 27) * _SECOND_MULTIPLIER
    return values ^ values >> 31


def _hash_keys(keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    first, second = keys.astype(np.uint64).T
    return _mix_bits(
        _mix_bits(first + np.atleast_1d(seeds).astype(np.uint64) * _STEP) + second
    )


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return 32-bit fingerprints, independent of the slots, to detect unknown keys (which also map to a slot)."""
    return _hash_keys(keys, -1).astype(np.uint32)


def bucket_count(n_keys: int) -> int:
    return n_keys // _KEYS_PER_BUCKET + 1


def bucket_indices(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return (_hash_keys(keys, 0) % bucket_count(n_keys)).astype(np.int64)


def slot_indices(keys: np.ndarray, seeds: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot of each key, given the seed of its bucket."""
    return np.where(
        seeds < 0, ~seeds, (_hash_keys(keys, seeds) % n_keys).astype(np.int64)
    )


def find_seeds(keys: np.ndarray) -> np.ndarray:
    """Find a collision-free seed for each bucket, largest first. Buckets of equal size are searched as one batch."""
    if len(np.unique(keys, axis=0)) < len(keys):
        raise ValueError("the keys of a perfect hash function must be distinct")
    buckets = bucket_indices(keys, len(keys))
    by_bucket = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets)[buckets[by_bucket]]
    seeds = np.zeros(bucket_count(len(keys)), SEED_TYPE)
    occupied = np.zeros(len(keys), bool)
    for size in range(sizes.max(initial=0), 1, -1):
        pending = by_bucket[sizes == size].reshape(-1, size)
        seed = 0
        while len(pending):
            seed += 1
            slots = slot_indices(
                keys[pending.ravel()], np.array(seed), len(keys)
            ).reshape(-1, size)
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            # When keys collide on a slot, only the first may use it.
            is_first = np.zeros(len(candidates) * size, bool)
            is_first[np.unique(slots[candidates], return_index=True)[1]] = True
            assigned = candidates[is_first.reshape(-1, size).all(axis=1)]
            occupied[slots[assigned]] = True
            seeds[buckets[pending[assigned, 0]]] = seed
            pending = np.delete(pending, assigned, axis=0)
    seeds[buckets[by_bucket[sizes == 1]]] = ~np.flatnonzero(~occupied)
    return seeds
