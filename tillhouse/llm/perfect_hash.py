"""A minimal perfect hash that maps ``n`` distinct 64-bit keys to slots 0 to ``n - 1``.

Keys are hashed into buckets with an average size of two. Each bucket stores a pilot: the first seed
that maps all of its keys to free slots. Large buckets are placed first, while most slots are free.
Singleton buckets are placed last and store their slot directly, encoded as a negative pilot. See
Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009).
"""

import numpy as np

from tillhouse.llm.batches import splitmix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return (keys % np.uint64(bucket_count(n_keys))).astype(np.intp)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Compute each key's slot from its bucket's pilot. Unknown keys map to an arbitrary slot."""
    pilots = pilots.astype(np.int64)
    hashed = splitmix64(keys ^ splitmix64(pilots.view(np.uint64))) % np.uint64(n_keys)
    return np.where(pilots < 0, -pilots - 1, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilot for each bucket, vectorizing the seed search over buckets of equal size."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = compute_buckets(keys, n_keys)
    keys_by_bucket = keys[np.argsort(buckets)]
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    offsets = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_free = np.ones(n_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            bucket_keys = keys_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_keys, pilots[pending, None], n_keys)
            can_place = is_free[slots].all(axis=1)
            candidate_slots, slot_counts = np.unique(
                slots[can_place], return_counts=True
            )
            can_place &= ~np.isin(slots, candidate_slots[slot_counts > 1]).any(axis=1)
            is_free[slots[can_place]] = False
            pending = pending[~can_place]
            pilots[pending] += 1

    pilots[sizes == 1] = -np.flatnonzero(is_free) - 1
    return pilots
