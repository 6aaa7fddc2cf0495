"""A minimal perfect hash over byte strings, with vectorized lookup.

Keys are hashed into small buckets, and each bucket stores the first seed that maps all its keys to
free slots (Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress", 2009).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterfold.llm.arrays import mix64, hash_values


class PerfectHash:
    """Maps a string to its index in `keys`, using one slot per key and one probe per lookup."""

    def __init__(self, keys: pa.Array):
        hashes = hash_values(keys)
        if not 0 < len(keys) == len(np.unique(hashes)):
            raise ValueError("there must be keys, and they must differ")
        self._keys = keys
        # A negative entry marks a single-key bucket and stores the bitwise complement of its slot.
        self._seeds = np.zeros(len(keys) // 2 + 1, np.int64)
        self._positions = np.full(len(keys), -1, np.int32)

        buckets = self._buckets(hashes)
        sizes = np.bincount(buckets)[buckets]
        for size in range(sizes.max(), 1, -1):
            members = np.flatnonzero(sizes == size)
            self._place(members[np.argsort(buckets[members])].reshape(-1, size), hashes)
        singletons = np.flatnonzero(sizes == 1)
        free_slots = np.flatnonzero(self._positions < 0)
        self._seeds[buckets[singletons]], self._positions[free_slots] = (
            ~free_slots,
            singletons,
        )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string in the keys, or -1 if it is not found."""
        positions = self._positions[self._slots(hash_values(strings))]
        is_match = pc.equal(self._keys.take(positions), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, positions, -1)

    def _place(self, pending: np.ndarray, hashes: np.ndarray) -> None:
        """Find collision-free seeds for equal-sized buckets, each given as a row of key indices."""
        while len(pending):
            slots = self._slots(hashes[pending])
            is_first = np.zeros(slots.size, bool)
            is_first[np.unique(slots, return_index=True)[1]] = True
            collision_free = (
                is_first.reshape(slots.shape) & (self._positions[slots] < 0)
            ).all(axis=1)
            self._positions[slots[collision_free]] = pending[collision_free]
            pending = pending[~collision_free]
            self._seeds[self._buckets(hashes[pending[:, 0]])] += 1

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.int64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self._seeds[self._buckets(hashes)]
        displaced = (mix64(hashes ^ mix64(seeds)) % len(self._positions)).astype(
            np.int64
        )
        return np.where(seeds < 0, ~seeds, displaced)
