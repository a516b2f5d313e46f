"""A digest index shard that uses a cuckoo filter to prefilter lookups.

Based on Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom".
Digests are signed 64-bit integers, and all operations are vectorized over arrays of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

SLOTS_PER_BUCKET = 4
INITIAL_BUCKETS = 64
MAX_EVICTIONS = 200
# Maximum load factor after a resize.
LOAD_AFTER_RESIZE = 0.7


@dataclass
class CuckooFilter:
    """A filter of 16-bit fingerprints, each stored in one of two buckets; 0 marks an empty slot.

    There are no false negatives, and the false positive rate is about 1 in 8,000.
    """

    slots: np.ndarray

    @classmethod
    def with_buckets(cls, n_buckets: int = INITIAL_BUCKETS) -> CuckooFilter:
        """Create an empty filter. `n_buckets` must be a power of two."""
        return cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2"))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def contains(self, digests: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(digests)
        candidates = np.hstack(
            [self.slots[buckets], self.slots[self._alternate(fingerprints, buckets)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, digests: np.ndarray) -> bool:
        """Insert `digests`.

        Returns False on overflow, which loses a fingerprint and leaves the filter unusable.
        """
        fingerprints, buckets = self._locate(digests)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                break
            targets, first_idx = np.unique(buckets, return_index=True)
            is_empty = self.slots[targets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(first_idx))
            slot_idx = targets, np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            self.slots[slot_idx], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self.slots[slot_idx],
            )
            pending = fingerprints != 0
            fingerprints, buckets = (
                fingerprints[pending],
                self._alternate(fingerprints, buckets)[pending],
            )
        return not len(fingerprints)

    def delete(self, digests: np.ndarray) -> None:
        """Delete `digests`, all of which must have been previously inserted."""
        fingerprints, buckets = self._locate(digests)
        for _ in range(2):
            for slot in range(SLOTS_PER_BUCKET):
                matches = np.flatnonzero(self.slots[buckets, slot] == fingerprints)
                targets, first_idx = np.unique(buckets[matches], return_index=True)
                self.slots[targets, slot] = 0
                fingerprints, buckets = (
                    np.delete(x, matches[first_idx]) for x in (fingerprints, buckets)
                )
            buckets = self._alternate(fingerprints, buckets)

    def _locate(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum((digests >> 48) & 0xFFFF, 1), digests & (len(self.slots) - 1)

    def _alternate(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (buckets ^ ((fingerprints * 0x9E3779B1) >> 15)) & (len(self.slots) - 1)


@dataclass
class DigestShard:
    """Sorted digests with their document reference counts (`holders`) and a cuckoo filter."""

    filter: CuckooFilter = field(default_factory=CuckooFilter.with_buckets)
    digests: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    holders: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def insert(self, digests: np.ndarray, ref_counts: np.ndarray) -> None:
        """Upsert distinct `digests`, adding their `ref_counts`. Resizes the filter on overflow."""
        matched_idx, positions = self._find(digests)
        self.holders[positions] += ref_counts[matched_idx]
        new_digests = np.delete(digests, matched_idx)
        ref_counts = np.delete(ref_counts, matched_idx)
        order = np.argsort(new_digests)
        positions = np.searchsorted(self.digests, new_digests[order])
        self.digests = np.insert(self.digests, positions, new_digests[order])
        self.holders = np.insert(self.holders, positions, ref_counts[order])
        if not self.filter.insert(new_digests):
            self._resize()

    def delete(self, digests: np.ndarray, ref_counts: np.ndarray) -> None:
        """Decrement the reference counts of distinct `digests` by `ref_counts`.

        Digests with no remaining references are removed. Unknown digests are ignored.
        """
        matched_idx, positions = self._find(digests)
        self.holders[positions] -= ref_counts[matched_idx]
        to_remove = positions[self.holders[positions] <= 0]
        self.filter.delete(self.digests[to_remove])
        self.digests, self.holders = np.delete(self.digests, to_remove), np.delete(
            self.holders, to_remove
        )

    def _find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input and shard indices of stored `digests`. Only filter hits are searched."""
        hits = np.flatnonzero(self.filter.contains(digests))
        positions = np.minimum(
            np.searchsorted(self.digests, digests[hits]), len(self.digests) - 1
        )
        is_stored = self.digests[positions] == digests[hits]
        return hits[is_stored], positions[is_stored]

    def _resize(self) -> None:
        n_buckets = len(self.filter.slots)
        while True:
            n_buckets *= 2
            if len(self.digests) <= LOAD_AFTER_RESIZE * SLOTS_PER_BUCKET * n_buckets:
                self.filter = CuckooFilter.with_buckets(n_buckets)
                if self.filter.insert(self.digests):
                    return
