"""Word shingling and Jaccard similarity thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of `percent` over word shingles of length `words`.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle
    length forms a single shingle. A text with no words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and a percentage from 1 to 100"
            )

    def enough(self, overlap, size_sum):
        """Check the threshold given the intersection size and summed set sizes. Accepts arrays."""
        return (100 + self.percent) * overlap >= self.percent * size_sum

    def enough_formula(self, overlap: str, size_sum: str) -> str:
        return f"{100 + self.percent}L * ({overlap}) >= {self.percent}L * ({size_sum})"

    def links(self, text: bytes, other: bytes) -> bool:
        """Return whether two texts meet the threshold, comparing exact, unhashed shingles."""
        left = self.shingles(text)
        right = self.shingles(other)
        return bool(left) and self.enough(len(left & right), len(left) + len(right))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def hashed_shingles(self, text: bytes) -> np.ndarray:
        """Return a 64-bit hash of each distinct shingle, in ascending order."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return np.empty(0, np.int64)
        shingle_size = min(self.words, len(word_hashes))
        num_shingles = len(word_hashes) - shingle_size + 1
        hashes = np.zeros(num_shingles, np.uint64)
        for offset in range(shingle_size):
            hashes = (
                hashes * _ODD_MULTIPLIER + word_hashes[offset : offset + num_shingles]
            )
        hashes = np.sort(hashes.view(np.int64))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]
