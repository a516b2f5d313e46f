"""Bounded Levenshtein distance check, with parity sketches as a cheap prefilter."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# One edit removes at most one character and two bigrams from a line, and adds at most as many.
BITS_PER_EDIT = np.array([2, 4])


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance, in code points, is at most `max_edits`.

    Uses Myers' bit-parallel recurrence on a sliding diagonal band of the DP matrix (Hyyrö, "A
    Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances"). Bit `b` of a
    column represents the row `b - max_edits` below the main diagonal.
    """
    longer, shorter = _strip_common_affixes(
        *sorted((left, right), key=len, reverse=True)
    )
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    band_mask = (2 << 2 * max_edits) - 1
    final_diagonal_bit = 1 << max_edits + distance
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    for column, char in enumerate(shorter):
        match_mask = 0
        for row in range(
            max(column - max_edits, 0), min(column + max_edits + 1, len(longer))
        ):
            if longer[row] == char:
                match_mask |= 1 << row - column + max_edits
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
            | match_mask
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_edits:
                return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def compute_parity_sketches(lines: Sequence[str]) -> np.ndarray:
    """Return two 64-bit parity sketches per non-empty line: one of characters, one of bigrams.

    Sketches of lines `k` edits apart differ in at most `k * BITS_PER_EDIT` bits.
    """
    code_points = np.frombuffer(
        "\n".join(["", *lines]).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    line_offsets = np.cumsum([0, *(len(line) + 1 for line in lines[:-1])])
    bigrams = code_points << np.uint64(21) | np.roll(code_points, -1)
    bit_masks = (
        np.uint64(1) << (ngrams * _HASH_MULTIPLIER >> np.uint64(58))
        for ngrams in (code_points, bigrams)
    )
    return np.stack(
        [np.bitwise_xor.reduceat(masks, line_offsets) for masks in bit_masks], axis=1
    )


def _strip_common_affixes(longer: str, shorter: str) -> tuple[str, str]:
    """Remove the common prefix and suffix from both strings."""
    for _ in range(2):
        low, high = 0, len(shorter)
        while low < high:
            middle = (low + high + 1) // 2
            if longer[low:middle] == shorter[low:middle]:
                low = middle
            else:
                high = middle - 1
        longer = longer[low:][::-1]
        shorter = shorter[low:][::-1]
    return longer, shorter
