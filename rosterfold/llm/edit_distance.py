"""Banded bit-parallel edit distance, vectorized over pairs of strings.

One machine word holds the deltas between adjacent cells in a column of the band, and the
band slides down the diagonal by one row per column (Hyyrö, "A Bit-Vector Algorithm for Computing
Levenshtein and Damerau Edit Distances", 2003). Strings may therefore have any length.
"""

import numpy as np

MAX_EDITS = 31

# Number of columns to process before pruning pairs that are finished or over the distance limit.
_STRIDE = 16


def banded_distances(
    characters: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Compute the Levenshtein distances of `left` and `right` strings, capped at `max_distance + 1`."""
    lengths = np.diff(offsets)
    left_is_shorter = lengths[left] <= lengths[right]
    shorter = np.where(left_is_shorter, left, right)
    longer = np.where(left_is_shorter, right, left)

    # Track the score on the diagonal that ends in the last cell, along which it never decreases.
    distances = lengths[longer] - lengths[shorter]
    active = np.flatnonzero((distances <= max_distance) & (lengths[shorter] > 0))
    band_mask = 2 ** (2 * max_distance + 1) - 1
    word_dtype = np.min_scalar_type(band_mask)
    diagonal_bit = 1 << (max_distance - distances[active]).astype(word_dtype)
    vertical_neg = np.full(len(active), 2**max_distance - 1, word_dtype)
    vertical_pos, column_start = ~vertical_neg, 0

    def gather_chars(
        string_indices: np.ndarray, positions: np.ndarray, fill_value: int
    ) -> np.ndarray:
        chars = characters.take(
            offsets[string_indices] + positions[:, None], mode="clip"
        ).view(np.int32)
        in_bounds = (positions[:, None] >= 0) & (
            positions[:, None] < lengths[string_indices]
        )
        return np.where(in_bounds, chars, fill_value)

    while len(active):
        column_chars = gather_chars(
            longer[active],
            np.arange(column_start, column_start + _STRIDE),
            fill_value=-1,
        )
        row_chars = gather_chars(
            shorter[active],
            np.arange(
                column_start - max_distance, column_start + _STRIDE + max_distance
            ),
            fill_value=-2,
        )
        match_masks = np.zeros(column_chars.shape, word_dtype)
        for bit in range(2 * max_distance + 1):
            match_masks |= (row_chars[bit : bit + _STRIDE] == column_chars).astype(
                word_dtype
            ) << bit

        scores = distances[active]
        for match_mask, character in zip(match_masks, column_chars):
            diagonal_zero = (
                (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
                | match_mask
                | vertical_neg
            ) & band_mask
            scores += ((diagonal_zero & diagonal_bit) == 0) & (character >= 0)
            horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
            horizontal_neg = diagonal_zero & vertical_pos
            shifted_zero = diagonal_zero >> 1
            vertical_pos = horizontal_neg | ~(shifted_zero | horizontal_pos)
            vertical_neg = shifted_zero & horizontal_pos
        distances[active], column_start = scores, column_start + _STRIDE

        still_active = (scores <= max_distance) & (
            lengths[longer[active]] > column_start
        )
        active = active[still_active]
        diagonal_bit = diagonal_bit[still_active]
        vertical_pos = vertical_pos[still_active]
        vertical_neg = vertical_neg[still_active]
    return np.minimum(distances, max_distance + 1)
