"""Vectorized banded alignment of sequence pairs.

Based on Ukkonen, "Algorithms for approximate string matching" (1985): for each edit count, track the
furthest reachable cell on each diagonal. The band contains the diagonals from which the final cell
is still reachable within the distance limit. Each pair takes roughly O(length + distance^2) time,
and memory proportional to the band width.
"""

import numpy as np

DISTANCE_EXCEEDED = -1

_UNREACHED = -(1 << 40)
_MAX_CELLS_PER_BATCH = 1 << 20


def banded_distances(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return each sequence pair's Levenshtein distance, or ``DISTANCE_EXCEEDED`` if it exceeds its limit.

    Row ``p`` of ``left`` and ``right`` holds the (offset, length) in ``values`` of each sequence in pair ``p``.
    """
    distances = np.full(len(limits), DISTANCE_EXCEEDED)
    active = np.flatnonzero(np.abs(left[:, 1] - right[:, 1]) <= limits)
    furthest_rows = np.zeros((len(active), 1), np.int64)
    edits = 0
    while len(active):
        diagonals = np.arange(-edits, edits + 1)
        left_lengths = left[active, 1:]
        right_lengths = right[active, 1:]
        min_remaining_edits = np.abs(diagonals - (right_lengths - left_lengths))
        end_rows = np.minimum(left_lengths, right_lengths - diagonals)
        furthest_rows = np.minimum(furthest_rows, end_rows)
        in_band = (min_remaining_edits <= limits[active, None] - edits) & (
            furthest_rows >= np.maximum(-diagonals, 0)
        )
        furthest_rows[~in_band] = _UNREACHED

        pair_idx, diag_idx = np.nonzero(in_band)
        rows = furthest_rows[in_band]
        left_pos = left[active, 0][pair_idx] + rows
        right_pos = right[active, 0][pair_idx] + rows + diagonals[diag_idx]
        furthest_rows[in_band] = rows + _common_prefix_lengths(
            values, left_pos, right_pos, end_rows[in_band] - rows
        )

        is_aligned = ((min_remaining_edits == 0) & (furthest_rows == left_lengths)).any(
            axis=1
        )
        distances[active[is_aligned]] = edits
        still_active = ~is_aligned & (limits[active] > edits)
        padded_rows = np.pad(
            furthest_rows[still_active], ((0, 0), (2, 2)), constant_values=_UNREACHED
        )
        furthest_rows = np.maximum(
            padded_rows[:, :-2],
            np.maximum(padded_rows[:, 1:-1], padded_rows[:, 2:]) + 1,
        )
        active, edits = active[still_active], edits + 1
    return distances


def _common_prefix_lengths(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix lengths at offsets ``left`` and ``right`` in ``values``, capped at ``limits``."""
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits > 0)
    active = active[values[left[active]] == values[right[active]]]
    stride = 4
    while len(active):
        offsets = lengths[active, None] + np.arange(stride)
        mismatches = values.take(
            left[active, None] + offsets, mode="clip"
        ) != values.take(right[active, None] + offsets, mode="clip")
        mismatches |= offsets >= limits[active, None]
        is_done = mismatches.any(axis=1)
        lengths[active] += np.where(is_done, mismatches.argmax(axis=1), stride)
        active = active[~is_done]
        stride = min(8 * stride, 1 + _MAX_CELLS_PER_BATCH // (len(active) + 1))
    return lengths
