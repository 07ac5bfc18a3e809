"""Align two sequences of hashed words or shingles."""

import numpy as np

# Smith-Waterman scores. A match outweighs a substitution, insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
_MAX_STRIDE = 256


def within_edit_distance(first: np.ndarray, second: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`.

    Uses Ukkonen's banded alignment (1985): for each edit count, track the furthest row reached on
    each diagonal, restricted to the band of diagonals that can still finish within `max_edits`.
    """
    length_diff = len(second) - len(first)
    if abs(length_diff) > max_edits:
        return False
    min_length = min(len(first), len(second))
    if (
        np.count_nonzero(first[:min_length] != second[:min_length]) + abs(length_diff)
        <= max_edits
    ):
        return True

    centre = max_edits + 1
    furthest = np.full(2 * centre + 1, -2)
    furthest[centre] = -1
    for edits in range(max_edits + 1):
        remaining = max_edits - edits
        low = max(-edits, length_diff - remaining, -len(first))
        high = min(edits, length_diff + remaining, len(second))
        diagonals = np.arange(low, high + 1)
        idx = diagonals + centre
        ends = np.minimum(len(first), len(second) - diagonals)
        rows = np.maximum(
            np.maximum(furthest[idx], furthest[idx + 1]) + 1, furthest[idx - 1]
        )
        furthest[idx] = _extend_diagonals(
            first, second, diagonals, np.minimum(rows, ends), ends
        )
        if furthest[length_diff + centre] == len(first):
            return True
    return False


def local_alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """Return the Smith-Waterman score of the best local alignment of two sequences."""
    gap_penalties = GAP * np.arange(len(passage))
    row = np.zeros(len(passage) + 1, np.int64)
    best_score = 0
    for word in item:
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        partial_scores = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # The gap penalty is linear, so horizontal gaps reduce to a cumulative maximum.
        row[1:] = np.maximum.accumulate(partial_scores - gap_penalties) + gap_penalties
        best_score = max(best_score, row.max())
    return int(best_score)


def _extend_diagonals(
    first: np.ndarray,
    second: np.ndarray,
    diagonals: np.ndarray,
    rows: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Extend each diagonal while the sequences match, using increasing strides."""
    active, stride = np.flatnonzero(rows < ends), 1
    while len(active):
        positions = rows[active, None] + np.arange(stride)
        second_values = second.take(positions + diagonals[active, None], mode="clip")
        matches = (positions < ends[active, None]) & (
            first.take(positions, mode="clip") == second_values
        )
        all_match = matches.all(axis=1)
        rows[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match]
        stride = min(stride * 64, _MAX_STRIDE)
    return rows
