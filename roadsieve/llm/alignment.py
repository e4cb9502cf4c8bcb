"""Bounded edit distance using banded alignment (Ukkonen, "Algorithms for approximate string matching", 1985)."""

import numpy as np

_UNREACHED = -(1 << 40)
_MAX_COMPARISONS_PER_BATCH = 1 << 18


def edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> int | None:
    """Return the Levenshtein distance between two sequences, or ``None`` if it exceeds ``max_edits``.

    For each cost, compute the furthest reachable row on every diagonal in the band. The band contains only the
    diagonals from which the end is still reachable, so similar sequences are fast to compare even when long.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return None
    if not len(left) or not len(right):
        return abs(target_diagonal)
    centre = max_edits + 1
    furthest_rows = np.full(2 * centre + 1, _UNREACHED)
    furthest_rows[centre] = -1
    for cost in range(max_edits + 1):
        low = max(-cost, target_diagonal - max_edits + cost, -len(left))
        high = min(cost, target_diagonal + max_edits - cost, len(right))
        diagonals = np.arange(low, high + 1)
        band = furthest_rows[centre + low - 1 : centre + high + 2]
        ends = np.minimum(len(left), len(right) - diagonals)
        rows = np.minimum(
            np.maximum(band[:-2], np.maximum(band[1:-1], band[2:]) + 1), ends
        )
        band[1:-1] = _extend_diagonals(left, right, rows, diagonals, ends)
        if furthest_rows[centre + target_diagonal] == len(left):
            return cost
    return None


def _extend_diagonals(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Extend each diagonal while the sequences match, using increasing step sizes."""
    active = np.flatnonzero(
        left.take(rows, mode="clip") == right.take(rows + diagonals, mode="clip")
    )
    step = 16
    while len(active):
        step = max(16, min(4 * step, _MAX_COMPARISONS_PER_BATCH // len(active)))
        lookahead = rows[active, None] + np.arange(step)
        stop_mask = left.take(lookahead, mode="clip") != right.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        stop_mask |= lookahead >= ends[active, None]
        finished = stop_mask.any(axis=1)
        rows[active] += np.where(finished, stop_mask.argmax(axis=1), step)
        active = active[~finished]
    return rows
