"""Exact, vectorised edit distance threshold checks for batches of text pairs.

For each edit count, every diagonal of the edit matrix is extended as far as the texts match
(Ukkonen, "Algorithms for approximate string matching", 1985). Each additional edit takes a few
array operations across all diagonals of all pairs. Matching runs are skipped a window at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.texts import sizes_to_offsets, slice_by_size

# Limit the number of diagonals processed together so that they fit in the CPU cache.
_DIAGONALS_PER_BATCH = 1 << 15
_NARROWEST = 16
_WIDEST = 1024
_COMPARED_AT_ONCE = 1 << 20
# Sentinels outside the Unicode range, so a match stops at the end of either text.
_SHORTER_END, _LONGER_END = 0x110000, 0x110001


class _PackedTexts:
    """Texts concatenated into one code point array, each terminated by a sentinel."""

    def __init__(self, texts: Sequence[str], sentinel: int):
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        encoded = " ".join([*texts, " " * _WIDEST]).encode("utf-32-le", "surrogatepass")
        self.points = np.frombuffer(encoded, np.uint32).copy()
        self.points[self.ends] = sentinel
        self.windows = sliding_window_view(self.points, _WIDEST)


def _extend_matches(
    shorter: _PackedTexts,
    longer: _PackedTexts,
    positions: np.ndarray,
    offsets: np.ndarray,
) -> None:
    """Advance ``positions`` in place while ``shorter`` matches ``longer`` shifted by ``offsets``."""
    active = np.flatnonzero(
        shorter.points.take(positions)
        == longer.points.take(positions + offsets, mode="clip")
    )
    positions[active] += 1
    # Most matches are coincidental and end within a few characters.
    for _ in range(3):
        starts = positions[active]
        active = active[
            shorter.points[starts] == longer.points[starts + offsets[active]]
        ]
        positions[active] += 1
    width = _NARROWEST
    while len(active):
        starts = positions[active]
        mismatches = (
            shorter.windows[starts, :width]
            != longer.windows[starts + offsets[active], :width]
        )
        mismatches[:, -1] = True
        match_lengths = mismatches.argmax(1)
        positions[active] += match_lengths
        active = active[match_lengths == width - 1]
        width = min(
            4 * width, _WIDEST, max(_COMPARED_AT_ONCE // len(starts), _NARROWEST)
        )


def _check_pairs_vectorised(
    pairs: Sequence[Sequence[str]], limits: np.ndarray
) -> np.ndarray:
    """Check the edit limits of ``(shorter, longer)`` pairs that length alone cannot resolve."""
    shorter, longer = map(_PackedTexts, zip(*pairs), (_SHORTER_END, _LONGER_END))
    ends, offsets = shorter.ends, longer.starts - shorter.starts
    target_diags = longer.ends - ends - offsets
    within_limit, pending, centre = (
        np.zeros(len(pairs), bool),
        np.arange(len(pairs)),
        limits.max() + 1,
    )
    frontier = np.full((2 * centre + 1, len(pairs)), -2)
    frontier[centre] = shorter.starts - 1
    edits = 0
    while len(pending):
        # Skip diagonals that cannot reach the target diagonal with the remaining edits.
        remaining = limits - edits
        low = max(-edits, (target_diags - remaining).min())
        high = min(edits, (target_diags + remaining).max())
        diags = np.arange(low, high + 1)[:, None]
        previous = frontier[centre + low - 1 :]
        previous = previous[: len(diags) + 2]
        positions = np.maximum(previous[1:-1], previous[2:])
        positions += 1
        np.maximum(positions, previous[:-2], out=positions)
        np.minimum(positions, ends, out=positions)
        np.minimum(positions, ends + target_diags - diags, out=positions)
        _extend_matches(
            shorter, longer, positions.reshape(-1), (offsets + diags).reshape(-1)
        )
        previous[1:-1] = positions
        reached_end = (
            frontier[centre + target_diags, np.arange(len(target_diags))] == ends
        )
        within_limit[pending[reached_end]] = True
        if not (is_active := ~reached_end & (remaining > 0)).all():
            pending, limits, target_diags, ends, offsets, frontier = (
                values.compress(is_active, -1)
                for values in (pending, limits, target_diags, ends, offsets, frontier)
            )
        edits += 1
    return within_limit


def batch_within_edit_distance(
    pairs: Sequence[Sequence[str]], limits: Sequence[int]
) -> np.ndarray:
    """Return a boolean mask of the text pairs whose edit distance is at most their limit."""
    pairs, limits = [sorted(pair, key=len) for pair in pairs], np.array(
        limits, np.int64
    )
    min_lengths, max_lengths = (
        np.array([list(map(len, pair)) for pair in pairs]).reshape(-1, 2).T
    )
    within_limit = max_lengths <= limits
    pending = np.flatnonzero(~within_limit & (max_lengths - min_lengths <= limits))
    pending = pending[np.argsort(limits[pending])]
    for batch in slice_by_size(limits[pending] + 1, _DIAGONALS_PER_BATCH):
        indices = pending[batch]
        within_limit[indices] = _check_pairs_vectorised(
            [pairs[i] for i in indices], limits[indices]
        )
    return within_limit
