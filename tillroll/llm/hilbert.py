"""Map vectors to keys on multiple shifted Hilbert curves, using random projections."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES = 10
BITS = 6
# Side length of a curve's cube and maximum shift of its centre, in standard deviations.
_CUBE_SIDE = 8.0
_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit grid coordinates.

    Based on Skilling, "Programming the Hilbert curve", AIP Conference Proceedings 707, 2004.
    """
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors to unit length, adding a coordinate to compensate for norms below ``radius``.

    Lifting rows this way and only normalising queries (radius 0) reduces maximum inner product
    search to nearest neighbour search (Neyshabur and Srebro, ICML 2015).
    """
    norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
    scale = np.maximum(norms, radius)
    return np.column_stack(
        [vectors / scale[:, None], np.sqrt(1 - (norms / scale) ** 2)]
    )


@dataclass(frozen=True)
class HilbertCurves:
    """Affine transforms that map lifted vectors into each curve's unit cube."""

    radius: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> HilbertCurves:
        """Generate ``num_curves`` random curves and fit their cubes to the sample distribution."""
        rng = np.random.RandomState(seed)
        radius = np.hypot.reduce(sample, axis=1, initial=0.0).max()
        points = _lift_to_unit_sphere(sample, radius)
        dim = points.shape[1]
        axes = np.linalg.qr(rng.standard_normal((num_curves, max(dim, AXES), AXES))).Q[
            :, :dim
        ]
        projections = axes / (
            _CUBE_SIDE * np.maximum((points @ axes).std(1, keepdims=True), 1e-9)
        )
        centres = 0.5 + rng.uniform(-_SHIFT, _SHIFT, (num_curves, AXES)) / _CUBE_SIDE
        return cls(radius, projections, centres - (points @ projections).mean(1))

    def keys(self, vectors: np.ndarray, *, as_queries: bool) -> list[np.ndarray]:
        """Return the Hilbert keys of ``vectors``, as one array per curve."""
        points = _lift_to_unit_sphere(vectors, 0.0 if as_queries else self.radius)
        projected = (
            points @ axes + shift for axes, shift in zip(self.projections, self.shifts)
        )
        return [
            hilbert_keys(np.clip(coords * 2**BITS, 0, 2**BITS - 1), BITS)
            for coords in projected
        ]
