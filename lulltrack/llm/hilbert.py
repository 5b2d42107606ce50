"""Randomly rotated and shifted Hilbert curves for ordering projected vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lulltrack.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_AXES, _BITS = 12, 5
# Maximum shift of a curve, as a fraction of the grid's side length.
_SHIFT = 1 / 3


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, with ``bits`` bits per coordinate.

    Uses the algorithm from J. Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    index, bit = np.zeros(len(cells), np.int64), 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            bit = bit ^ ((axis >> level) & 1)
            index = (index << 1) | bit
    return index


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves along which vectors with a large inner product tend to be close.

    Indexed vectors are augmented with one coordinate that brings them all to the maximum norm, and
    queries are scaled to that norm. This reduces maximum inner product search to nearest neighbour
    search.
    """

    radius: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, num_curves: int, seed: int = 0
    ) -> HilbertCurves:
        """Fit curves with grids centred on ``sample`` and scaled to its standard deviation."""
        rng = np.random.default_rng(seed)
        points = _augment_vectors(sample, radius, False)
        centre = points.mean(axis=0)
        num_axes = min(_AXES, points.shape[1])
        rotations = [
            np.linalg.qr(rng.normal(size=(len(centre), num_axes)))[0]
            for _ in range(num_curves)
        ]
        stds = [((points - centre) @ rotation).std() or 1.0 for rotation in rotations]
        projections = np.stack(
            [rotation / std for rotation, std in zip(rotations, stds)]
        )
        return cls(
            radius, centre, projections, rng.uniform(0, _SHIFT, (num_curves, num_axes))
        )

    def keys(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        """Return each vector's Hilbert index on each curve, with one row per curve."""
        points = _augment_vectors(vectors, self.radius, are_queries) - self.centre
        keys = []
        for projection, shift in zip(self.projections, self.shifts):
            # tanh keeps outliers within the grid and spreads points roughly uniformly over it.
            coords = (0.5 + 0.5 * np.tanh(0.8 * points @ projection)) * (
                1 - _SHIFT
            ) + shift
            cells = np.minimum(coords * (1 << _BITS), (1 << _BITS) - 1).astype(np.int64)
            keys.append(hilbert_index(cells, _BITS))
        return np.stack(keys)


def _augment_vectors(
    vectors: np.ndarray, radius: float, are_queries: bool
) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    if are_queries:
        return np.hstack([vectors / norms, np.zeros_like(norms)])
    return np.hstack(
        [vectors / radius, np.sqrt(np.maximum(1 - (norms / radius) ** 2, 0))]
    )
