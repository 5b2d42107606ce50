"""A vantage-point tree for exact nearest-neighbor search over a small set of integer points.

Each internal node holds one *vantage* point and splits the others at their median distance from it.
It stores the distance range (*shell*) of each half, so by the triangle inequality a single distance
gives a lower bound for every point in that half. Query vectors are searched in batches, each with
its own frontier.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lulltrack.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Bounds use square roots, so they are relaxed by a relative tolerance well above rounding error.
_TOLERANCE = 2.0**-40
_VECTOR_BATCH_SIZE = 4_096


class _Shell(NamedTuple):
    """A child node whose points are between ``inner`` and ``outer`` from the vantage point."""

    node: int
    inner: float
    outer: float


class _Node(NamedTuple):
    """A vantage point's index and its shells, or a leaf's sorted point indices and no shells."""

    numbers: np.ndarray
    shells: list[_Shell]


class NearestResult(NamedTuple):
    """Per query vector: nearest point index, squared distance and number of distances computed."""

    numbers: np.ndarray
    distances: np.ndarray
    measured: np.ndarray


@dataclass(frozen=True)
class VantageTree:
    """A tree over the rows of ``points``, whose root is the last node. Build it with ``of``."""

    points: np.ndarray
    nodes: list[_Node]

    @classmethod
    def of(cls, points: np.ndarray, leaf_points: int | None = None) -> VantageTree:
        """Build a tree with up to ``leaf_points`` points per leaf (default: ``sqrt(len(points))``)."""
        tree = cls(points.astype(np.int64), [])
        tree._add(
            np.arange(len(points)), max(2, leaf_points or math.isqrt(len(points)))
        )
        return tree

    def nearest(self, vectors: np.ndarray) -> NearestResult:
        """Find the nearest point to each row of ``vectors``, breaking ties by lowest index."""
        batches = np.array_split(
            vectors.astype(np.int64), len(vectors) // _VECTOR_BATCH_SIZE + 1
        )
        return NearestResult(*map(np.concatenate, zip(*map(self._search, batches))))

    def _add(self, indices: np.ndarray, leaf_points: int) -> int:
        shells = []
        if len(indices) > leaf_points:
            # The point farthest from the centroid separates the others better than a central one.
            node_points = self.points[indices]
            vantage_idx = int(
                ((node_points - node_points.mean(axis=0)) ** 2).sum(axis=1).argmax()
            )
            remaining = np.delete(indices, vantage_idx)
            radii = np.sqrt(
                squared_distances(self.points[remaining], node_points[[vantage_idx]])[
                    :, 0
                ]
            )
            for half in np.array_split(np.argsort(radii, kind="stable"), 2):
                child = self._add(np.sort(remaining[half]), leaf_points)
                shells.append(_Shell(child, radii[half[0]], radii[half[-1]]))
            indices = indices[[vantage_idx]]
        self.nodes.append(_Node(indices, shells))
        return len(self.nodes) - 1

    def _search(self, vectors: np.ndarray) -> NearestResult:
        """Run best-first search: at each step, every active query expands its lowest-bound node."""
        count = len(vectors)
        max_distance = np.iinfo(np.int64).max
        best = NearestResult(
            np.full(count, len(self.points)),
            np.full(count, max_distance),
            np.zeros(count, int),
        )
        frontier = np.full((count, len(self.nodes)), np.inf)
        frontier[:, -1] = 0
        rows = np.arange(count)
        while len(rows):
            next_nodes = frontier[rows].argmin(axis=1)
            # The radius is inclusive because an equidistant point with a lower index wins the tie.
            in_radius = frontier[rows, next_nodes] <= np.sqrt(best.distances[rows]) * (
                1 + _TOLERANCE
            )
            rows = rows[in_radius]
            next_nodes = next_nodes[in_radius]
            for node in np.unique(next_nodes).tolist():
                self._open(node, rows[next_nodes == node], vectors, frontier, best)
        return best

    def _open(
        self,
        node: int,
        rows: np.ndarray,
        vectors: np.ndarray,
        frontier: np.ndarray,
        best: NearestResult,
    ) -> None:
        indices, shells = self.nodes[node]
        distances = squared_distances(vectors[rows], self.points[indices])
        min_dist = distances.min(axis=1)
        nearest_idx = indices[distances.argmin(axis=1)]
        best_dist = best.distances[rows]
        improved = (min_dist < best_dist) | (
            (min_dist == best_dist) & (nearest_idx < best.numbers[rows])
        )
        best.numbers[rows[improved]], best.distances[rows[improved]] = (
            nearest_idx[improved],
            min_dist[improved],
        )
        best.measured[rows] += len(indices)

        vantage_dist = np.sqrt(min_dist)
        for child, inner, outer in shells:
            bound = np.maximum(
                inner - vantage_dist, vantage_dist - outer
            ) - _TOLERANCE * (vantage_dist + outer)
            frontier[rows, child] = np.maximum(bound, frontier[rows, node])
        frontier[rows, node] = np.inf


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances in int64, exact wherever the result fits."""
    vector_sq_norms, point_sq_norms = (
        np.einsum("ij,ij->i", rows, rows) for rows in (vectors, points)
    )
    return (
        vector_sq_norms[:, None]
        + point_sq_norms
        - 2 * np.einsum("ij,kj->ik", vectors, points)
    )
