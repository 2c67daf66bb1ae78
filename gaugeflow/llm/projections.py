"""Sorted random projection index for one shard of vectors, searched by collision counting.

Uses query-aware locality-sensitive hashing (Huang et al., 2015). An extra coordinate maps all
vectors onto the unit sphere, where the largest inner product corresponds to the smallest distance.
"""

import math
from dataclasses import dataclass

import numpy as np

from gaugeflow.llm.collisions import collision_threshold

_DIAMETER = 2.0
_NUM_PROBES = 16


@dataclass(frozen=True)
class SearchSettings:
    """LSH parameters and shard size.

    At radius ``r``, the search window extends ``reach * r`` on either side of the query in each of
    the ``projections``. The collision threshold is set so that a vector within the radius passes it
    with probability ``recall``. At a recall of 1 every vector passes, and the search is exact.
    """

    projections: int = 128
    reach: float = 1.4
    recall: float = 0.95
    min_radius: float = 0.05
    growth: float = 2.0
    seed: int = 0
    shard_rows: int = 32_768

    def __post_init__(self) -> None:
        if self.min_radius <= 0 or self.growth <= 1:
            raise ValueError("The radius must start above 0 and grow")

    @property
    def min_collisions(self) -> int:
        """The number of windows a vector must fall in before it is scored exactly."""
        collision_prob = math.erf(self.reach / math.sqrt(2))
        miss_rate = 1 - self.recall
        return (
            collision_threshold(self.projections, collision_prob, miss_rate)
            if miss_rate > 0
            else 0
        )


class ProjectionIndex:
    """Vectors and their sort ``order`` along each random projection, computed if not provided."""

    def __init__(
        self,
        vectors: np.ndarray,
        settings: SearchSettings,
        order: np.ndarray | None = None,
    ) -> None:
        self._vectors, self._settings = vectors, settings
        self._threshold = settings.min_collisions
        norms = np.linalg.norm(vectors, axis=1)
        self.max_norm = float(norms.max())
        unit_vectors = np.c_[
            vectors / self.max_norm, np.sqrt(1 - (norms / self.max_norm) ** 2)
        ]
        rng = np.random.default_rng(settings.seed)
        self._lines = rng.standard_normal((settings.projections, unit_vectors.shape[1]))

        projected = self._lines @ unit_vectors.T
        if order is None:
            order = projected.argsort(axis=1).astype(np.min_scalar_type(len(vectors)))
        self.order = order
        # Offset the sorted arrays into disjoint ranges so one searchsorted call covers them all.
        spacing = 4 * (
            np.linalg.norm(self._lines, axis=1).max() + settings.reach * _DIAMETER
        )
        self._origins = np.arange(settings.projections) * spacing
        self._sorted = (
            np.take_along_axis(projected, order, 1) + self._origins[:, None]
        ).ravel()

    def first_radius(self, k: int) -> float:
        """Estimate an initial search radius from the neighbour distances of sampled vectors.

        Uses the lower quartile, so that few searches need a smaller radius.
        """
        probes = self._vectors[:: math.ceil(len(self._vectors) / _NUM_PROBES)]
        distances = [
            self._distance(_kth_largest(self._vectors @ probe, k + 1), probe)
            for probe in probes
        ]
        return max(sorted(distances)[len(distances) // 4], self._settings.min_radius)

    def search(
        self, query: np.ndarray, k: int, radius: float, min_score: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and inner products of all rows scored to find the ``k`` nearest.

        The windows expand from ``radius`` (virtual rehashing with wider buckets) until the radius
        contains ``k`` verified vectors or covers every vector scoring at least ``min_score``. Each
        iteration advances two cursors in every sorted array and counts only the entries they pass.
        """
        centres = self._lines[:, :-1] @ (query / np.linalg.norm(query)) + self._origins
        is_verified = np.zeros(len(self._vectors), bool)
        scores = np.empty(len(self._vectors))
        lower = upper = self._sorted.searchsorted(centres)
        collisions = 0
        radius = min(radius, self._distance(min_score, query))
        while True:
            is_exhaustive = radius >= _DIAMETER or not self._threshold
            if not is_exhaustive:
                half_width = self._settings.reach * max(
                    radius, self._settings.min_radius
                )
                new_cursors = self._sorted.searchsorted(
                    [centres - half_width, centres + half_width]
                )
                collisions = self._recounted(collisions, lower, upper, *new_cursors)
                lower, upper = new_cursors
            candidates = np.flatnonzero(
                ~is_verified & (is_exhaustive or collisions >= self._threshold)
            )
            # Unlike a matrix product, einsum gives identical vectors exactly equal scores.
            scores[candidates] = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), query
            )
            is_verified[candidates] = True
            required_radius = self._distance(
                max(min_score, _kth_largest(scores[is_verified], k)), query
            )
            if required_radius <= radius or is_exhaustive:
                return np.flatnonzero(is_verified), scores[is_verified]
            radius = min(radius * self._settings.growth, required_radius)

    def _distance(self, score: float, query: np.ndarray) -> float:
        return math.sqrt(
            max(0, 2 - 2 * score / (np.linalg.norm(query) * self.max_norm))
        )

    def _recounted(self, collisions: np.ndarray, *cursors: np.ndarray) -> np.ndarray:
        """Return the collision counts after the windows expand.

        Adds the newly covered entries, or recomputes from those outside the windows if fewer.
        """
        lower, upper, new_lower, new_upper = cursors
        added_ranges = np.append(new_lower, upper), np.append(lower, new_upper)
        outside_ranges = np.append(0, new_upper), np.append(new_lower, self.order.size)
        if np.sum(added_ranges[1] - added_ranges[0]) <= np.sum(
            outside_ranges[1] - outside_ranges[0]
        ):
            return collisions + self._occurrences(*added_ranges)
        return len(self.order) - self._occurrences(*outside_ranges)

    def _occurrences(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        entries = self.order.ravel()
        slices = [
            entries[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(
            np.concatenate(slices, dtype=np.intp), minlength=len(self._vectors)
        )


def _kth_largest(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else -math.inf
