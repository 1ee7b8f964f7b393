"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

Each set is represented as a point by hashing its elements into buckets and counting them. The sum
of the element-wise minima of two points is an upper bound on the intersection size of their sets.
A bounding box's upper corner dominates every point inside it, so the same sum over two corners
bounds every pair of points from those boxes.
"""

from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np

FAN_OUT = 4
PAIRS_PER_BATCH = 4_096


class _Level(NamedTuple):
    """The bounding box upper corner and minimum set size of each node in a tree level."""

    corners: np.ndarray
    smallest: np.ndarray


class PackedRTree:
    """A packed R-tree in which node `i` has up to `FAN_OUT` children, starting at `i * FAN_OUT`."""

    def __init__(self, points: np.ndarray, height: int) -> None:
        self._order = _bulk_load_order(points, np.arange(len(points)))
        level = _Level(points[self._order], points.sum(axis=1)[self._order])
        self._levels = [level]
        for _ in range(height - 1):
            child_starts = np.arange(0, len(level.smallest), FAN_OUT)
            corners = np.maximum.reduceat(level.corners, child_starts)
            level = _Level(corners, np.minimum.reduceat(level.smallest, child_starts))
            self._levels.insert(0, level)

    @staticmethod
    def height_for(n_points: int) -> int:
        """Return the number of levels needed below the root to hold `n_points`."""
        return next(height for height in range(1, 64) if FAN_OUT**height >= n_points)

    def candidates(
        self, other: Self, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs of point indices whose Jaccard upper bound is at least `threshold`.

        This tree and `other` are traversed in lockstep and must have the same height. A self-join
        returns each pair once.
        """
        left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        left = right = np.zeros(1, np.intp)
        for left_level, right_level in zip(self._levels, other._levels, strict=True):
            left = left[:, None] * FAN_OUT + left_offsets
            right = right[:, None] * FAN_OUT + right_offsets
            is_valid = (left < len(left_level.smallest)) & (
                right < len(right_level.smallest)
            )
            if other is self:
                is_valid &= (
                    left < right if left_level is self._levels[-1] else left <= right
                )
            left, right = left[is_valid], right[is_valid]
            max_overlaps = np.empty(len(left), np.int64)
            for start in range(0, len(left), PAIRS_PER_BATCH):
                batch = slice(start, start + PAIRS_PER_BATCH)
                minima = np.minimum(
                    left_level.corners[left[batch]], right_level.corners[right[batch]]
                )
                max_overlaps[batch] = minima.sum(axis=1)
            is_candidate = meets_jaccard_threshold(
                max_overlaps,
                left_level.smallest[left] + right_level.smallest[right],
                threshold,
            )
            left = left[is_candidate]
            right = right[is_candidate]
        return self._order[left], other._order[right]


def meets_jaccard_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether Jaccard similarity is at least `threshold`, using exact integer arithmetic."""
    return (
        overlaps * threshold.denominator
        >= (summed_sizes - overlaps) * threshold.numerator
    )


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order `indices` by recursively splitting along the widest dimension at node boundaries."""
    if len(indices) <= FAN_OUT:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    sorted_indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    halves = np.split(sorted_indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_bulk_load_order(points, half) for half in halves])
