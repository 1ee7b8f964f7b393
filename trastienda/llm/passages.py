"""Use shared shingles to find candidate start positions of passages similar to an indexed item."""

import numpy as np

from trastienda.llm.arrays import (
    GOLDEN_RATIO,
    counts_to_bounds,
    concat_ranges,
    sum_by_group,
)

# A lookup table on the leading hash bits filters out most shingles before the binary search.
_TABLE_BITS = 22


class ShingleIndex:
    """An inverted index of the `size`-word shingles of `items`, with word offsets in `bounds`.

    A passage with a Jaccard similarity of at least `threshold` shares at least that fraction of
    the item's weight, and weighs at most the item's weight divided by `threshold`. Neither bound
    causes false negatives.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        items: np.ndarray,
        size: int,
        threshold: float,
    ) -> None:
        self._size, self._threshold = size, threshold
        keys, weights = _shingles(hashes, weights, size)
        counts = np.diff(bounds)[items] - size + 1
        positions = concat_ranges(bounds[items], counts)
        shingle_items = np.repeat(items, counts)
        self._totals = sum_by_group(shingle_items, weights[positions], len(bounds) - 1)
        self._heaviest = np.ceil(self._totals / threshold).astype(np.int64)
        pairs = np.column_stack([keys[positions], shingle_items.astype(np.uint64)])
        pairs, self._repeats = np.unique(pairs, axis=0, return_counts=True)
        self._keys = pairs[:, 0].copy()
        self._items = pairs[:, 1].astype(np.int64)
        self._is_known = np.zeros(1 << _TABLE_BITS, bool)
        self._is_known[_leading_bits(self._keys)] = True

    def openings(
        self, hashes: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and item of each candidate match's first shared shingle."""
        keys, weights = _shingles(hashes, weights, self._size)
        positions, entries = self._hits(keys)
        items = self._items[entries]
        prefix_sums = counts_to_bounds(weights)
        weights = weights[positions]
        # Put all hits on one cumulative weight axis, spacing items so that no passage spans two.
        offsets = (
            items * (prefix_sums[-1] + self._heaviest.max()) + prefix_sums[positions]
        )
        earliest = np.searchsorted(offsets, offsets + weights - self._heaviest[items])
        earliest = np.maximum(earliest, self._used_up(entries) + 1)
        # A hit contributes to every passage that starts between its `earliest` hit and itself.
        overlap = (
            sum_by_group(earliest, weights, len(positions)).cumsum()
            - counts_to_bounds(weights)[:-1]
        )
        meets_threshold = overlap / self._totals[items] >= self._threshold
        return positions[meets_threshold], items[meets_threshold]

    def _hits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and index entry of each shingle hit, sorted by item and position."""
        candidates = np.flatnonzero(self._is_known[_leading_bits(keys)])
        starts = np.searchsorted(self._keys, keys[candidates])
        counts = np.searchsorted(self._keys, keys[candidates], side="right") - starts
        entries = concat_ranges(starts, counts)
        order = np.argsort(self._items[entries], kind="stable")
        return np.repeat(candidates, counts)[order], entries[order]

    def _used_up(self, entries: np.ndarray) -> np.ndarray:
        """For each hit, return the last starting hit that makes it an excess occurrence, or -1.

        A hit is in excess when the passage up to it has its shingle more often than the item does.
        """
        order = np.argsort(entries, kind="stable")
        lagged_ranks = np.argsort(order) - self._repeats[entries]
        earlier_hits = order[lagged_ranks.clip(0)]
        return np.where(
            (lagged_ranks >= 0) & (entries[earlier_hits] == entries), earlier_hits, -1
        )


def _shingles(
    hashes: np.ndarray, weights: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and total weight of each sliding window of `size` words."""
    n_shingles = max(len(hashes) - size + 1, 0)
    keys = np.zeros(n_shingles, np.uint64)
    totals = np.zeros(n_shingles, np.int64)
    for offset in range(size):
        keys = keys * GOLDEN_RATIO + hashes[offset : offset + n_shingles]
        totals += weights[offset : offset + n_shingles]
    return keys, totals


def _leading_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _TABLE_BITS)).view(np.int64)
