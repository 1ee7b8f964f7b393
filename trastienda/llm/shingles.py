"""Represent texts as sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from trastienda.llm.arrays import (
    GOLDEN_RATIO,
    counts_to_bounds,
    mix64,
    bounds_to_segment_ids,
)
from trastienda.llm.words import spaced_words

_LENGTH_BITS = 6
_WORDS_PER_BATCH = 1 << 20


class ShingleSets:
    """The distinct `size`-word shingles of each text.

    A text with fewer than `size` words yields one shingle, or none if it has no words.

    Each text's `values` are sorted and delimited by the offsets in `bounds`. The high bits sort
    long shingles first, because long words tend to be rare. The remaining 58 bits are a hash.
    """

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = spaced_words(texts)
        # Pad each text with empty words so that a short text still forms one full shingle.
        positions = np.arange(len(words.starts)) + words.rows * (size - 1)
        n_positions = len(positions) + len(texts) * (size - 1)
        word_hashes, word_lengths = np.zeros((2, n_positions + size), np.uint64)
        word_hashes[positions], word_lengths[positions] = words.hashes(), words.lengths
        shingle_hashes, shingle_lengths = np.zeros((2, n_positions), np.uint64)
        for shift in range(size):
            shingle_hashes = (
                shingle_hashes * GOLDEN_RATIO + word_hashes[shift : shift + n_positions]
            )
            shingle_lengths += word_lengths[shift : shift + n_positions]
        counts = np.maximum(words.counts - size + 1, words.counts > 0)
        is_start = np.arange(len(positions)) < (words.bounds[:-1] + counts)[words.rows]
        shingle_hashes = shingle_hashes[positions[is_start]]
        shingle_lengths = shingle_lengths[positions[is_start]]
        sort_prefix = ~np.minimum(
            shingle_lengths, (1 << _LENGTH_BITS) - 1
        ) << np.uint64(64 - _LENGTH_BITS)
        values = sort_prefix | mix64(shingle_hashes) >> np.uint64(_LENGTH_BITS)
        bounds = counts_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            values[start:end].sort()
        is_new = values != np.roll(values, 1)
        is_new[bounds[:-1][counts > 0]] = True
        self.values = values[is_new]
        self.bounds = counts_to_bounds(is_new)[bounds]
        self.sizes = np.diff(self.bounds)
        self.rows = bounds_to_segment_ids(self.bounds)

    def count_vectors(self, n_buckets: int) -> np.ndarray:
        """Return the number of shingles per hash bucket for each text."""
        flat_indices = self.rows * n_buckets + (
            self.values % np.uint64(n_buckets)
        ).astype(np.intp)
        counts = np.bincount(flat_indices, minlength=len(self.sizes) * n_buckets)
        return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, n_buckets)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each text pair's exact intersection size, using bitsets of shared shingles."""
        _, codes, counts = np.unique(
            self.values, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[codes]
        word_idx, bit_idx = np.divmod(
            counts_to_bounds(counts > 1)[codes[is_shared]], 64
        )
        bitsets = np.zeros((len(self.sizes), word_idx.max(initial=0) + 1), np.uint64)
        np.add.at(
            bitsets,
            (self.rows[is_shared], word_idx),
            np.uint64(1) << bit_idx.astype(np.uint64),
        )
        overlaps = np.empty(len(left), np.int64)
        pairs_per_batch = max(_WORDS_PER_BATCH // bitsets.shape[1], 1)
        for start in range(0, len(left), pairs_per_batch):
            batch = slice(start, start + pairs_per_batch)
            overlaps[batch] = np.bitwise_count(
                bitsets[left[batch]] & bitsets[right[batch]]
            ).sum(axis=1)
        return overlaps
