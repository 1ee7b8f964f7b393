"""SimHash fingerprints of word windows, with exact search by Hamming distance."""

from collections.abc import Iterator

import numpy as np

from trastienda.llm.arrays import counts_to_bounds, concat_ranges

BLOCKS, BLOCK_BITS = 4, 16
# Probe in batches, because every window of a repetitive text may hit a large bucket.
_PROBES_PER_BATCH = 1 << 20


class WindowHasher:
    """Computes the SimHash of any window over a sequence of weighted hashes in constant time.

    A fingerprint bit is set if the hashes with that bit carry more than half of the window's weight
    (Charikar, 2002). The 64 prefix sums are packed as lanes in a few machine words. Lanes overflow
    into each other, but the difference of two prefix sums is exact as long as no window's weight
    exceeds `max_window_weight`.
    """

    def __init__(
        self, hashes: np.ndarray, weights: np.ndarray, max_window_weight: int
    ) -> None:
        self._lane = np.min_scalar_type(max_window_weight)
        lanes = np.zeros((len(hashes) + 1, 64), self._lane)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        np.multiply(bits, weights[:, None], out=lanes[1:])
        self._bit_sums = lanes.view(np.uint64).cumsum(axis=0)
        self._weight_sums = counts_to_bounds(weights)

    def fingerprints(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        ends = starts + window_size
        bit_weights = self._bit_sums.take(ends, axis=0) - self._bit_sums.take(
            starts, axis=0
        )
        half_weights = (self._weight_sums[ends] - self._weight_sums[starts]) // 2
        is_set = bit_weights.view(self._lane) > half_weights.astype(self._lane)[:, None]
        return np.packbits(is_set).view(np.uint64)


class HammingIndex:
    """Finds all fingerprints within `radius` using multi-index hashing (Norouzi et al., 2012).

    If two fingerprints differ in at most `radius` bits, at least one of their blocks differs in at
    most `radius // BLOCKS` bits. Each block's table indexes a fingerprint under every key within
    that distance of its block value.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        block_values = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // BLOCKS]
        self._tables = []
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=len(block_values))
            entries = np.argsort(keys, kind="stable") // len(flip_masks)
            table = (counts_to_bounds(bucket_sizes), bucket_sizes, entries)
            self._tables.append([array.astype(np.int32) for array in table])

    def within_radius(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (query indices, fingerprint indices). Pairs may repeat."""
        for keys, (starts, bucket_sizes, entries) in zip(
            _blocks(queries), self._tables, strict=True
        ):
            counts = bucket_sizes.take(keys)
            n_batches = 1 + counts.sum() // _PROBES_PER_BATCH
            for batch in np.array_split(np.flatnonzero(counts), n_batches):
                candidate_idx = entries.take(
                    concat_ranges(starts.take(keys[batch]), counts[batch])
                )
                query_idx = np.repeat(batch, counts[batch])
                is_match = (
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints[candidate_idx]
                    )
                    <= self._radius
                )
                yield query_idx[is_match], candidate_idx[is_match]


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
