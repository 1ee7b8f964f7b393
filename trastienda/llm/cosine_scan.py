"""Exact nearest-neighbour search over sparse vectors that span a full vocabulary.

Common words occur in every block of examples, so block-max pruning would skip almost nothing. This
module computes every cosine similarity instead. Examples with similar vocabulary and length, such
as those in one language, form a block with a dense matrix for its common terms; all other entries
go into per-term posting lists. The matrices are multiplied in single precision, and top-k
candidates are then rescored in double precision.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from trastienda.llm.arrays import (
    counts_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
    sum_by_group,
)
from trastienda.llm.block_max import DECIMALS, SparseVectors

QUERIES_PER_CHUNK = 256
EXAMPLES_PER_CHUNK = 256
ENTRIES_PER_CHUNK = 1 << 15
EXAMPLES_PER_BLOCK = 1_024
# K-means settings: number of clusters, most common terms used as features, and iterations.
GROUPS, GROUPING_TERMS, GROUPING_STEPS = 8, 128, 8
# Ratio of candidate terms to the average number of terms in a dense matrix.
CANDIDATE_TERM_FACTOR = 16
# Stripes per row of scores. The k-th largest stripe maximum is a tight bound on the k-th best.
STRIPES = 512


class _DenseBlock(NamedTuple):
    """Dense weights with a row per term rank in `ranks` and a column per position in `places`."""

    places: slice
    ranks: np.ndarray
    matrix: np.ndarray


class _PostingLists:
    """Posting lists of the given `lengths`, holding (id, weight) pairs with ids up to `max_id`.

    Lists are stored in rows of `width` entries, padded with zero weights, because copying whole
    rows is several times faster than copying individual entries.
    """

    def __init__(self, lengths: np.ndarray, max_id: int, width: int) -> None:
        self._bounds = counts_to_bounds(-(-lengths // width))
        self._numbers = np.zeros((self._bounds[-1], width), np.min_scalar_type(max_id))
        self._weights = np.zeros(self._numbers.shape)
        self._free = self._bounds[:-1] * width

    def add(self, list_ids: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> None:
        order, (present, counts) = np.argsort(list_ids), np.unique(
            list_ids, return_counts=True
        )
        cells = concat_ranges(self._free[present], counts)
        self._numbers.ravel()[cells], self._weights.ravel()[cells] = (
            ids[order],
            weights[order],
        )
        self._free[present] += counts

    def take(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated ids and weights of the given lists, and their padded lengths."""
        starts = self._bounds[list_ids]
        n_rows = self._bounds[list_ids + 1] - starts
        rows = concat_ranges(starts, n_rows)
        ids = self._numbers.take(rows, axis=0)
        weights = self._weights.take(rows, axis=0)
        return ids.ravel(), weights.ravel(), n_rows * weights.shape[1]


class CosineScan:
    """Exhaustive nearest-neighbour search by cosine similarity.

    `dense_terms` is the average number of dense matrix cells per example. Raising it shifts work
    from posting lists to matrix products without affecting the result.
    """

    def __init__(
        self, examples: SparseVectors, n_terms: int, dense_terms: int = 1_024
    ) -> None:
        self._examples = examples
        self._n_terms = n_terms
        self._dense_terms = dense_terms

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `k` nearest examples, as described in `BlockMaxIndex.nearest`."""
        n_queries = len(queries.bounds) - 1
        neighbours = np.full((n_queries, k), -1)
        cosines = np.zeros((n_queries, k))
        for chunk in self._index.steps(queries):
            for row, approx in zip(
                chunk, self._index.over_matrices(queries, chunk), strict=True
            ):
                span = slice(*queries.bounds[row : row + 2])
                ids, exact = self._index.near(
                    approx, queries.terms[span], queries.weights[span], k
                )
                top_k = np.lexsort((ids, -exact))[:k]
                neighbours[row, : len(top_k)], cosines[row, : len(top_k)] = (
                    ids[top_k],
                    exact[top_k],
                )
        return neighbours, cosines

    @cached_property
    def _index(self) -> "_Index":
        index, self._examples = (
            _Index(self._examples, self._n_terms, self._dense_terms),
            None,
        )
        return index


class _Index:
    """Hybrid index of dense blocks and posting lists.

    Each example has a *position* in block order, and each common term has a frequency *rank*.
    All other terms share the last rank, which never appears in a dense matrix.
    """

    def __init__(self, examples: SparseVectors, n_terms: int, dense_terms: int) -> None:
        frequencies = np.zeros(n_terms, np.int64)
        sizes = np.diff(examples.bounds)
        for _, terms, _ in _iter_entries(examples):
            np.add.at(frequencies, terms, 1)
        top_terms = np.argsort(-frequencies, kind="stable")[
            : dense_terms * CANDIDATE_TERM_FACTOR
        ]
        self._ranks = np.full(n_terms, len(top_terms), np.int32)
        self._n_ranks = len(top_terms) + 1
        self._ranks[top_terms] = np.arange(len(top_terms))
        self._centres, clusters = _spherical_kmeans(self._profiles(examples))
        members = list(
            _parts(np.argsort(-sizes, kind="stable"), clusters, EXAMPLES_PER_BLOCK)
        )
        self._numbers = np.concatenate([np.zeros(0, np.intp), *members])
        self._n_places = (len(sizes) // STRIPES + 1) * STRIPES
        bounds = counts_to_bounds([len(part) for part in members])
        positions = np.argsort(self._numbers)
        block_ids = bounds_to_segment_ids(bounds)[positions]

        counts = np.zeros((len(members), self._n_ranks), np.int64)
        for ids, terms, _ in _iter_entries(examples):
            np.add.at(
                counts.ravel(), block_ids[ids] * self._n_ranks + self._ranks[terms], 1
            )
        is_dense = _select_dense_rows(
            counts, np.diff(bounds), frequencies[top_terms], dense_terms
        )
        dense_ranks = map(np.flatnonzero, is_dense)
        self._blocks = [
            _DenseBlock(
                slice(start, end),
                ranks,
                np.zeros((len(ranks), end - start), np.float32),
            )
            for (start, end), ranks in zip(pairwise(bounds), dense_ranks, strict=True)
        ]
        n_dense = np.zeros_like(sizes)
        for ids, terms, _ in _iter_entries(examples):
            np.add.at(n_dense, ids[is_dense[block_ids[ids], self._ranks[terms]]], 1)
        frequencies[top_terms] -= (counts * is_dense).sum(axis=0)[:-1]
        self._by_term = _PostingLists(frequencies, len(sizes), width=4)
        self._by_place = _PostingLists(n_dense[self._numbers], len(top_terms), width=16)
        for block in self._blocks:
            self._fill(block, examples)

    def steps(self, queries: SparseVectors) -> Iterator[np.ndarray]:
        """Chunk non-empty queries by cluster, so each chunk needs few rows from other clusters."""
        clusters = (self._profiles(queries) @ self._centres.T).argmax(axis=1)
        return _parts(
            np.flatnonzero(np.diff(queries.bounds)), clusters, QUERIES_PER_CHUNK
        )

    def over_matrices(
        self, queries: SparseVectors, query_ids: np.ndarray
    ) -> np.ndarray:
        """Approximate the dense part of the similarity for each selected query and position."""
        rows, terms, weights = _gather_entries(queries, query_ids)
        query_matrix = np.zeros((self._n_ranks, len(query_ids)), np.float32)
        query_matrix[self._ranks[terms], rows] = weights
        is_queried = np.bincount(self._ranks[terms], minlength=self._n_ranks) > 0
        approx = np.zeros((len(query_ids), self._n_places), np.float32)
        for positions, ranks, matrix in self._blocks:
            # Selecting rows copies them, so only do it when enough rows can be skipped.
            if 3 * len(queried_rows := np.flatnonzero(is_queried[ranks])) < 2 * len(
                ranks
            ):
                ranks = ranks[queried_rows]
                matrix = matrix[queried_rows]
            np.matmul(query_matrix[ranks].T, matrix, out=approx[:, positions])
        return approx

    def near(
        self, approx: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates for a query's top `k` and their exact cosine similarities."""
        positions, example_weights, lengths = self._by_term.take(terms)
        products = weights.repeat(lengths)
        products *= example_weights
        sparse_scores = sum_by_group(positions, products, self._n_places)
        approx += sparse_scores.astype(np.float32)
        maxima = approx.reshape(-1, STRIPES).max(axis=0) if 4 * k < STRIPES else approx
        lower_bound = np.partition(maxima, -k)[-k] if len(maxima) > k else 0
        tolerance = 2 * (len(terms) + 2) * np.finfo(np.float32).eps
        candidates = np.flatnonzero(approx > max(lower_bound - tolerance, 0))

        dense_query = np.zeros(self._n_ranks)
        cosines = sparse_scores[candidates]
        dense_query[self._ranks[terms]] = weights
        ranks, example_weights, lengths = self._by_place.take(candidates)
        starts = (lengths.cumsum() - lengths)[lengths > 0]
        cosines[lengths > 0] += np.add.reduceat(
            dense_query.take(ranks) * example_weights, starts
        )
        return self._numbers[candidates], cosines.round(DECIMALS)

    def _fill(self, block: _DenseBlock, examples: SparseVectors) -> None:
        """Write each entry of the block's examples to its dense matrix or a term posting list."""
        matrix_rows = np.full(self._n_ranks, -1)
        ids = self._numbers[block.places]
        matrix_rows[block.ranks] = np.arange(len(block.ranks))
        n_entries = np.diff(examples.bounds)[ids].sum()
        for chunk in np.array_split(
            np.arange(len(ids)), n_entries // ENTRIES_PER_CHUNK + 1
        ):
            local_ids, terms, weights = _gather_entries(examples, ids[chunk])
            ranks = self._ranks[terms]
            columns = chunk[local_ids]
            rows = matrix_rows[ranks]
            positions = block.places.start + columns
            dense = np.flatnonzero(rows >= 0)
            sparse = np.flatnonzero(rows < 0)
            block.matrix[rows[dense], columns[dense]] = weights[dense]
            self._by_place.add(positions[dense], ranks[dense], weights[dense])
            self._by_term.add(terms[sparse], positions[sparse], weights[sparse])

    def _profiles(self, vectors: SparseVectors) -> np.ndarray:
        features = np.zeros((len(vectors.bounds) - 1, GROUPING_TERMS + 1), np.float32)
        for rows, terms, weights in _iter_entries(vectors):
            features[rows, np.minimum(self._ranks[terms], GROUPING_TERMS)] = weights
        return features[:, :-1]


def _spherical_kmeans(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the centroids and each row's cluster."""
    clusters = features.argmax(axis=1) % GROUPS
    for _ in range(GROUPING_STEPS):
        centroids = np.eye(GROUPS, dtype=np.float32)[clusters].T @ features
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(1e-9)
        clusters = (features @ centroids.T).argmax(axis=1)
    return centroids, clusters


def _parts(
    rows: np.ndarray, clusters: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Split each cluster's `rows` evenly into chunks of at most `max_size`, preserving order."""
    for cluster in np.unique(clusters[rows]):
        cluster_rows = rows[clusters[rows] == cluster]
        yield from np.array_split(cluster_rows, -(-len(cluster_rows) // max_size))


def _select_dense_rows(
    counts: np.ndarray,
    block_sizes: np.ndarray,
    frequencies: np.ndarray,
    dense_terms: int,
) -> np.ndarray:
    """Return a (block, rank) mask of the dense rows that save the most work for their size."""
    savings = counts / block_sizes[:, None] * np.append(frequencies, 0)
    order = np.argsort(-savings, axis=None, kind="stable")
    in_budget = (
        block_sizes[order // counts.shape[1]].cumsum()
        <= dense_terms * block_sizes.sum()
    )
    savings.ravel()[order[~in_budget]] = 0
    return savings > 0


def _iter_entries(
    vectors: SparseVectors,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the vector index, term and weight of each entry, in chunks to limit memory use."""
    terms, weights, bounds = vectors
    for start in range(0, len(bounds) - 1, EXAMPLES_PER_CHUNK):
        offsets = bounds[start : start + EXAMPLES_PER_CHUNK + 1]
        yield start + bounds_to_segment_ids(offsets), terms[
            offsets[0] : offsets[-1]
        ], weights[offsets[0] : offsets[-1]]


def _gather_entries(
    vectors: SparseVectors, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (vector index, term, weight) arrays for the selected vectors, reindexed from 0."""
    sizes = vectors.bounds[ids + 1] - vectors.bounds[ids]
    entries = concat_ranges(vectors.bounds[ids], sizes)
    return (
        bounds_to_segment_ids(counts_to_bounds(sizes)),
        vectors.terms[entries],
        vectors.weights[entries],
    )
