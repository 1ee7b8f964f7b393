"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011),
vectorised over a batch of queries.
"""

from typing import NamedTuple

import numpy as np

from trastienda.llm.arrays import (
    counts_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
    sum_by_group,
)

# Round cosine similarities so that ties do not depend on floating-point summation order.
DECIMALS = 12


class SparseVectors(NamedTuple):
    """L2-normalised sparse vectors with positive weights; `bounds` holds the CSR row offsets."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class BlockMaxIndex:
    """Inverted index with a posting list and its maximum weight per term and block of examples."""

    def __init__(
        self, examples: SparseVectors, n_terms: int, block_size: int = 64
    ) -> None:
        rows = bounds_to_segment_ids(examples.bounds)
        sizes = np.diff(examples.bounds)
        # Vectors with similar term counts have similar weights, which keeps block maxima tight.
        order = np.argsort(-sizes, kind="stable")
        blocks, slots = np.divmod(np.argsort(order)[rows], block_size)
        self._n_blocks = blocks.max(initial=0) + 1
        self._members = np.resize(np.append(order, -1), (self._n_blocks, block_size))
        list_ids = examples.terms * self._n_blocks + blocks
        posting_order = np.argsort(list_ids, kind="stable")
        self._slots = slots[posting_order]
        self._weights = examples.weights[posting_order]
        self._bounds = counts_to_bounds(
            np.bincount(list_ids, minlength=n_terms * self._n_blocks)
        )
        self._maxima = np.zeros((self._n_blocks, n_terms))
        np.maximum.at(self._maxima, (blocks, examples.terms), examples.weights)

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each query's top `k` examples, best first.

        Ties go to the lower index. Examples that share no term with the query are excluded, and
        missing neighbours have index -1. Each query scans blocks in descending order of upper
        bound, stopping once no remaining bound reaches its k-th best similarity.
        """
        rows = bounds_to_segment_ids(queries.bounds)
        n_queries = len(queries.bounds) - 1
        upper_bounds = np.column_stack(
            [
                sum_by_group(rows, queries.weights * maxima[queries.terms], n_queries)
                for maxima in self._maxima
            ]
        ).round(DECIMALS)
        neighbours = np.full((n_queries, k), -1)
        cosines = np.zeros((n_queries, k))
        active = np.arange(n_queries)
        for next_blocks in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[active, next_blocks[active]]
            active = active[(upper_bound > 0) & (upper_bound >= cosines[active, -1])]
            if not len(active):
                break
            blocks = next_blocks[active]
            candidates = np.hstack([neighbours[active], self._members[blocks]])
            scores = np.hstack([cosines[active], self._score(queries, active, blocks)])
            top_k = np.lexsort((candidates, -scores))[:, :k]
            neighbours[active] = np.take_along_axis(candidates, top_k, axis=1)
            cosines[active] = np.take_along_axis(scores, top_k, axis=1)
        return neighbours, cosines

    def _score(
        self, queries: SparseVectors, query_ids: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each selected query to every example in its block."""
        n_terms = np.diff(queries.bounds)[query_ids]
        block_size = self._members.shape[1]
        entries = concat_ranges(queries.bounds[query_ids], n_terms)
        rows = np.repeat(np.arange(len(query_ids)), n_terms)
        list_ids = queries.terms[entries] * self._n_blocks + blocks[rows]
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        postings = concat_ranges(self._bounds[list_ids], lengths)
        products = (
            np.repeat(queries.weights[entries], lengths) * self._weights[postings]
        )
        cells = np.repeat(rows * block_size, lengths) + self._slots[postings]
        return (
            sum_by_group(cells, products, len(query_ids) * block_size)
            .reshape(-1, block_size)
            .round(DECIMALS)
        )
