"""Bigram counts (how often one symbol follows another) stored as a sparse square matrix.

The most frequent pairs are held in memory, up to a fixed limit. The long tail stays in Spark.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm.arrays import counts_to_bounds, sum_by_group
from trastienda.llm.tasks import Columns, make_batch_builder
from trastienda.llm.terms import get_top_terms

MAX_BROADCAST_PAIRS = 1 << 22


@dataclass(frozen=True)
class PairCounts:
    """An in-memory sparse matrix of `counts`, with `pairs` encoded as `row * size + column`."""

    size: int
    pairs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, size: int, table: pa.Table | pa.RecordBatch) -> Self:
        table = table.sort_by("pair")
        return cls(size, table["pair"].to_numpy(), table["occurrences"].to_numpy())

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, coords: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        keys = coords[0].astype(np.int64) * self.size + coords[1]
        if not len(self.pairs):
            return np.zeros_like(keys)
        keys, inverse = np.unique(keys, return_inverse=True)
        positions = np.searchsorted(self.pairs[:-1], keys)
        return np.where(self.pairs[positions] == keys, self.counts[positions], 0)[
            inverse
        ]

    def product(self, matrix: np.ndarray, transposed: bool) -> np.ndarray:
        coords = np.divmod(self.pairs, self.size)
        rows, columns = coords[::-1] if transposed else coords
        order = np.argsort(rows.astype(np.min_scalar_type(self.size)), kind="stable")
        columns = columns[order]
        counts = self.counts[order].astype(np.float64)
        row_lengths = np.bincount(rows, minlength=self.size)
        bounds = counts_to_bounds(row_lengths)
        product = np.zeros((self.size, matrix.shape[1]))
        for row in np.flatnonzero(row_lengths):
            row_slice = slice(bounds[row], bounds[row + 1])
            product[row] = counts[row_slice] @ matrix.take(columns[row_slice], axis=0)
        return product


@dataclass(frozen=True)
class PairTable:
    """Frequent and rare pair counts that act as a single matrix under multiplication."""

    frequent: PairCounts
    rare: DataFrame | None
    transposed: bool = False

    @classmethod
    def of(cls, size: int, counts_df: DataFrame, max_broadcast_pairs: int) -> Self:
        frequent = PairCounts.of(size, get_top_terms(counts_df, max_broadcast_pairs))
        min_count = int(frequent.counts.min(initial=np.iinfo(np.int64).max))
        rare = counts_df.filter(F.col("occurrences") < min_count)
        return cls(frequent, None if rare.isEmpty() else rare)

    def __len__(self) -> int:
        return len(self.frequent)

    def transpose(self) -> Self:
        return PairTable(self.frequent, self.rare, not self.transposed)

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        transposed = self.transposed
        product = self.frequent.product(matrix, transposed)
        if self.rare is None:
            return product

        def multiply_batch(batch_counts: PairCounts) -> Columns:
            values = batch_counts.product(matrix, transposed).ravel()
            return {"cell": np.flatnonzero(values), "value": values[values != 0]}

        partial_products = self.map_rare(multiply_batch, "cell long, value double")
        rare_sums = (
            partial_products.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        rare_sums = sum_by_group(
            rare_sums["cell"].to_numpy(), rare_sums["value"].to_numpy(), product.size
        )
        return product + rare_sums.reshape(product.shape)

    def map_rare(self, func: Callable[[PairCounts], Columns], schema: str) -> DataFrame:
        """Apply `func` to each batch of rare pairs and return the resulting rows."""
        size = len(self)
        to_batch = make_batch_builder(self.rare.sparkSession, schema)
        return self.rare.mapInArrow(
            lambda batches: (
                to_batch(func(PairCounts.of(size, batch))) for batch in batches
            ),
            schema,
        )
