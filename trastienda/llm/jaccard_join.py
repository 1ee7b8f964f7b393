"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one *representative*, the smallest id.
2. Prefix filtering assigns representatives to overlapping *cells*. Every similar pair shares at
   least one cell: under a global shingle ordering, similar sets have overlapping prefixes.
3. Large cells are split into blocks. Each pair of blocks is a *tile*, processed by one UDF call.
4. Within a tile, R-trees over count vectors bound the overlaps, and the remaining candidate pairs
   are verified. A pair that shares several cells is emitted only by the one with the smallest id.

When only connected components are needed, tiles of already connected documents are skipped.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.llm.arrays import (
    from_lists,
    bounds_to_segment_ids,
    concat_ranges,
    sum_by_group,
)
from trastienda.llm.rtree import PackedRTree, meets_jaccard_threshold
from trastienda.llm.shingles import ShingleSets
from trastienda.llm.tasks import (
    LARGE_SLICE_BYTES,
    SLICE_BYTES,
    Columns,
    make_batch_builder,
    map_slices,
    slice_by_bytes,
    text_hash,
    select_texts,
)
from trastienda.llm.terms import get_top_terms
from trastienda.operators.components import connected_components
from trastienda.operators.frames import materialise, release, staged
from trastienda.operators.joins import skew_aware_join, split_by_bitmap_filter

# A shingle counts as frequent if it occurs in at least this many documents of one scan slice.
FREQUENT_IN_SLICE = 3
# A document's prefix is extended by one posting per this many shingles in the document.
SHINGLES_PER_EXTRA = 20
# Cells with more blocks benefit from a first pass that finds already connected documents.
MAX_SINGLE_PASS_BLOCKS = 4

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_shingles", "copies"]


class SimilarPairs(NamedTuple):
    """Row indices of the similar pairs in a tile, and each pair's number of shared shingles."""

    left: np.ndarray
    right: np.ndarray
    overlaps: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Match texts whose `shingle_words`-word shingle sets have Jaccard similarity >= `threshold`.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A text
    with too few words forms a single shingle. Null texts and texts without words match nothing.
    Rows with a null id are excluded. Rows that share an id are treated as one document, using the
    text with the most shingles. Empty input gives empty output, and other columns are ignored.

    The remaining fields only affect performance: the number of `groups` in a count vector, the
    block size, and the number of frequent shingles to broadcast.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    groups: int = 256
    block_documents: int = 256
    block_shingles: int = 500_000
    broadcast_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its near-duplicate cluster.

        The columns are `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
        component), `n_links` (the number of similar documents) and `representative_id`.
        """
        members = self._members(docs)
        schema = "representative_id long, root long, partners long"
        edges = materialise(
            self._map_tiles(docs, self._seats(docs, members), _summarise_links, schema)
        )
        components = connected_components(edges, "representative_id", "root")
        components = components.withColumnRenamed("node", "representative_id")
        match_counts = edges.groupBy("representative_id").agg(
            F.sum("partners").alias("partners")
        )
        matched = components.join(match_counts, "representative_id")
        return skew_aware_join(members, matched, ["representative_id"]).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "representative_id").alias("component_id"),
            (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
            "representative_id",
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return similar pairs of representatives (`left_id` < `right_id`) with their `similarity`."""
        schema = "left_id long, right_id long, similarity double"
        return self._map_tiles(
            docs, self._seats(docs, self._members(docs)), _list_pairs, schema
        )

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the row with the smallest id per component. Rows with a null id are kept."""
        members = self._members(docs)
        components = self._components(docs, self._seats(docs, members))
        near_duplicate_ids = components.filter("component < node").select(
            F.col("node").alias("doc_id")
        )
        canonical = members.filter("doc_id = representative_id").join(
            near_duplicate_ids, "doc_id", "left_anti"
        )
        duplicate_ids = members.filter(
            "doc_id <> representative_id OR n_rows > 1"
        ).select("doc_id")
        # Only shuffle the texts of documents that may have a row removed.
        rows = docs.select("doc_id", text_hash(), F.struct("*").alias("row"))
        affected_ids = materialise(near_duplicate_ids.union(duplicate_ids))
        candidates, unaffected = split_by_bitmap_filter(
            rows.filter("doc_id IS NOT NULL"), affected_ids, "doc_id"
        )
        join_keys = ["doc_id", "text_hash"]
        deduplicated = candidates.join(
            canonical.hint("merge"), join_keys, "left_semi"
        ).dropDuplicates(join_keys)
        return (
            unaffected.union(deduplicated)
            .select("row.*")
            .union(docs.filter("doc_id IS NULL"))
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each document's `n_rows`, `representative_id` and shingle set frequency (`copies`)."""

        def hash_shingle_sets(batch: pa.RecordBatch) -> Columns:
            sets = ShingleSets(batch["text"], self.shingle_words)
            doc_shingles = np.split(sets.values, sets.bounds[1:-1])
            return {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "digest": [
                    hashlib.blake2b(values, digest_size=16).digest()
                    for values in doc_shingles
                ],
                "text_hash": batch["text_hash"],
            }

        schema = "doc_id long, n_shingles long, digest binary, text_hash long"
        largest_set = F.max(F.struct("n_shingles", "digest", "text_hash")).alias("set")
        fingerprints = map_slices(
            _texts_with_ids(docs), hash_shingle_sets, schema
        ).groupBy("doc_id")
        fingerprints = fingerprints.agg(largest_set, F.count("*").alias("n_rows"))
        with staged(
            fingerprints.select("doc_id", "n_rows", "set.*")
        ) as staged_fingerprints:
            sets = staged_fingerprints.filter("n_shingles > 0").groupBy("digest")
            sets = sets.agg(
                F.min("doc_id").alias("first"), F.count("*").alias("copies")
            )
            members = skew_aware_join(staged_fingerprints, sets, ["digest"]).fillna(
                1, "copies"
            )
            members = members.withColumn(
                "representative_id", F.coalesce("first", "doc_id")
            )
            return materialise(members.drop("digest", "first"))

    def _frequent_shingles(self, docs: DataFrame) -> pa.Table:
        """Collect shingles of boilerplate and heavily duplicated texts, with the `first` id seen."""
        count_fn = self._frequent_in_slice
        schema = "shingle long, n long, first long"
        counts = map_slices(
            _texts_with_ids(docs), count_fn, schema, LARGE_SLICE_BYTES
        ).groupBy("shingle")
        totals = counts.agg(
            F.sum("n").alias("occurrences"), F.min("first").alias("first")
        )
        with staged(totals) as staged_totals:
            return get_top_terms(staged_totals, self.broadcast_shingles)

    def _frequent_in_slice(self, batch: pa.RecordBatch) -> Columns:
        """Count frequent shingles. Shingling is chunked, as its peak memory far exceeds its output."""
        shingles, sizes = [], []
        for chunk in slice_by_bytes(batch["text"], SLICE_BYTES):
            sets = ShingleSets(batch["text"][chunk], self.shingle_words)
            shingles.append(sets.values)
            sizes.append(sets.sizes)
        shingles = np.concatenate(shingles)
        ids = (
            batch["doc_id"]
            .to_numpy()
            .repeat(np.concatenate(sizes))[np.argsort(shingles)]
        )
        shingles.sort()
        starts = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
        counts = np.diff(starts, append=len(shingles))
        is_frequent = counts >= FREQUENT_IN_SLICE
        return {
            "shingle": shingles[starts[is_frequent]].view(np.int64),
            "n": counts[is_frequent],
            "first": np.minimum.reduceat(ids, starts)[is_frequent],
        }

    def _cells(self, docs: DataFrame) -> DataFrame:
        """Assign similarly sized documents that share a prefix shingle to the same cell.

        Returns `doc_id`, `n_shingles` and `cell`. A cell's id is a document id, so the many
        shingles shared by near-duplicates map to the same few cells.

        Similar sets share one more posting for each extra posting that both emit. A document that
        shares fewer with all other documents combined (e.g. through a quotation) needs no cell.
        Each document can also drop half that many postings, and drops those of its weakest cells.
        These come from coincidentally shared phrases, which grow more common with corpus size.
        """
        size = F.col("n_shingles")
        threshold = self._fraction
        shingle_window = Window.partitionBy(
            F.expr("IF(cell IS NULL, shingle, doc_id)")
        ).orderBy(size)
        prev_size = F.lag(size).over(shingle_window)
        next_size = F.lead(size).over(shingle_window)
        passes_length_filter = (
            prev_size * threshold.denominator >= size * threshold.numerator
        ) | (size * threshold.denominator >= next_size * threshold.numerator)
        full_window = shingle_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cell = F.coalesce(
            "cell", F.when(passes_length_filter, F.min("doc_id").over(full_window))
        )
        divisor = threshold.denominator * SHINGLES_PER_EXTRA
        min_extra_postings = F.expr(f"n_shingles * {threshold.numerator} DIV {divisor}")
        doc_window = Window.partitionBy("doc_id", "n_shingles")
        shared_counts = {
            "in_all": F.sum("count").over(doc_window),
            "up_to_here": F.sum("count").over(
                doc_window.orderBy("count", F.desc("cell"))
            ),
        }
        return (
            self._postings(docs)
            .withColumn("cell", cell)
            .dropna(subset="cell")
            .groupBy("doc_id", "n_shingles", "cell")
            .count()
            .withColumns(shared_counts)
            .filter(F.least("in_all", 2 * F.col("up_to_here")) > min_extra_postings)
            .select("doc_id", "n_shingles", "cell")
        )

    def _postings(self, docs: DataFrame) -> DataFrame:
        """Emit an inverted index posting for each shingle in a text's extended prefix.

        Frequent shingles sort last, so they are emitted only when a text has few other shingles.
        Their `cell` is precomputed, which prevents them from becoming hot keys.
        """
        frequent = self._frequent_shingles(docs)
        shingles = frequent["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        log_counts = np.log2(frequent["occurrences"].to_numpy()).astype(np.int8)
        lookup = (
            shingles[order],
            log_counts[order],
            frequent["first"].to_numpy()[order],
        )
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
            [np.pad(array, (0, 1)) for array in lookup]
        )

        def build_postings(batch: pa.RecordBatch) -> Columns:
            sets = ShingleSets(batch["text"], self.shingle_words)
            threshold = self._fraction
            lookup_shingles, lookup_log_counts, lookup_cells = broadcast_lookup.value
            lookup_indices = np.searchsorted(lookup_shingles[:-1], sets.values)
            log_count = np.where(
                lookup_shingles[lookup_indices] == sets.values,
                lookup_log_counts[lookup_indices],
                0,
            )
            min_overlap = -(-sets.sizes * threshold.numerator // threshold.denominator)
            prefix_length = sets.sizes - min_overlap + 1
            n_postings = np.minimum(
                prefix_length + sets.sizes // SHINGLES_PER_EXTRA, sets.sizes
            )
            positions = concat_ranges(sets.bounds[:-1], n_postings)
            prefix_indices = np.argsort(sets.rows * 64 + log_count, kind="stable")[
                positions
            ]
            rows = sets.rows[prefix_indices]
            return {
                "doc_id": batch["doc_id"].take(rows),
                "n_shingles": sets.sizes[rows],
                "cell": pa.array(
                    lookup_cells[lookup_indices[prefix_indices]],
                    mask=log_count[prefix_indices] == 0,
                ),
                "shingle": sets.values[prefix_indices].view(np.int64),
            }

        schema = "doc_id long, n_shingles long, cell long, shingle long"
        return map_slices(_texts_with_ids(docs), build_postings, schema)

    def _map_tiles(
        self,
        docs: DataFrame,
        assignments: DataFrame,
        build_output: Callable[[pa.Table, SimilarPairs], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `build_output` to the similar pairs of each tile that contains an open block."""
        to_batch = make_batch_builder(docs.sparkSession, schema)

        def join_tile(tile: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [to_batch(build_output(tile, self._links(tile)))]
            )

        join_keys = ["doc_id", "text_hash"]
        assignment_list = F.collect_list(
            F.struct("cell", "block", "n_blocks", "n_open")
        ).alias("places")
        # The assignments grow with the corpus, so they are never broadcast.
        doc_assignments = (
            assignments.groupBy(*_DOCUMENT_COLUMNS).agg(assignment_list).hint("merge")
        )
        texts, _ = split_by_bitmap_filter(_texts_with_ids(docs), assignments, "doc_id")
        assigned_texts = texts.join(doc_assignments, join_keys).dropDuplicates(
            join_keys
        )
        n_paired_blocks = F.expr("IF(block < n_open, n_blocks, n_open)")
        tiles = (
            assigned_texts.select(
                "*", F.col("places.cell").alias("cells"), F.inline("places")
            )
            .drop("places", "text_hash")
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        )
        block_pair = {
            "low": F.least("block", "other"),
            "high": F.greatest("block", "other"),
        }
        tiles = tiles.withColumns(block_pair).drop("other", "n_blocks", "n_open")
        return tiles.groupBy("cell", *block_pair).applyInArrow(join_tile, schema)

    def _seats(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Assign each representative a `block` out of `n_blocks` in each of its non-singleton cells.

        The first `n_open` blocks of a cell are *open*: they are compared with every block. A cell
        is skipped if all of its documents have the same minimum cell id, lower than its own.
        """
        representatives = members.filter("doc_id = representative_id").select(
            *_DOCUMENT_COLUMNS
        )
        with staged(
            self._cells(docs).join(representatives, ["doc_id", "n_shingles"])
        ) as assignments:
            shared_cells = (
                assignments.groupBy("cell").count().filter("count > 1").select("cell")
            )
            min_cell = F.min("cell").over(Window.partitionBy("doc_id"))
            assignments = skew_aware_join(
                assignments, shared_cells, ["cell"], "inner"
            ).withColumn("first", min_cell)
            is_required = F.min("first") != F.max("first")
            is_required |= F.max("first") == F.col("cell")
            n_blocks = F.when(is_required, self._blocks_for(F.lit(True)))
            cells = assignments.groupBy("cell").agg(n_blocks.alias("n_blocks")).dropna()
            block_columns = {
                "block": _assign_block(F.col("n_blocks")),
                "n_open": F.col("n_blocks"),
            }
            required_assignments = skew_aware_join(
                assignments.drop("first"), cells, ["cell"], "inner"
            )
            return materialise(required_assignments.withColumns(block_columns))

    def _blocks_for(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by documents matching `condition`."""
        n_docs = F.count_if(condition)
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        blocks_by_size = F.least(n_shingles / self.block_shingles, n_docs)
        return F.ceil(F.greatest(n_docs / self.block_documents, blocks_by_size))

    def _components(self, docs: DataFrame, assignments: DataFrame) -> DataFrame:
        """Find connected components without all-pairs comparison of large near-duplicate clusters.

        The first pass compares the documents of a large cell with only one of its blocks, which
        connects most near-duplicates. The second compares those still outside the cell's largest
        component with all others.
        """
        edge_columns = ("representative_id", "root")
        schema = "representative_id long, root long"
        is_large = F.col("n_blocks") > MAX_SINGLE_PASS_BLOCKS
        first_pass = assignments.withColumn(
            "n_open", F.when(is_large, 1).otherwise(F.col("n_open"))
        )
        with staged(
            self._map_tiles(docs, first_pass, _summarise_links, schema)
        ) as links:
            components = connected_components(links, *edge_columns)
        if assignments.filter(is_large).isEmpty():
            return components
        second_pass = self._reseat(assignments.filter(is_large), components)
        with staged(
            self._map_tiles(docs, second_pass, _summarise_links, schema)
        ) as links:
            release(second_pass)
            return connected_components(links.union(components), *edge_columns)

    def _reseat(self, assignments: DataFrame, components: DataFrame) -> DataFrame:
        """Reassign blocks so that only those outside a cell's largest component are open."""
        with_components = assignments.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        component = F.coalesce("component", "doc_id").alias("component")
        with staged(
            with_components.select(*_DOCUMENT_COLUMNS, "cell", component)
        ) as assignments:
            sizes = assignments.groupBy("cell", "component").count()
            largest = F.max(F.struct("count", "component"))["component"].alias(
                "largest"
            )
            assignments = skew_aware_join(
                assignments, sizes.groupBy("cell").agg(largest), ["cell"]
            )
            is_outside = F.col("component") != F.col("largest")
            n_open = F.col("n_open")
            open_count = self._blocks_for(is_outside)
            closed_count = self._blocks_for(~is_outside)
            block_counts = open_count.alias("n_open"), (
                open_count + closed_count
            ).alias("n_blocks")
            cells = assignments.groupBy("cell").agg(*block_counts).filter(n_open > 0)
            closed_block = n_open + _assign_block(F.col("n_blocks") - n_open)
            block = F.when(is_outside, _assign_block(n_open)).otherwise(closed_block)
            return materialise(
                skew_aware_join(assignments, cells, ["cell"], "inner").withColumn(
                    "block", block
                )
            )

    def _links(self, tile: pa.Table) -> SimilarPairs:
        sets = ShingleSets(tile["text"].combine_chunks(), self.shingle_words)
        vectors = sets.count_vectors(self.groups)
        height = PackedRTree.height_for(len(tile))
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left_rows, right_rows = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        left_tree = PackedRTree(vectors[left_rows], height)
        right_tree = (
            left_tree if low == high else PackedRTree(vectors[right_rows], height)
        )
        left, right = left_tree.candidates(right_tree, self._fraction)
        left, right = _deduplicate_candidate_pairs(
            tile, left_rows[left], right_rows[right]
        )
        overlaps = sets.overlaps(left, right) if len(left) else np.zeros(0, np.int64)
        is_similar = meets_jaccard_threshold(
            overlaps, sets.sizes[left] + sets.sizes[right], self._fraction
        )
        return SimilarPairs(left[is_similar], right[is_similar], overlaps[is_similar])


def _texts_with_ids(docs: DataFrame) -> DataFrame:
    return select_texts(docs, text_hash()).filter("doc_id IS NOT NULL")


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _deduplicate_candidate_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also share a cell with a smaller id than this tile's cell."""
    cells, bounds = from_lists(tile["cells"].combine_chunks())
    is_earlier = cells < tile["cell"][0].as_py()
    cell_ids, columns = np.unique(cells[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(cell_ids)), np.float32)
    membership[bounds_to_segment_ids(bounds)[is_earlier], columns] = 1
    is_first = (membership @ membership.T)[left, right] == 0
    return left[is_first], right[is_first]


def _list_pairs(tile: pa.Table, links: SimilarPairs) -> Columns:
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    return {
        "left_id": np.minimum(ids[links.left], ids[links.right]),
        "right_id": np.maximum(ids[links.left], ids[links.right]),
        "similarity": links.overlaps
        / (sizes[links.left] + sizes[links.right] - links.overlaps),
    }


def _summarise_links(tile: pa.Table, links: SimilarPairs) -> Columns:
    """Return each matched document's match count and smallest reachable id within this tile."""
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.append(links.left, links.right)
    dst = np.append(links.right, links.left)
    roots = ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    match_counts = sum_by_group(src, copies[dst], len(ids)).astype(np.int64)
    has_match = match_counts > 0
    return {
        "representative_id": ids[has_match],
        "root": roots[has_match],
        "partners": match_counts[has_match],
    }
