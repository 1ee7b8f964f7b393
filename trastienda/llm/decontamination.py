"""Detect benchmark items in training documents, including reformatted or edited copies.

Sliding windows of roughly each item's length are fingerprinted at every word of every text. A
window within the Hamming radius of one of an item's windows is a candidate. No radius catches every
edited copy, so any position that shares enough shingles with an item is also a candidate.
Candidates are then verified by computing their exact similarity.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm.arrays import concat_ranges, sum_by_group
from trastienda.llm.passages import ShingleIndex
from trastienda.llm.simhash import HammingIndex, WindowHasher
from trastienda.llm.tasks import (
    Columns,
    map_slices,
    apply_text_udf,
    text_or_empty,
    select_texts,
)
from trastienda.llm.words import WordSpans, count_pairs, split_casefolded_words
from trastienda.operators.frames import materialise, union_all

MAX_WORD_WEIGHT = 4
WEIGHT_BUCKETS = 1 << 18
# Growth factor between consecutive window sizes.
WINDOW_SIZE_RATIO = 1.3
WORDS_PER_CHUNK = 1 << 15

_MATCH_SCHEMA = (
    "doc_id long, item_id long, first_word long, n_words long, similarity double"
)


class Match(NamedTuple):
    """A passage of `n_words` words, starting at `first_word`, that matches a benchmark item."""

    row: int
    item: int
    first_word: int
    n_words: int
    similarity: float


@dataclass(frozen=True)
class Decontaminator:
    """Find passages whose weighted shingle Jaccard similarity to an item reaches `threshold`.

    Words are case-insensitive alphanumeric runs, weighted by inverse frequency across items.
    Every match is found regardless of length, even if all its 64-bit window fingerprints are more
    than `radius` bits away. Texts are searched in full. Null or empty texts and items never match,
    and an empty benchmark produces no matches. Items are deduplicated.

    `benchmark` must have `item_id` and `text` columns. It is broadcast in shards of about
    `broadcast_bytes`, with one document scan per shard. Other columns of either table are ignored.
    """

    threshold: float = 0.6
    shingle_words: int = 3
    radius: int = 11
    broadcast_bytes: int = 2 << 20

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best matching passage for each row and item. Ties go to the earliest."""

        def find_matches(index: Broadcast, batch: pa.RecordBatch) -> Columns:
            matches = index.value.matches(batch["text"])
            columns = {
                name: [getattr(match, name) for match in matches]
                for name in Match._fields
            }
            return columns | {
                "doc_id": batch["doc_id"].take(np.array(columns["row"], np.intp)),
                "item_id": [index.value.item_ids[item] for item in columns["item"]],
            }

        indexes = self._indexes(benchmark)
        return union_all(
            map_slices(select_texts(docs), partial(find_matches, i), _MATCH_SCHEMA)
            for i in indexes
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return a `contaminated` flag, matched item count and best match for each `doc_id`.

        Rows with the same id are aggregated together, as are rows with a null id.
        """
        passage = F.struct("item_id", "first_word", "n_words", "similarity")
        best_match = F.min_by(passage, F.struct(-F.col("similarity"), passage)).alias(
            "best"
        )
        summary = self.matches(docs, benchmark).groupBy(
            F.col("doc_id").alias("matched_id")
        )
        summary = summary.agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"), best_match
        )
        join_condition = F.col("doc_id").eqNullSafe(F.col("matched_id"))
        return (
            docs.select("doc_id")
            .distinct()
            .join(summary, join_condition, "left")
            .fillna(0, "n_items")
            .select(
                "doc_id",
                (F.col("n_items") > 0).alias("contaminated"),
                "n_items",
                "best.*",
            )
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Filter out contaminated rows, keeping all columns and without shuffling `docs`."""

        def is_clean(index: Broadcast, texts: pa.Array) -> pa.Array:
            matched_rows = [match.row for match in index.value.matches(texts)]
            return pa.array(~np.isin(np.arange(len(texts)), matched_rows))

        for shard_id, index in enumerate(self._indexes(benchmark)):
            # Materialise between scans so that no task has to hold two benchmark shards.
            docs = materialise(docs) if shard_id else docs
            docs = docs.filter(
                apply_text_udf(docs.sparkSession, partial(is_clean, index), "boolean")
            )
        return docs

    def _indexes(self, benchmark: DataFrame) -> Iterator[Broadcast]:
        items = benchmark.select(
            F.col("item_id").cast("long"), text_or_empty()
        ).distinct()
        n_items, n_bytes = items.select(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        weights = _idf_weights(items, n_items)
        n_shards = max(ceil((n_bytes or 0) / self.broadcast_bytes), 1)
        for shard_id in range(n_shards):
            shard = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
            )
            index = ItemIndex(shard.toArrow(), weights, self)
            yield benchmark.sparkSession.sparkContext.broadcast(index)


class _WindowIndex(NamedTuple):
    """Index of all windows of the items assigned this `size`, with each one's item and offset."""

    size: int
    index: HammingIndex
    items: np.ndarray
    offsets: np.ndarray


class _CandidateHits(NamedTuple):
    """Word positions in the texts, each with an item that may start `offsets` words earlier."""

    places: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


class ItemIndex:
    """Search index over one benchmark shard.

    Items of similar length share a window size. Texts and items are fingerprinted at every word.
    """

    def __init__(
        self, items: pa.Table, weights: np.ndarray, config: Decontaminator
    ) -> None:
        self.item_ids = items["item_id"].to_pylist()
        self._weights, self._rules = weights, config
        words = split_casefolded_words(items["text"].combine_chunks())
        self._hashes = words.hashes()
        self._bounds = words.bounds
        items_by_size = defaultdict(list)
        for item in np.flatnonzero(words.counts):
            items_by_size[window_size(words.counts[item])].append(item)
        self._longest = max(items_by_size, default=0)
        # A longer passage cannot reach the threshold, even if all its words have minimum weight.
        self._reach = np.ceil(words.counts * MAX_WORD_WEIGHT / config.threshold).astype(
            np.int64
        )
        hasher = self._hasher(self._hashes)
        self._rungs = []
        for size, item_indices in items_by_size.items():
            counts = words.counts[item_indices] - size + 1
            window_items = np.repeat(item_indices, counts)
            offsets = concat_ranges(0, counts)
            fingerprints = hasher.fingerprints(
                words.bounds[window_items] + offsets, size
            )
            index = HammingIndex(fingerprints, config.radius)
            self._rungs.append(_WindowIndex(size, index, window_items, offsets))
        sizes = np.minimum(words.counts, config.shingle_words)
        weighted_words = (self._hashes, self._weights_of(self._hashes), words.bounds)
        self._shingle_indexes = [
            ShingleIndex(
                *weighted_words, np.flatnonzero(sizes == size), size, config.threshold
            )
            for size in np.unique(sizes[sizes > 0]).tolist()
        ]

    def matches(self, texts: pa.Array) -> list[Match]:
        words = split_casefolded_words(texts)
        hashes, best = words.hashes(), {}
        for row, item, start in sorted(self._candidates(words, hashes)):
            best_similarity = best[row, item].similarity if (row, item) in best else 0
            if best_similarity == 1:
                continue
            text = hashes[words.bounds[row] : words.bounds[row + 1]]
            match = Match(row, item, *self._best_passage(item, text, max(start, 0)))
            if (
                match.similarity >= self._rules.threshold
                and match.similarity > best_similarity
            ):
                best[row, item] = match
        return list(best.values())

    def _candidates(
        self, words: WordSpans, hashes: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return candidate matches as (text row, item, start word) tuples."""
        candidates = set()
        for chunk_start in range(0, len(hashes), WORDS_PER_CHUNK):
            chunk = hashes[
                chunk_start : chunk_start + WORDS_PER_CHUNK + self._reach.max(initial=0)
            ]
            for positions, items, offsets in chain(
                self._near_windows(chunk), self._openings(chunk)
            ):
                rows = (
                    np.searchsorted(words.bounds, chunk_start + positions, side="right")
                    - 1
                )
                starts = chunk_start + positions - words.bounds[rows] - offsets
                triples = np.column_stack([rows, items, starts])[
                    positions < WORDS_PER_CHUNK
                ]
                candidates.update(map(tuple, triples.tolist()))
        return candidates

    def _near_windows(self, hashes: np.ndarray) -> Iterator[_CandidateHits]:
        hasher = self._hasher(hashes)
        for windows in self._rungs:
            starts = np.arange(min(len(hashes) - windows.size + 1, WORDS_PER_CHUNK))
            for positions, hits in windows.index.within_radius(
                hasher.fingerprints(starts, windows.size)
            ):
                yield _CandidateHits(
                    positions, windows.items[hits], windows.offsets[hits]
                )

    def _openings(self, hashes: np.ndarray) -> Iterator[_CandidateHits]:
        for index in self._shingle_indexes:
            positions, items = index.openings(hashes, self._weights_of(hashes))
            yield _CandidateHits(positions, items, np.zeros_like(positions))

    def _best_passage(
        self, item: int, text: np.ndarray, start: int
    ) -> tuple[int, int, float]:
        """Return the first word, length and similarity of the best passage from `start` onwards.

        The passage begins at the next shared shingle and also ends on a shared shingle, so the
        words surrounding a copy do not lower its similarity.
        """
        item_hashes = self._hashes[self._bounds[item] : self._bounds[item + 1]]
        size = min(self._rules.shingle_words, len(item_hashes))
        unmatched = Counter()
        for shingle, weight in self._shingles(item_hashes, size):
            unmatched[shingle] += weight
        item_weight = union = unmatched.total()
        first_word = start
        n_words = 0
        intersection = 0
        similarity = 0.0
        shingles = self._shingles(text[start : start + self._reach[item]], size)
        for position, (shingle, weight) in enumerate(shingles, start):
            if unmatched.get(shingle):
                first_word = first_word if intersection else position
                unmatched[shingle] -= weight
                intersection += weight
                if intersection / union > similarity:
                    n_words = position + size - first_word
                    similarity = intersection / union
            elif intersection:
                union += weight
                if item_weight / union < max(similarity, self._rules.threshold):
                    break
        return first_word, n_words, similarity

    def _shingles(
        self, hashes: np.ndarray, size: int
    ) -> Iterator[tuple[tuple[int, ...], int]]:
        """Yield each shingle in order, with the sum of its word weights."""
        words = hashes.tolist()
        weights = self._weights_of(hashes).tolist()
        for start in range(len(words) - size + 1):
            yield tuple(words[start : start + size]), sum(weights[start : start + size])

    def _hasher(self, hashes: np.ndarray) -> WindowHasher:
        return WindowHasher(
            hashes, self._weights_of(hashes), MAX_WORD_WEIGHT * self._longest
        )

    def _weights_of(self, hashes: np.ndarray) -> np.ndarray:
        return self._weights[_hash_buckets(hashes)]


def window_size(n_words: int) -> int:
    """Return the largest window size in the geometric sequence that fits in `n_words` words."""
    size = 1
    while (next_size := ceil(size * WINDOW_SIZE_RATIO)) <= n_words:
        size = next_size
    return size


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WEIGHT_BUCKETS - 1)).view(np.int64)


def _idf_weights(items: DataFrame, n_items: int) -> np.ndarray:
    """Return each hash bucket's IDF across the items, scaled from 1 to `MAX_WORD_WEIGHT`."""

    def get_distinct_buckets(batch: pa.RecordBatch) -> Columns:
        words = split_casefolded_words(batch["text"])
        return {"bucket": count_pairs(words.rows, _hash_buckets(words.hashes()))[1]}

    table = (
        map_slices(items, get_distinct_buckets, "bucket long")
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    frequencies = sum_by_group(
        table["bucket"].to_numpy(), table["count"].to_numpy(), WEIGHT_BUCKETS
    )
    idf = np.log1p(n_items / frequencies.clip(1)) / np.log1p(max(n_items, 1))
    return np.rint(MAX_WORD_WEIGHT * idf).clip(1).astype(np.uint8)
