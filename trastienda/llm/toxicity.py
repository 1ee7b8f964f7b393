"""Toxicity scoring by k-nearest neighbours, with the labelled neighbours returned as evidence.

Over the full vocabulary, nearest neighbours mostly reflect topic and language. The primary TF-IDF
space therefore uses only discriminative words and stems, chosen by chi-squared feature selection
as in Yang and Pedersen (1997). Texts with no discriminative terms fall back to the full vocabulary
of the examples. Both searches are exact.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.llm.arrays import (
    counts_to_bounds,
    from_lists,
    mix64,
    bounds_to_segment_ids,
    sum_by_group,
    to_lists,
)
from trastienda.llm.block_max import BlockMaxIndex, SparseVectors
from trastienda.llm.cosine_scan import EXAMPLES_PER_CHUNK, CosineScan
from trastienda.llm.logistic import fit_logistic, sigmoid
from trastienda.llm.shingles import ShingleSets
from trastienda.llm.tasks import Columns, map_slices, select_texts
from trastienda.llm.words import count_pairs, split_casefolded_words
from trastienda.operators.frames import staged

L2_PENALTY = 0.001
# Chi-squared critical value for p = 1e-6.
MIN_CHI_SQUARED = 23.9
MIN_TERM_EXAMPLES = 5
# Truncating words approximates stemming in any language that inflects with suffixes.
STEM_LENGTH = 5
COPY_SHINGLE_WORDS, MIN_HASHES = 5, 3
# Words and stems use dozens of times the memory of their text, and workers do not release it.
COUNT_SLICE_BYTES = 3 << 20
# The vocabulary is scanned once per slice, and matrix products are batched over the slice's texts.
SEARCH_SLICE_BYTES = 3 << 20

_VOTES_SCHEMA = "doc_id long, is_plain boolean, toxic double, harmless double"
_SCORES_SCHEMA = (
    "doc_id long, score double, terms array<string>, "
    "neighbours array<struct<example_id:long,toxic:boolean,cosine:double>>"
)


class _EncodedTexts(NamedTuple):
    """Terms `found` in `size` texts and their row indices, encoded once for both TF-IDF spaces."""

    found: pa.DictionaryArray
    found_in: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        tokens, token_rows = _extract_terms(texts)
        return cls(tokens.dictionary_encode(), token_rows, len(texts))

    def only(self, text_mask: np.ndarray) -> Self:
        """Return a copy in which the texts not selected by `text_mask` are empty."""
        token_mask = text_mask[self.found_in]
        return self._replace(
            found=self.found.filter(token_mask), found_in=self.found_in[token_mask]
        )


@dataclass(frozen=True)
class _TfidfSpace:
    """A TF-IDF space. `examples` holds term counts as Parquet, which is far smaller than the index."""

    terms: pa.Array
    idf: np.ndarray
    examples: pa.Buffer
    n_entries: int
    index_type: type

    @cached_property
    def index(self) -> BlockMaxIndex | CosineScan:
        """The search index, built in small batches because every Python worker builds its own."""
        parquet_file = pq.ParquetFile(pa.BufferReader(self.examples))
        terms = np.empty(self.n_entries, np.int32)
        weights = np.empty(self.n_entries)
        bounds = [0]
        for batch in parquet_file.iter_batches(EXAMPLES_PER_CHUNK, use_threads=False):
            (term_ids, batch_bounds), (counts, _) = map(from_lists, batch.columns)
            batch_slice = slice(bounds[-1], bounds[-1] + len(term_ids))
            terms[batch_slice], weights[batch_slice], _ = _apply_tfidf_weights(
                term_ids, counts, batch_bounds, self.idf
            )
            bounds.extend(batch_slice.start + batch_bounds[1:])
        return self.index_type(
            SparseVectors(terms, weights, np.array(bounds)), len(self.terms)
        )

    def search(
        self, texts: _EncodedTexts, k: int
    ) -> tuple[SparseVectors, np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's vector, vocabulary coverage, neighbours and cosine similarities."""
        vectors, coverage = _build_unit_vectors(self.terms, self.idf, texts)
        return vectors, coverage, *self.index.nearest(vectors, k)


@dataclass(frozen=True)
class ToxicityModel:
    """The model fitted by `fit_toxicity_model`. Its size is bounded by that of the examples.

    `calibration` has one row of coefficients for the discriminative space (`telling`) and one for
    the full-vocabulary space (`whole`). `shared` is the broadcast created for calibration, reused
    for scoring so that the model is sent only once.
    """

    telling: _TfidfSpace
    whole: _TfidfSpace
    example_ids: np.ndarray
    is_toxic: np.ndarray
    k: int
    calibration: np.ndarray | None = None
    shared: Broadcast | None = None

    @property
    def terms(self) -> pa.Array:
        return self.telling.terms

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the toxicity probability as `score`, and the supporting evidence.

        The evidence is the text's discriminative `terms` and its `neighbours`, with ties broken
        by the smaller id. Each score depends only on the document's full text. Null and empty
        texts score like any other text without neighbours. Every input row produces one output
        row, including duplicates and rows with a null id. Other columns are ignored.
        """
        broadcast_model = self.shared
        calibration = self.calibration
        texts = select_texts(docs)
        return map_slices(
            texts,
            lambda batch: broadcast_model.value._score(batch, calibration),
            _SCORES_SCHEMA,
            SEARCH_SLICE_BYTES,
        )

    def _score(self, batch: pa.RecordBatch, calibration: np.ndarray) -> Columns:
        vectors, coverage, indices, cosines = self._search(batch["text"], self.k)
        is_match = indices >= 0
        weights = calibration[
            (_is_empty_vector(vectors) & is_match.any(axis=1)).astype(np.intp)
        ]
        logits = (self._votes(coverage, indices, cosines) * weights[:, :2]).sum(
            axis=1
        ) + weights[:, 2]
        evidence = [
            self.example_ids[indices[is_match]],
            self.is_toxic[indices[is_match]],
            cosines[is_match],
        ]
        neighbours = pa.StructArray.from_arrays(
            evidence, ["example_id", "toxic", "cosine"]
        )
        return {
            "doc_id": batch["doc_id"],
            "score": sigmoid(logits),
            "terms": to_lists(self.terms.take(vectors.terms), vectors.bounds),
            "neighbours": to_lists(neighbours, counts_to_bounds(is_match.sum(axis=1))),
        }

    def _search(
        self, texts: pa.Array, k: int
    ) -> tuple[SparseVectors, np.ndarray, np.ndarray, np.ndarray]:
        """Search on discriminative terms, falling back to all terms for texts that have none."""
        encoded = _EncodedTexts.of(texts)
        vectors, coverage, indices, cosines = self.telling.search(encoded, k)
        if (is_empty := _is_empty_vector(vectors)).any():
            _, *fallback = self.whole.search(encoded.only(is_empty), k)
            coverage[is_empty], indices[is_empty], cosines[is_empty] = (
                array[is_empty] for array in fallback
            )
        return vectors, coverage, indices, cosines

    def _votes(
        self, coverage: np.ndarray, indices: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return the weighted toxic and non-toxic votes for each text.

        Each vote is weighted by its cosine similarity times the square root of the text's
        vocabulary coverage: a single word in a long text is weak evidence, however well it matches.
        """
        weights = cosines * np.sqrt(coverage)[:, None] / self.k
        is_toxic = np.append(self.is_toxic, False)[indices]
        return np.column_stack(
            [(weights * is_toxic).sum(axis=1), (weights * ~is_toxic).sum(axis=1)]
        )

    def _votes_of_others(self, examples: pa.RecordBatch) -> Columns:
        """Return the leave-one-out votes for each example."""
        vectors, coverage, indices, cosines = self._search(examples["text"], self.k + 1)
        is_excluded = (
            indices == np.searchsorted(self.example_ids, examples["doc_id"])[:, None]
        )
        is_excluded[:, -1] |= ~is_excluded.any(axis=1)
        toxic, harmless = self._votes(coverage, indices, cosines * ~is_excluded).T
        votes = {
            "is_plain": _is_empty_vector(vectors),
            "toxic": toxic,
            "harmless": harmless,
        }
        return {"doc_id": examples["doc_id"], **votes}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 25,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled documents, sampled by a hash of their id.

    `labels` has `doc_id` and `toxic` (0 or 1). Labels with a null or no matching document are
    ignored. An id with several labels is toxic if any label is, and an id with several texts uses
    the last in sort order. Exact and near duplicates count as one example. Document frequencies
    come from all of `docs`. Scores are calibrated by logistic regression on leave-one-out votes.
    With no examples, every score is 0.5.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    labelled = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    with staged(labelled) as sample, staged(_deduplicate_examples(sample)) as examples:
        terms = _select_discriminative_terms(examples)
        vocabulary = _build_vocabulary(examples)
        idf = _compute_idf(docs, vocabulary)
        discriminative_idf = idf[pc.index_in(terms, vocabulary).to_numpy()]
        table = examples.select("doc_id", "toxic").toArrow().sort_by("doc_id")
        model = ToxicityModel(
            _build_tfidf_space(examples, terms, discriminative_idf, BlockMaxIndex),
            _build_tfidf_space(examples, vocabulary, idf, CosineScan),
            table["doc_id"].to_numpy(),
            table["toxic"].to_numpy(),
            k,
        )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        votes = map_slices(
            examples,
            lambda batch: broadcast_model.value._votes_of_others(batch),
            _VOTES_SCHEMA,
            SEARCH_SLICE_BYTES,
        )
        calibration = _calibrate(votes.toArrow(), model.is_toxic)
    return replace(model, calibration=calibration, shared=broadcast_model)


def _calibrate(votes: pa.Table, is_toxic: np.ndarray) -> np.ndarray:
    """Fit vote coefficients for each space. Texts without neighbours use the first intercept."""
    votes = votes.sort_by("doc_id")
    targets = is_toxic.astype(float)
    features = np.column_stack(
        [votes["toxic"].to_numpy(), votes["harmless"].to_numpy()]
    )
    is_fallback = votes["is_plain"].to_numpy()
    primary_weights = fit_logistic(
        features * ~is_fallback[:, None], targets, L2_PENALTY
    )
    if not is_fallback.any():
        return np.array([primary_weights, [0, 0, primary_weights[-1]]])
    return np.array(
        [
            primary_weights,
            fit_logistic(features[is_fallback], targets[is_fallback], L2_PENALTY),
        ]
    )


def _build_tfidf_space(
    examples: DataFrame, terms: pa.Array, idf: np.ndarray, index_type: type
) -> _TfidfSpace:
    def count_term_frequencies(batch: pa.RecordBatch) -> Columns:
        rows, term_ids, counts = _count_terms(terms, *_extract_terms(batch["text"]))
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
        return {
            "doc_id": batch["doc_id"],
            "terms": to_lists(term_ids.astype(np.int32), bounds),
            "counts": to_lists(counts.astype(np.int32), bounds),
        }

    schema = "doc_id long, terms array<int>, counts array<int>"
    table = (
        map_slices(examples, count_term_frequencies, schema)
        .toArrow()
        .sort_by("doc_id")
        .drop_columns("doc_id")
    )
    sink = pa.BufferOutputStream()
    encoding = {"use_dictionary": False, "column_encoding": "DELTA_BINARY_PACKED"}
    pq.write_table(table, sink, compression="zstd", **encoding)
    return _TfidfSpace(
        terms, idf, sink.getvalue(), len(pc.list_flatten(table["terms"])), index_type
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash value with a lower-id example of the same label.

    Duplicates are not independent evidence: every word of a heavily duplicated toxic text would
    appear discriminative.
    """

    def compute_min_hashes(batch: pa.RecordBatch) -> Columns:
        shingles = ShingleSets(batch["text"], COPY_SHINGLE_WORDS)
        hashes = np.zeros((MIN_HASHES, len(batch)), np.uint64)
        for seed, row in enumerate(hashes):
            values = mix64(shingles.values + np.uint64(seed))
            row[shingles.sizes > 0] = np.minimum.reduceat(
                values, shingles.bounds[:-1][shingles.sizes > 0]
            )
        repeated = batch.select(["doc_id", "toxic"]).take(
            np.tile(range(len(batch)), MIN_HASHES)
        )
        return {**repeated.to_pydict(), "min_hash": hashes.ravel().view(np.int64)}

    signatures = map_slices(
        examples, compute_min_hashes, "doc_id long, toxic boolean, min_hash long"
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "min_hash"))
    duplicates = (
        signatures.withColumn("first", min_doc_id)
        .filter("first < doc_id")
        .select("doc_id")
    )
    return examples.join(duplicates, "doc_id", "left_anti")


def _select_discriminative_terms(examples: DataFrame) -> pa.Array:
    """Select the terms most strongly associated with the toxic label, using a chi-squared test."""

    def count_by_label(batch: pa.RecordBatch) -> Columns:
        tokens, rows = _extract_terms(batch["text"])
        encoded = tokens.dictionary_encode()
        rows, codes, _ = count_pairs(rows, encoded.indices.to_numpy())
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        return {
            "term": encoded.dictionary,
            "toxic": sum_by_group(codes, is_toxic, len(encoded.dictionary)),
            "harmless": sum_by_group(codes, ~is_toxic, len(encoded.dictionary)),
        }

    n_toxic, n_total = map(
        float, examples.selectExpr("count_if(toxic)", "count(*)").first()
    )
    toxic_freq = F.sum("toxic")
    doc_freq = F.sum("toxic") + F.sum("harmless")
    deviation = toxic_freq - doc_freq * n_toxic / max(n_total, 1) - 0.5
    marginal_product = doc_freq * (n_total - doc_freq) * n_toxic * (n_total - n_toxic)
    chi_squared = F.try_divide(
        n_total**3 * deviation * F.abs(deviation), marginal_product
    )
    is_mostly_toxic = (toxic_freq >= MIN_TERM_EXAMPLES) & (2 * toxic_freq > doc_freq)
    selected_terms = (
        map_slices(
            examples, count_by_label, "term string, toxic double, harmless double"
        )
        .groupBy("term")
        .agg(F.when(is_mostly_toxic, chi_squared).alias("chi_squared"))
        .filter(F.col("chi_squared") >= MIN_CHI_SQUARED)
        .orderBy(F.desc("chi_squared"), "term")
    )
    return selected_terms.toArrow()["term"].combine_chunks().cast(pa.large_string())


def _build_vocabulary(examples: DataFrame) -> pa.Array:
    def extract_distinct_terms(batch: pa.RecordBatch) -> Columns:
        return {"term": _extract_terms(batch["text"])[0].unique()}

    terms = (
        map_slices(examples, extract_distinct_terms, "term string")
        .distinct()
        .toArrow()["term"]
    )
    return terms.combine_chunks().cast(pa.large_string()).sort()


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        counts = np.bincount(_count_terms(terms, *_extract_terms(batch["text"]))[1])
        return {"term": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_slices(
        select_texts(docs),
        count_doc_frequencies,
        "term long, n long",
        COUNT_SLICE_BYTES,
    )
    table = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_frequencies = sum_by_group(
        table["term"].to_numpy(), table["n"].to_numpy(), len(terms)
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by the stems of long words, and the row index of each."""
    words = split_casefolded_words(texts)
    strings = words.strings()
    is_long = pc.utf8_length(strings).to_numpy() > STEM_LENGTH
    stems = pc.utf8_slice_codeunits(strings.filter(is_long), 0, STEM_LENGTH)
    return pa.concat_arrays([strings, stems]), np.append(
        words.rows, words.rows[is_long]
    )


def _count_terms(
    terms: pa.Array, tokens: pa.Array, token_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Build the hash table from the slice's terms, since the vocabulary is much larger.
    encoded = tokens.dictionary_encode()
    codes = pc.index_in(terms, encoded.dictionary).fill_null(-1).to_numpy()
    code_to_term_id = np.full(len(encoded.dictionary), -1)
    code_to_term_id[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
    term_ids = code_to_term_id[encoded.indices.to_numpy()]
    return count_pairs(token_rows[term_ids >= 0], term_ids[term_ids >= 0])


def _build_unit_vectors(
    terms: pa.Array, idf: np.ndarray, texts: _EncodedTexts
) -> tuple[SparseVectors, np.ndarray]:
    """Return each text's unit TF-IDF vector and the fraction of its tokens covered by `terms`."""
    tokens, token_rows, n_texts = texts
    rows, term_ids, counts = _count_terms(terms, tokens, token_rows)
    coverage = sum_by_group(rows, counts, n_texts) / np.bincount(
        token_rows, minlength=n_texts
    ).clip(1)
    return (
        _apply_tfidf_weights(
            term_ids, counts, np.searchsorted(rows, np.arange(n_texts + 1)), idf
        ),
        coverage,
    )


def _apply_tfidf_weights(
    term_ids: np.ndarray, counts: np.ndarray, bounds: np.ndarray, idf: np.ndarray
) -> SparseVectors:
    weights = (1 + np.log(counts)) * idf[term_ids]
    rows = bounds_to_segment_ids(bounds)
    weights /= np.sqrt(sum_by_group(rows, weights**2, len(bounds) - 1))[rows]
    return SparseVectors(term_ids, weights, bounds)


def _is_empty_vector(vectors: SparseVectors) -> np.ndarray:
    return np.diff(vectors.bounds) == 0
