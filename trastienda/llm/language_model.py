"""Score the likelihood of each text with language models trained on the corpus itself."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.arrays import (
    counts_to_bounds,
    from_binary,
    concat_ranges,
    sum_by_group,
    to_binary,
    to_lists,
)
from trastienda.llm.attention import Adam, AttentionModel, ModelShape
from trastienda.llm.pair_counts import MAX_BROADCAST_PAIRS, PairCounts, PairTable
from trastienda.llm.subwords import ENCODE_BATCH_BYTES, BroadcastTokenizer
from trastienda.llm.symbols import (
    SMOOTHING,
    SymbolVocabulary,
    count_symbols,
    map_ids_to_symbols,
)
from trastienda.llm.tasks import (
    LARGE_SLICE_BYTES,
    Columns,
    make_batch_builder,
    map_slices,
    slice_by_bytes,
    text_hash,
    select_texts,
)
from trastienda.llm.terms import MAX_BROADCAST_TERMS, count_terms, sum_over_terms
from trastienda.llm.words import spaced_words
from trastienda.operators.frames import materialise

ROW_KEYS = ("doc_id", "text_hash")
# Windows per scoring batch. Each distinct symbol pair is looked up only once per batch.
SCORING_BATCH_SIZE = 512


class TrainingPhase(NamedTuple):
    """The fraction of training texts (`share`) and the learning `rate` for one phase."""

    share: float
    rate: float


@dataclass(frozen=True)
class TrainingConfig:
    """Training and scoring settings. Each token is scored with at least `overlap` tokens of context.

    The early phases are short so that the per-task models agree before training independently for
    longer. Pair counts outside the `broadcast_pairs` most frequent use a shuffle join.
    """

    shape: ModelShape = ModelShape()
    overlap: int = 32
    windows_per_batch: int = 16
    phases: tuple[TrainingPhase, ...] = (
        TrainingPhase(0.05, 0.02),
        TrainingPhase(0.2, 0.01),
        TrainingPhase(0.75, 0.004),
    )
    broadcast_pairs: int = MAX_BROADCAST_PAIRS


def attention_scores(
    docs: DataFrame,
    is_training: Column,
    tokenizer: BroadcastTokenizer,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train an attention model and score each text with it.

    Returns `doc_id`, `text_hash`, `n_subwords` and `score`, the log10 probability of the whole
    text including its end-of-sequence (EOS) token.

    The model's input is the subword ids of a text's words, with A to Z lowercased. It is trained
    for one epoch on every token of the rows matching `is_training`. In each phase, all tasks start
    from the same weights and run gradient descent on their own partition, and Spark averages the
    results. Weights and scores therefore vary slightly with how the rows are split into files.

    Each input row produces one output row, including duplicates and rows with a null id, so empty
    input gives empty output. A null or empty text is scored as EOS alone. Without training rows,
    all subwords are equally likely. Other columns are ignored unless `is_training` references them.
    """
    id_dtype = np.min_scalar_type(tokenizer.n_ids)
    encoded_docs = materialise(_encode(docs, is_training, tokenizer, id_dtype))
    train_docs = encoded_docs.filter("training")
    id_counts = _count_ids(train_docs, tokenizer.n_ids, id_dtype)
    n_symbols = count_symbols(id_counts, config.shape.outputs)
    config = replace(config, shape=replace(config.shape, inputs=n_symbols))
    pair_counts = materialise(_count_pairs(train_docs, id_counts, n_symbols, id_dtype))
    pair_table = PairTable.of(n_symbols, pair_counts, config.broadcast_pairs)
    has_rare_pairs = pair_table.rare is not None
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        SymbolVocabulary(id_counts, pair_table, config.shape.outputs)
    )
    weights = AttentionModel.untrained(
        config.shape, broadcast_vocab.value.class_shares
    ).weights
    phase_start = 0.0
    for fraction, learning_rate in config.phases:
        phase_docs = train_docs.filter(
            (F.col("lot") >= phase_start) & (F.col("lot") < phase_start + fraction)
        )
        weights = _train(phase_docs, broadcast_vocab, weights, learning_rate, config)
        phase_start += fraction

    def score_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = from_binary(batch["ids"], id_dtype)
        model = AttentionModel(config.shape, weights)
        scores = score_texts(model, broadcast_vocab.value, ids, bounds, config)
        keys = {name: batch[name] for name in ROW_KEYS}
        missing = (
            {"missing": _missing_pairs(broadcast_vocab.value, ids, bounds)}
            if has_rare_pairs
            else {}
        )
        return keys | {"n_subwords": np.diff(bounds) + 1, "score": scores} | missing

    schema = "doc_id long, text_hash long, n_subwords long, score double"
    schema += ", missing array<long>" if has_rare_pairs else ""
    scored = map_slices(
        encoded_docs.select(*ROW_KEYS, "ids"), score_batch, schema, measured="ids"
    )
    return (
        _add_rare_pairs(scored, pair_table, broadcast_vocab)
        if has_rare_pairs
        else scored
    )


def unigram_scores(
    docs: DataFrame, is_training: Column, broadcast_terms: int = MAX_BROADCAST_TERMS
) -> DataFrame:
    """Compute baseline log10 probabilities with a smoothed word-level unigram model.

    A text's tokens are its words plus one EOS token. For each row, returns `doc_id`, `text_hash`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training tokens) and
    `base_score`. Edge cases are handled as in `attention_scores`.
    """
    vocab = materialise(count_terms(docs, spaced_words, is_training))
    n_words, n_distinct = vocab.selectExpr(
        "sum(in_subset)", "count_if(in_subset > 0)"
    ).first()
    n_eos = docs.filter(is_training).count()
    train_tokens = (n_words or 0) + n_eos
    n_known_eos = min(n_eos, 1)
    log_total = log(train_tokens + SMOOTHING * (n_distinct + n_known_eos + 1), 10)
    value_columns = {
        "known": F.sign("in_subset"),
        "log_count": F.log10(F.col("in_subset") + SMOOTHING),
    }
    texts = select_texts(docs, text_hash())
    term_values = vocab.withColumns(value_columns)
    doc_totals = sum_over_terms(
        texts, spaced_words, term_values, list(value_columns), broadcast_terms
    )
    n_tokens = F.col("n_terms") + 1
    log_counts = F.col("log_count") + log(n_eos + SMOOTHING, 10)
    return doc_totals.select(
        *ROW_KEYS,
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + n_known_eos).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
    )


class Windows:
    """Sliding windows of `context` ids, masked so each token and EOS is a target exactly once."""

    def __init__(
        self,
        ids: np.ndarray,
        bounds: np.ndarray,
        separator_id: int,
        context: int,
        overlap: int,
    ) -> None:
        stream = np.append(
            np.insert(ids, bounds, separator_id), np.zeros(context, ids.dtype)
        )
        self._views = np.lib.stride_tricks.sliding_window_view(stream, context + 1)
        self._places = np.arange(context)
        n_targets = np.diff(bounds) + 1
        stride = context - overlap
        windows_per_text = np.maximum(-((overlap - n_targets) // stride), 1)
        self.rows = np.repeat(np.arange(len(windows_per_text)), windows_per_text)
        offsets = concat_ranges(0, windows_per_text, step=stride)
        self._starts = bounds[self.rows] + self.rows + offsets
        self._first = np.where(offsets > 0, overlap, 0)
        self._limit = n_targets[self.rows] - offsets

    def by_span(self) -> np.ndarray:
        """Return window indices, sorted so that adjacent windows have similar target spans."""
        return np.lexsort((self._limit.clip(max=len(self._places)), self._first))

    def take(
        self, indices: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input ids, next-token target ids and target mask of the given windows."""
        ids = self._views[self._starts[indices]].astype(np.intp)
        start = self._first[indices, None]
        stop = self._limit[indices, None]
        return ids[:, :-1], ids[:, 1:], (self._places >= start) & (self._places < stop)


def score_texts(
    model: AttentionModel,
    vocab: SymbolVocabulary,
    ids: np.ndarray,
    bounds: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Return the log10 probability of each text's token ids, including EOS."""
    windows = Windows(ids, bounds, vocab.border, config.shape.context, config.overlap)
    totals = np.empty(len(windows.rows))
    order = windows.by_span()
    for start in range(0, len(order), SCORING_BATCH_SIZE):
        batch = order[start : start + SCORING_BATCH_SIZE]
        input_ids, target_ids, mask = windows.take(batch)
        inputs = vocab.inputs[input_ids]
        targets = vocab.classes[target_ids]
        class_log_probs = model.log_probabilities(inputs, targets, mask)
        within_class_log_probs = vocab.log_share_of_class(
            input_ids[mask], target_ids[mask]
        )
        totals[batch] = sum_by_group(
            mask.nonzero()[0], class_log_probs + within_class_log_probs, len(mask)
        )
    return sum_by_group(windows.rows, totals, len(bounds) - 1) / log(10)


def _encode(
    docs: DataFrame,
    is_training: Column,
    tokenizer: BroadcastTokenizer,
    id_dtype: np.dtype,
) -> DataFrame:
    """Tokenize each text into `ids` and add `lot`, a hash in [0, 1) that picks its training phase."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        words = spaced_words(batch["text"])
        separator = pa.scalar(" ", pa.large_string())
        texts = pc.binary_join(to_lists(words.strings(), words.bounds), separator)
        ids, bounds = tokenizer.open().encode(texts)
        passthrough = {name: batch[name] for name in (*ROW_KEYS, "training")}
        return passthrough | {"ids": to_binary(ids.astype(id_dtype), bounds)}

    rows = select_texts(docs, text_hash(), is_training.alias("training"))
    schema = "doc_id long, text_hash long, training boolean, ids binary"
    sampling_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return map_slices(rows, encode_batch, schema, ENCODE_BATCH_BYTES).withColumn(
        "lot", sampling_key
    )


def _count_ids(encoded_docs: DataFrame, n_ids: int, id_dtype: np.dtype) -> np.ndarray:
    """Return the count of each token id, with the number of texts as the last element."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        ids, _ = from_binary(batch["ids"], id_dtype)
        counts = np.append(np.bincount(ids, minlength=n_ids), len(batch))
        return {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_slices(
        encoded_docs.select("ids"),
        count_batch,
        "id long, n long",
        LARGE_SLICE_BYTES,
        "ids",
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return sum_by_group(totals["id"].to_numpy(), totals["n"].to_numpy(), n_ids + 1)


def _count_pairs(
    encoded_docs: DataFrame, id_counts: np.ndarray, n_symbols: int, id_dtype: np.dtype
) -> DataFrame:
    """Count symbol bigrams, with a separator token at the start and end of each text."""
    id_to_symbol = map_ids_to_symbols(id_counts, n_symbols)
    separator_id = len(id_counts) - 1
    pair_dtype = np.min_scalar_type(n_symbols**2)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        stream = id_to_symbol[
            np.insert(*from_binary(batch["ids"], id_dtype), separator_id)
        ].astype(pair_dtype)
        pairs, counts = np.unique(
            stream[:-1] * n_symbols + stream[1:], return_counts=True
        )
        return {"pair": pairs.astype(np.int64), "n": counts}

    partial_counts = map_slices(
        encoded_docs.select("ids"),
        count_batch,
        "pair long, n long",
        LARGE_SLICE_BYTES,
        "ids",
    )
    return partial_counts.groupBy("pair").agg(F.sum("n").alias("occurrences"))


def _missing_pairs(
    vocab: SymbolVocabulary, ids: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Return each text's symbol pairs that have no count in `vocab`."""
    stream = vocab.inputs[np.insert(ids, bounds, vocab.border)].astype(np.int64)
    is_missing = vocab.pairs[stream[:-1], stream[1:]] == 0
    pairs = stream[:-1] * len(vocab.pairs) + stream[1:]
    return to_lists(
        pairs[is_missing], counts_to_bounds(is_missing)[bounds + np.arange(len(bounds))]
    )


def _add_rare_pairs(
    scored: DataFrame, pair_table: PairTable, broadcast_vocab: Broadcast
) -> DataFrame:
    """Add to each `score` the log-probability gains of its `missing` pairs seen in training."""

    def compute_gains(rare_pairs: PairCounts) -> Columns:
        gain = broadcast_vocab.value.log_gain(
            rare_pairs.pairs % rare_pairs.size, rare_pairs.counts
        ) / log(10)
        return {"pair": rare_pairs.pairs, "gain": gain}

    scored = materialise(scored.withColumn("row_no", F.monotonically_increasing_id()))
    row_gains = (
        scored.select("row_no", F.explode("missing").alias("pair"))
        .join(pair_table.map_rare(compute_gains, "pair long, gain double"), "pair")
        .groupBy("row_no")
        .agg(F.sum("gain").alias("gain"))
    )
    score = (F.col("score") + F.zeroifnull("gain")).alias("score")
    return scored.join(row_gains, "row_no", "left").select(
        *ROW_KEYS, "n_subwords", score
    )


def _train(
    encoded_docs: DataFrame,
    broadcast_vocab: Broadcast,
    weights: np.ndarray,
    learning_rate: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Train on each partition from `weights` and average the results, weighted by token count."""
    schema = "tokens long, weights array<float>"
    to_batch = make_batch_builder(encoded_docs.sparkSession, schema)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = AttentionModel(config.shape, weights)
        vocab = broadcast_vocab.value
        optimiser = Adam(model.weights, learning_rate)
        n_tokens = 0
        for input_ids, target_ids, mask in _shuffled_batches(
            batches, vocab.border, config
        ):
            inputs = vocab.inputs[input_ids]
            targets = vocab.classes[target_ids]
            optimiser.step(model.gradient(inputs, targets, mask))
            n_tokens += mask.sum()
        if n_tokens:
            yield to_batch({"tokens": [n_tokens], "weights": [model.weights]})

    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    averaged = (
        encoded_docs.select("ids")
        .mapInArrow(train_partition, schema)
        .select("tokens", F.posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
    )
    return averaged.sort_by("place")["weight"].to_numpy() if len(averaged) else weights


def _shuffled_batches(
    batches: Iterator[pa.RecordBatch], separator_id: int, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(0)
    for batch in batches:
        for chunk in slice_by_bytes(batch["ids"], LARGE_SLICE_BYTES):
            ids, bounds = from_binary(
                batch["ids"][chunk], np.min_scalar_type(separator_id)
            )
            windows = Windows(
                ids, bounds, separator_id, config.shape.context, overlap=0
            )
            order = rng.permutation(len(windows.rows))
            for start in range(0, len(order), config.windows_per_batch):
                yield windows.take(order[start : start + config.windows_per_batch])
