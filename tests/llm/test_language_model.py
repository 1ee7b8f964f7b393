"""Tests for the attention model's numerical correctness, windowing and training."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, lower_words, make_prose
from trastienda.llm import attention, queries
from trastienda.llm.arrays import counts_to_bounds
from trastienda.llm.attention import Adam, AttentionModel, ModelShape
from trastienda.llm.language_model import (
    TrainingConfig,
    attention_scores,
    score_texts,
    unigram_scores,
)
from trastienda.llm.symbols import SymbolVocabulary, cluster_by_context
from trastienda.operators.frames import materialise

SHAPE = ModelShape(inputs=9, outputs=4, width=4, context=6)
PAIRS = np.random.default_rng(0).integers(4, size=(9, 9)).astype(float)
SYMBOLS = SymbolVocabulary(
    np.array([50.0, 0, 7, 30, 2, 2, 9, 1, 0, 12]), PAIRS, SHAPE.outputs
)


@pytest.fixture
def model() -> AttentionModel:
    n_weights = len(AttentionModel.untrained(SHAPE, SYMBOLS.class_shares).weights)
    return AttentionModel(SHAPE, np.random.default_rng(1).normal(0, 0.7, n_weights))


def make_model_with_context(context: int) -> AttentionModel:
    shape = ModelShape(inputs=9, outputs=4, width=4, context=context)
    n_weights = sum(map(math.prod, shape.layout().values()))
    return AttentionModel(shape, np.random.default_rng(1).normal(0, 0.7, n_weights))


def reference_log_probs(
    shape: ModelShape, weights: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Compute each output's natural log probability per position, on full windows in float64."""

    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))

    param_shapes = shape.layout().values()
    params = np.split(
        weights.astype(float), np.cumsum([*map(math.prod, param_shapes)])[:-1]
    )
    embedding, position, query, value, output, bias = map(
        np.reshape, params, param_shapes
    )
    hidden = embedding[inputs] + position
    scores = np.where(
        np.tri(shape.context), hidden @ query @ hidden.mT / shape.width, -np.inf
    )
    return log_softmax(
        (hidden + np.exp(log_softmax(scores)) @ (hidden @ value)) @ output + bias
    )


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(2)
    inputs = rng.integers(9, size=(5, 6))
    targets = rng.integers(4, size=(5, 6))
    mask = rng.random((5, 6)) < 0.8

    def loss(delta: np.ndarray) -> float:
        perturbed_model = AttentionModel(SHAPE, model.weights + delta)
        return (
            -perturbed_model.log_probabilities(inputs, targets)[mask]
            .astype(float)
            .mean()
        )

    numeric_grad = [
        (loss(step) - loss(-step)) / 0.02 for step in 0.01 * np.eye(len(model.weights))
    ]
    assert model.gradient(inputs, targets, mask) == pytest.approx(
        numeric_grad, abs=3e-4
    )


def test_predictions_do_not_depend_on_future_inputs(model):
    inputs = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 8, 4, 5, 6]])
    original, modified = model.log_probabilities(inputs, np.zeros_like(inputs))
    assert (
        np.isclose(original, modified, rtol=0, atol=1e-6).tolist()
        == [True] * 2 + [False] * 4
    )


def test_token_probabilities_sum_to_one(model):
    next_ids = np.arange(10)[:, None].repeat(6, axis=1)
    class_log_probs = model.log_probabilities(
        np.ones_like(next_ids), SYMBOLS.classes[next_ids]
    )
    for prev_id in range(10):
        totals = np.exp(
            class_log_probs + SYMBOLS.log_share_of_class(prev_id, next_ids)
        ).sum(axis=0)
        assert totals == pytest.approx(1, abs=1e-5)


def test_clusters_symbols_with_same_predecessors():
    language = np.arange(12) % 3
    pairs = (language[:, None] == language) * np.random.default_rng(3).uniform(
        5, 50, (12, 12)
    )
    assert cluster_by_context(pairs, 3).tolist() == language.tolist()


@pytest.mark.parametrize("pairs", [np.zeros((9, 9)), np.ones((9, 9)), np.eye(9), PAIRS])
def test_clustering_produces_no_empty_classes(pairs):
    assert set(cluster_by_context(pairs, 7)) == set(range(7))


def test_overlapping_windows_score_each_token_once(model):
    def reference_score(ids: np.ndarray) -> float:
        stream = [SYMBOLS.border, *ids, SYMBOLS.border]
        total = 0.0
        for pos, token in enumerate(stream[1:]):
            start = max(pos - 2, 0) // 4 * 4
            inputs = SYMBOLS.inputs[np.resize(stream[start : pos + 1], (1, 6))]
            log_probs = model.log_probabilities(
                inputs, np.full((1, 6), SYMBOLS.classes[token])
            )
            total += log_probs[0, pos - start] + SYMBOLS.log_share_of_class(
                stream[pos], token
            )
        return total / math.log(10)

    texts = [np.random.default_rng(n).integers(9, size=n) for n in range(24)]
    config = TrainingConfig(SHAPE, overlap=2, windows_per_batch=5)
    scores = score_texts(
        model, SYMBOLS, np.concatenate(texts), counts_to_bounds(np.arange(24)), config
    )
    assert scores == pytest.approx([reference_score(ids) for ids in texts], rel=1e-5)


def test_scoring_skips_predictions_for_overlap_and_padding(model, monkeypatch):
    row_counts, odds = [], model._odds
    monkeypatch.setattr(
        model, "_odds", lambda rows: row_counts.append(len(rows)) or odds(rows)
    )
    ids = np.arange(43) % 9
    config = TrainingConfig(SHAPE, overlap=2, windows_per_batch=5)
    score_texts(model, SYMBOLS, ids, counts_to_bounds([0, 2, 41]), config)
    assert sum(row_counts) == len(ids) + 3


@pytest.mark.parametrize("context", [33, 70, 128])
def test_log_probs_and_gradient_match_reference_for_long_windows(context):
    model = make_model_with_context(context)
    rng = np.random.default_rng(2)
    inputs = rng.integers(9, size=(4, context))
    targets = rng.integers(4, size=(4, context))
    spans = [range(context), range(5), range(32, context), range(20, 40)]
    mask = np.array([np.isin(range(context), span) for span in spans])

    def expected(delta: np.ndarray | float) -> np.ndarray:
        log_probs = reference_log_probs(model.shape, model.weights + delta, inputs)
        return np.take_along_axis(log_probs, targets[..., None], axis=-1)[mask, 0]

    steps = 1e-4 * np.eye(len(model.weights))
    numeric_grad = [(expected(-step) - expected(step)).mean() / 2e-4 for step in steps]
    assert model.log_probabilities(inputs, targets, mask) == pytest.approx(
        expected(0), abs=1e-5
    )
    assert model.gradient(inputs, targets, mask) == pytest.approx(
        numeric_grad, abs=1e-5
    )


@pytest.mark.parametrize(
    "work", [AttentionModel.log_probabilities, AttentionModel.gradient]
)
@pytest.mark.parametrize(
    ("span", "share"),
    [(range(128), 10 / 16), (range(32, 128), 9 / 16), (range(20), 1 / 16)],
    ids=["whole", "overlapping", "padded"],
)
def test_attention_skips_future_and_masked_blocks(monkeypatch, work, span, share):
    sizes, original = [], attention._exponentiate
    monkeypatch.setattr(
        attention, "_exponentiate", lambda x: sizes.append(x.size) or original(x)
    )
    model = make_model_with_context(128)
    ids = np.arange(128)[None] % 4
    monkeypatch.setattr(
        model, "_odds", lambda hidden: np.ones((len(hidden), 4), np.float32)
    )
    work(model, ids, ids, np.isin(range(128), span)[None])
    assert 0 < sum(sizes) <= share * 128**2


def test_training_skips_padding_in_mixed_length_batches(monkeypatch):
    model = make_model_with_context(128)
    rng = np.random.default_rng(2)
    inputs = rng.integers(9, size=(16, 128))
    targets = rng.integers(4, size=(16, 128))
    lengths = np.tile([128, 11], 8)
    mask = np.arange(128) < lengths[:, None]
    window_grads = [
        model.gradient(inputs[[n]], targets[[n]], mask[[n]]) for n in range(16)
    ]

    row_counts, odds = [], model._odds
    monkeypatch.setattr(
        model, "_odds", lambda rows: row_counts.append(len(rows)) or odds(rows)
    )
    batch_grad = model.gradient(inputs, targets, mask)
    assert batch_grad == pytest.approx(
        np.average(window_grads, axis=0, weights=lengths), abs=1e-5
    )
    assert sum(row_counts) == mask.sum()


@pytest.mark.parametrize(
    "work", [AttentionModel.log_probabilities, AttentionModel.gradient]
)
@pytest.mark.parametrize("part", ["query", "value"])
def test_query_and_value_projections_are_reused_across_windows(work, part):
    def count_matmul_rows(n_windows: int) -> int:
        row_counts = []

        class MatmulSpy(np.ndarray):
            def __array_ufunc__(self, ufunc, method, *operands, **kwargs):
                result = ufunc(*map(np.asarray, operands), **kwargs)
                if ufunc is not np.matmul:
                    return result.view(MatmulSpy)
                row_counts.append(math.prod(result.shape[:-1]))
                return result

        model = make_model_with_context(128)
        ids = np.arange(n_windows * 128).reshape(-1, 128) % 4
        model._parts[part] = model._parts[part].view(MatmulSpy)
        work(model, ids, ids, np.ones(ids.shape, bool))
        return sum(row_counts)

    assert count_matmul_rows(40) == count_matmul_rows(1) > 0


def test_gradient_matches_reference_for_frequent_rare_and_absent_symbols():
    shape = ModelShape(inputs=700, outputs=4, width=2, context=8)
    rng = np.random.default_rng(2)
    model = AttentionModel(
        shape, rng.normal(size=sum(map(math.prod, shape.layout().values())))
    )
    counts = rng.permutation([500, 257, 64, 33, 17, 9, 8, 5, 4, 3, *[2, 1, 0] * 230])
    inputs = rng.permutation(np.repeat(range(700), counts))[: 198 * 8].reshape(-1, 8)
    targets = rng.integers(4, size=inputs.shape)
    mask = np.ones(inputs.shape, bool)

    def expected(delta: np.ndarray | float) -> np.ndarray:
        log_probs = reference_log_probs(shape, model.weights + delta, inputs)
        return np.take_along_axis(log_probs, targets[..., None], axis=-1)[mask, 0]

    steps = 1e-4 * np.eye(len(model.weights))
    numeric_grad = [(expected(-step) - expected(step)).mean() / 2e-4 for step in steps]
    assert model.log_probabilities(inputs, targets, mask) == pytest.approx(
        expected(0), abs=1e-5
    )
    assert model.gradient(inputs, targets, mask) == pytest.approx(
        numeric_grad, abs=1e-5
    )


def test_scoring_batches_bigram_lookups_without_changing_scores(monkeypatch):
    model = make_model_with_context(128)
    rng = np.random.default_rng(2)
    texts = [rng.integers(9, size=n) for n in rng.integers(400, size=300)]
    config = TrainingConfig(model.shape)
    expected = [
        score_texts(model, SYMBOLS, ids, counts_to_bounds([len(ids)]), config)[0]
        for ids in texts
    ]

    calls, original = [], SYMBOLS.log_share_of_class
    monkeypatch.setattr(
        SYMBOLS, "log_share_of_class", lambda *x: calls.append(x) or original(*x)
    )
    ids = np.concatenate(texts)
    bounds = counts_to_bounds([*map(len, texts)])
    assert score_texts(model, SYMBOLS, ids, bounds, config) == pytest.approx(
        expected, rel=1e-6
    )
    assert len(calls) <= 2


@pytest.mark.parametrize("part", ["query", "bias"])
def test_large_logits_match_reference_without_float32_overflow(part):
    model = make_model_with_context(40)
    rng = np.random.default_rng(2)
    inputs = rng.integers(9, size=(3, 40))
    targets = rng.integers(4, size=(3, 40))
    mask = np.ones((3, 40), bool)
    model._parts[part] += {"query": 20, "bias": 100}[part]

    def expected(delta: np.ndarray | float) -> np.ndarray:
        log_probs = reference_log_probs(model.shape, model.weights + delta, inputs)
        return np.take_along_axis(log_probs, targets[..., None], axis=-1)[mask, 0]

    steps = 1e-5 * np.eye(len(model.weights))
    numeric_grad = [(expected(-step) - expected(step)).mean() / 2e-5 for step in steps]
    assert model.log_probabilities(inputs, targets, mask) == pytest.approx(
        expected(0), abs=1e-4
    )
    assert model.gradient(inputs, targets, mask) == pytest.approx(
        numeric_grad, abs=1e-4
    )


def test_adam_matches_reference_update_rule():
    gradients = np.random.default_rng(0).normal(size=(30, 8)) * np.logspace(-9, 0, 8)
    weights, (expected, mean, mean_square) = np.zeros(8, np.float32), np.zeros((3, 8))
    optimiser = Adam(weights, rate=0.01)
    for step, gradient in enumerate(gradients, 1):
        optimiser.step(gradient.astype(np.float32))
        mean = 0.9 * mean + 0.1 * gradient
        mean_square = 0.99 * mean_square + 0.01 * gradient**2
        step_size = 0.01 * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        expected -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
    assert weights == pytest.approx(expected, abs=1e-6)


def test_adam_updates_all_weights_without_copying():
    weights = np.zeros(1_000_003, np.float32)
    gradient = np.random.default_rng(0).choice(np.float32([-3, 0.5]), len(weights))
    optimiser = Adam(weights, rate=0.01)
    tracemalloc.start()
    try:
        optimiser.step(gradient)
        optimiser.step(gradient)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.allclose(weights, -0.02 * np.sign(gradient))
    assert peak_bytes < weights.nbytes / 4


def test_training_learns_dependency_between_non_adjacent_tokens(corpus, tokenizer):
    def make_text(seed: int, matching: bool) -> str:
        rng = random.Random(seed)
        colours = ["red", "green", "blue", "black"]
        first = rng.choice(colours)
        last = (
            first
            if matching
            else rng.choice([colour for colour in colours if colour != first])
        )
        return f"so {first} it is and {last}"

    rows = [(n, make_text(n, matching=n < 50)) for n in range(-24_000, 100)]
    shape = ModelShape(inputs=40, outputs=16, width=16, context=8)
    config = TrainingConfig(shape, overlap=2, windows_per_batch=8)
    scored = attention_scores(
        corpus(rows).coalesce(2), F.col("doc_id") < 0, tokenizer, config
    )
    held_out_scores = [
        row.score for row in scored.filter("doc_id >= 0").orderBy("doc_id").collect()
    ]
    assert min(held_out_scores[:50]) > max(held_out_scores[50:]) + 0.5


def test_default_model_learns_long_range_dependency(corpus, tokenizer):
    rng = random.Random(4)
    colours = ["red", "green", "blue", "black"]
    filler = "it is and we all know that this was so for a very long time until one day they saw"

    def make_text(matching: bool) -> str:
        first, other = rng.sample(colours, 2)
        return f"so {first} {filler} {first if matching else other}"

    rows = [(n, make_text(matching=n < 20)) for n in range(-16_000, 40)]
    scored = attention_scores(corpus(rows).coalesce(1), F.col("doc_id") < 0, tokenizer)
    held_out_scores = [
        row.score for row in scored.filter("doc_id >= 0").orderBy("doc_id").collect()
    ]
    assert min(held_out_scores[:20]) > max(held_out_scores[20:]) + 0.5


def test_context_distinguishes_rare_tokens_in_large_vocabulary(
    corpus, tokenizer, plain_tokenizer
):
    tokens = (plain_tokenizer.decode([n]) for n in range(tokenizer.n_ids))
    words = [token[1:] for token in tokens if re.fullmatch(" [a-z]{3,}", token)][:2_604]
    *common, a, b, c, d = words
    assert len(words) == 2_604
    texts = [" ".join(common)] * 30 + [f"so {a} {b}", f"so {c} {d}"] * 20
    rows = [(-2, f"so {a} {b}"), (-1, f"so {a} {d}"), *enumerate(texts)]
    scored = attention_scores(corpus(rows), F.col("doc_id") >= 0, tokenizer)
    seen_bigram, unseen_bigram = sorted(scored.filter("doc_id < 0").collect())
    assert seen_bigram.score > unseen_bigram.score + 0.5


def test_shuffle_join_of_rare_bigrams_matches_broadcast_scores(corpus, tokenizer):
    docs = corpus([(1, None), *((n, make_prose(n % 7, 12 + n)) for n in range(2, 20))])
    docs = materialise(docs.coalesce(1))
    broadcast_rows, shuffle_rows = (
        attention_scores(docs, F.col("doc_id") < 15, tokenizer, config).collect()
        for config in (TrainingConfig(), TrainingConfig(broadcast_pairs=60))
    )
    assert_same_rows(shuffle_rows, broadcast_rows)


def test_attention_outperforms_unigram_baseline_on_held_out_texts(
    spark, delivered_large
):
    held_out = queries.language_model_scores(spark, delivered_large).filter("held_out")
    score, base_score = held_out.select(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def reference_unigram_scores(rows: list[tuple], is_training) -> list[tuple]:
    docs = [(doc_id, [*lower_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, tokens in docs if is_training(doc_id) for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (doc_id, len(tokens), sum(token in counts for token in tokens), counts.total())
        + (math.fsum(math.log10((counts[token] + 0.5) / total) for token in tokens),)
        for doc_id, tokens in docs
    ]


def test_rare_words_are_scored_via_shuffle_join(corpus):
    rows = [(n, make_prose(n, 30)) for n in range(30)]
    scores = unigram_scores(corpus(rows), F.col("doc_id") < 20, broadcast_terms=5)
    assert_same_rows(
        scores.drop("text_hash").collect(),
        reference_unigram_scores(rows, lambda n: n < 20),
    )


def test_edge_case_rows_get_unigram_and_attention_scores(spark, corpus, tmp_path):
    def is_training(doc_id: int | None) -> bool:
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 != 1

    rows = [*EDGE_CASE_ROWS, *((n, make_prose(n, 30)) for n in range(20))]
    corpus(rows).write.parquet(str(tmp_path / "documents.parquet"))
    scored = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert_same_rows(
        [(row[0], *row[2:6]) for row in scored],
        reference_unigram_scores(rows, is_training),
    )
    assert all(row.held_out != is_training(row.doc_id) for row in scored)
    assert all(-math.inf < row.score < 0 for row in scored)
    blank_text_scores = [row.score for row in scored if row.doc_id in (901, 902, 903)]
    assert blank_text_scores == pytest.approx(blank_text_scores[:1] * 3)


def test_token_probabilities_are_uniform_without_training_rows(corpus, tokenizer):
    (row,) = attention_scores(
        corpus([(1, "one two")]), F.lit(False), tokenizer
    ).collect()
    assert row.score == pytest.approx(-3 * math.log10(tokenizer.n_ids + 1), rel=1e-5)


def test_empty_corpus_returns_no_scores(spark, corpus, tmp_path):
    corpus([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.language_model_scores(spark, str(tmp_path)).collect() == []
