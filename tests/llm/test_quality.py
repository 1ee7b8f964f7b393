"""Test the label model on votes of known accuracy and the classifier on held-out labels."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_prose
from trastienda.llm import queries
from trastienda.llm.corpus import read_table
from trastienda.llm.logistic import fit_logistic, sigmoid
from trastienda.llm.quality import estimate_accuracies, fit_quality_model


def make_corrupted_text(seed: int, n_words: int = 60) -> str:
    """Generate prose corrupted in one of three ways, selected by the seed."""
    corrupt = [
        lambda w: f"{w}###",
        lambda w: f"{w.upper()}!!",
        lambda w: " ".join([w] * 6),
    ][seed % 3]
    return " ".join(map(corrupt, make_prose(seed, n_words).split()))


def test_estimates_accuracies_from_vote_agreement():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random((50_000, 4)) < 0.7
    model = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(4).normal(size=(500, 3)) * [1, 0, 1]
    weights = fit_logistic(features, sigmoid(features @ [2, 9, -1] + 0.5), ridge=1e-6)
    assert weights == pytest.approx([2, 0, -1, 0.5], abs=1e-3)


def test_classifies_held_out_and_edge_case_rows(corpus):
    train_rows = [
        (n, make_corrupted_text(n) if n % 5 == 0 else make_prose(n, 60))
        for n in range(200)
    ]
    model = fit_quality_model(corpus([*train_rows, *EDGE_CASE_ROWS]), max_examples=150)
    corrupt_tail_text = f"{make_prose(1, 500)} {make_corrupted_text(3, 5_000)}"
    test_rows = enumerate(
        [
            make_prose(301, 50),
            make_corrupted_text(302),
            make_corrupted_text(303),
            make_corrupted_text(304),
            corrupt_tail_text,
        ],
        1,
    )
    docs = corpus([*test_rows, *EDGE_CASE_ROWS[:-1]])
    results = model.classify(docs).collect()
    expected_ids = Counter([1, 904, 905, 905, None])
    assert (
        len(results) == 12
        and Counter(row.doc_id for row in results if row.keep) == expected_ids
    )
    assert {row.doc_id for row in results if row.score == 0} >= {901, 902, 903}
    filtered = model.keep_good(docs)
    assert (
        filtered.columns == docs.columns
        and Counter(row.doc_id for row in filtered.collect()) == expected_ids
    )


def test_keeps_all_documents_in_clean_corpus(corpus):
    docs = corpus([(n, make_prose(n, 3 + n)) for n in range(50)] + [(50, LONG_TEXT)])
    assert fit_quality_model(docs).keep_good(docs).count() == 51


def test_model_fit_on_empty_corpus_keeps_documents_with_neutral_score(corpus):
    model = fit_quality_model(corpus([]))
    assert model.classify(corpus([])).collect() == []
    assert model.classify(corpus([(1, "any text")])).collect() == [(1, 0.5, True)]


def test_predictions_match_held_out_labels_on_provided_dataset(spark, delivered):
    labels = read_table(spark, delivered, "labels")
    rows = queries.quality_scores(spark, delivered).join(labels, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.keep == label for row in rows if row.quality == label]) > 0.97
        )
