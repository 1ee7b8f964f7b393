"""Test block-max search against brute-force cosine similarity, and scores against held-out labels."""

import random
import tracemalloc

import numpy as np
import pytest

from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, replace_words, make_prose
from trastienda.llm import queries
from trastienda.llm.arrays import counts_to_bounds
from trastienda.llm.block_max import BlockMaxIndex, SparseVectors
from trastienda.llm.corpus import read_table
from trastienda.llm.cosine_scan import CosineScan
from trastienda.llm.toxicity import fit_toxicity_model
from trastienda.operators.frames import create_local_dataframe

# Synthetic words used as placeholders for insults.
INSULTS = ["grok", "blat", "snib", "wump", "frob"]


def make_toxic_text(seed: int) -> str:
    return " ".join([make_prose(seed, 40), *random.Random(seed).sample(INSULTS, 2)])


def to_sparse_vectors(dense: np.ndarray) -> SparseVectors:
    return SparseVectors(
        np.nonzero(dense)[1],
        dense[dense > 0],
        counts_to_bounds((dense > 0).sum(axis=1)),
    )


def random_unit_rows(seed: int, n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    dense = rng.integers(1, 3, (n_rows, 30)) * (rng.random((n_rows, 30)) < 0.08)
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)


@pytest.mark.parametrize(
    "n_examples, block_size", [(500, 16), (500, 7), (5, 64), (0, 4)]
)
def test_block_max_matches_brute_force_and_breaks_ties_by_index(n_examples, block_size):
    examples = random_unit_rows(7, n_examples)
    query_vectors = random_unit_rows(8, 200)
    neighbours, cosines = BlockMaxIndex(
        to_sparse_vectors(examples), 30, block_size
    ).nearest(to_sparse_vectors(query_vectors), 6)
    for indices, similarities, exact in zip(
        neighbours, cosines, (query_vectors @ examples.T).round(12), strict=True
    ):
        top_k = [n for n in np.argsort(-exact, kind="stable")[:6] if exact[n] > 0]
        assert indices.tolist() == top_k + [-1] * (6 - len(top_k))
        assert similarities[: len(top_k)] == pytest.approx(exact[top_k])


@pytest.mark.parametrize(
    "n_examples, dense_terms", [(500, 0), (500, 9), (500, 99), (5, 9), (0, 9)]
)
def test_cosine_scan_matches_block_max_index(n_examples, dense_terms):
    examples = to_sparse_vectors(random_unit_rows(7, n_examples))
    query_vectors = to_sparse_vectors(random_unit_rows(8, 600))
    neighbours, cosines = CosineScan(examples, 30, dense_terms).nearest(
        query_vectors, 6
    )
    expected_neighbours, expected_cosines = BlockMaxIndex(examples, 30).nearest(
        query_vectors, 6
    )
    assert (neighbours == expected_neighbours).all() and cosines == pytest.approx(
        expected_cosines, abs=1e-11
    )


def test_cosine_scan_peak_build_memory_is_close_to_retained_memory():
    terms = np.arange(2_000_000, dtype=np.int32) % 9_973
    examples = SparseVectors(
        terms, np.full(len(terms), 0.1), np.arange(0, len(terms) + 1, 100)
    )
    scan = CosineScan(examples, 9_973, dense_terms=8)
    tracemalloc.start()
    neighbours, _ = scan.nearest(examples._replace(bounds=examples.bounds[:2]), 1)
    retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert neighbours.tolist() == [[0]] and peak_bytes < 1.3 * retained_bytes


def test_cosine_scan_builds_dense_term_matrices_per_language():
    language = np.arange(2_400) % 2
    dense = np.random.default_rng(9).uniform(1, 2, (2_400, 40))
    dense *= np.arange(40) // 20 == language[:, None]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    scan = CosineScan(to_sparse_vectors(dense), 40, dense_terms=20)
    neighbours, cosines = scan.nearest(to_sparse_vectors(dense[:50]), 6)
    exact = dense[:50] @ dense.T
    assert (neighbours == np.argsort(-exact)[:, :6]).all()
    assert cosines == pytest.approx(-np.sort(-exact)[:, :6], abs=1e-11)
    remaining_postings, _, _ = scan._index._by_term.take(np.arange(40))
    assert len(remaining_postings) == 0


def test_scoring_falls_back_to_all_words_without_discriminative_terms(spark, corpus):
    # Synthetic toxic phrase that appears in too few examples for its words to be discriminative.
    rare_phrase = "zorp quix vlem drax"
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else make_prose(n, 40)) for n in range(200)
    ]
    rows += [(n, f"{make_prose(n, 6)} {rare_phrase}") for n in (400, 404, 408)]
    labels = create_local_dataframe(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(corpus(rows), labels, k=5)
    test_df = corpus([(1, "drax vlem quix zorp"), (2, make_prose(1, 40))])
    toxic, non_toxic = sorted(model.score(test_df).collect())
    assert toxic.terms == non_toxic.terms == []
    assert toxic.neighbours and {n.example_id for n in toxic.neighbours} <= {
        400,
        404,
        408,
    }
    assert non_toxic.neighbours[0] == (1, False, pytest.approx(1))
    assert non_toxic.score < 0.5 < toxic.score


def test_scores_include_evidence_and_edge_case_rows_are_non_toxic(spark, corpus):
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else make_prose(n, 40)) for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    labels += [(0, 1), (4, 0), (901, 0), (905, 0), (904, None), (None, 1), (5_000, 1)]
    labels = create_local_dataframe(spark, labels, "doc_id long, toxic int")
    model = fit_toxicity_model(corpus([*rows, *EDGE_CASE_ROWS]), labels, k=5)
    text_with_toxic_suffix = f"{LONG_TEXT} {' '.join(INSULTS * 600)}"
    test_rows = enumerate(
        [
            make_toxic_text(777),
            make_toxic_text(777).upper(),
            text_with_toxic_suffix,
            f"{LONG_TEXT} grok",
        ],
        1,
    )
    scored = model.score(corpus([*test_rows, *EDGE_CASE_ROWS])).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == 12 and {row.doc_id for row in scored if row.score >= 0.5} == {
        1,
        2,
        3,
    }
    assert by_id[1][1:] == by_id[2][1:]
    assert set(by_id[1].terms) == set(make_toxic_text(777).split()[-2:])
    assert [(n.toxic, n.example_id % 4) for n in by_id[1].neighbours] == [(True, 0)] * 5
    assert 0 < by_id[901].score == by_id[902].score and by_id[901].neighbours == []


def test_toxic_near_duplicates_do_not_make_neutral_words_discriminative(spark, corpus):
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else make_prose(n, 40)) for n in range(200)
    ]
    rows += [
        (1_000 + 4 * n, replace_words(f"{make_prose(999, 300)} grok", n))
        for n in range(100)
    ]
    labels = create_local_dataframe(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows], "doc_id long, toxic int"
    )
    assert sorted(fit_toxicity_model(corpus(rows), labels).terms.to_pylist()) == sorted(
        INSULTS
    )


def test_empty_training_set_gives_neutral_score(spark, corpus):
    model = fit_toxicity_model(
        corpus([]), create_local_dataframe(spark, [], "doc_id long, toxic int")
    )
    assert model.score(corpus([])).collect() == []
    assert model.score(corpus([(1, "any text")])).collect() == [(1, 0.5, [], [])]


def test_held_out_scores_are_accurate_and_calibrated(spark, delivered_large):
    scores = queries.toxicity_scores(spark, delivered_large).where("held_out")
    held_out = scores.join(
        read_table(spark, delivered_large, "labels"), "doc_id"
    ).toPandas()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
