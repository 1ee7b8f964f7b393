"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark import Accumulator

from tests.comparing import DEFINITIONS, assert_same_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_words,
    lower_words,
    make_prose,
)
from trastienda.llm import queries
from trastienda.llm.jaccard_join import JaccardJoin
from trastienda.llm.rtree import PackedRTree


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = lower_words(text)
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_pairs(
    texts: dict[int, str], size: int, threshold: Fraction
) -> dict[tuple, float]:
    shingles = {doc_id: shingle_set(text, size) for doc_id, text in texts.items()}
    similarities = {
        (a, b): Fraction(
            len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]) or 1
        )
        for a, b in combinations(sorted(shingles), 2)
    }
    return {
        pair: float(value) for pair, value in similarities.items() if value >= threshold
    }


def overlapping_texts() -> dict[int, str]:
    """Generate texts with varying overlap, keyed by document ID.

    Includes near-duplicate groups above and below the threshold, a chain of overlapping windows,
    and texts that share a passage.
    """
    rng = random.Random(5)
    chain_words = make_prose(9, 400).split()
    texts = [
        replace_words(make_prose(n % 3, 90), *rng.sample(range(90), n % 4))
        for n in range(120)
    ]
    texts += [" ".join(chain_words[n : n + 60]) for n in range(0, 120, 4)]
    texts += [f"{make_prose(4, 40)} {make_prose(100 + n, n)}" for n in range(30)]
    texts += ["a b", "A  b", "a b c", "b a", "", None, None]
    rng.shuffle(texts)
    return {n * 1_000_003 - 50: text for n, text in enumerate(texts)}


@pytest.mark.parametrize("n_left, n_right", [(70, None), (3, 50), (0, 9), (1, None)])
def test_rtree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold(
    n_left, n_right
):
    rng = np.random.default_rng(6)
    left = rng.poisson(rng.uniform(3, 9, (n_left, 1)), (n_left, 8))
    right = left if n_right is None else rng.poisson(6, (n_right, 8))
    left_tree = PackedRTree(left, PackedRTree.height_for(70))
    right_tree = (
        left_tree if n_right is None else PackedRTree(right, PackedRTree.height_for(70))
    )
    actual = list(zip(*left_tree.candidates(right_tree, Fraction(7, 10)), strict=True))
    intersection = np.minimum(left[:, None], right)
    union = np.maximum(left[:, None], right)
    is_candidate = 10 * intersection.sum(axis=2) >= 7 * union.sum(axis=2)
    if n_right is None:
        actual, is_candidate = [tuple(sorted(pair)) for pair in actual], np.triu(
            is_candidate, 1
        )
    assert sorted(actual) == list(zip(*np.nonzero(is_candidate), strict=True))


@pytest.mark.parametrize(
    "shaping",
    [{"broadcast_shingles": 0, "groups": 4}, {"block_shingles": 900}],
    ids=str,
)
def test_partitioning_does_not_drop_or_duplicate_pairs(corpus, shaping):
    texts = overlapping_texts()
    expected = brute_force_pairs(texts, 3, Fraction(4, 5))
    duplicates = {
        right_id for (_, right_id), similarity in expected.items() if similarity == 1
    }
    pairs = JaccardJoin(3, 0.8, **shaping).pairs(corpus(texts.items())).collect()
    assert_same_rows(
        pairs, [(*pair, s) for pair, s in expected.items() if not duplicates & {*pair}]
    )


def test_components_and_degrees_match_brute_force(corpus):
    texts = overlapping_texts()
    edges = brute_force_pairs(texts, 4, Fraction(17, 20))
    roots = {n: n for n in texts}
    degrees = Counter(n for pair in edges for n in pair)
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    classes_df = JaccardJoin(4, 0.85, block_documents=7).classes(corpus(texts.items()))
    expected = [
        (n, len(shingle_set(text, 4)), roots[n], degrees[n])
        for n, text in texts.items()
    ]
    assert_same_rows(classes_df.drop("representative_id").collect(), expected)


def instrumented_join(spark, **options: int) -> tuple[JaccardJoin, Accumulator]:
    """Return a join and an accumulator that counts the rows sent to its tiles."""
    tile_row_count = spark.sparkContext.accumulator(0)

    class CountingJoin(JaccardJoin):
        def _links(self, tile):
            tile_row_count.add(len(tile))
            return JaccardJoin._links(self, tile)

    return CountingJoin(**options), tile_row_count


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, corpus):
    join, tile_row_count = instrumented_join(spark, block_documents=8)
    deduped_df = join.keep_one_of_each(
        corpus((n, replace_words(make_prose(1, 400), n)) for n in range(320))
    )
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert tile_row_count.value < 4 * 320


def test_incidental_shared_phrase_does_not_replicate_rows_across_tiles(spark, corpus):
    def make_text(n: int) -> str:
        phrases = (
            f"a-long-phrase-of-{min(n, m)}-and-{max(n, m)} " * 5 for m in range(12)
        )
        filler = [" ".join(f"w{n}x{m}y{k}" for k in range(80)) for m in range(12)]
        return " ".join(map(str.__add__, phrases, filler))

    rows = [(n, f"{make_text(n % 12)} {n}") for n in range(24)]
    join, tile_row_count = instrumented_join(spark, broadcast_shingles=0)
    pairs = join.pairs(corpus(rows)).collect()
    assert sorted(row[:2] for row in pairs) == [(n, n + 12) for n in range(12)]
    assert tile_row_count.value == 24


def test_keeps_lowest_id_per_component_when_tiles_are_pruned(corpus):
    texts = overlapping_texts()
    edges = brute_force_pairs(texts, 4, Fraction(17, 20))
    roots = {n: n for n in texts}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    deduped_df = JaccardJoin(4, 0.85, block_documents=2).keep_one_of_each(
        corpus(texts.items())
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        set(roots.values())
    )


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(corpus):
    words = [f"w{n}" for n in range(20)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:17])),
        (3, " ".join(words[4:])),
        (3, "short"),
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (908, replace_words(LONG_TEXT, 59_999)),
        (909, LONG_TEXT[:100_000]),
    ]
    classes_df = JaccardJoin(1, 0.85).classes(corpus(rows))
    singletons = [(n, n, 0) for n in (3, 901, 902, 903, 905, 907, 909)]
    linked = [(1, 1, 1), (2, 1, 1), (904, 904, 1), (908, 904, 1)]
    assert_same_rows(
        classes_df.select("doc_id", "component_id", "n_links").collect(),
        singletons + linked,
    )


def test_empty_corpus_returns_no_classes(corpus):
    assert JaccardJoin().classes(corpus([])).collect() == []


def test_classes_match_reference_sql_on_sample_data(spark, delivered):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{delivered}/documents.parquet'"
        )
        expected = connection.sql(
            DEFINITIONS.statement("near_duplicate_classes")
        ).fetchall()
    assert_same_rows(
        queries.near_duplicate_classes(spark, delivered).collect(), expected
    )
