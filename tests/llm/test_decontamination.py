"""Test SimHash and Hamming search against brute force, and detection of injected benchmark items."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, replace_words, make_prose
from trastienda.llm import queries
from trastienda.llm.decontamination import (
    WEIGHT_BUCKETS,
    WORDS_PER_CHUNK,
    Decontaminator,
    ItemIndex,
)
from trastienda.llm.simhash import HammingIndex, WindowHasher
from trastienda.llm.words import split_casefolded_words
from trastienda.operators.frames import create_local_dataframe

ITEMS = {n: make_prose(1_000 + n, 20 + 5 * n) for n in range(12)}


def build_item_index(items: list[str]) -> ItemIndex:
    table = pa.table({"item_id": range(len(items)), "text": items})
    return ItemIndex(table, np.ones(WEIGHT_BUCKETS, np.uint8), Decontaminator())


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [
        *ITEMS.items(),
        (3, ITEMS[3]),
        (20, None),
        (21, "?!"),
        (None, make_prose(77, 30)),
    ]
    return create_local_dataframe(spark, rows, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id"
    )


@pytest.mark.parametrize("size", [1, 20, 300])
def test_prefix_sum_fingerprints_match_brute_force(size):
    rng = np.random.default_rng(9)
    hashes = rng.integers(1 << 64, size=2_000, dtype=np.uint64)
    weights = rng.integers(1, 5, 2_000, dtype=np.uint8)
    starts = np.arange(0, 1_700, 13)
    votes = (np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1) * weights[
        :, None
    ]
    expected = np.packbits([votes[n : n + size].sum(axis=0) > 0 for n in starts]).view(
        np.uint64
    )
    assert (
        WindowHasher(hashes, weights, 4 * size).fingerprints(starts, size) == expected
    ).all()


@pytest.mark.parametrize("radius", [0, 3, 7, 9, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(10)
    indexed = rng.integers(1 << 64, size=100, dtype=np.uint64)
    bit_flips = rng.random((3_000, 64)) < np.linspace(0, 0.2, 3_000)[:, None]
    probes = rng.choice(indexed, 3_000) ^ np.packbits(bit_flips).view(np.uint64)
    batches = HammingIndex(indexed, radius).within_radius(probes)
    actual = {pair for batch in batches for pair in zip(*batch)}
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


def test_detects_exact_copy_at_any_length_and_offset():
    items = [
        " ".join(f"item{size}word{n}" for n in range(size))
        for size in [*range(1, 90), 400]
    ]
    injected = [
        (item_id, offset) for item_id in range(len(items)) for offset in range(16)
    ]
    texts = pa.array(
        [
            f"{make_prose(offset, offset)} {items[item_id]}"
            for item_id, offset in injected
        ]
    )
    matches = build_item_index(items).matches(texts)
    assert [(m.item, m.first_word, m.similarity) for m in matches] == [
        (*p, 1) for p in injected
    ]


def test_recall_is_at_least_90_percent_with_one_word_edited():
    items = [make_prose(2_000 + n, 20 + n % 40) for n in range(200)]
    texts = [
        f"{make_prose(n, n % 9)} {replace_words(item, n % 20)} end"
        for n, item in enumerate(items)
    ]
    matches = build_item_index(items).matches(pa.array(texts))
    assert all(match.row == match.item and match.similarity < 1 for match in matches)
    assert len(matches) >= 180


def best_window_similarity(item: str, text: str) -> float:
    item_words, text_words = (s.lower().replace(".", "").split() for s in (item, text))
    item_ngrams, text_ngrams = (
        list(zip(w, w[1:], w[2:])) for w in (item_words, text_words)
    )
    windows = [
        Counter(text_ngrams[n : n + len(item_ngrams)]) for n in range(len(text_ngrams))
    ]
    return max(
        (w & Counter(item_ngrams)).total() / (w | Counter(item_ngrams)).total()
        for w in windows
    )


@pytest.mark.parametrize("n_edits", [1, 2, 3, 4])
def test_detects_all_edited_copies_found_by_brute_force(n_edits):
    # The items and their corrupted copies are synthetic test data.
    rng = random.Random(n_edits)
    items = [make_prose(3_000 + n, 20 + n % 40) for n in range(200)]
    copies = [
        replace_words(item, *rng.sample(range(len(item.split())), n_edits))
        for item in items
    ]
    texts = [
        f"{make_prose(n, n % 9)} {copy} {make_prose(n, 12)}"
        for n, copy in enumerate(copies)
    ]
    expected = {
        n
        for n, pair in enumerate(zip(items, texts))
        if best_window_similarity(*pair) >= 0.6
    }
    actual = {
        m.row
        for m in build_item_index(items).matches(pa.array(texts))
        if m.row == m.item
    }
    assert expected and not expected - actual


def test_detects_edited_copy_across_chunk_boundary():
    # The corrupted copy is synthetic test data.
    index = build_item_index([ITEMS[8]])
    edited_copy = replace_words(ITEMS[8], 10, 22, 35, 48)
    for offset in range(WORDS_PER_CHUNK - 60, WORDS_PER_CHUNK + 6, 5):
        matches = index.matches(pa.array(["so " * offset + edited_copy]))
        assert [(m.first_word, m.n_words) for m in matches] == [(offset, 60)]


def test_surrounding_words_do_not_lower_partial_match_similarity():
    # The fragments are synthetic test data.
    words = ITEMS[8].split()
    parts = [words[:42], words[9:51], words[18:], words[:30]]
    texts = pa.array(
        ["before " * 50 + " ".join(part) + " after" * 50 for part in parts]
    )
    assert build_item_index([ITEMS[8]]).matches(texts) == [
        (row, 0, 50, 42, 40 / 58) for row in range(3)
    ]


def test_returns_most_similar_span_of_any_length():
    rng = random.Random(5)
    weights = dict(zip("abc", [1, 2, 4]))
    items = [rng.choices("abc", k=size) for size in range(1, 17)]
    texts = [rng.choices("abc", k=size) for size in range(36)]

    def count_weighted_shingles(words: list[str], size: int) -> Counter:
        shingles = Counter(zip(*(words[shift:] for shift in range(size))))
        return Counter(
            {key: n * sum(map(weights.get, key)) for key, n in shingles.items()}
        )

    def find_matching_spans(item: list[str], text: list[str]):
        size = min(3, len(item))
        item_counts = count_weighted_shingles(item, size)
        for start, end in combinations(range(len(text) + 1), 2):
            span_counts = count_weighted_shingles(text[start:end], size)
            if (
                similarity := (item_counts & span_counts).total()
                / (item_counts | span_counts).total()
            ) >= 0.6:
                yield start, end - start, similarity

    expected = [
        (row, item_id, *max(spans, key=lambda span: span[2]))
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (spans := list(find_matching_spans(item, text)))
    ]
    bucket_weights = np.ones(WEIGHT_BUCKETS, np.uint8)
    bucket_weights[
        split_casefolded_words(pa.array(["a b c"])).hashes() % WEIGHT_BUCKETS
    ] = list(weights.values())
    table = pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))})
    index = ItemIndex(table, bucket_weights, Decontaminator())
    assert index.matches(pa.array(map(" ".join, texts))) == expected


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2_000])
def test_detects_injected_items_from_any_benchmark_shard(
    corpus, benchmark, broadcast_bytes
):
    reordered_item = " ".join(sorted(ITEMS[5].split()))
    rows = [
        (1, f"{LONG_TEXT} {ITEMS[3]}"),
        (2, ITEMS[7].upper().replace(" ", ",\n") + " " + ITEMS[2]),
        (3, f"{reordered_item} {ITEMS[6][:40]}"),
        (4, make_prose(77, 30)),
        (4, make_prose(77, 30)),
        *EDGE_CASE_ROWS,
    ]
    docs = corpus(rows)
    decontaminator = Decontaminator(broadcast_bytes=broadcast_bytes)
    report = decontaminator.report(docs, benchmark).collect()
    assert len(report) == 11 and sorted(row for row in report if row.contaminated) == [
        (1, True, 1, 3, 60_000, 35, 1.0),
        (2, True, 2, 2, 55, 30, 1.0),
        (4, True, 1, None, 0, 30, 1.0),
    ]
    clean_df = decontaminator.keep_clean(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        [rows[2], *EDGE_CASE_ROWS]
    )


def test_handles_empty_corpus_or_benchmark(corpus, benchmark):
    assert Decontaminator().report(corpus([]), benchmark).collect() == []
    assert (
        Decontaminator().keep_clean(corpus(ITEMS.items()), benchmark.limit(0)).count()
        == 12
    )


def test_flags_contaminated_documents_in_sample_data(spark, delivered):
    items = pq.read_table(f"{delivered}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{delivered}/documents.parquet").to_pylist()
    expected_ids = {
        d["doc_id"] for d in docs if any(i.upper() in d["text"].upper() for i in items)
    }
    flagged = (
        queries.benchmark_contamination(spark, delivered)
        .filter("contaminated")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
