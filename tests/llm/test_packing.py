"""Test sequence packing against a per-chunk reference and check that documents round-trip."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, make_prose
from trastienda.llm import packing, queries

END = 1


def reference_pack_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if loads and min(loads) + length <= capacity:
            loads[loads.index(min(loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 40)))
def test_histogram_plan_matches_per_chunk_packing(histogram):
    loads, ranks = defaultdict(int), defaultdict(list)
    for placement in packing.shortest_pack_first(histogram, 24):
        for n in range(placement.pieces):
            assert loads[placement.first_sequence + n] == placement.offset
            loads[placement.first_sequence + n] += placement.length
            ranks[placement.length].append(placement.first_rank + n)
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == reference_pack_loads(
        [*Counter(histogram).elements()], 24
    )
    assert ranks == {length: list(range(1, n + 1)) for length, n in histogram.items()}


def test_plan_stays_small_for_large_corpus():
    assert len(list(packing.shortest_pack_first({5: 10**12, 3: 10**13}, 16))) < 20


@pytest.mark.parametrize("length", [0, 17, None])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        list(packing.shortest_pack_first({length: 1}, 16))


def test_documents_round_trip_through_packed_sequences(
    corpus, tokenizer, plain_tokenizer
):
    rows = [*EDGE_CASE_ROWS, *((n, make_prose(n % 7, 5 + n % 7)) for n in range(60))]
    chunks = packing.tokenize_and_chunk(corpus(rows), tokenizer, 128, END)
    packed = packing.pack(
        chunks.withColumns({"rank": F.lit("own"), "offset": F.lit(-1)}), 128
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble(packed, 128, 0).collect()
    }
    actual = Counter()
    for chunk in packed.collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, packing.ID_TYPE)
        assert len(ids) == 128 and chunk.rank == "own"
        actual[
            chunk.doc_id, chunk.start, *ids[chunk.offset :][: chunk.length].tolist()
        ] += 1
    expected = Counter()
    for doc_id, text in rows:
        ids = [*plain_tokenizer.encode(text or "").ids, END]
        expected.update((doc_id, n, *ids[n : n + 128]) for n in range(0, len(ids), 128))
    assert actual == expected


def test_empty_corpus_returns_empty_manifest(corpus):
    assert queries.packing_manifest(corpus([])).collect() == []


def test_checksum_covers_token_ids_and_eos(corpus, plain_tokenizer):
    ids = np.array([*plain_tokenizer.encode("Hello there").ids, END], "<u4")
    (chunk,) = queries.packing_manifest(corpus([(7, "Hello there")])).collect()
    assert tuple(chunk) == (7, 0, 3, zlib.crc32(ids), 3, 0, 0)


def test_provided_dataset_packs_with_under_one_percent_padding(spark, delivered):
    loads = defaultdict(int)
    for chunk in queries.packed_pieces(spark, delivered).orderBy("offset").collect():
        assert loads[chunk.sequence_id] == chunk.offset
        loads[chunk.sequence_id] += chunk.length
    assert max(loads.values()) <= 2048
    assert sum(loads.values()) > 0.99 * 2048 * len(loads)
