"""Test token counts against the reference tokenizer."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_ROWS
from trastienda.llm import queries
from trastienda.llm.terms import get_top_terms
from trastienda.llm.token_counts import count_tokens
from trastienda.operators.frames import create_local_dataframe


@pytest.mark.parametrize("broadcast_terms", [0, 20])
def test_edge_case_counts_match_tokenizer_regardless_of_broadcast_limit(
    corpus, tokenizer, plain_tokenizer, broadcast_terms
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a <|endoftext|>they'll"),
        (1, "another text of that id"),
    ]
    actual = count_tokens(corpus(rows), tokenizer, broadcast_terms).collect()
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (i, len(text.encode()), len(plain_tokenizer.encode(text))) for i, text in texts
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_corpus_returns_no_counts(corpus, tokenizer):
    assert count_tokens(corpus([]), tokenizer).collect() == []


def test_counts_match_tokenizer_on_provided_dataset(spark, delivered, plain_tokenizer):
    docs = pq.read_table(f"{delivered}/documents.parquet").to_pydict()
    counts = map(
        len, plain_tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    )
    expected = {
        doc_id: (n, n > 1024) for doc_id, n in zip(docs["doc_id"], counts, strict=True)
    }
    rows = queries.token_counts(spark, delivered).collect()
    assert {row.doc_id: (row.n_tokens, row.over_limit) for row in rows} == expected


def test_top_terms_do_not_exceed_broadcast_limit_on_ties(spark):
    counts = create_local_dataframe(
        spark, [(100,), (10,), (10,), (1,)], "occurrences long"
    )
    assert get_top_terms(counts, 2)["occurrences"].to_pylist() == [100]
