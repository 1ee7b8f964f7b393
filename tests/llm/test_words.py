"""Test byte-level splitting, hashing and tokenization against plain Python and the reference tokenizer."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import lower_words
from trastienda.llm import subwords
from trastienda.llm.subwords import BroadcastTokenizer
from trastienda.llm.tasks import slice_by_bytes
from trastienda.llm.words import WordSpans, split_casefolded_words, spaced_words

EDGE_CASE_FRAGMENTS = [
    *" \n\t'sSdlAé1²!|<\x00\x1c\x85\xa0 漢🙂",
    "  ",
    "'ll",
    "re",
    "<|endoftext|>",
    "long word",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), min_size=1)


def group_words_by_text(words: WordSpans) -> list[list[str]]:
    strings = words.strings().to_pylist()
    return [strings[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    sliced = pa.array(["before", *texts])[1:]
    assert group_words_by_text(spaced_words(sliced)) == [
        lower_words(text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab\0", min_size=1, max_size=30), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = (
        spaced_words(pa.array([" ".join(words), " ".join(words)])).hashes().tolist()
    )
    assert (
        len(set(zip(words * 2, hashes, strict=True)))
        == len(set(words))
        == len(set(hashes))
    )


def test_casefolded_split_ignores_case_and_punctuation():
    texts = pa.array(["«Größe», ÉTÉ\xa0it’s 42!", "", "GRÖSSE"])
    assert group_words_by_text(split_casefolded_words(texts)) == [
        ["grösse", "été", "it", "s", "42"],
        [],
        ["grösse"],
    ]


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(tokenizer, plain_tokenizer, texts):
    ids, bounds = tokenizer.open().encode(pa.array(texts))
    expected = [
        plain_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_pretoken_cache_respects_size_limit(plain_tokenizer, monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED_BYTES", 100)
    encoder = subwords.SubwordTokenizer(plain_tokenizer.to_str())
    cache_misses = []
    original_pieces = encoder.pieces

    def pieces_spy(pretokens: pa.Array) -> pa.ListArray:
        cache_misses.append(pretokens.to_pylist())
        return original_pieces(pretokens)

    monkeypatch.setattr(encoder, "pieces", pieces_spy)
    long_pretoken = " " + "xyz" * 40
    for text in [
        "one two",
        f"one{long_pretoken}",
        f"one two{long_pretoken}",
        "one two two",
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == plain_tokenizer.encode(text).ids
        )
    assert cache_misses == [["one", " two"], [long_pretoken], [long_pretoken], []]


def test_pretoken_boundaries_match_reference_tokenizer(tokenizer):
    pretokens = tokenizer.open().pretokens(
        pa.array(["It's  12.5%, 's <|endoftext|>x\n\n"])
    )
    assert group_words_by_text(pretokens) == [
        "It/'s/ / 12/./5/%,/ '/s/ /<|endoftext|>/x/\n\n".split("/")
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BroadcastTokenizer(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_slice_by_bytes_limits_size_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 20, "", "d"])
    assert slice_by_bytes(texts, 4) == [slice(0, 2), slice(2, 3), slice(3, 5)]
