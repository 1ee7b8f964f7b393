"""Language-agnostic heuristic labelling functions that vote a text good or bad, or abstain."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trastienda.llm.arrays import GOLDEN_RATIO, from_binary, mix64, sum_by_group
from trastienda.llm.words import classify_bytes, find_word_spans

GOOD, BAD = 1, -1

# Character class bit flags; whitespace is 0.
LOWER = 1
UPPER = 2
DIGIT = 4
PUNCTUATION = 8
SYMBOL = 16
# Punctuation used in ordinary prose. Any other mark counts as a symbol.
PROSE_PUNCTUATION = ".,;:?'\"()-–—…‘’“”„«»¿、。，"
SHORT_WORD_BYTES = 3


class WordFeatures:
    """Character class and repetition features for every word in a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_bounds = from_binary(texts)
        char_classes = classify_bytes(data, _kind_of)
        self.words = words = find_word_spans(data, text_bounds, char_classes > 0)
        self.kinds = np.bitwise_or.reduceat(char_classes, words.starts)
        self.first_kind = char_classes[words.starts]
        self.last_kind = char_classes[words.ends - 1]
        word_keys = words.hashes() + np.repeat(
            mix64(np.arange(len(texts))), words.counts
        )
        previous_keys = np.roll(word_keys, 1)
        previous_keys[words.bounds[:-1][words.counts > 0]] = 0
        self.repeats_word = word_keys == previous_keys
        self.repeats_pair = np.ones(len(word_keys), bool)
        _, first_indices = np.unique(
            previous_keys * GOLDEN_RATIO + word_keys, return_index=True
        )
        self.repeats_pair[first_indices] = False

    def profile(self) -> "Profile":
        def fraction_of(flags: np.ndarray) -> np.ndarray:
            return sum_by_group(self.words.rows, flags, len(counts)) / np.maximum(
                counts, 1
            )

        counts = self.words.counts
        letter_flags = self.kinds & (LOWER | UPPER)
        has_symbol = self.kinds & SYMBOL > 0
        is_plain = (self.kinds & LOWER > 0) & ~has_symbol & ~self.repeats_word
        return Profile(
            words=counts,
            plain=fraction_of(is_plain),
            short=fraction_of(is_plain & (self.words.lengths <= SHORT_WORD_BYTES)),
            punctuated=fraction_of(is_plain & (self.last_kind == PUNCTUATION)),
            with_symbol=fraction_of(has_symbol),
            letterless=fraction_of(letter_flags == 0),
            capitals=fraction_of((letter_flags == UPPER) & (self.words.lengths > 2)),
            repeated_words=fraction_of(self.repeats_word),
            repeated_pairs=fraction_of(self.repeats_pair),
        )


class Profile(NamedTuple):
    """Per-text statistics: the word count and the fraction of words with each feature."""

    words: np.ndarray
    plain: np.ndarray
    short: np.ndarray
    punctuated: np.ndarray
    with_symbol: np.ndarray
    letterless: np.ndarray
    capitals: np.ndarray
    repeated_words: np.ndarray
    repeated_pairs: np.ndarray


class LabellingFunction(NamedTuple):
    """A rule that assigns `vote` to texts where `fires` is true and abstains otherwise."""

    name: str
    vote: int
    fires: Callable[[Profile], np.ndarray]


LABELLING_FUNCTIONS = (
    LabellingFunction("plain_words", GOOD, lambda stats: stats.plain >= 0.8),
    LabellingFunction("function_words", GOOD, lambda stats: stats.short >= 0.25),
    LabellingFunction(
        "sentences",
        GOOD,
        lambda stats: (stats.punctuated >= 0.04) & (stats.plain >= 0.7),
    ),
    LabellingFunction("few_plain_words", BAD, lambda stats: stats.plain < 0.65),
    LabellingFunction(
        "no_function_words",
        BAD,
        lambda stats: (stats.short < 0.1) & (stats.words >= 20),
    ),
    LabellingFunction("symbols", BAD, lambda stats: stats.with_symbol > 0.25),
    LabellingFunction("few_letters", BAD, lambda stats: stats.letterless > 0.3),
    LabellingFunction("shouting", BAD, lambda stats: stats.capitals > 0.4),
    LabellingFunction("stuttering", BAD, lambda stats: stats.repeated_words > 0.25),
    LabellingFunction("looping", BAD, lambda stats: stats.repeated_pairs > 0.6),
)


def _kind_of(char: str) -> int:
    if char.isspace():
        return 0
    if unicodedata.category(char)[0] in "LM":
        return UPPER if char.isupper() else LOWER
    if char.isdigit():
        return DIGIT
    return PUNCTUATION if char in PROSE_PUNCTUATION else SYMBOL
