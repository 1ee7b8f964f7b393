"""Vectorised word tokenisation and hashing, operating directly on UTF-8 bytes."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trastienda.llm.arrays import (
    GOLDEN_RATIO,
    counts_to_bounds,
    from_binary,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
    to_binary,
)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass
class WordSpans:
    """Byte spans of the words in `data`. Text `i` has the spans `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return bounds_to_segment_ids(self.bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_separators = to_binary(self.data, offsets).view(pa.large_string())
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = uint64_view[offsets] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO)

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        offsets = concat_ranges(self.starts[long_words] + 8, n_extra_chunks, step=8)
        extra_hashes = hash_chunks(
            offsets, np.repeat(self.ends[long_words], n_extra_chunks) - offsets
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, counts_to_bounds(n_extra_chunks)[:-1]
        )
        return hashes


Splitter = Callable[[pa.Array], WordSpans]


def spaced_words(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, text_bounds = from_binary(pc.ascii_lower(texts))
    return find_word_spans(
        data, text_bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_casefolded_words(texts: pa.Array) -> WordSpans:
    """Case-fold texts and split them into runs of Unicode letters, combining marks and digits."""
    data, text_bounds = from_binary(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    )
    is_word_byte = classify_bytes(
        data, lambda char: unicodedata.category(char)[0] in "LMN"
    )
    return find_word_spans(data, text_bounds, is_word_byte.view(bool))


def find_word_spans(
    data: np.ndarray, text_bounds: np.ndarray, is_word_byte: np.ndarray
) -> WordSpans:
    """Find the maximal runs of word bytes that do not cross a text boundary."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_bounds))


def classify_bytes(data: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Return each byte's character class, calling `classify_char` once per distinct character."""
    ascii_classes = bytes(classify_char(chr(code)) for code in range(0x80)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    non_ascii_classes = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    non_ascii_classes[distinct_code_points] = [
        classify_char(chr(code)) for code in distinct_code_points
    ]
    classes[non_ascii] = np.repeat(
        non_ascii_classes[code_points],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return classes


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, 32-bit code) pairs and their counts."""
    pairs, counts = np.unique(rows << 32 | codes.astype(np.int64), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
