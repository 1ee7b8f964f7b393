"""Byte-level BPE tokenization that encodes each distinct pre-token only once.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across their boundaries.
Because words repeat, pre-tokenizing here and encoding only the distinct pre-tokens produces the
same token ids several times faster than encoding every text.
"""

import json
import os
import re
from functools import cache, lru_cache
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trastienda.llm.arrays import (
    counts_to_bounds,
    from_binary,
    from_lists,
    concat_ranges,
    to_binary,
    to_lists,
)
from trastienda.llm.words import WordSpans, classify_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
STRINGS_PER_CALL = 64
# Size limit of the per-process cache of pre-tokens and their ids. Entries are never evicted.
REMEMBERED_BYTES = 24 << 20
# Bytes of text to encode per batch. Peak memory usage is many times this size.
ENCODE_BATCH_BYTES = 4 << 20

# Suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
LETTER, NUMBER, OTHER, SPACE = range(4)


class SubwordTokenizer:
    """A process-local tokenizer that recognises special tokens in the input but never adds them."""

    def __init__(self, definition: str) -> None:
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        special_tokens = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        longest_first = sorted(special_tokens.values(), key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_of_id = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._bytes_of_id[token_id] = len(special_tokens.get(token_id, token))
        self._kind_of = cache(self._ask_kind)
        self._remembered = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets delimiting each text."""
        pretokens, (cached_pretokens, cached_ids) = (
            self.pretokens(texts),
            self._remembered,
        )
        encoded = pa.concat_arrays(
            [cached_pretokens, pretokens.strings()]
        ).dictionary_encode()
        ids_by_code = pa.concat_arrays(
            [cached_ids, self.pieces(encoded.dictionary[len(cached_pretokens) :])]
        )
        if encoded.dictionary.nbytes + ids_by_code.nbytes <= REMEMBERED_BYTES:
            self._remembered = encoded.dictionary, ids_by_code
        ids, bounds = from_lists(
            ids_by_code.take(encoded.indices[len(cached_pretokens) :])
        )
        return ids, bounds[pretokens.bounds]

    def pieces(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        data, bounds = from_binary(pretokens)
        # A few long strings encode faster than many short ones, so keep adjacent pre-tokens
        # concatenated wherever the tokenizer is guaranteed to split them again.
        inner_bounds = bounds[1:-1]
        char_classes = classify_bytes(data, self._kind_of)
        split_offsets = inner_bounds[
            (data[inner_bounds] != ord(" ")) | (char_classes[inner_bounds - 1] == SPACE)
        ]
        strings = to_binary(
            data, np.concatenate([[0], split_offsets, [len(data)]])
        ).view(pa.large_string())
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(
                strings.to_numpy(zero_copy_only=False), STRINGS_PER_CALL
            )
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return to_lists(
            ids, np.searchsorted(counts_to_bounds(self._bytes_of_id[ids]), bounds)
        )

    def pretokens(self, texts: pa.Array) -> WordSpans:
        """Split into runs of letters, digits, symbols or whitespace, matching the pre-tokenizer."""
        data, text_bounds = from_binary(texts)
        char_classes = classify_bytes(data, self._kind_of)
        special_spans = self._special_spans(data, text_bounds)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_bounds] = is_hard_boundary[special_spans] = True
        split_mask = is_hard_boundary.copy()
        split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]
        _split_trailing_whitespace(data, char_classes, is_hard_boundary, split_mask)
        _split_contractions(data, is_hard_boundary, split_mask)
        split_mask[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        offsets = np.flatnonzero(split_mask)
        return WordSpans(
            data, offsets[:-1], offsets[1:], np.searchsorted(offsets, text_bounds)
        )

    def _special_spans(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        matches = (
            self._special.finditer(data.data, *span) for span in pairwise(text_bounds)
        )
        spans = [match.span() for match in chain.from_iterable(matches)]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _ask_kind(self, char: str) -> int:
        """Classify `char` using the tokenizer, whose Unicode version may differ from Python's."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        samples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
        return next(
            (
                char_class
                for char_class, sample in samples.items()
                if len(pre_tokenize(sample + char)) == 1
            ),
            SPACE,
        )


def _split_trailing_whitespace(
    data: np.ndarray,
    char_classes: np.ndarray,
    is_hard_boundary: np.ndarray,
    split_mask: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word, attaching a space to that word."""
    last_idx = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_hard_boundary[1:-1]
    )
    split_mask[last_idx[data[last_idx] == ord(" ")] + 1] = False
    while (is_continuation := data[last_idx] & 0xC0 == 0x80).any():
        last_idx -= is_continuation
    split_mask[last_idx] = True


def _split_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, split_mask: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(suffix, 1):
            starts = starts[~is_hard_boundary[starts + offset]]
            starts = starts[data[starts + offset] == byte]
        split_mask[starts + 1] = False
        split_mask[starts + 1 + len(suffix)] = True


class BroadcastTokenizer:
    """A `tokenizers` JSON definition, read on the driver and broadcast to the executors.

    `path` defaults to `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment
    variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        added_ids = [token["id"] for token in config["added_tokens"]]
        self.n_ids = max(*config["model"]["vocab"].values(), *added_ids) + 1
        self._definition = spark.sparkContext.broadcast(definition)

    def open(self) -> SubwordTokenizer:
        return _load_tokenizer(self._definition.value)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> SubwordTokenizer:
    return SubwordTokenizer(definition)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"]["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    )
