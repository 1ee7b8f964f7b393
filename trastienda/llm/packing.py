"""Pack tokenised documents into fixed-capacity training sequences.

The packing plan is computed from the length histogram, whose size is independent of the corpus,
following Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm.arrays import concat_ranges, to_binary
from trastienda.llm.subwords import ENCODE_BATCH_BYTES, BroadcastTokenizer
from trastienda.llm.tasks import Columns, map_slices, select_texts
from trastienda.operators.frames import create_local_dataframe, staged
from trastienda.operators.ordered import with_rank

ID_TYPE = np.dtype("<u4")


class Placement(NamedTuple):
    """Assigns `pieces` chunks of equal `length`, from `first_rank` on, to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    offset: int


class _PackPattern(NamedTuple):
    """A run of `count` consecutive sequences with the same chunk lengths, which sum to `used`."""

    used: int
    first_sequence: int
    count: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: BroadcastTokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each text, append `eos_id`, and split it into chunks of at most `capacity` tokens.

    Each chunk has `doc_id`, `start`, `length`, the document's `doc_tokens`, and its `ids` as
    little-endian unsigned 32-bit integers. Null or empty text yields only `eos_id`. Every row is
    treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = tokenizer.open().encode(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_id).astype(ID_TYPE, copy=False)
        bounds = bounds + np.arange(len(bounds))
        doc_lengths = np.diff(bounds)
        n_chunks = -(-doc_lengths // capacity)
        rows = np.repeat(np.arange(len(batch)), n_chunks)
        starts = concat_ranges(0, n_chunks, step=capacity)
        chunk_bounds = np.append(bounds[rows] + starts, len(ids))
        return {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": np.diff(chunk_bounds),
            "doc_tokens": doc_lengths[rows],
            "ids": to_binary(ids, chunk_bounds),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_slices(select_texts(docs), chunk_batch, schema, ENCODE_BATCH_BYTES)


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a 0-based `sequence_id` and an `offset` in that sequence, leaving no gaps.

    Chunks of equal length are ranked by `doc_id` and `start`, using a sort that spreads a skewed
    length over many tasks. Duplicate chunks each get their own slot, and empty input yields no
    sequences. Existing `sequence_id` and `offset` columns are replaced; all others are preserved.

    The plan is broadcast. Each length adds at most two patterns and each pattern has at most
    `capacity` slots, so the plan's size is bounded by the capacity alone.
    """
    with staged(chunks.drop("sequence_id", "offset")) as staged_chunks:
        histogram = (
            staged_chunks.groupBy("length").count().limit(capacity + 1).collect()
        )
        plan = list(shortest_pack_first(dict(histogram), capacity))
        keyed = staged_chunks.select(
            "length", "doc_id", "start", F.struct("*").alias("content")
        )
        ranked = with_rank(keyed, ["length"], ["doc_id", "start"])
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    rank_offset = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(
            F.broadcast(create_local_dataframe(chunks.sparkSession, plan, schema)),
            "length",
        )
        .filter((rank_offset >= 0) & (rank_offset < F.col("pieces")))
        .select(
            "content.*",
            (F.col("first_sequence") + rank_offset).alias("sequence_id"),
            "offset",
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign chunks, longest first, to the least-filled sequences that have room for them."""
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Pieces must have from 1 to {capacity} ids")
    patterns: list[_PackPattern] = []
    n_sequences = 0
    for length, total in sorted(histogram.items(), reverse=True):
        remaining = total
        while remaining and patterns and patterns[0].used + length <= capacity:
            used, first_sequence, count = heapq.heappop(patterns)
            n_placed = min(count, remaining)
            yield Placement(
                length, total - remaining + 1, n_placed, first_sequence, used
            )
            heapq.heappush(
                patterns, _PackPattern(used + length, first_sequence, n_placed)
            )
            if n_placed < count:
                heapq.heappush(
                    patterns,
                    _PackPattern(used, first_sequence + n_placed, count - n_placed),
                )
            remaining -= n_placed
        # Fill new sequences fully, or a frequent short length would open one sequence per chunk.
        max_depth = capacity // length
        for count, depth in (
            (remaining // max_depth, max_depth),
            (1, remaining % max_depth),
        ):
            if count and depth:
                for offset in range(0, depth * length, length):
                    yield Placement(
                        length, total - remaining + 1, count, n_sequences, offset
                    )
                    remaining -= count
                heapq.heappush(
                    patterns, _PackPattern(depth * length, n_sequences, count)
                )
                n_sequences += count


def assemble(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build one row per sequence, with padded `ids` and chunk `lengths` for the attention mask."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            F.rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
