"""NumPy helpers for ragged arrays, stored as a flat array of values plus offsets."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator, and its increment.
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges that begin at `starts` and have `counts` elements, `step` apart."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1] * step, counts) + np.arange(
        0, bounds[-1] * step, step
    )


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum `values` by group id and return the totals as floats."""
    return np.bincount(group_ids, values, n_groups).astype(np.float64, copy=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, factor in zip((30, 27), _MIX_FACTORS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= factor
    values ^= values >> np.uint64(31)
    return values


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of an Arrow list column."""
    counts = lists.value_lengths().to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_bounds(counts)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers much faster than an array."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return values, (bounds - bounds[0]) // values.itemsize
