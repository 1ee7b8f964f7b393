"""Ranks, running totals and trailing aggregates over groups too large for one task.

A window function sends each group to a single task. Here the rows are range-partitioned by group
and sort order into evenly sized *slices*, so a large group spans many partitions. The rows of one
group within one slice form a *group slice*, keyed by the `piece` column. Group slices are
processed independently, then combined using one summary row from each.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trastienda.operators.frames import materialise

SLICE_COLUMN = "slice_no"
SEQUENCE_COLUMN = "sequence_no"
ROWS_PER_BLOCK = 1_000


def sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort by `order_by`, which must have no ties, and add slice and sequence columns.

    `SLICE_COLUMN` is the range partition ID. `SEQUENCE_COLUMN` increases with the sort order and
    is consecutive within a slice. The result is materialised because range boundaries are sampled
    and would change if Spark recomputed them after losing an executor.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        SEQUENCE_COLUMN: F.monotonically_increasing_id(),
    }
    return materialise(sorted_df.withColumns(position_columns))


def with_rank(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based `rank` by `order_by` within each `group`, and the group size as `group_rows`."""
    keyed_df = _with_group_slice_key(sort_into_slices(df, [*group, *order_by]), group)
    slice_stats = keyed_df.groupBy("piece").agg(
        F.count("*").alias("rows"), F.min(SEQUENCE_COLUMN).alias("start")
    )
    preceding_rows = F.coalesce(
        F.sum("rows").over(_preceding_slices_window(group)), F.lit(0)
    )
    offsets = slice_stats.select(
        "piece",
        (preceding_rows + 1 - F.col("start")).alias("shift"),
        F.sum("rows").over(_group_slices_window(group)).alias("group_rows"),
    )
    rank = F.col(SEQUENCE_COLUMN) + F.col("shift")
    return keyed_df.join(offsets, "piece").select(
        *df.columns, rank.alias("rank"), "group_rows"
    )


def with_running_sums(
    sliced: DataFrame, group: Sequence[str], **values: Column
) -> DataFrame:
    """Add the cumulative sum of each value within its `group`, including the current row.

    `sliced` must come from `sort_into_slices`, with `group` as the leading sort columns.
    """
    return _with_running_aggregates(
        sliced, group, values, F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def with_running_maxima(
    sliced: DataFrame, group: Sequence[str], **values: Column
) -> DataFrame:
    """Add the running maximum of each value. See `with_running_sums` for input requirements."""
    return _with_running_aggregates(sliced, group, values, F.max, F.greatest)


def with_trailing_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over up to `window_size` preceding rows of the same `group`.

    The current row is excluded. The sorted table is split into overlapping blocks, each of which
    includes the last rows of the previous block.
    """
    block_size = max(ROWS_PER_BLOCK, window_size)
    ranked = with_rank(df, [], [*group, *order_by])
    primary_block = F.expr(f"rank DIV {block_size}")
    last_block = F.expr(f"(rank + {window_size}) DIV {block_size}")
    overlapping_blocks = ranked.withColumn(
        "block", F.explode(F.sequence(primary_block, last_block))
    )
    trailing_window = (
        Window.partitionBy("block", *group)
        .orderBy("rank")
        .rowsBetween(-window_size, -1)
    )
    aggregated = overlapping_blocks.withColumns(
        {name: expr.over(trailing_window) for name, expr in aggregates.items()}
    )
    return aggregated.filter(F.col("block") == primary_block).select(
        *df.columns, *aggregates
    )


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, numbered in `rank_column`.

    For `n` up to 1,000, Spark limits each group before the shuffle, so group size does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def _with_running_aggregates(
    sliced: DataFrame,
    group: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    keyed_df = _with_group_slice_key(sliced, group)
    slice_aggregates = keyed_df.groupBy("piece").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    preceding_aggregates = slice_aggregates.select(
        "piece",
        *(
            aggregate(name)
            .over(_preceding_slices_window(group))
            .alias(f"carried_{name}")
            for name in values
        ),
    )
    running_window = (
        Window.partitionBy("piece")
        .orderBy(SEQUENCE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_columns = [
        combine(F.col(f"carried_{name}"), aggregate(value).over(running_window)).alias(
            name
        )
        for name, value in values.items()
    ]
    return keyed_df.join(preceding_aggregates, "piece").select(
        *sliced.columns, *running_columns
    )


def _with_group_slice_key(sliced: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add the group slice key `piece`. Using a struct makes joins null-safe in the group keys."""
    return sliced.withColumn("piece", F.struct(SLICE_COLUMN, *group))


def _group_slices_window(group: Sequence[str]) -> WindowSpec:
    """Return a window over a group's summary rows, of which there is at most one per slice."""
    return Window.partitionBy(*(f"piece.{key}" for key in group))


def _preceding_slices_window(group: Sequence[str]) -> WindowSpec:
    return (
        _group_slices_window(group)
        .orderBy(f"piece.{SLICE_COLUMN}")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
