"""Column expression helpers shared by operators built on native Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would recompute it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_where(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split a non-empty array into runs, starting one wherever `is_boundary(previous, item)`."""

    def split_runs(array: Column) -> Column:
        def mark_run_start(item: Column, index: Column) -> Column:
            return F.when(
                (index == 0) | is_boundary(F.get(array, index - 1), item), index
            )

        def slice_runs(starts: Column) -> Column:
            def slice_run(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(starts, run_index + 1), F.size(array))
                return F.slice(array, start + 1, end - start)

            return F.transform(starts, slice_run)

        return let(F.array_compact(F.transform(array, mark_run_start)), slice_runs)

    return let(items, split_runs)


def replace_sequentially(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` in `text` with the n-th element of `replacements`."""
    segments = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(segments, "")
