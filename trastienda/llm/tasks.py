"""Helpers for running vectorised Python on executors in size-limited batches."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import trastienda
from trastienda.session import create_temporary_folder

SLICE_BYTES = 1 << 20
# For operations that run once per distinct word in a slice and so benefit from larger slices.
LARGE_SLICE_BYTES = 8 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_hash() -> Column:
    """Return a hash of `text`, used to distinguish rows with the same id."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def select_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and any `extra_cols`, replacing null text with an empty string."""
    return docs_df.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
    measured: str = "text",
) -> DataFrame:
    """Apply `func` to Arrow batch slices holding about `max_bytes` of the `measured` column."""
    to_batch = make_batch_builder(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[measured], max_bytes):
                yield to_batch(func(batch[row_slice]))
        return_free_memory()

    return df.mapInArrow(process_partition, schema)


def return_free_memory() -> None:
    """Release this process's unused memory to the operating system.

    Python workers are reused across tasks. Without this, the Arrow and NumPy allocators would each
    retain their peak allocation, and neither can reuse memory held by the other.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF."""
    ship_library(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, SLICE_BYTES)]
        )

    return F.arrow_udf(process_batch, result_type)(text_or_empty())


def slice_by_bytes(values: pa.Array, max_bytes: int) -> list[slice]:
    """Split `values` into contiguous slices of about `max_bytes`.

    A slice may exceed the limit, but by less than the size of its last row.
    """
    sizes = pc.binary_length(values).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return an executor-side function that builds a `schema` record batch from named columns."""
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed."""
    _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(trastienda.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    temp_dir = create_temporary_folder(SparkSession.active(), "library")
    temp_dir.write_bytes("trastienda-tasks.zip", buffer.getvalue())
    context.addPyFile(temp_dir / "trastienda-tasks.zip")
