"""Helpers for building query plans and for caching or materialising their results."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trastienda.session import create_temporary_folder
from trastienda.sources.files import TemporaryFolder

ROWS_PER_TASK = 500_000

_STAGE_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown.

    `where` would be pushed below the projection, recomputing a column for every reference to it.
    A generator that emits zero or one row has the same effect and is not pushed down.
    """
    return df.withColumn(
        "kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("kept")


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery, avoiding a join."""
    return df.select(agg_expr).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys`, using the estimate `n_rows` to keep partition sizes bounded.

    Use this before grouping by nearly unique keys. Otherwise Spark runs an ineffective partial
    aggregation in each scan task and then shuffles into a fixed number of partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, -(-n_rows // ROWS_PER_TASK)), *keys)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame of known size that Spark can read without running a job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    folder = create_temporary_folder(spark, "stage")
    df.write.mode("append").parquet(folder.address)
    staged_df = spark.read.schema(df.schema).parquet(folder.address)
    _STAGE_FOLDERS[staged_df] = folder
    return staged_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files backing `materialise` results that are no longer needed."""
    for staged_df in staged_dfs:
        _STAGE_FOLDERS.pop(staged_df).remove()


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialise `df` for the duration of the `with` block."""
    staged_df = materialise(df)
    try:
        yield staged_df
    finally:
        release(staged_df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse across actions in the `with` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
