"""Deduplicate rows, select their latest versions, and replicate rows by count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import repartition_by_row_count, materialise

COPIES_PER_TASK = 10_000


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is known to be unique and rows that may be duplicates.

    Only the keys are shuffled, so only the candidates need to be grouped as full rows. Null is
    treated as a regular key. `df` is read more than once and must be deterministic.
    """
    keys = df.select(key)
    key_counts = (
        repartition_by_row_count(keys, [key], keys.count())
        .groupBy(key)
        .agg(F.count("*").alias("n_rows"))
    )
    key_hash = F.xxhash64(key)
    duplicate_hashes = materialise(
        key_counts.filter("n_rows > 1").select(key_hash.alias("repeated_key"))
    )
    return tuple(
        df.join(duplicate_hashes, key_hash == F.col("repeated_key"), how)
        for how in ("left_anti", "left_semi")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in `copies`, pre-aggregated before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def collapse_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Count duplicates faster than `count_duplicates` when only identical rows share a `key`.

    Numeric and date columns are aggregated instead of being hashed and compared. String columns
    stay in the grouping key, because aggregating them would force a sort-based aggregation.
    """
    agg_columns = [
        name for name, dtype in df.dtypes if name != key and dtype != "string"
    ]
    grouped = df.groupBy(*(name for name in df.columns if name not in agg_columns))
    return grouped.agg(
        *(F.max(name).alias(name) for name in agg_columns), F.count("*").alias("copies")
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to `order_by`, with nulls sorting first.

    Partial aggregation reduces each key before the shuffle, however many versions it has.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("newest")
    )
    return latest.select(
        *(name if name in keys else f"newest.{name}" for name in df.columns)
    )


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbering the copies in `copy_no`.

    Large copy counts are split into chunks and distributed across the cluster, so no single task
    has to emit them all. `df` is read twice and should be cached or materialised.
    """
    copies = F.col("copies")
    first_copy = F.lit(1).cast("bigint")
    chunk_start = F.col("run_start")
    single_chunk_rows = df.filter(copies <= COPIES_PER_TASK).withColumn(
        "run_start", first_copy
    )
    chunks = df.filter(copies > COPIES_PER_TASK).withColumn(
        "run_start",
        F.explode(F.sequence(first_copy, copies, first_copy * COPIES_PER_TASK)),
    )
    # The chunks are tiny until they are exploded, so AQE would coalesce them into one partition.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_chunks = single_chunk_rows.unionByName(
        chunks.repartition(n_partitions, *chunks.columns)
    )
    copy_numbers = F.sequence(
        chunk_start, F.least(chunk_start + (COPIES_PER_TASK - 1), copies)
    )
    return all_chunks.withColumn("copy_no", F.explode(copy_numbers)).drop("run_start")
