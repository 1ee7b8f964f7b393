"""Table profiling: duplicate and null counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.amounts import safe_ratio
from trastienda.functions.labels import any_null
from trastienda.operators.copies import count_duplicates, split_duplicate_candidates
from trastienda.operators.frames import union_all
from trastienda.session import map_in_parallel
from trastienda.sources.evidence import Evidence


def profile_rows(df: DataFrame) -> DataFrame:
    """Return a one-row summary of total rows, duplicates, rows with nulls and distinct rows.

    Rows are compared in full only if they match on the first column, which should ideally be an ID.
    """
    unique_rows, candidates = split_duplicate_candidates(df, df.columns[0])
    deduplicated = union_all(
        [unique_rows.withColumn("copies", F.lit(1)), count_duplicates(candidates)]
    )
    total_count = F.coalesce(F.sum("copies"), F.lit(0))
    distinct_count = F.count("*")
    rows_with_nulls = F.sum(F.when(any_null(df.columns), F.col("copies")))
    return deduplicated.agg(
        total_count.alias("total_rows"),
        (total_count - distinct_count).alias("duplicate_rows"),
        F.coalesce(rows_with_nulls, F.lit(0)).alias("rows_with_nulls"),
        distinct_count.alias("conforming_rows"),
        safe_ratio(100 * distinct_count, total_count).alias("conforming_pct"),
    )


def record_profile(tables: Mapping[str, DataFrame], evidence: Evidence) -> DataFrame:
    """Profile the rows of each table and record the results as evidence."""
    profiles = map_in_parallel(
        evidence.spark, lambda name: profile_rows(tables[name]).first(), tables
    )
    summary = {
        name: f"{row.total_rows} rows, {row.conforming_pct:.2f}% conforming"
        for name, row in profiles.items()
    }
    return evidence.record(
        "silver_profile", [(name, *row) for name, row in profiles.items()], summary
    )


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rank each table's columns by descending null count, scanning each table once."""

    def count_non_nulls(name: str) -> DataFrame:
        non_null_counts = (
            F.struct(F.count(column).alias("filled"), F.lit(column).alias("name"))
            for column in tables[name].columns
        )
        return tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("total"),
            F.sort_array(F.array(*non_null_counts)).alias("worst_first"),
        )

    null_count = F.col("total") - F.col("counted.filled")
    return (
        union_all(map(count_non_nulls, tables))
        .select(
            "table_name", "total", F.posexplode("worst_first").alias("place", "counted")
        )
        .select(
            "table_name",
            F.col("counted.name").alias("column_name"),
            null_count.alias("null_rows"),
            safe_ratio(100 * null_count, "total").alias("null_pct"),
            (F.col("place") + 1).alias("position"),
        )
    )
