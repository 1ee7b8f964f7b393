"""Detect load volume anomalies in the ingestion log."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.amounts import exact_sum
from trastienda.operators.ordered import with_trailing_aggregates
from trastienda.sources import schemas

_LOAD_COLUMNS = [
    "batch_id",
    "table_name",
    "source_system",
    "ingestion_timestamp",
    "records_processed",
]


def detect_volume_anomalies(
    ingestion_log: DataFrame, window_size: int = 7, tolerance: float = 0.3
) -> DataFrame:
    """Compare each load with the mean of the previous `window_size` loads of its table and source.

    The comparison uses decimals, so a relative difference of exactly `tolerance` is not flagged.
    """
    record_count = F.col("records_processed").cast("decimal(20, 0)")
    loads = with_trailing_aggregates(
        ingestion_log.filter("records_processed IS NOT NULL")
        .select(*_LOAD_COLUMNS)
        .distinct(),
        ["source_system", "table_name"],
        ["ingestion_timestamp", "batch_id"],
        window_size,
        earlier_loads=F.count("*"),
        earlier_records=F.sum(record_count),
    )
    prior_loads = F.col("earlier_loads").cast("int")
    prior_records = F.col("earlier_records")
    scaled_diff = record_count * prior_loads - prior_records
    is_anomaly = F.abs(scaled_diff) > prior_records * F.lit(Decimal(str(tolerance)))
    return loads.select(
        *_LOAD_COLUMNS,
        F.try_divide(prior_records.cast("double"), prior_loads).alias("expected"),
        F.when(
            prior_records > 0, 100 * scaled_diff.cast("double") / prior_records
        ).alias("diff_pct"),
        F.coalesce(is_anomaly, F.lit(False)).alias("anomaly"),
    )


def batch_totals(ingestion_log: DataFrame) -> DataFrame:
    """Return the load totals, throughput and missing source tables for each batch."""
    table_name = F.col("table_name")
    missing_tables = [
        F.when(~F.bool_or(table_name == name), name) for name in sorted(schemas.SOURCE)
    ]
    has_metrics = F.isnotnull("records_processed") & F.isnotnull("duration_seconds")
    throughput = F.try_divide(
        F.sum(F.when(has_metrics, F.col("records_processed"))),
        exact_sum(F.when(has_metrics, F.col("duration_seconds"))),
    )
    return (
        ingestion_log.distinct()
        .groupBy("source_system", "batch_id")
        .agg(
            F.min("ingestion_timestamp").alias("ingestion_timestamp"),
            F.count("*").alias("tables_loaded"),
            F.coalesce(F.sum("records_processed"), F.lit(0)).alias("records_processed"),
            exact_sum("file_size_mb").alias("file_size_mb"),
            exact_sum("duration_seconds").alias("duration_seconds"),
            throughput.alias("records_per_second"),
            F.array_compact(F.array(*missing_tables)).alias("missing_tables"),
        )
    )
