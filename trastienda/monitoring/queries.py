"""Entry points that build run and ingestion reports from a directory of source Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from trastienda.monitoring import runs, volumes
from trastienda.session import resolve_work_folder
from trastienda.sources.tables import InputTables


def run_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return every run with the status, duration and counts from its completion events."""
    run_events = InputTables(spark, data_dir).read("ctl_run_events")
    return runs.record_reports(run_events, resolve_work_folder(spark, folder))


def run_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts by status and the latest run for each source system."""
    history, _ = runs.replay_reports(
        InputTables(spark, data_dir).read("ctl_run_events")
    )
    return runs.summarise_runs(history)


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load, flagged if its volume deviates by over 30% from the mean of the previous seven."""
    return volumes.detect_volume_anomalies(
        InputTables(spark, data_dir).read("ctl_ingest_log")
    )


def ingest_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, size, timing and missing source tables for each ingestion batch."""
    return volumes.batch_totals(InputTables(spark, data_dir).read("ctl_ingest_log"))
