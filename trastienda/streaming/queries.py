"""Entry points that run each streaming job on the available data in a folder of Parquet tables.

Rerunning a job with the same `folder` resumes from its checkpoint and processes only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trastienda.config import DEFAULT_LOADS, LoadPolicy
from trastienda.layers.warehouse import Warehouse
from trastienda.session import resolve_work_folder
from trastienda.sources.tables import InputTables
from trastienda.streaming.alerts import RunAlertsStream
from trastienda.streaming.ingest import BronzeStream
from trastienda.streaming.lateness import LateSalesStream
from trastienda.streaming.returns import ReturnsMatchStream, sales_and_returns
from trastienda.streaming.sales import (
    DailyKpiStream,
    HourlySalesStream,
    SalesFactStream,
)
from trastienda.streaming.stock import StockPositionStream


def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads: LoadPolicy = DEFAULT_LOADS,
) -> DataFrame:
    """Ingest raw sales rows into Bronze exactly once, adding audit columns."""
    job = BronzeStream(spark, resolve_work_folder(spark, folder), "trans_ventas")
    return job.catch_up(
        InputTables(spark, data_dir).stream("trans_ventas", loads.files_per_batch)
    )


def stream_fact_ventas(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads: LoadPolicy = DEFAULT_LOADS,
) -> DataFrame:
    """Load the sales fact table from a stream, deduplicating redelivered sales."""
    inputs = InputTables(spark, data_dir)
    job = SalesFactStream(
        resolve_work_folder(spark, folder), Warehouse(inputs), loads.ids_per_partition
    )
    return job.catch_up(inputs.stream("trans_ventas", loads.files_per_batch))


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads: LoadPolicy = DEFAULT_LOADS,
) -> DataFrame:
    """Aggregate sales by store and hour of sale."""
    inputs = InputTables(spark, data_dir)
    job = HourlySalesStream(
        resolve_work_folder(spark, folder), Warehouse(inputs), loads.ids_per_partition
    )
    return job.catch_up(inputs.stream("trans_ventas", loads.files_per_batch))


def stream_daily_kpi(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads: LoadPolicy = DEFAULT_LOADS,
) -> DataFrame:
    """Compute daily KPIs from the nightly loads, using the latest version of each sale."""
    inputs = InputTables(spark, data_dir)
    job = DailyKpiStream(resolve_work_folder(spark, folder), Warehouse(inputs))
    return job.catch_up(inputs.stream("bronze_ventas", loads.files_per_batch))


def stream_late_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the on-time, late and invalid rows in each load."""
    # Backlog files may not be in load order, so process them all in a single micro-batch.
    job = LateSalesStream(spark, resolve_work_folder(spark, folder))
    return job.catch_up(InputTables(spark, data_dir).stream("bronze_ventas"))


def stream_returns_match(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads: LoadPolicy = DEFAULT_LOADS,
) -> DataFrame:
    """Match each return to its original sale within 30 days, keeping unmatched returns."""
    read_stream = partial(
        InputTables(spark, data_dir).stream, files_per_batch=loads.files_per_batch
    )
    folder = resolve_work_folder(spark, folder)
    job = ReturnsMatchStream(spark, folder, ids_per_partition=loads.ids_per_partition)
    return job.catch_up(
        sales_and_returns(read_stream("trans_ventas"), read_stream("post_devoluciones"))
    )


def stream_stock_position(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads: LoadPolicy = DEFAULT_LOADS,
) -> DataFrame:
    """Return the latest snapshot per article and store, with days of cover and stock-out alert."""
    inputs = InputTables(spark, data_dir)
    job = StockPositionStream(
        resolve_work_folder(spark, folder), Warehouse(inputs).sales
    )
    return job.catch_up(inputs.stream("inv_stock_diario", loads.files_per_batch))


def stream_run_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads: LoadPolicy = DEFAULT_LOADS,
) -> DataFrame:
    """Return alerts for runs that failed or have no end event within an hour of starting."""
    job = RunAlertsStream(spark, resolve_work_folder(spark, folder))
    run_events = InputTables(spark, data_dir).stream(
        "ctl_run_events", loads.files_per_batch
    )
    return job.catch_up(run_events)
