"""Streaming jobs with incremental file arrival, restarts and crash recovery."""

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows
from tests.rows import LOAD_TIME, write_file_atomically, report, sale, values
from trastienda.layers.warehouse import Warehouse
from trastienda.sources.tables import InputTables
from trastienda.streaming.alerts import RUN_TIMEOUT, RunAlertsStream
from trastienda.streaming.ingest import BronzeStream
from trastienda.streaming.job import StreamJob
from trastienda.streaming.lateness import LateSalesStream
from trastienda.streaming.returns import ReturnsMatchStream, sales_and_returns
from trastienda.streaming.sales import (
    DailyKpiStream,
    HourlySalesStream,
    SalesFactStream,
)
from trastienda.streaming.stock import StockPositionStream


class StreamCase(NamedTuple):
    make: Callable[[str, Warehouse], StreamJob]
    tables: list[str]
    commits_per_batch: int
    combine: Callable[..., DataFrame] = lambda stream: stream


STREAM_CASES = {
    "stream_fact_ventas": StreamCase(SalesFactStream, ["trans_ventas"], 1),
    "stream_hourly_sales": StreamCase(HourlySalesStream, ["trans_ventas"], 2),
    "stream_daily_kpi": StreamCase(DailyKpiStream, ["bronze_ventas"], 2),
    "stream_late_sales": StreamCase(
        lambda path, w: LateSalesStream(w.spark, path), ["bronze_ventas"], 3
    ),
    "stream_run_alerts": StreamCase(
        lambda path, w: RunAlertsStream(w.spark, path), ["ctl_run_events"], 2
    ),
    "stream_stock_position": StreamCase(
        lambda path, w: StockPositionStream(path, w.sales), ["inv_stock_diario"], 1
    ),
    "stream_returns_match": StreamCase(
        lambda path, w: ReturnsMatchStream(w.spark, path, ids_per_partition=700),
        ["trans_ventas", "post_devoluciones"],
        2,
        sales_and_returns,
    ),
}


def test_bronze_ingest_is_exactly_once_on_batch_replay(spark, tmp_path, awkward_tables):
    rows = awkward_tables["trans_ventas"]
    source = InputTables(spark, str(tmp_path / "inbox"))

    def restart() -> DataFrame:
        job = BronzeStream(spark, str(tmp_path), "trans_ventas")
        return job.catch_up(source.stream("trans_ventas", files_per_batch=1))

    write_file_atomically(Path(source.place), "trans_ventas", rows[:500])
    restart()
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit_file in ("0", ".0.crc"):
        (tmp_path / "progress/trans_ventas/checkpoint/commits" / commit_file).unlink()
    for batch in (rows[500:900], rows[900:]):
        write_file_atomically(Path(source.place), "trans_ventas", batch)
    bronze_df = restart()
    audit_columns = ["ingestion_timestamp", "source_system", "batch_id"]
    assert_same_rows(
        bronze_df.drop(*audit_columns).collect(), [row.values() for row in rows]
    )
    assert (
        values(bronze_df.select(*audit_columns).dropna().distinct(), "source_system")
        == ["file_drop"] * 3
    )
    assert list(tmp_path.glob("trans_ventas/year=????/month=??/day=??/*.parquet"))


def test_timeout_alert_fires_after_deadline_and_is_retracted_by_late_end_event(
    spark, tmp_path
):
    def process_event(event: dict) -> list[int]:
        write_file_atomically(tmp_path, "ctl_run_events", [event])
        stream = InputTables(spark, str(tmp_path)).stream("ctl_run_events")
        return values(
            RunAlertsStream(spark, str(tmp_path / "job")).catch_up(stream), "event_id"
        )

    deadline = LOAD_TIME + RUN_TIMEOUT
    assert process_event(report(1, run_id="a")) == []
    assert (
        process_event(report(2, event_type="end", run_id="b", event_time=deadline))
        == []
    )
    assert process_event(
        report(3, event_type="ping", event_time=deadline + RUN_TIMEOUT * 2_000)
    ) == [1]
    assert process_event(report(4, event_type="end", event_time=deadline)) == []


def test_running_stream_ingests_new_files(spark, tmp_path, warehouse):
    job = SalesFactStream(str(tmp_path / "job"), warehouse())
    write_file_atomically(tmp_path, "trans_ventas", [sale(1)])
    query = job.start(
        InputTables(spark, str(tmp_path)).stream("trans_ventas"), every="0 seconds"
    )
    try:
        query.processAllAvailable()
        write_file_atomically(tmp_path, "trans_ventas", [sale(1), sale(2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "id_trans") == [1, 2]


def test_backlog_is_split_into_micro_batches_each_read_once(spark, tmp_path):
    for n in range(3):
        write_file_atomically(tmp_path, "ctl_run_events", [report(n)])
    stream = InputTables(spark, str(tmp_path)).stream(
        "ctl_run_events", files_per_batch=2
    )
    query = RunAlertsStream(spark, str(tmp_path / "job")).start(
        stream, every="0 seconds"
    )
    query.processAllAvailable()
    query.stop()
    assert [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ] == [2, 1]
