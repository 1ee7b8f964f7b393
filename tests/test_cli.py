"""Test the CLI and configuration loading."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.rows import (
    LOAD_TIME,
    write_file_atomically,
    with_audit_columns,
    sale,
    values,
)
from trastienda import cli
from trastienda.config import Config, StoragePaths, load_config
from trastienda.layers.bronze import Batch
from trastienda.layers.lake import Lake
from trastienda.registry import QUERIES
from trastienda.sources.csv_files import CsvExtracts
from trastienda.sources.tables import InputTables
from trastienda.streaming.lateness import LateSalesStream


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def write_config_file(folder: Path, extra_toml: str = "") -> str:
    path = folder / "config.toml"
    path.write_text(f'[folders]\nroot = "{folder}"\n{extra_toml}')
    return str(path)


def test_example_config_matches_defaults():
    example = Path(__file__).parents[1] / "config.example.toml"
    assert load_config(str(example)) == Config(StoragePaths.under("/data/retail"))


def test_settings_override_defaults(tmp_path):
    extra_toml = 'gold = "/elsewhere"\n[business_rules]\nrfm_window_days = 30'
    config = load_config(write_config_file(tmp_path, extra_toml))
    assert (config.folders.gold, config.folders.silver) == (
        "/elsewhere",
        f"{tmp_path}/silver",
    )
    assert config.business_rules.rfm_window_days == 30


@pytest.mark.parametrize(
    "mistake",
    ["[rules]", "[quality]\ngate = false", "[business_rules]\nrfm_window_days = 0"],
)
def test_invalid_config_raises_error(tmp_path, mistake):
    with pytest.raises(ValueError, match="rules|gate|rfm_window_days"):
        load_config(write_config_file(tmp_path, mistake))


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []


def test_query_writes_result_to_output_path(spark, tmp_path, data):
    output = str(tmp_path / "stores")
    assert cli.main(["query", "dim_tiendas", data(), "--output", output]) == 0
    assert values(spark.read.parquet(output), "id_pais") == ["Peru"]


def test_stream_resumes_from_checkpoint(spark, tmp_path):
    command = [
        "query",
        "stream_late_sales",
        str(tmp_path),
        "--folder",
        str(tmp_path / "job"),
    ]
    for day_offset, sale_date in enumerate(["2025-06-16", "2025-06-01"]):
        row = with_audit_columns(
            sale(1, fec_trans=sale_date), LOAD_TIME + timedelta(day_offset)
        )
        write_file_atomically(tmp_path, "bronze_ventas", [row])
        assert cli.main(command) == 0
    job = LateSalesStream(spark, str(tmp_path / "job"))
    assert values(job.main.read(), "fec_trans") == ["2025-06-16"]
    assert values(job.side.read(), "fec_trans", "reason") == [("2025-06-01", "late")]


def test_reports_volume_anomaly_in_latest_batch(spark, tmp_path, data):
    lake = Lake(spark, StoragePaths.under(str(tmp_path)))
    for batch_number in (1, 2):
        source = InputTables(
            spark, data(trans_ventas=[sale(n) for n in range(batch_number)])
        )
        batch = Batch(LOAD_TIME + timedelta(batch_number), "erp", f"b{batch_number}")
        lake.bronze.ingest(source, batch, lake.evidence)
    assert cli.main(["volumes", write_config_file(tmp_path)]) == 0
    assert lake.evidence.read("volume_alert").collect() == [
        ("b2", "trans_ventas", 2, 1, 100)
    ]


def test_refresh_exits_with_error_when_extracts_are_missing(tmp_path, capsys):
    assert cli.main(["refresh", write_config_file(tmp_path)]) == 1
    assert "mstr_proveedores, mstr_articulos" in capsys.readouterr().err


def test_nightly_run_publishes_extracts_loaded_into_database(
    spark, tmp_path, monkeypatch, data, embedded_database_url
):
    monkeypatch.setenv(cli.JDBC_URL_ENV_VAR, embedded_database_url)
    source = InputTables(spark, data(trans_ventas=[sale(1), sale(2)]))
    CsvExtracts(spark, f"{tmp_path}/extracts").export(source)
    config = write_config_file(tmp_path, "[quality]\ngates = false\n[run]\nretries = 0")
    assert cli.main(["load-database", config]) == 0
    assert cli.main(["nightly", config, "--source", "database"]) == 0
    release = json.loads((tmp_path / "published/current.json").read_text())["release"]
    kpi = spark.read.parquet(f"{tmp_path}/published/{release}/gold/kpi_ventas_diarias")
    assert values(kpi, "transacciones", "ventas_netas") == [(2, 20)]
    assert (
        "source_db_load: 6 entries"
        in (tmp_path / "evidence/execution_report.txt").read_text()
    )
