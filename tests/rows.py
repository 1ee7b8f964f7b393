"""Input row factories. Each returns a valid row, so tests only override the fields they need."""

from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from trastienda.sources import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _make_row_factory(table: str, *defaults: object) -> Callable[..., dict]:
    """Return a factory that builds a row from an id and optional overrides of `defaults`."""
    key_column, *value_columns = schemas.column_names(schemas.INPUTS[table])
    default_row = dict(zip(value_columns, defaults, strict=True))

    def build_row(row_id: object, /, **overrides: object) -> dict:
        assert set(overrides) <= set(
            default_row
        ), f"{table} lacks {set(overrides) - set(default_row)}"
        return {key_column: row_id} | default_row | overrides

    return build_row


LOAD_TIME = datetime(2025, 6, 17, 2)

supplier = _make_row_factory("mstr_proveedores", "Firma", "Chile", "5", "4.5", "True")
store = _make_row_factory(
    "mstr_tiendas", "Centro", "supermarket", "Lima", "Peru", 900, "True", "2020-01-01"
)
article = _make_row_factory(
    "mstr_articulos",
    *("0123", "Arroz", "Alimentos y bebidas", "Granos", "Blanco", 1),
    *("10.00", "1", "kg", "True", "2020-01-01"),
)
member = _make_row_factory(
    "crm_miembros", "2024-01-01", "Lima", "F", "26-35", "web", "True", "2025-06-01"
)
sale = _make_row_factory(
    "trans_ventas",
    1,
    1,
    1,
    "2025-06-01",
    "10:00:00",
    "1",
    "10",
    "0",
    "cash",
    "ecommerce",
)
count = _make_row_factory(
    "inv_stock_diario", 1, 1, "2025-06-01", "20", "0", "0", "5", "50"
)
refund = _make_row_factory(
    "post_devoluciones",
    1,
    1,
    1,
    "2025-06-05",
    "1",
    "DAMAGED",
    "ecommerce",
    "approved",
    "10",
)
receipt = _make_row_factory("inv_recepciones", 1, 1, "2025-05-20", "2025-05-25", "10")
erasure = _make_row_factory("crm_borrados", 1, "2025-06-10")
report = _make_row_factory(
    "ctl_run_events", "erp", None, "start", LOAD_TIME, None, "batch", "cron", None, None
)
ingest_log_entry = _make_row_factory(
    "ctl_ingest_log", "erp", LOAD_TIME, "trans_ventas", 100, 1.0, 2.0
)
click = _make_row_factory("events", LOAD_TIME, 1, "view")


def with_audit_columns(row: dict, ingested_at: datetime) -> dict:
    """Return `row` with the audit columns for a batch loaded at `ingested_at`."""
    return row | {
        "ingestion_timestamp": ingested_at,
        "source_system": "erp",
        "batch_id": f"{ingested_at:%j%H%M}",
    }


def as_arrow(table: str, rows: Sequence[dict]) -> pa.Table:
    types = schemas.column_types(schemas.INPUTS[table])
    return pa.Table.from_pylist(
        rows, pa.schema({n: _ARROW_TYPES[t] for n, t in types.items()})
    )


def write_input_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables. By default, master tables have one row with id 1 and the rest are empty."""
    master_tables = {
        "mstr_proveedores": [supplier(1)],
        "mstr_tiendas": [store(1)],
        "mstr_articulos": [article(1)],
        "crm_miembros": [member(1)],
    }
    folder.mkdir(exist_ok=True)
    for name, rows in (
        dict.fromkeys(schemas.INPUTS, ()) | master_tables | tables
    ).items():
        pq.write_table(as_arrow(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_file_atomically(folder: Path, table: str, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet file to `table`."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Sort `df` by all its columns and collect `columns` as tuples, or as scalars for a single column."""
    rows = df.orderBy(*df.columns).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
