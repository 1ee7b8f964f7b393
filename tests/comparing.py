"""Helpers for comparing a job's output with its reference SQL."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from trastienda.definitions import SqlDefinitions

DEFINITIONS = SqlDefinitions()


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in `data_dir` and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def expected_rows(name: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql(DEFINITIONS.statement(name), data_dir)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def assert_matches_sql(
    actual_df: DataFrame,
    name: str,
    data_dir: str,
    definitions: SqlDefinitions = DEFINITIONS,
) -> None:
    columns, rows = run_sql(definitions.statement(name), data_dir)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates, with a small float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _order(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-11)
    return type(got) is type(wanted) and got == wanted
