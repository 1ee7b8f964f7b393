"""Test that repeated, out-of-order or interrupted merges give the same result as a single clean merge."""

from datetime import date, datetime
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from tests.rows import LOAD_TIME, erasure, with_audit_columns, member, sale, values
from trastienda.incremental import queries
from trastienda.incremental.members import CurrentMembers


def test_member_loads_are_merged_separately_and_exactly_once(spark, tmp_path, data):
    loads = [
        with_audit_columns(member(1), LOAD_TIME),
        with_audit_columns(member(2), datetime(2025, 7, 1)),
    ]
    for _ in range(2):
        merged = queries.miembros_merge(
            spark, data(bronze_miembros=loads), str(tmp_path / "job")
        )
    assert values(merged, "deleted") == [True, False]
    assert CurrentMembers(spark, str(tmp_path / "job")).table.version == 2


def test_deleted_and_reinserted_member_starts_new_version(spark, data):
    snapshots = {
        1: [member(1)],
        2: [member(1, id_ciudad=" Lima ")],
        3: [member(2)],
        4: [member(1)],
    }
    sale_dates = ["2024-12-31", "2025-02-15", "2025-03-01", "2025-04-01"]
    folder = data(
        bronze_miembros=[
            with_audit_columns(row, datetime(2025, m, 1))
            for m in snapshots
            for row in snapshots[m]
        ],
        trans_ventas=[sale(n, fec_trans=day) for n, day in enumerate(sale_dates)],
    )
    changes = queries.miembros_load_diff(spark, folder).filter("id_miembro = 1")
    assert values(changes, "change_type") == ["insert", "delete", "insert"]
    assert values(queries.ventas_member_as_of(spark, folder), "version") == [
        None,
        1,
        None,
        2,
    ]


def test_member_replay_is_empty_before_first_load(spark, awkward):
    assert queries.silver_miembros_replay(
        spark, awkward, as_of=datetime(2020, 1, 1)
    ).isEmpty()
