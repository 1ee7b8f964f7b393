"""Data quality check failures, missing tables and quality gate enforcement."""

import pytest

from tests.comparing import assert_same_rows
from tests.rows import refund, sale, values
from trastienda.config import REPORT_ONLY
from trastienda.layers.lake import Lake
from trastienda.operators.frames import create_local_dataframe, union_all
from trastienda.quality import checks, quarantine, queries
from trastienda.sources.tables import InputTables


@pytest.fixture
def lake(spark, config) -> Lake:
    return Lake(spark, config.folders)


def test_missing_tables_fail_only_their_own_checks(spark, lake, warehouse, awkward):
    lake.gold.write("dim_clientes", warehouse().dim_clientes)
    report = checks.run_quality_checks(InputTables(spark, awkward), lake, REPORT_ONLY)
    passed = report.filter("status = 'PASS' AND layer <> 'bronze'")
    assert report.count() == 47
    assert values(passed, "table_name", "check_name") == [
        ("dim_clientes", "anonymous_exists"),
        ("dim_clientes", "exists"),
    ]


def test_invalid_values_and_nulls_violate_business_rules(spark):
    gold = {
        "dim_clientes": create_local_dataframe(spark, [(1,)], "id_miembro bigint"),
        "fact_ventas": create_local_dataframe(
            spark, [(0.0,), (-1.0,), (None,)], "vr_venta_neto double"
        ),
        "fact_inventario": create_local_dataframe(
            spark,
            [
                (None, False, 0.0),
                (1.0, True, 0.0),
                (1.0, True, None),
                (float("inf"), False, None),
            ],
            "cobertura_dias double, alerta_quiebre boolean, promedio_consumo_14dias double",
        ),
        "fact_rfm_clientes": create_local_dataframe(
            spark,
            [(1, 5, 3), (0, 1, 1), (1, None, 6)],
            "r_score int, f_score int, m_score int",
        ),
    }
    result = union_all(checks.check_business_rules(gold))
    assert dict(values(result, "check_name", "violations")) == {
        "anonymous_exists": 1,
        "net_not_negative": 2,
        "coverage_present": 1,
        "alert_needs_consumption": 2,
        "scores_in_range": 2,
    }


def test_cumulative_returns_per_sale_exclude_rejected_returns(spark, data):
    returns = [
        ("0.1", "approved"),
        ("5", "rejected"),
        ("0.2", None),
        ("0.01", "pending"),
    ]
    data_dir = data(
        trans_ventas=[sale(1, qty_vendida="0.3")],
        post_devoluciones=[
            refund(n, qty_devuelta=units, estado_devolucion=status)
            for n, (units, status) in enumerate(returns)
        ],
    )
    result = values(
        queries.returns_audit(spark, data_dir), "devuelto_acumulado", "finding"
    )
    assert result == [(0.1, "ok"), (0.1, "ok"), (0.3, "ok"), (0.31, "too_many_units")]


def test_quarantine_keeps_rejected_rows_raw_and_cleans_valid_rows(
    spark, tmp_path, data
):
    valid = sale(1, id_miembro=9, qty_vendida=" 2 ")
    invalid_date = sale(2, fec_trans=" ayer")
    source = InputTables(spark, data(trans_ventas=[valid, valid, invalid_date]))
    for _ in range(2):
        quarantine.screen_sales(source, str(tmp_path))
    accepted, quarantined = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in quarantine.SCREENING_SCHEMAS
    )
    assert values(accepted, "id_trans", "id_miembro", "vr_venta_neto") == [(1, 0, 20)]
    assert_same_rows(
        quarantined.collect(),
        [
            (*valid.values(), 2, "DUPLICATED_TRANSACTION"),
            (*invalid_date.values(), 1, "OUT_OF_RANGE_DATE"),
        ],
    )
