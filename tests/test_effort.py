"""Test that large tables are not broadcast or fully aggregated when only a few rows are needed."""

from tests import effort, rows
from trastienda.quality.checks import check_foreign_keys
from trastienda.registry import QUERIES


def test_quarantine_groups_only_duplicate_sales(spark, data):
    folder = data(trans_ventas=effort.incompressible_sales())
    with effort.measured(spark) as metrics:
        result = QUERIES["ventas_quarantine"](spark, folder)
    assert rows.values(result.filter("NOT accepted"), "id_trans", "copy_no") == [
        (5, 2),
        (6, 2),
    ]
    assert result.count() == effort.SALES + 2
    effort.assert_sales_not_shuffled(metrics)


def test_shrinkage_task_count_scales_with_stock_movements(spark, data, monkeypatch):
    monkeypatch.setattr("trastienda.operators.frames.ROWS_PER_TASK", 100, raising=False)
    snapshots = [
        rows.count(1, fec_snapshot="2025-05-31"),
        rows.count(2, stock_fisico="7"),
    ]
    folder = data(
        trans_ventas=effort.incompressible_sales(),
        inv_stock_diario=[*snapshots, rows.count(3)],
    )
    with effort.measured(spark) as metrics:
        (interval,) = QUERIES["stock_shrinkage"](spark, folder).collect()
    assert (interval.vendidas, interval.stock_final) == (effort.SALES, 20)
    assert metrics.most_tasks > effort.SALES / 100


def test_profile_compares_only_rows_with_duplicate_ids(spark, data):
    extra_sales = [rows.sale(7), rows.sale(None), rows.sale(None)]
    folder = data(trans_ventas=effort.incompressible_sales() + extra_sales)
    with effort.measured(spark) as metrics:
        profile = QUERIES["silver_profile"](spark, folder).filter(
            "table_name = 'trans_ventas'"
        )
    assert rows.values(profile, "total_rows", "duplicate_rows") == [
        (effort.SALES + 5, 3)
    ]
    effort.assert_sales_not_shuffled(metrics)


def test_foreign_key_check_shuffles_only_returned_sale_ids(spark):
    sales = spark.range(100_000).selectExpr("xxhash64(id) AS id_trans")
    returns = spark.range(-2, 8).selectExpr(
        "IF(id = 7, NULL, xxhash64(id)) AS id_trans_origen"
    )
    with effort.measured(spark) as metrics:
        (result,) = check_foreign_keys(
            {"fact_ventas": sales, "fact_devoluciones": returns}
        )
        assert rows.values(result, "rows_checked", "violations", "missing_keys") == [
            (10, 3, 2)
        ]
    assert 0 < metrics.shuffled_bytes < 100_000
