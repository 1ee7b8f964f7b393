"""Test Bronze, Silver and Gold rules on small inputs with hand-computed expected results."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from tests.rows import article, count, member, refund, sale, store, values
from trastienda.config import BusinessRules
from trastienda.layers import builds, queries
from trastienda.layers.bronze import Batch
from trastienda.layers.lake import DAILY_KPI_TABLE, Lake
from trastienda.sources import schemas
from trastienda.sources.tables import InputTables, MissingTablesError


def test_batch_retried_next_day_reuses_original_partition(
    spark, config, awkward, crash_at_commit
):
    lake = Lake(spark, config.folders)
    source = InputTables(spark, awkward)
    crash_at_commit(4)
    with pytest.raises(ConnectionError):
        lake.bronze.ingest(
            source, Batch(datetime(2025, 6, 8), "erp", "b1"), lake.evidence
        )
    lake.bronze.ingest(source, Batch(datetime(2025, 6, 9), "erp", "b1"), lake.evidence)
    assert {path.name for path in Path(config.folders.bronze).glob("*/*/*/day=*")} == {
        "day=08"
    }
    for name in schemas.SOURCE:
        assert_same_rows(
            lake.bronze.tables("b1").read(name).collect(), source.read(name).collect()
        )


def test_batch_id_rejects_path_traversal():
    with pytest.raises(ValueError, match="folder"):
        Batch(datetime(2025, 6, 8), "erp", "../silver")


def test_stores_are_assigned_format_and_distribution_zone(warehouse):
    stores = [
        store(1, id_pais=" mEXICO"),
        store(2, id_pais="méxico", tipo_tienda="Supermarket"),
    ]
    cleaned = warehouse(mstr_tiendas=stores).silver_tiendas
    assert values(cleaned, "tipo_tienda", "id_pais", "zona_distribucion_asignada") == [
        ("Supermercado", "Mexico", "CDMX DC"),
        ("No clasificado", "México", "Zona no clasificada"),
    ]


def test_missing_ages_are_imputed_with_channel_or_global_median(warehouse):
    known = [
        ("web", "18-25"),
        ("web", "26-35"),
        ("shop", "+60"),
        ("shop", "+60"),
        (None, "46-60"),
    ]
    unknown = [("web", None), ("shop", "99"), ("phone", ""), (None, None)]
    members = [
        member(n, canal_pref=channel, rango_edad=age)
        for n, (channel, age) in enumerate(known + unknown)
    ]
    ages = values(warehouse(crm_miembros=members).silver_miembros, "rango_edad")
    assert ages == [age for _, age in known] + ["26-35", "+60", "46-60", "46-60"]


def test_tenure_is_non_negative_and_nothing_is_imputed_without_data(warehouse):
    registration_dates = ["2025-05-22", "2030-01-01", "never"]
    members = [
        member(n, fec_registro=day, rango_edad=None)
        for n, day in enumerate(registration_dates)
    ]
    cleaned = warehouse(crm_miembros=members).silver_miembros
    assert values(cleaned, "antiguedad_dias") == [10, 0, None]
    assert values(cleaned, "rango_edad") == ["No informado"] * 3


def test_anonymous_customer_replaces_member_with_same_id(warehouse):
    customers = warehouse(crm_miembros=[member(0), member(1)]).dim_clientes
    assert values(customers, "id_miembro", "id_ciudad") == [
        (0, "No informado"),
        (1, "Lima"),
    ]


def test_sales_fact_drops_unknown_articles_and_stores_but_keeps_unknown_members(
    warehouse,
):
    invalid_sales = [sale(1, art_id=9), sale(2, id_tienda=None)]
    valid_sales = [
        sale(3, id_miembro=9),
        sale(4, descuento_aplicado="11"),
        sale(5),
        sale(5),
    ]
    fact = warehouse(trans_ventas=invalid_sales + valid_sales).fact_ventas
    assert values(fact, "id_miembro", "vr_venta_neto") == [
        (0, 10),
        (1, 0),
        (1, 10),
        (1, 10),
    ]


def test_no_stockout_alert_at_exactly_seven_days_of_cover(warehouse):
    units_by_date = {"2025-06-15": "0.1", "2025-06-02": "0.2", "2025-06-01": "500"}
    fact = warehouse(
        trans_ventas=[
            sale(n, fec_trans=d, qty_vendida=q)
            for n, (d, q) in enumerate(units_by_date.items())
        ],
        inv_stock_diario=[
            count(1, stock_fisico="0.15"),
            count(2, stock_fisico="0.12"),
            count(3, art_id=2),
        ],
    ).fact_inventario
    assert values(fact, "alerta_quiebre") == [False, True, False]
    assert values(fact, "cobertura_dias") == pytest.approx([7, 5.6, math.inf])


def test_returns_fact_fans_out_on_duplicate_sales(warehouse):
    fact = warehouse(
        trans_ventas=[sale(1, qty_vendida="5")] * 2,
        post_devoluciones=[
            refund(1),
            refund(2, id_trans_origen=None),
            refund(3, id_trans_origen=8, art_id=8),
        ],
    ).fact_devoluciones
    actual = values(fact, "id_devolucion", "vr_venta_neto", "tasa_devolucion_articulo")
    assert actual == [(1, 50, 0.3), (1, 50, 0.3), (2, None, 0.3), (3, None, None)]


@pytest.mark.parametrize(
    "scores", ["3", "15", "135", "1245", "112345", "1123455", "11122334455"]
)
def test_rfm_quintiles_break_ties_by_member_id(warehouse, scores):
    ids = range(1, len(scores) + 1)
    fact = warehouse(
        crm_miembros=[member(n) for n in ids],
        trans_ventas=[sale(n, id_miembro=n) for n in ids],
    ).fact_rfm_clientes
    assert values(fact, "segmento_rfm") == [f"R{s}-F{s}-M{s}" for s in scores]


def test_rfm_looks_back_ninety_days_from_latest_member_sale(warehouse):
    sale_dates = ["2025-06-01", "2025-03-03", "2025-03-02"]
    sales = [sale(n, fec_trans=day) for n, day in enumerate(sale_dates)]
    sales += [sales[0], sale(9, id_miembro=None, fec_trans="2025-06-15")]
    (row,) = warehouse(trans_ventas=sales).fact_rfm_clientes.collect()
    assert (row.recencia_dias, row.frecuencia_90d, row.valor_monetario_90d) == (
        0,
        2,
        30,
    )


def test_week_over_week_comparison_matches_on_calendar_date(warehouse):
    units_by_date = {
        "2025-06-01": "1",
        "2025-06-07": "5",
        "2025-06-08": "3",
        "2025-06-16": "1",
    }
    sales = [
        sale(n, fec_trans=day, qty_vendida=q)
        for n, (day, q) in enumerate(units_by_date.items())
    ]
    kpi = warehouse(trans_ventas=[*sales, sale(9, canal_venta="")]).kpi_ventas_diarias
    actual = values(kpi, "ventas_netas_semana_anterior", "variacion_vs_semana_anterior")
    assert actual == [(0, 0), (0, 0), (10, 2), (0, 0)]


def test_gold_applies_configured_business_rules(spark, config, data):
    folder = data(
        mstr_articulos=[article(1), article(2)],
        trans_ventas=[
            sale(1, qty_vendida="14"),
            sale(2, art_id=2, fec_trans="2025-05-01"),
        ],
        inv_stock_diario=[count(1)],
    )
    lake = Lake(spark, config.folders)
    rules = BusinessRules(
        stock_break_threshold_days=21, rfm_window_days=9, top_articles_per_category=1
    )
    builds.build_silver(InputTables(spark, folder), lake.silver)
    builds.build_gold(lake.silver, lake.gold, rules)
    assert values(lake.gold.read("fact_inventario"), "alerta_quiebre") == [True]
    assert values(lake.gold.read("fact_rfm_clientes"), "frecuencia_90d") == [1]
    assert values(lake.gold.read("kpi_top_articulos_categoria"), "art_id") == [1]


def test_builds_raise_on_missing_input_tables(spark, tmp_path, config):
    lake = Lake(spark, config.folders)
    with pytest.raises(MissingTablesError, match="trans_ventas"):
        builds.build_silver(InputTables(spark, str(tmp_path)), lake.silver)
    with pytest.raises(MissingTablesError, match="trans_ventas"):
        builds.build_gold(lake.silver, lake.gold)
    with pytest.raises(MissingTablesError, match=DAILY_KPI_TABLE):
        builds.write_partitioned_daily_kpi(lake)


def test_partitioned_kpi_write_removes_stale_partitions(spark, config, warehouse):
    lake = Lake(spark, config.folders)
    kpi = warehouse(
        trans_ventas=[sale(1), sale(2, fec_trans="2025-03-09")]
    ).kpi_ventas_diarias
    for df in (kpi, kpi.filter("month(fec_trans) = 3")):
        lake.gold.write(DAILY_KPI_TABLE, df)
        builds.write_partitioned_daily_kpi(lake)
    partitioned_layer = lake.gold_partitioned
    assert values(partitioned_layer.read(DAILY_KPI_TABLE), "fec_trans") == [
        date(2025, 3, 9)
    ]
    assert partitioned_layer.folder.glob("*/*/*") == [
        f"{DAILY_KPI_TABLE}/year=2025/month=3"
    ]
    assert values(
        lake.evidence.read("kpi_partitioned_write"), "row_count", "files"
    ) == [(1, 1)]
