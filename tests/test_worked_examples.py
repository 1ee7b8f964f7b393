"""Query edge cases with small inputs and hand-calculated expected results."""

from collections.abc import Callable
from datetime import date, timedelta
from hashlib import sha256

import pytest
from pyspark.sql import DataFrame

from tests.rows import (
    LOAD_TIME,
    article,
    count,
    with_audit_columns,
    ingest_log_entry,
    member,
    receipt,
    refund,
    report,
    sale,
    store,
    supplier,
    values,
)
from trastienda.registry import QUERIES


@pytest.fixture
def run(spark, data) -> Callable[..., DataFrame]:
    return lambda name, **tables: QUERIES[name](spark, data(**tables))


def test_batch_throughput_uses_only_tables_with_row_count_and_duration(run):
    no_duration = ingest_log_entry(
        "b", table_name="mstr_tiendas", duration_seconds=None
    )
    batch = run(
        "ingest_batch_totals",
        ctl_ingest_log=[ingest_log_entry("b"), ingest_log_entry("b"), no_duration],
    ).first()
    assert (batch.tables_loaded, batch.records_processed, batch.records_per_second) == (
        2,
        200,
        50,
    )
    assert len(batch.missing_tables) == 5 and "crm_miembros" in batch.missing_tables


def test_blank_counts_as_missing_and_decimal_comma_as_parse_failure(run):
    sales = [
        sale(n, qty_vendida=units) for n, units in enumerate([" 0 ", " ", None, "1,5"])
    ]
    result = run("unreadable_values", trans_ventas=sales).filter(
        "column_name = 'qty_vendida'"
    )
    assert values(result, "missing_rows", "unreadable_rows", "unreadable_pct") == [
        (2, 1, 25)
    ]


def test_blank_barcodes_are_not_duplicates_and_zero_price_is_missing(run):
    articles = [article(1), article(2), article(3, cod_barra=" ")]
    articles.append(article(4, cod_barra=" ", precio_lista="0"))
    findings = values(
        run("master_data_audit", mstr_articulos=articles), "row_id", "finding"
    )
    assert findings == [
        (1, "shared_barcode"),
        (2, "shared_barcode"),
        (4, "no_list_price"),
    ]


def test_zone_alerts_use_latest_snapshot_per_store_and_article(run):
    snapshots = [count(1, stock_fisico="50"), count(2, stock_fisico="0")]
    sales = [sale(1, qty_vendida="14")]
    zones = run("stock_alerts_by_zone", inv_stock_diario=snapshots, trans_ventas=sales)
    assert zones.first()[2:] == (1, 1, 1, 10)


def test_channel_return_rate_includes_pending_and_excludes_rejected_returns(run):
    returns = [
        refund(n, estado_devolucion=s)
        for n, s in enumerate(["pending", "rejected", None])
    ]
    sales = [sale(1, qty_vendida="8")] * 2
    rates = run(
        "return_rate_by_channel", trans_ventas=sales, post_devoluciones=returns * 2
    )
    assert rates.first()[2:] == (8, 2, 0.25)


def test_city_rollup_counts_distinct_customers_across_stores(run):
    sales = [sale(1), sale(2, id_tienda=2), sale(3, id_miembro=None)]
    rollup = run(
        "sales_geo_rollup", mstr_tiendas=[store(1), store(2)], trans_ventas=sales * 2
    )
    assert rollup.filter("nivel = 'ciudad'").first()[-3:] == (60, 3, 1)


def test_null_category_gets_separate_share_of_parent_total(run):
    articles = [article(1), article(2, id_categ_n3=None)]
    sales = [sale(1, qty_vendida="3"), sale(2, art_id=2, fec_trans=None)]
    rollup = run("category_margin_rollup", mstr_articulos=articles, trans_ventas=sales)
    assert values(rollup, "participacion") == [1, 1, 1, 0.25, 0.75]


def test_payment_type_matching_is_case_sensitive(run):
    sales = [
        sale(n, tipo_pago=payment_type)
        for n, payment_type in enumerate(["cash", "CASH", None])
    ]
    mix = run("channel_payment_mix", trans_ventas=sales)
    assert values(mix, "cash", "credit_card", "other_payment") == [(10, 0, 20)]


def test_moving_average_includes_only_days_within_period(run):
    trend = run("store_sales_trend", trans_ventas=[sale(1, fec_trans="2024-06-01")])
    assert values(trend, "media_7d")[:8] == [10 / n for n in range(1, 8)] + [0]


def test_stock_coverage_uses_fourteen_day_sales_window(run):
    days = ["2025-05-31", "2025-06-01", "2025-06-14", "2025-06-15"]
    snapshots = [count(n, fec_snapshot=day) for n, day in enumerate(days)]
    coverage = run(
        "stock_coverage_as_of", inv_stock_diario=snapshots, trans_ventas=[sale(1)]
    )
    assert values(coverage, "cobertura_dias") == [float("inf"), 280, 280, float("inf")]


def test_stock_is_forward_filled_until_next_snapshot(run):
    snapshots = [count(1, fec_snapshot="2025-03-31")]
    snapshots.append(count(2, fec_snapshot="2025-05-31", stock_fisico="0"))
    valuation = run("stock_month_end_value", inv_stock_diario=snapshots)
    assert values(valuation, "valor_lista", "agotados") == [(200, 0), (200, 0), (0, 1)]


def test_supplier_return_rate_excludes_unsold_articles(run):
    scorecard = run(
        "supplier_scorecard",
        mstr_proveedores=[supplier(1), supplier(2)],
        mstr_articulos=[article(1), article(2)],
        trans_ventas=[sale(1, qty_vendida="4")],
        post_devoluciones=[refund(1), refund(2, art_id=2)],
    )
    assert values(scorecard, "articulos", "tasa_devolucion") == [(2, 0.25), (0, 0)]


def test_median_delay_includes_returns_dated_before_sale(run):
    returns = [
        refund(1),
        refund(2, fec_devolucion="2025-05-31", estado_devolucion="pending"),
    ]
    returns.append(refund(3, id_trans_origen=9))
    reasons = run(
        "returns_by_reason", trans_ventas=[sale(1)] * 2, post_devoluciones=returns
    )
    assert values(reasons, "devoluciones", "reembolso_aprobado", "mediana_dias") == [
        (3, 20, 1.5)
    ]


def test_refunds_are_attributed_to_sale_month_and_may_exceed_sales(run):
    returns = [refund(1), refund(2, fec_devolucion="2025-08-01")]
    months = run(
        "sales_after_refunds", trans_ventas=[sale(1)] * 2, post_devoluciones=returns * 2
    )
    assert months.collect() == [(date(2025, 6, 1), 1, "ecommerce", 10, 20, 1, -10)]


def test_reconciliation_reports_only_first_drop_reason(run):
    sales = [
        sale(1),
        sale(2, art_id=9, id_tienda=9),
        sale(3, id_tienda=None, canal_venta=""),
    ]
    outcomes = values(run("layer_reconciliation", trans_ventas=sales), "outcome")
    assert outcomes == ["in_kpi", "unknown_article", "unknown_store"]


def test_profile_counts_duplicates_with_nulls_and_ranks_columns_by_null_rate(run):
    sales = [sale(1, tipo_pago=None)] * 3 + [sale(2)]
    table_filter = "table_name = 'trans_ventas'"
    assert run("silver_profile", trans_ventas=sales).filter(table_filter).first()[
        1:
    ] == (4, 2, 3, 2, 50)
    most_nulls = run("silver_profile_nulls", trans_ventas=sales).filter(
        f"{table_filter} AND position = 1"
    )
    assert values(most_nulls, "column_name", "null_pct") == [("tipo_pago", 75)]


def test_last_run_is_most_recently_updated(run):
    end_event = report(
        3, run_id="a", event_type="end", event_time=LOAD_TIME + timedelta(seconds=9)
    )
    reports = [report(1, run_id="a"), report(2, run_id="b"), end_event]
    summary = run("run_history_summary", ctl_run_events=reports)
    assert values(summary, "mean_duration_seconds", "last_run_id") == [
        (None, "a"),
        (9, "a"),
    ]


def test_article_outside_top_twenty_is_omitted_but_counted_in_total(run):
    sales = [sale(n, art_id=n) for n in range(1, 22) for _ in range(n)]
    articles = [article(n) for n in range(1, 22)]
    top = run("approx_top_articles", mstr_articulos=articles, trans_ventas=sales)
    assert values(top, "filas_aprox", "filas_pais") == [(n, 231) for n in range(2, 22)]


def test_same_day_stock_movements_are_applied_before_snapshot(run):
    shrinkage = run(
        "stock_shrinkage",
        inv_stock_diario=[
            count(1),
            count(2, fec_snapshot="2025-06-05", stock_fisico="25"),
        ],
        trans_ventas=[sale(1), sale(2, fec_trans="2025-06-05", qty_vendida="4")] * 2,
        post_devoluciones=[refund(1), refund(2, estado_devolucion="pending")] * 2,
        inv_recepciones=[receipt(1), receipt(2, fec_recepcion="2025-06-02")] * 2,
    )
    assert [row[4:] for row in shrinkage.collect()] == [(20, 10, 1, 4, 25, 2)]


def test_transfers_match_largest_deficit_to_largest_surplus_first(run):
    on_hand = {1: "8", 2: "9", 3: "0", 4: "1", 5: "5"}
    transfers = run(
        "stock_transfers",
        mstr_tiendas=[store(n) for n in on_hand],
        inv_stock_diario=[
            count(n, id_tienda=n, stock_fisico=s) for n, s in on_hand.items()
        ],
    )
    assert sorted(row[2:] for row in transfers.collect()) == [
        (1, 3, 1),
        (1, 4, 2),
        (2, 3, 4),
    ]


def test_stock_exceeding_prior_receipts_has_null_age(run):
    receipts = [receipt(1), receipt(2, fec_recepcion="2025-06-01", qty_recibida="7")]
    receipts.append(receipt(3, fec_recepcion="2025-06-02"))
    ageing = run(
        "stock_ageing", inv_stock_diario=[count(1)], inv_recepciones=receipts * 2
    )
    assert values(ageing, "edad_dias", "unidades") == [(None, 3), (7, 10), (0, 7)]


def test_p90_lead_time_is_ninth_of_ten_deliveries(run):
    receipts = [receipt(n, fec_recepcion=f"2025-05-{20 + n}") for n in range(-1, 10)]
    lead_times = run("supplier_lead_times", inv_recepciones=receipts)
    assert lead_times.collect() == [(1, 5, 10, 4.5, 8, 0.6)]
