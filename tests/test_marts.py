"""Test data mart edge cases against hand-computed results, and estimates against their error bounds."""

import math
from datetime import date, datetime, timedelta

import pytest
from tests.rows import article, click, count, sale, supplier, values
from trastienda.layers.rfm import MEASURE_COLUMNS
from trastienda.marts import queries


def test_abc_class_uses_cumulative_share_of_higher_ranked_articles(spark, data):
    prices = {1: "5", 2: "80", 3: "15"}
    folder = data(
        mstr_articulos=[article(n) for n in range(1, 5)],
        trans_ventas=[
            sale(n, art_id=n, precio_unitario_venta=p) for n, p in prices.items()
        ],
    )
    actual = values(queries.article_abc_classes(spark, folder), "ranking", "clase")
    assert actual == [(3, "C"), (1, "A"), (2, "B"), (4, "C")]


def test_all_articles_are_class_c_without_sales(spark, data):
    assert queries.article_abc_classes(spark, data()).collect() == [(1, 0, 1, 0, "C")]


def test_session_spans_thirty_minute_gap_and_midnight(spark, data):
    start = datetime(2025, 1, 1, 23, 45)
    gap = timedelta(minutes=30)
    events = [
        click(1, ts=start),
        click(2, ts=start + gap, event_type="purchase"),
        click(3, ts=start + 2 * gap + timedelta(microseconds=1)),
    ]
    actual = values(
        queries.web_conversion(spark, data(events=events)), "fecha", "tasa_conversion"
    )
    assert actual == [(date(2025, 1, 1), 1), (date(2025, 1, 2), 0)]


def test_stockout_ends_when_snapshot_shows_stock(spark, data):
    stock_levels = [(1, "0"), (4, "9"), (4, "s/d"), (6, "3"), (9, "-1")]
    snapshots = [
        count(n, fec_snapshot=f"2025-06-0{day}", stock_fisico=units)
        for n, (day, units) in enumerate(stock_levels)
    ]
    episodes = queries.stockout_episodes(spark, data(inv_stock_diario=snapshots))
    actual = values(episodes, "repuesto", "conteos", "dias")
    assert actual == [(date(2025, 6, 6), 2, 5), (None, 1, 1)]


@pytest.mark.parametrize(("on_hand", "orders"), [("5.3", []), ("5.29", [44.71])])
def test_no_replenishment_when_projected_stock_equals_minimum(
    spark, data, on_hand, orders
):
    folder = data(
        mstr_proveedores=[supplier(1, tiempo_repo_dias="3")],
        trans_ventas=[sale(1, qty_vendida="1.4")],
        inv_stock_diario=[count(1, stock_fisico=on_hand)],
    )
    assert (
        values(queries.stock_replenishment(spark, folder), "cantidad_pedido") == orders
    )


@pytest.fixture(params=["delivered_large", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
