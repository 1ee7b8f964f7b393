"""Test the models' deterministic columns against brute force, and their accuracy on held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparing import DEFINITIONS, run_sql
from tests.rows import article, member, sale, values
from trastienda.layers.rfm import MEASURE_COLUMNS
from trastienda.models import queries
from trastienda.models.age import AGE_RANGES
from trastienda.models.recommendations import recommend
from trastienda.operators.frames import create_local_dataframe

CUTOFF = pd.Timestamp("2025-03-17")
ML_QUERIES = [
    queries.rfm_clusters,
    queries.churn_scores,
    queries.return_risk_scores,
    queries.demand_forecast,
    queries.article_recommendations,
    queries.age_range_model,
]


def expected_table(name: str, data_dir: str) -> pd.DataFrame:
    """Run the table's reference SQL and return the deduplicated rows."""
    columns, rows = run_sql(DEFINITIONS.statement(name), data_dir)
    table = pd.DataFrame(rows, columns=columns).drop_duplicates()
    return table.assign(
        **{c: pd.to_datetime(table[c]) for c in columns if c.startswith("fec_")}
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def without_sales_after(tables: dict, cutoff_date: str) -> dict:
    filtered_sales = [
        row
        for row in tables["trans_ventas"]
        if (row["fec_trans"] or "").strip() <= cutoff_date
    ]
    return tables | {"trans_ventas": filtered_sales}


@pytest.fixture(params=["delivered", "delivered_large", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, awkward) -> bool:
    """Return whether the dataset has a learnable signal. The `awkward` tables are random and have none."""
    return data_dir != awkward


@pytest.mark.parametrize("query", ML_QUERIES)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_identical_members_share_cluster_and_cluster_ids_are_contiguous(
    spark, data, kinds
):
    units = {n: n % kinds + 1 for n in range(1, 8)}
    folder = data(
        crm_miembros=[member(n) for n in units],
        trans_ventas=[sale(n, id_miembro=n, qty_vendida=str(units[n])) for n in units],
    )
    assert values(queries.rfm_clusters(spark, folder), "segmento") == list(
        units.values()
    )


def test_recommends_remaining_articles_when_popular_ones_are_already_purchased(
    spark, data
):
    purchases = [(1, art_id) for art_id in range(1, 31)] + [
        (2, art_id) for art_id in range(1, 34)
    ]
    folder = data(
        crm_miembros=[member(1), member(2)],
        mstr_articulos=[article(n) for n in range(1, 40)],
        trans_ventas=[
            sale(n, id_miembro=member_id, art_id=art_id, fec_trans="2025-01-01")
            for n, (member_id, art_id) in enumerate(purchases)
        ],
    )
    recommendations = queries.article_recommendations(spark, folder)
    assert values(recommendations, "id_miembro", "art_id") == [
        (1, 31),
        (1, 32),
        (1, 33),
    ]


def test_age_model_beats_majority_class_baseline(spark, data_dir, has_signal):
    predictions = (
        queries.age_range_model(spark, data_dir)
        .toPandas()
        .set_index("id_miembro")
        .sort_index()
    )
    members = pd.read_parquet(f"{data_dir}/crm_miembros.parquet").set_index(
        "id_miembro"
    )
    raw_ranges = members.rango_edad.sort_index().str.strip()
    declared = raw_ranges[raw_ranges.isin(AGE_RANGES)]
    assert list(predictions.index) == list(raw_ranges.index)
    assert predictions.rango_declarado.dropna().to_dict() == declared.to_dict()
    assert predictions.rango_previsto.isin(AGE_RANGES).all()
    assert list(predictions.rango_edad) == list(
        predictions.rango_declarado.fillna(predictions.rango_previsto)
    )
    accuracy = (predictions.rango_previsto[declared.index] == declared).mean()
    assert (
        not has_signal or accuracy >= declared.value_counts(normalize=True).max() + 0.05
    )


def test_age_prediction_does_not_use_members_own_label(spark, data):
    unlabelled_members = [member(n, rango_edad=None) for n in range(2, 30)]
    folder = data(crm_miembros=[member(1, rango_edad="+60"), *unlabelled_members])
    own_prediction, *other_predictions = values(
        queries.age_range_model(spark, folder), "rango_previsto"
    )
    assert own_prediction == "No informado"
    assert "+60" in other_predictions and set(other_predictions) <= {
        "+60",
        "No informado",
    }


@pytest.mark.parametrize(
    ("query", "last_day", "prediction"),
    [
        (queries.churn_scores, "2025-03-17", "probabilidad"),
        (queries.article_recommendations, "2025-03-17", "art_id"),
        (queries.demand_forecast, "2025-06-01", "unidades_previstas"),
    ],
)
def test_sales_after_cutoff_do_not_leak(
    spark, data, awkward, awkward_tables, query, last_day, prediction
):
    truncated_result = query(
        spark, data(**without_sales_after(awkward_tables, last_day))
    )
    assert values(truncated_result, prediction) == pytest.approx(
        values(query(spark, awkward), prediction)
    )


def test_returns_after_cutoff_do_not_leak(spark, data, awkward, awkward_tables):
    returns = awkward_tables["post_devoluciones"]
    returns_before_cutoff = [
        row for row in returns if (row["fec_devolucion"] or "").strip() < "2025-03-01"
    ]
    folder = data(**awkward_tables | {"post_devoluciones": returns_before_cutoff})
    truncated_result = queries.return_risk_scores(spark, folder)
    full_result = queries.return_risk_scores(spark, awkward)
    assert values(truncated_result, "probabilidad") == pytest.approx(
        values(full_result, "probabilidad")
    )


def test_demand_smoothing_matches_hand_computed_values(spark, data):
    units_by_date = {
        date(2024, 6, 4): "10",
        date(2024, 6, 5): "0",
        date(2024, 6, 6): "20",
    }
    sales = [
        sale(day.day, fec_trans=str(day), qty_vendida=units)
        for day, units in units_by_date.items()
    ]
    (actual,) = queries.demand_smoothing(spark, data(trans_ventas=sales)).collect()
    assert actual[2:] == pytest.approx((2, 11, 3.8, 11 / 3.8))


def test_elasticity_uses_within_article_price_variation(spark, data):
    observations = [
        (1, "1", "16"),
        (1, "2", "4"),
        (2, "100", "400"),
        (2, "200", "100"),
        (3, "5", "1"),
    ]
    folder = data(
        mstr_articulos=[article(1), article(2), article(3, id_categ_n1="Fijo")],
        trans_ventas=[
            sale(n, art_id=art_id, precio_unitario_venta=price, qty_vendida=units)
            for n, (art_id, price, units) in enumerate(observations)
        ],
    )
    slopes = values(queries.price_elasticity(spark, folder), "elasticidad")
    assert slopes == [pytest.approx(-2), None]


def test_long_purchase_history_yields_same_association_rules_as_short_history(spark):
    purchases = [
        (member_id, art_id) for member_id in (1, 2) for art_id in range(3_000)
    ] + [(3, 1_500)]
    rows = [
        (n, member_id, art_id, date(2025, 1, 1))
        for n, (member_id, art_id) in enumerate(purchases)
    ]
    history = create_local_dataframe(
        spark, rows, "id_trans int, id_miembro int, art_id int, fec_trans date"
    )
    assert values(recommend(history, n=2), "id_miembro", "art_id") == [
        (3, 1_499),
        (3, 1_501),
    ]
