"""Gold KPI tables for daily sales and best-selling articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.config import BusinessRules
from trastienda.functions.amounts import exact_sum, exact_subtract, safe_ratio, to_cents
from trastienda.functions.dates import calendar_day_window
from trastienda.layers.dimensions import select_gold_columns
from trastienda.layers.facts import deduplicate_sales
from trastienda.operators.frames import materialise, union_all
from trastienda.operators.ordered import top_n_per_group

SERIES_KEYS = ["id_pais", "canal_venta", "categoria_n1"]
KPI_KEYS = ["fec_trans", *SERIES_KEYS]
COMPARISON_DAYS = 7

# Sales columns required by the daily KPI, in addition to the transaction id.
SALE_COLUMNS = [
    "id_tienda",
    "art_id",
    "fec_trans",
    "canal_venta",
    "qty_vendida",
    "descuento_aplicado",
    "venta_bruta",
    "vr_venta_neto",
]


def build_daily_sales_kpi(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by day, country, channel and category, with week-over-week change.

    Sales with a null grouping key or an unknown store or article are excluded.
    """
    adjusted_sales = union_all(
        [
            with_transaction_count(sales.select(*SALE_COLUMNS)),
            _duplicate_count_adjustments(sales),
        ]
    )
    return with_week_over_week(compute_daily_totals(adjusted_sales, stores, products))


def with_transaction_count(sales: DataFrame) -> DataFrame:
    """Add a `transacciones` count of 1 to each row."""
    return sales.withColumn("transacciones", F.lit(1).cast("bigint"))


def _duplicate_count_adjustments(sales: DataFrame) -> DataFrame:
    """Return negative `transacciones` to offset duplicate sales. Detection shuffles only ids."""
    duplicate_ids = materialise(
        sales.groupBy("id_trans").count().filter("count > 1").drop("count")
    )
    dimension_keys = ["id_tienda", "art_id", "fec_trans", "canal_venta"]
    duplicate_counts = deduplicate_sales(
        sales.join(duplicate_ids, "id_trans", "left_semi"), *dimension_keys
    )
    return duplicate_counts.select(
        *dimension_keys, (1 - F.col("copies")).alias("transacciones")
    )


def compute_daily_totals(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the single-day metrics. All sums are partially aggregated before the shuffle."""
    return (
        with_country_and_category(sales, stores, products)
        .dropna(subset=KPI_KEYS)
        .groupBy(*KPI_KEYS)
        .agg(
            exact_sum("vr_venta_neto").alias("ventas_netas"),
            exact_sum("qty_vendida").alias("unidades_vendidas"),
            F.sum("transacciones").alias("transacciones"),
            exact_sum("descuento_aplicado").alias("descuento_total"),
            exact_sum("venta_bruta").alias("venta_bruta"),
        )
        .withColumn("ticket_promedio", safe_ratio("ventas_netas", "transacciones"))
        .withColumn(
            "tasa_descuento_promedio", safe_ratio("descuento_total", "venta_bruta")
        )
    )


def with_week_over_week(daily_totals: DataFrame) -> DataFrame:
    """Add week-over-week net sales change, using a range frame because a series can have gaps."""
    lag_window = calendar_day_window(SERIES_KEYS, "fec_trans").rangeBetween(
        -COMPARISON_DAYS, -COMPARISON_DAYS
    )
    prior_week_col = "ventas_netas_semana_anterior"
    lagged = daily_totals.withColumn(
        prior_week_col, F.coalesce(F.max("ventas_netas").over(lag_window), F.lit(0.0))
    )
    change = safe_ratio(exact_subtract("ventas_netas", prior_week_col), prior_week_col)
    return lagged.withColumn("variacion_vs_semana_anterior", change)


def with_country_and_category(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add `id_pais` and `categoria_n1`, dropping sales with an unknown store or article."""
    sales_with_country = sales.join(stores.select("id_tienda", "id_pais"), "id_tienda")
    return sales_with_country.join(products.select("art_id", "categoria_n1"), "art_id")


def build_top_articles_kpi(
    sales: DataFrame, products: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Return the top articles by net sales in each category, breaking ties by lowest id.

    Unlike sums, distinct counts shuffle the sales rows, so they run only for the top articles.
    """
    totals = sales.groupBy("art_id").agg(
        exact_sum("vr_venta_neto").alias("ventas_netas"),
        exact_sum("qty_vendida").alias("unidades_vendidas"),
    )
    enriched = totals.join(
        products.select("art_id", "categoria_n1", "desc_art").dropna(), "art_id"
    )
    order_by = [to_cents("ventas_netas").desc(), "art_id"]
    top_n = rules.top_articles_per_category
    top_articles = materialise(
        top_n_per_group(
            enriched, ["categoria_n1"], order_by, top_n, "ranking_categoria"
        )
    )
    transactions = (
        sales.join(top_articles, "art_id", "left_semi")
        .groupBy("art_id")
        .agg(F.count_distinct("id_trans").alias("transacciones"))
    )
    kpi = select_gold_columns(
        top_articles.join(transactions, "art_id"), "kpi_top_articulos_categoria"
    )
    return kpi.orderBy("categoria_n1", "ranking_categoria")
