"""Gold fact tables for sales, inventory and returns."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.config import BusinessRules
from trastienda.functions.amounts import (
    exact_sum,
    exact_subtract,
    safe_ratio,
    exact_multiply,
)
from trastienda.layers.dimensions import (
    CATEGORY_LEVELS,
    select_gold_columns,
    join_dimension,
)
from trastienda.operators.copies import collapse_duplicates, replicate_rows
from trastienda.operators.frames import materialise, scalar_aggregate, union_all
from trastienda.operators.joins import filter_matched, skew_aware_join

# Stock and demand are both measured at the article-store grain.
ARTICLE_STORE_KEYS = ["art_id", "id_tienda"]


def filter_matched_sales(
    sales: DataFrame, articles: DataFrame, stores: DataFrame
) -> DataFrame:
    """Keep sales that have a matching article and store."""
    return filter_matched(
        filter_matched(sales, stores, "id_tienda"), articles, "art_id"
    )


def build_sales_fact(
    sales: DataFrame, articles: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build the fact from sales with a known article and store. Silver has resolved member ids."""
    return select_gold_columns(
        filter_matched_sales(sales, articles, stores), "fact_ventas"
    )


def deduplicate_sales(sales: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per sale with its id, `columns` and its row count in `copies`.

    Rows that share an id are exact duplicates, so counting the result counts distinct sales,
    with a much narrower shuffle than `count_distinct` needs alongside other aggregates.
    """
    return collapse_duplicates(sales.select("id_trans", *columns), "id_trans")


def recent_units(sales: DataFrame, rules: BusinessRules) -> DataFrame:
    """Sum units sold per article and store over the window ending on the latest sale date."""
    window_start = F.date_sub(F.max("fec_trans"), rules.consumption_window_days - 1)
    recent = sales.filter(F.col("fec_trans") >= scalar_aggregate(sales, window_start))
    return recent.groupBy(*ARTICLE_STORE_KEYS).agg(
        exact_sum("qty_vendida").alias("recent_units")
    )


def compute_average_consumption(sales: DataFrame, rules: BusinessRules) -> DataFrame:
    """Compute recent average daily units per article and store, including days without sales."""
    daily_avg = F.col("recent_units") / rules.consumption_window_days
    return recent_units(sales, rules).select(
        *ARTICLE_STORE_KEYS, daily_avg.alias("promedio_consumo_14dias")
    )


def with_stock_coverage(stock: DataFrame, rules: BusinessRules) -> DataFrame:
    """Replace `recent_units` with average consumption, days of cover and a stock-out alert.

    Coverage is infinite for stock with no recent sales. The alert cross-multiplies instead of
    dividing, so coverage exactly at the threshold never triggers it.
    """
    units = F.col("recent_units")
    window_days = rules.consumption_window_days
    has_sales = F.coalesce(units > 0, F.lit(False))
    cross_products = {
        "held": exact_multiply("stock_fisico", window_days),
        "needed": exact_multiply(units, rules.stock_break_threshold_days),
    }
    coverage = {
        "promedio_consumo_14dias": F.coalesce(units / window_days, F.lit(0.0)),
        "cobertura_dias": F.when(has_sales, F.col("held") / units).otherwise(math.inf),
        "alerta_quiebre": has_sales & (F.col("held") < F.col("needed")),
    }
    return (
        stock.withColumns(cross_products)
        .withColumns(coverage)
        .drop("recent_units", *cross_products)
    )


def build_inventory_fact(
    stock: DataFrame, sales: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Compare each stock snapshot with the current consumption of its article and store.

    Consumption for the article-store pairs in `stock` is materialised first, so Spark knows its
    size and shuffles the snapshots only if it is too large to broadcast.
    """
    stock_keys = stock.select(*ARTICLE_STORE_KEYS).distinct()
    consumption = materialise(
        recent_units(sales, rules).join(stock_keys, ARTICLE_STORE_KEYS, "left_semi")
    )
    coverage = with_stock_coverage(
        skew_aware_join(stock, consumption, ARTICLE_STORE_KEYS), rules
    )
    min_stock_diff = exact_subtract("stock_fisico", "stock_minimo_config")
    return select_gold_columns(
        coverage.withColumn("diferencia_stock_minimo", min_stock_diff),
        "fact_inventario",
    )


def with_original_sale(
    returns: DataFrame, sales: DataFrame, *columns: Column | str
) -> DataFrame:
    """Add the original sale's `columns` and `sale_copies` to each return, or nulls if unmatched.

    Sales are first semi-joined to the returned ids, which avoids a shuffle if those ids can be
    broadcast. Only that subset is deduplicated, so duplicate sales do not fan out the returns.
    """
    join_key = "id_trans_origen"
    returned_ids = materialise(returns.select(join_key).distinct())
    returned = sales.select(F.col("id_trans").alias(join_key), *columns).join(
        returned_ids, join_key, "left_semi"
    )
    original_sales = collapse_duplicates(returned, join_key).withColumnRenamed(
        "copies", "sale_copies"
    )
    return skew_aware_join(returns, original_sales, [join_key])


def compute_return_rates(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Divide units returned (in any status) by units sold for every article with sales."""
    return _compute_return_rates(with_sale_copies(returns, sales), sales)


def build_returns_fact(
    returns: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich each return with its original sale, categories and article return rate.

    A return whose sale is duplicated in the source appears once per copy of that sale.
    """
    sale_columns = ["precio_unitario_venta", "vr_venta_neto", "canal_venta"]
    joined = materialise(with_sale_copies(returns, sales, *sale_columns))
    rates = _compute_return_rates(joined, sales).select(
        "art_id", "tasa_devolucion_articulo"
    )
    enriched = join_dimension(replicate_rows(joined), products, *CATEGORY_LEVELS)
    return select_gold_columns(
        skew_aware_join(enriched, rates, ["art_id"]), "fact_devoluciones"
    )


def with_sale_copies(returns: DataFrame, sales: DataFrame, *columns: str) -> DataFrame:
    """Weight each return by its sale's `copies` (1 if unmatched), as duplicates count as sold."""
    joined = with_original_sale(returns, sales, *columns)
    return joined.withColumn("copies", F.coalesce("sale_copies", F.lit(1)))


def _compute_return_rates(returns: DataFrame, sales: DataFrame) -> DataFrame:
    movements = union_all(
        [
            sales.select("art_id", "qty_vendida", F.lit(True).alias("was_sold")),
            returns.select("art_id", "qty_devuelta", "copies"),
        ]
    )
    units = movements.groupBy("art_id").agg(
        F.bool_or("was_sold").alias("was_sold"),
        exact_sum("qty_vendida").alias("unidades_vendidas"),
        exact_sum("qty_devuelta", weight="copies").alias("unidades_devueltas"),
    )
    rate = safe_ratio("unidades_devueltas", "unidades_vendidas")
    return (
        units.filter("was_sold")
        .drop("was_sold")
        .withColumn("tasa_devolucion_articulo", rate)
    )
