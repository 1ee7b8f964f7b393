"""Sales reports by geography, category, channel, day and article."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.config import ANONYMOUS_MEMBER_ID, TRADING_PERIOD, Period
from trastienda.functions.amounts import (
    exact_sum,
    exact_sum_over,
    safe_ratio,
    exact_multiply,
    to_cents,
)
from trastienda.functions.dates import explode_period, month_start, is_in_period
from trastienda.functions.labels import first_match, recode
from trastienda.layers.dimensions import CATEGORY_LEVELS, join_dimension
from trastienda.layers.facts import deduplicate_sales
from trastienda.operators.frames import scalar_aggregate, union_all
from trastienda.operators.ordered import sort_into_slices, with_running_sums

# Payment types that are pivoted into their own columns.
PAYMENT_TYPES = ["cash", "credit_card", "debit_card", "digital_wallet"]

# Geographic level names, keyed by the number of rolled-up columns.
GEO_LEVELS = {0: "tienda", 1: "ciudad", 2: "pais", 3: "total"}

# An article qualifies for a class if higher-ranked articles total less than this percentage of sales.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def with_month(sales: DataFrame) -> DataFrame:
    """Drop sales with a null date and add the first day of the month as `mes`."""
    return sales.filter("fec_trans IS NOT NULL").withColumn(
        "mes", month_start("fec_trans")
    )


def geo_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up monthly sales and exact distinct customers by store, city, country and chain.

    A rollup replicates each input row for every level, so sales are pre-aggregated by month,
    store and member.
    """
    geo_cols = ["id_pais", "id_ciudad", "id_tienda"]
    member_totals = (
        deduplicate_sales(
            with_month(sales), "mes", "id_tienda", "id_miembro", "vr_venta_neto"
        )
        .groupBy("mes", "id_tienda", "id_miembro")
        .agg(
            exact_sum("vr_venta_neto", weight="copies").alias("net"),
            F.count("*").alias("sales"),
        )
    )
    grouping_sets = [["mes", *geo_cols[:depth]] for depth in range(len(geo_cols) + 1)]
    return (
        join_dimension(member_totals, stores, "id_pais", "id_ciudad")
        .groupingSets(grouping_sets, "mes", *geo_cols)
        .agg(
            recode(F.bit_count(F.grouping_id()), GEO_LEVELS).alias("nivel"),
            exact_sum("net").alias("ventas_netas"),
            F.sum("sales").alias("transacciones"),
            F.count_distinct(F.nullif("id_miembro", F.lit(ANONYMOUS_MEMBER_ID))).alias(
                "clientes"
            ),
        )
        .select("mes", "nivel", *geo_cols, "ventas_netas", "transacciones", "clientes")
    )


def category_margin_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales, discounts and estimated margin by category, with the share of parent sales."""
    article_totals = sales.groupBy("art_id").agg(
        exact_sum("vr_venta_neto").alias("net"),
        exact_sum("descuento_aplicado").alias("discount"),
    )
    category_totals = (
        article_totals.join(
            products.select("art_id", *CATEGORY_LEVELS, "margen_estimado_pct"), "art_id"
        )
        .rollup(*CATEGORY_LEVELS)
        .agg(
            (len(CATEGORY_LEVELS) - F.bit_count(F.grouping_id())).alias("nivel"),
            exact_sum("net").alias("ventas_netas"),
            exact_sum("discount").alias("descuento_total"),
            exact_sum(exact_multiply("net", "margen_estimado_pct")).alias(
                "margen_estimado"
            ),
            F.count("*").alias("articulos"),
        )
    )
    level = F.col("nivel")
    parent_keys = [
        F.when(level > depth, F.col(name))
        for depth, name in enumerate(CATEGORY_LEVELS, 1)
    ]
    parent_total = exact_sum_over(
        "ventas_netas", Window.partitionBy(level, *parent_keys)
    )
    share = F.when(level == 0, 1.0).otherwise(safe_ratio("ventas_netas", parent_total))
    return category_totals.select(
        level, *category_totals.drop("nivel").columns, share.alias("participacion")
    )


def channel_payment_mix(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Pivot monthly sales per country and channel by payment type, with the share discounted."""
    group_keys = ["mes", "id_pais", "canal_venta"]
    payment_type = F.col("tipo_pago")
    net = F.col("net")
    payment_conditions = {name: payment_type == name for name in PAYMENT_TYPES}
    payment_conditions["other_payment"] = payment_type.isNull() | ~payment_type.isin(
        PAYMENT_TYPES
    )
    payment_totals = (
        join_dimension(with_month(sales), stores, "id_pais")
        .groupBy(*group_keys, payment_type)
        .agg(
            exact_sum("vr_venta_neto").alias("net"),
            F.count("*").alias("sales"),
            F.count_if("ind_venta_descuento").alias("discounted"),
        )
    )
    return payment_totals.groupBy(*group_keys).agg(
        exact_sum(net).alias("ventas_netas"),
        *(
            exact_sum(F.when(condition, net)).alias(name)
            for name, condition in payment_conditions.items()
        ),
        (F.sum("discounted") / F.sum("sales")).alias("cuota_con_descuento"),
    )


def store_trend(
    sales: DataFrame, stores: DataFrame, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Return store sales for every day of `period`, with moving averages and month-to-date totals."""
    calendar = stores.select("id_tienda", explode_period(period).alias("fec_trans"))
    period_sales = sales.filter(is_in_period("fec_trans", period)).select(
        *calendar.columns, "vr_venta_neto"
    )
    daily_sales = (
        union_all([period_sales, calendar])
        .groupBy("id_tienda", F.col("fec_trans").alias("fecha"))
        .agg(exact_sum("vr_venta_neto").alias("ventas_netas"))
    )
    store_window = Window.partitionBy("id_tienda").orderBy("fecha")
    trailing_windows = {
        f"media_{days}d": store_window.rowsBetween(1 - days, 0) for days in (7, 28)
    }
    moving_averages = {
        name: exact_sum_over("ventas_netas", window) / F.count("*").over(window)
        for name, window in trailing_windows.items()
    }
    month_to_date_window = Window.partitionBy(
        "id_tienda", month_start("fecha")
    ).orderBy("fecha")
    return daily_sales.withColumns(moving_averages).withColumn(
        "acumulado_mes", exact_sum_over("ventas_netas", month_to_date_window)
    )


def abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank the whole catalogue by net sales and assign ABC classes by cumulative share."""
    article_totals = sales.groupBy("art_id").agg(
        to_cents(exact_sum("vr_venta_neto")).alias("ventas_netas")
    )
    articles = (
        products.select("art_id")
        .join(article_totals, "art_id", "left")
        .fillna(0.0, "ventas_netas")
    )
    sorted_articles = sort_into_slices(articles, [F.desc("ventas_netas"), "art_id"])
    cents = F.rint(F.col("ventas_netas") * 100)
    ranked = with_running_sums(
        sorted_articles, [], ranking=F.lit(1), cents_so_far=cents
    ).withColumn("total", scalar_aggregate(sorted_articles, F.sum(cents)))
    preceding_cents = F.col("cents_so_far") - cents
    class_conditions = {
        name: preceding_cents * 100 < F.col("total") * pct
        for name, pct in ABC_THRESHOLDS.items()
    }
    return ranked.select(
        "art_id",
        "ventas_netas",
        "ranking",
        safe_ratio("cents_so_far", "total").alias("cuota_acumulada"),
        first_match(class_conditions, "C").alias("clase"),
    )
