"""Inventory marts: replenishment, stock coverage, stockouts and valuation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.config import BusinessRules
from trastienda.functions.amounts import (
    exact_sum,
    exact_sum_over,
    exact_subtract,
    exact_add,
    exact_multiply,
)
from trastienda.functions.dates import calendar_day_window, explode_dates
from trastienda.layers.facts import (
    ARTICLE_STORE_KEYS,
    recent_units,
    with_stock_coverage,
)
from trastienda.operators.copies import get_latest_records
from trastienda.operators.frames import filter_without_pushdown, union_all
from trastienda.operators.joins import skew_aware_join

SHELF_DAY_KEY = [*ARTICLE_STORE_KEYS, "fec_snapshot"]


def get_daily_snapshots(stock: DataFrame) -> DataFrame:
    """Return the stock on hand per article, store and snapshot date, using each day's last snapshot."""
    on_hand = F.max_by("stock_fisico", "id_snapshot").alias("stock_fisico")
    return stock.dropna(subset=SHELF_DAY_KEY).groupBy(*SHELF_DAY_KEY).agg(on_hand)


def get_latest_snapshots(stock: DataFrame) -> DataFrame:
    """Return the latest dated snapshot for each article and store, regardless of its age."""
    return get_latest_records(
        stock.dropna(subset=SHELF_DAY_KEY),
        ARTICLE_STORE_KEYS,
        ["fec_snapshot", "id_snapshot"],
    )


def plan_replenishment(
    stock: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    rules: BusinessRules,
) -> DataFrame:
    """Plan orders up to maximum stock where stock will fall below its minimum within the lead time."""
    # Scale both sides by the window length to avoid rounding errors from division in the comparison.
    window_days = rules.consumption_window_days
    zero = F.lit(0.0)
    planning_columns = {
        "demand": exact_multiply(
            F.greatest("recent_units", zero), F.greatest("tiempo_repo_dias", zero)
        ),
        "headroom": exact_multiply("above_minimum", window_days),
        "cantidad_pedido": exact_subtract("stock_maximo_config", "disponible"),
    }
    stock_positions = (
        get_latest_snapshots(stock)
        .join(recent_units(sales, rules), ARTICLE_STORE_KEYS, "left")
        .join(stores, "id_tienda", "left_semi")
        .join(products.select("art_id", "id_proveedor", "tiempo_repo_dias"), "art_id")
        .withColumn("supply", exact_add("stock_fisico", "stock_transito"))
        .withColumn("disponible", exact_subtract("supply", "stock_reservado"))
        .withColumn(
            "above_minimum", exact_subtract("disponible", "stock_minimo_config")
        )
        .withColumns(planning_columns)
    )
    return filter_without_pushdown(
        stock_positions, F.expr("headroom < demand AND cantidad_pedido > 0")
    ).select(
        *ARTICLE_STORE_KEYS,
        "id_proveedor",
        "fec_snapshot",
        "disponible",
        (F.col("demand") / window_days).alias("demanda_plazo"),
        "cantidad_pedido",
    )


def alerts_by_zone(
    inventory: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate stockout alerts in the latest snapshots by distribution zone and category.

    `venta_diaria_en_riesgo` is the daily revenue of the flagged article-store pairs at list price.
    """
    has_alert = F.col("alerta_quiebre")
    daily_consumption = F.col("promedio_consumo_14dias")
    snapshots = inventory.select(
        *SHELF_DAY_KEY, "id_snapshot", "stock_fisico", daily_consumption, has_alert
    )
    return (
        get_latest_snapshots(snapshots)
        .join(stores.select("id_tienda", "zona_distribucion_asignada"), "id_tienda")
        .join(products.select("art_id", "categoria_n1", "precio_lista"), "art_id")
        .groupBy("zona_distribucion_asignada", "categoria_n1")
        .agg(
            F.count("*").alias("posiciones"),
            F.count_if(has_alert).alias("alertas"),
            F.count_if(has_alert & (F.col("stock_fisico") == 0)).alias("agotadas"),
            exact_sum(
                F.when(has_alert, daily_consumption * F.col("precio_lista"))
            ).alias("venta_diaria_en_riesgo"),
        )
    )


def coverage_as_of(
    stock: DataFrame, sales: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Compute each snapshot's stock coverage and alert from the sales window ending on its date.

    Snapshots and sales are unioned into a daily timeline per article and store to avoid a range join.
    """
    snapshots = stock.select("id_snapshot", *SHELF_DAY_KEY, "stock_fisico").distinct()
    snapshot_events = stock.select(*SHELF_DAY_KEY, F.lit(True).alias("counted"))
    sale_events = sales.select(
        *ARTICLE_STORE_KEYS, F.col("fec_trans").alias("fec_snapshot"), "qty_vendida"
    )
    window_days = rules.consumption_window_days
    window = calendar_day_window(ARTICLE_STORE_KEYS, "fec_snapshot").rangeBetween(
        1 - window_days, 0
    )
    timeline = (
        union_all([snapshot_events, sale_events])
        .dropna(subset=SHELF_DAY_KEY)
        .groupBy(*SHELF_DAY_KEY)
        .agg(
            F.bool_or("counted").alias("counted"),
            exact_sum("qty_vendida").alias("units"),
        )
        .withColumn("recent_units", exact_sum_over("units", window))
    )
    consumption = timeline.filter("counted AND recent_units <> 0").select(
        *SHELF_DAY_KEY, "recent_units"
    )
    enriched = skew_aware_join(snapshots, consumption, SHELF_DAY_KEY).select(
        *snapshots.columns, "recent_units"
    )
    return with_stock_coverage(enriched, rules)


def stockout_episodes(stock: DataFrame) -> DataFrame:
    """Group consecutive zero-stock snapshots into episodes, with the date a restock was first seen."""
    snapshot_date = F.col("fec_snapshot")
    reverse_window = Window.partitionBy(*ARTICLE_STORE_KEYS).orderBy(
        snapshot_date.desc()
    )
    restock_date = F.min(F.when(F.col("stock_fisico") > 0, snapshot_date)).over(
        reverse_window
    )
    end_date = F.coalesce("repuesto", F.date_add("ultimo_cero", 1))
    return (
        get_daily_snapshots(stock)
        .withColumn("repuesto", restock_date)
        .filter("stock_fisico = 0")
        .groupBy(*ARTICLE_STORE_KEYS, "repuesto")
        .agg(
            F.min(snapshot_date).alias("inicio"),
            F.max(snapshot_date).alias("ultimo_cero"),
            F.count("*").alias("conteos"),
        )
        .select(*ARTICLE_STORE_KEYS, "inicio", "ultimo_cero", "repuesto", "conteos")
        .withColumn("dias", F.datediff(end_date, "inicio").cast("bigint"))
    )


def stock_value(
    stock: DataFrame, products: DataFrame, stores: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Value stock by store and category, using the latest snapshots as of each cutoff date."""
    snapshot_window = Window.partitionBy(*ARTICLE_STORE_KEYS).orderBy("fec_snapshot")
    return (
        get_daily_snapshots(stock)
        .withColumn("next_count", F.lead("fec_snapshot").over(snapshot_window))
        .withColumn("corte", explode_dates(sorted(set(cutoffs))))
        .filter("fec_snapshot <= corte AND (next_count IS NULL OR next_count > corte)")
        .join(stores, "id_tienda", "left_semi")
        .join(products.select("art_id", "categoria_n1", "precio_lista"), "art_id")
        .groupBy("corte", "id_tienda", "categoria_n1")
        .agg(
            F.count("*").alias("articulos"),
            F.count_if(F.col("stock_fisico") == 0).alias("agotados"),
            exact_sum("stock_fisico").alias("unidades"),
            exact_sum(exact_multiply("stock_fisico", "precio_lista")).alias(
                "valor_lista"
            ),
        )
    )
