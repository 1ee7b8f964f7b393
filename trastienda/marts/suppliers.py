"""Supplier performance marts: sales, return rates, stockout alerts and lead times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.amounts import exact_sum, safe_ratio
from trastienda.layers.facts import with_sale_copies


def build_scorecard(
    suppliers: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    returns: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Build one scorecard row per supplier, pre-aggregating facts by article to avoid join fan-out."""
    article_sales = sales.groupBy("art_id").agg(
        exact_sum("vr_venta_neto").alias("ventas_netas"),
        exact_sum("qty_vendida").alias("unidades_vendidas"),
    )
    returned_units = exact_sum("qty_devuelta", weight="copies").alias(
        "unidades_devueltas"
    )
    article_returns = (
        with_sale_copies(returns, sales).groupBy("art_id").agg(returned_units)
    )
    article_alerts = inventory.groupBy("art_id").agg(
        F.count("*").alias("conteos"), F.count_if("alerta_quiebre").alias("alertas")
    )
    amount_columns = ["ventas_netas", "unidades_vendidas", "unidades_devueltas"]
    count_columns = ["conteos", "alertas"]
    supplier_totals = (
        products.select("art_id", "id_proveedor")
        .join(article_sales.join(article_returns, "art_id", "left"), "art_id", "left")
        .join(article_alerts, "art_id", "left")
        .groupBy("id_proveedor")
        .agg(
            F.count("*").alias("articulos"),
            *(exact_sum(name).alias(name) for name in amount_columns),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )
    return (
        suppliers.join(supplier_totals, "id_proveedor", "left")
        .fillna(0, ["articulos", *amount_columns, *count_columns])
        .select(
            "id_proveedor",
            "calificacion_calidad",
            "articulos",
            *amount_columns,
            safe_ratio("unidades_devueltas", "unidades_vendidas").alias(
                "tasa_devolucion"
            ),
            *count_columns,
        )
    )


def compute_lead_times(
    suppliers: DataFrame, products: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Compare each supplier's actual lead times with its stated lead time.

    The 90th percentile is exact, computed from a per-supplier histogram of lead times in days.
    """
    actual_days = F.col("days")
    count = F.col("count")
    stated_days = F.col("tiempo_repo_dias")
    window = Window.partitionBy("id_proveedor")
    reaches_p90 = 10 * F.sum(count).over(window.orderBy(actual_days)) >= 9 * F.sum(
        count
    ).over(window)
    histogram = (
        receipts.withColumn(
            "days", F.datediff("fec_recepcion", "fec_pedido").cast("bigint")
        )
        .filter("qty_recibida > 0 AND days >= 0")
        .join(products.select("art_id", "id_proveedor"), "art_id")
        .groupBy("id_proveedor", actual_days)
        .count()
        .withColumn("in_last_tenth", reaches_p90)
    )
    on_time_rate = F.sum(
        F.when(actual_days <= stated_days, count).otherwise(0)
    ) / F.sum(count)
    return (
        suppliers.join(histogram, "id_proveedor", "left")
        .groupBy("id_proveedor", stated_days)
        .agg(
            F.zeroifnull(F.sum(count)).alias("entregas"),
            (F.sum(actual_days * count) / F.sum(count)).alias("plazo_medio"),
            F.min(F.when(F.col("in_last_tenth"), actual_days)).alias("plazo_p90"),
            F.when(stated_days > 0, on_time_rate).alias("cuota_a_tiempo"),
        )
    )
