"""Return reasons, return rates and revenue net of refunds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.amounts import exact_sum, exact_subtract, safe_ratio
from trastienda.layers.dimensions import join_dimension
from trastienda.layers.facts import with_original_sale
from trastienda.marts.sales import with_month


def returns_by_reason(
    returns: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate returns by store, category and reason, with approved refunds and median delay.

    The exact median stores one count per distinct number of days, rather than every return.
    """
    distinct_returns = returns.drop("motivo_cod", "canal_devolucion").distinct()
    approved_refund = F.when(_is_approved(), F.col("vr_reembolso"))
    total_returns = F.sum(F.count("*")).over(
        Window.partitionBy("id_tienda", "categoria_n1")
    )
    return (
        join_dimension(
            with_original_sale(distinct_returns, sales, "fec_trans"),
            products,
            "categoria_n1",
        )
        .groupBy("id_tienda", "categoria_n1", "motivo_desc")
        .agg(
            F.count("*").alias("devoluciones"),
            exact_sum("qty_devuelta").alias("unidades"),
            exact_sum(approved_refund).alias("reembolso_aprobado"),
            (F.count("*") / total_returns).alias("cuota_motivo"),
            F.median(F.datediff("fec_devolucion", "fec_trans")).alias("mediana_dias"),
        )
    )


def rate_by_channel(
    sales: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute units sold, units returned and the return rate by category and sales channel.

    Unlike the rate in the returns fact table, this excludes duplicates and rejected returns.
    """
    non_rejected = returns.filter(~F.col("estado_devolucion").eqNullSafe("rejected"))
    sale_quantities = sales.select("id_trans", "art_id", "canal_venta", "qty_vendida")
    return (
        join_dimension(
            _with_return_totals(sale_quantities, non_rejected, "qty_devuelta"),
            products,
            "categoria_n1",
        )
        .groupBy("categoria_n1", "canal_venta")
        .agg(
            exact_sum("qty_vendida").alias("unidades_vendidas"),
            exact_sum("qty_devuelta").alias("unidades_devueltas"),
        )
        .withColumn(
            "tasa_devolucion", safe_ratio("unidades_devueltas", "unidades_vendidas")
        )
    )


def sales_after_refunds(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute monthly revenue by store and channel, net of approved refunds on those sales."""
    group_keys = ["mes", "id_tienda", "canal_venta"]
    sale_amounts = with_month(sales).select("id_trans", *group_keys, "vr_venta_neto")
    return (
        _with_return_totals(
            sale_amounts, returns.filter(_is_approved()), "vr_reembolso"
        )
        .groupBy(*group_keys)
        .agg(
            exact_sum("vr_venta_neto").alias("ventas_netas"),
            exact_sum("vr_reembolso").alias("reembolsos"),
            F.count("vr_reembolso").alias("ventas_devueltas"),
        )
        .withColumn("ingreso_neto", exact_subtract("ventas_netas", "reembolsos"))
    )


def _with_return_totals(
    sales: DataFrame, returns: DataFrame, amount_col: str
) -> DataFrame:
    """Deduplicate sales and add `amount_col` summed over their distinct returns (null if none)."""
    return_totals = (
        returns.select(
            "id_devolucion", F.col("id_trans_origen").alias("id_trans"), amount_col
        )
        .distinct()
        .groupBy("id_trans")
        .agg(exact_sum(amount_col).alias(amount_col))
    )
    # Deduplicate on the join key alone so that the join can reuse the partitioning.
    return sales.dropDuplicates(["id_trans"]).join(return_totals, "id_trans", "left")


def _is_approved() -> Column:
    return F.col("estado_devolucion") == "approved"
