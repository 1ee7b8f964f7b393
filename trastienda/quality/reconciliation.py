"""Reconcile sales across layers, and returns against their original sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.amounts import exact_sum, combine_amount_parts, split_amount
from trastienda.functions.dates import month_start
from trastienda.functions.labels import first_match
from trastienda.layers.dimensions import join_dimension
from trastienda.layers.facts import with_original_sale
from trastienda.operators.ordered import sort_into_slices, with_running_sums


def reconcile_layers(
    silver_sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate monthly row counts and revenue by outcome: in the daily KPI, or a drop reason.

    The sales fact drops unknown articles and stores; the KPI drops sales with a null grouping key.
    """
    sales = join_dimension(
        silver_sales, products, "categoria_n1", F.lit(True).alias("is_article")
    )
    sales = join_dimension(sales, stores, "id_pais", F.lit(True).alias("is_store"))
    drop_conditions = {
        "unknown_article": F.isnull("is_article"),
        "unknown_store": F.isnull("is_store"),
        "no_date": F.isnull("fec_trans"),
        "no_country": F.isnull("id_pais"),
        "no_channel": F.isnull("canal_venta"),
        "no_category": F.isnull("categoria_n1"),
    }
    return sales.groupBy(
        month_start("fec_trans").alias("mes"),
        first_match(drop_conditions, "in_kpi").alias("outcome"),
    ).agg(
        F.count("*").alias("row_count"),
        exact_sum("vr_venta_neto").alias("ventas_netas"),
    )


def audit_returns(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Validate each return against its original sale and that sale's cumulative returned units."""
    sale_columns = [F.col("art_id").alias("sold_article"), "fec_trans", "qty_vendida"]
    has_sale = F.isnotnull("sale_copies")
    days_since_sale = F.datediff("fec_devolucion", "fec_trans").cast("bigint")
    anomaly_conditions = {
        "no_sale": ~has_sale,
        "other_article": ~F.col("art_id").eqNullSafe(F.col("sold_article")),
        "no_date": days_since_sale.isNull(),
        "before_sale": days_since_sale < 0,
        "too_many_units": F.col("units_back") > F.col("qty_vendida"),
    }
    return with_original_sale(
        _with_cumulative_returned_units(returns), sales, *sale_columns
    ).select(
        "id_devolucion",
        "id_trans_origen",
        days_since_sale.alias("dias_desde_venta"),
        F.when(has_sale, F.col("units_back")).alias("devuelto_acumulado"),
        first_match(anomaly_conditions, "ok").alias("finding"),
    )


def _with_cumulative_returned_units(returns: DataFrame) -> DataFrame:
    """Deduplicate returns and add `units_back`, a running total per sale; rejections count as 0."""
    sort_keys = ["id_trans_origen", "id_devolucion"]
    units = F.when(F.col("estado_devolucion") == "rejected", 0.0).otherwise(
        F.col("qty_devuelta")
    )
    deduplicated = returns.select(
        *sort_keys, "art_id", "fec_devolucion", units.alias("units")
    ).distinct()
    millionths, remainder = split_amount("units")
    running_totals = with_running_sums(
        sort_into_slices(deduplicated, sort_keys),
        ["id_trans_origen"],
        millionths=millionths,
        rest=remainder,
    )
    return running_totals.withColumn(
        "units_back", combine_amount_parts("millionths", "rest")
    )
