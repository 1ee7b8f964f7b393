"""Audit the master tables and list data quality issues for their maintainers to fix."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.layers.dimensions import CATEGORY_MARGINS
from trastienda.layers.silver import OTHER_STORE_TYPE, OTHER_ZONE
from trastienda.operators.frames import union_all
from trastienda.operators.joins import skew_aware_join, flag_matched


def audit_masters(
    articles: DataFrame, suppliers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return one row for each issue in a Silver article or store that Gold would mask."""
    duplicate_barcodes = (
        articles.filter("cod_barra <> ''")
        .groupBy("cod_barra")
        .count()
        .filter("count > 1")
    )
    articles = skew_aware_join(articles, duplicate_barcodes, ["cod_barra"])
    articles = flag_matched(articles, suppliers, "id_proveedor", "has_supplier")
    category = F.col("id_categ_n1")
    article_checks = {
        "shared_barcode": F.isnotnull("count"),
        "unknown_supplier": ~F.col("has_supplier"),
        "no_margin_for_category": category.isNull() | ~category.isin(*CATEGORY_MARGINS),
        "no_list_price": F.col("precio_lista") <= 0,
    }
    store_checks = {
        "no_format": F.col("tipo_tienda") == OTHER_STORE_TYPE,
        "no_distribution_zone": F.col("zona_distribucion_asignada") == OTHER_ZONE,
    }
    return union_all(
        [
            _explode_findings("mstr_articulos", articles, "art_id", article_checks),
            _explode_findings("mstr_tiendas", stores, "id_tienda", store_checks),
        ]
    )


def _explode_findings(
    table_name: str, df: DataFrame, key: str, checks: Mapping[str, Column]
) -> DataFrame:
    findings = F.array(
        *(F.when(condition, label) for label, condition in checks.items())
    )
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("row_id"),
        F.explode(findings).alias("finding"),
    ).dropna(subset="finding")
