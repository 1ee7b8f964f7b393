"""The Gold dimensions: products, stores and customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.config import ANONYMOUS_MEMBER_ID
from trastienda.functions.amounts import exact_multiply
from trastienda.functions.labels import recode
from trastienda.functions.text import pseudonym
from trastienda.layers.silver import NOT_PROVIDED
from trastienda.operators.frames import create_local_dataframe
from trastienda.sources import schemas

CATEGORY_LEVELS = ["categoria_n1", "categoria_n2", "categoria_n3"]

# Estimated margin, as a share of the list price, by top-level category.
CATEGORY_MARGINS = {
    "Alimentos y bebidas": 0.18,
    "Cuidado personal e higiene": 0.25,
    "Hogar y limpieza": 0.22,
    "Electronica y tecnologia": 0.15,
    "Ropa y calzado basico": 0.35,
    "Bebes y maternidad": 0.20,
}
DEFAULT_MARGIN = 0.20


def select_gold_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the columns of the given Gold table in schema order."""
    return df.selectExpr(*schemas.column_names(schemas.GOLD[table_name]))


def join_dimension(
    facts: DataFrame, dimension: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Left join `attributes` from `dimension` on its first column; unmatched rows get nulls."""
    join_key = dimension.columns[0]
    return facts.join(dimension.select(join_key, *attributes), join_key, "left")


def catalogue(articles: DataFrame) -> DataFrame:
    """Rename the category columns and add each article's estimated margin based on its category."""
    column_renames = {
        f"id_categ_n{level}": name for level, name in enumerate(CATEGORY_LEVELS, 1)
    }
    return (
        articles.withColumnsRenamed(column_renames)
        .withColumn(
            "margen_estimado_pct",
            recode("categoria_n1", CATEGORY_MARGINS, DEFAULT_MARGIN),
        )
        .withColumn(
            "margen_estimado_valor",
            exact_multiply("precio_lista", "margen_estimado_pct"),
        )
    )


def build_product_dimension(articles: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Enrich the product catalogue with supplier attributes, left null for unknown suppliers."""
    products = join_dimension(
        catalogue(articles),
        suppliers,
        F.col("razon_social").alias("proveedor"),
        "pais_origen",
        "tiempo_repo_dias",
        "calificacion_calidad",
    )
    return select_gold_columns(products, "dim_productos")


def build_store_dimension(stores: DataFrame) -> DataFrame:
    """Return all stores, including inactive ones. All attributes are already derived in Silver."""
    return select_gold_columns(stores, "dim_tiendas")


def build_customer_dimension(members: DataFrame) -> DataFrame:
    """Return all members plus the anonymous customer, each with a hashed ID for analyst use."""
    anonymous_customer = create_local_dataframe(
        members.sparkSession,
        [
            (
                ANONYMOUS_MEMBER_ID,
                None,
                NOT_PROVIDED,
                NOT_PROVIDED,
                NOT_PROVIDED,
                NOT_PROVIDED,
                True,
                None,
                0,
            )
        ],
        schemas.SILVER["crm_miembros"],
    )
    customers = exclude_anonymous(members).unionByName(anonymous_customer)
    return select_gold_columns(
        customers.withColumn("id_miembro_hash", pseudonym("id_miembro")), "dim_clientes"
    )


def exclude_anonymous(df: DataFrame) -> DataFrame:
    """Filter out rows whose member ID is anonymous or null."""
    return df.filter(F.col("id_miembro") != ANONYMOUS_MEMBER_ID)
