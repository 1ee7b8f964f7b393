"""Silver layer: cast types, clean text and standardise codes. Silver tables keep every row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.config import ANONYMOUS_MEMBER_ID
from trastienda.functions.amounts import exact_subtract, exact_multiply
from trastienda.functions.labels import first_match, recode
from trastienda.functions.parsing import (
    parse_day,
    parse_flag,
    parse_number,
    parse_quantity,
)
from trastienda.functions.text import clean_text, title_case
from trastienda.operators.copies import split_duplicate_candidates
from trastienda.operators.frames import scalar_aggregate
from trastienda.operators.joins import skew_aware_join, flag_matched
from trastienda.sources import schemas

# Default label for an attribute that a member did not provide.
NOT_PROVIDED = "No informado"

# Display names of the store formats.
STORE_TYPES = {
    "hypermarket": "Hipermercado",
    "supermarket": "Supermercado",
    "convenience_store": "Tienda de conveniencia",
    "ecommerce": "E-commerce",
}
OTHER_STORE_TYPE = "No clasificado"

# The distribution centre that serves each country.
DISTRIBUTION_ZONES = {
    "Colombia": "Bogotá DC",
    "Mexico": "CDMX DC",
    "Chile": "Santiago DC",
    "Peru": "Andina DC",
    "Ecuador": "Andina DC",
}
OTHER_ZONE = "Zona no clasificada"

# Descriptions of the return reason codes.
RETURN_REASONS = {
    "DAMAGED": "Producto dañado",
    "WRONG_ITEM": "Producto incorrecto",
    "LATE_DELIVERY": "Entrega tardía",
    "CUSTOMER_REGRET": "Arrepentimiento del cliente",
    "QUALITY_ISSUE": "Problema de calidad",
}
OTHER_REASON = "Motivo no clasificado"

# Accepted spellings of a member's gender.
GENDERS = {"M": "M", "m": "M", "F": "F", "f": "F"}

# Representative age for each range, and the inclusive upper bound of all but the open-ended one.
AGE_MIDPOINTS = {
    "18-25": 21.5,
    "26-35": 30.5,
    "36-45": 40.5,
    "46-60": 53.0,
    "+60": 65.0,
}
AGE_UPPER_BOUNDS = {"18-25": 25, "26-35": 35, "36-45": 45, "46-60": 60}
OLDEST_AGE_RANGE = "+60"


def cast_to_silver_schema(
    raw: DataFrame, table: str, number: Callable[[str], Column] = parse_number
) -> DataFrame:
    """Parse each string column of `raw` into the type declared in the Silver schema of `table`.

    Ids and extra columns, such as audit columns, pass through unchanged.
    """
    parsers = {
        "string": clean_text,
        "double": number,
        "date": parse_day,
        "boolean": parse_flag,
    }
    column_types = schemas.column_types(schemas.SILVER[table])
    columns_to_parse = [
        name for name in raw.columns if column_types.get(name) in parsers
    ]
    return raw.withColumns(
        {name: parsers[column_types[name]](name) for name in columns_to_parse}
    )


def clean_suppliers(raw: DataFrame) -> DataFrame:
    """Cast supplier lead times and ratings to numbers and standardise country names."""
    return cast_to_silver_schema(raw, "mstr_proveedores").withColumn(
        "pais_origen", title_case("pais_origen")
    )


def clean_articles(raw: DataFrame) -> DataFrame:
    """Cast article prices and weights to numbers. Barcodes stay strings to keep leading zeros."""
    return cast_to_silver_schema(raw, "mstr_articulos")


def clean_stores(raw: DataFrame) -> DataFrame:
    """Standardise store formats and country names, and assign distribution zones."""
    return (
        cast_to_silver_schema(raw, "mstr_tiendas")
        .withColumn("tipo_tienda", recode("tipo_tienda", STORE_TYPES, OTHER_STORE_TYPE))
        .withColumn("id_pais", title_case("id_pais"))
        .withColumn(
            "zona_distribucion_asignada",
            recode("id_pais", DISTRIBUTION_ZONES, OTHER_ZONE),
        )
    )


def parse_members(raw: DataFrame) -> DataFrame:
    """Cast member columns and standardise gender, before any imputation."""
    return cast_to_silver_schema(raw, "crm_miembros").withColumn(
        "genero", recode("genero", GENDERS, NOT_PROVIDED)
    )


def clean_members(raw: DataFrame) -> DataFrame:
    """Parse members, impute age ranges and add tenure as of the latest purchase by any member."""
    members = parse_members(raw)
    enriched = _impute_age_range(members).withColumn(
        "days",
        F.datediff(
            scalar_aggregate(members, F.max("fec_ultima_compra")), "fec_registro"
        ),
    )
    tenure = F.when(F.col("days") < 0, 0).otherwise(F.col("days")).cast("bigint")
    return enriched.select(*raw.columns, tenure.alias("antiguedad_dias"))


def _impute_age_range(members: DataFrame) -> DataFrame:
    """Impute missing or invalid age ranges from the channel median, or else the global median.

    Spark's exact median keeps one count per distinct value (five here), so its aggregation buffer
    stays small regardless of how many members a channel has.
    """
    with_age = members.withColumn("age", recode("rango_edad", AGE_MIDPOINTS))
    channel_medians = with_age.groupBy("canal_pref").agg(
        F.median("age").alias("channel_age")
    )
    imputed = skew_aware_join(with_age, channel_medians, ["canal_pref"]).withColumn(
        "age",
        F.coalesce("age", "channel_age", scalar_aggregate(with_age, F.median("age"))),
    )
    range_conditions = {
        label: F.col("age") <= upper_bound
        for label, upper_bound in AGE_UPPER_BOUNDS.items()
    }
    range_conditions[OLDEST_AGE_RANGE] = F.isnotnull("age")
    return imputed.withColumn("rango_edad", first_match(range_conditions, NOT_PROVIDED))


def compute_sale_amounts(raw: DataFrame) -> DataFrame:
    """Cast sales columns and add the gross amount and `net_before_floor`, which can be negative."""
    return (
        cast_to_silver_schema(raw, "trans_ventas")
        .withColumn(
            "venta_bruta", exact_multiply("qty_vendida", "precio_unitario_venta")
        )
        .withColumn(
            "net_before_floor", exact_subtract("venta_bruta", "descuento_aplicado")
        )
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Return typed sales with gross and non-negative net amounts. Member ids are unchanged."""
    derived_columns = {
        "vr_venta_neto": F.greatest("net_before_floor", F.lit(0.0)),
        "ind_venta_descuento": F.col("descuento_aplicado") > 0,
    }
    return (
        compute_sale_amounts(raw).withColumns(derived_columns).drop("net_before_floor")
    )


def resolve_member_ids(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Replace member ids that have no match in `members` with the anonymous member id."""
    flagged = flag_matched(sales, members, "id_miembro", "is_member")
    return flagged.withColumn("id_miembro", member_or_anonymous("is_member")).drop(
        "is_member"
    )


def member_or_anonymous(is_member_col: str) -> Column:
    """Return the member id where `is_member_col` is true, otherwise the anonymous member id."""
    return F.when(F.col(is_member_col), F.col("id_miembro")).otherwise(
        ANONYMOUS_MEMBER_ID
    )


def clean_stock(raw: DataFrame) -> DataFrame:
    """Cast stock snapshots to the Silver schema, with non-null, non-negative quantities."""
    return cast_to_silver_schema(raw, "inv_stock_diario", number=parse_quantity)


def clean_receipts(raw: DataFrame) -> DataFrame:
    """Parse and deduplicate goods receipts. Negative quantities are returns to the supplier."""
    date_columns = {name: parse_day(name) for name in ("fec_pedido", "fec_recepcion")}
    typed = raw.withColumns(
        date_columns | {"qty_recibida": parse_number("qty_recibida")}
    )
    unique_receipts, duplicate_candidates = split_duplicate_candidates(
        typed, "id_recepcion"
    )
    return unique_receipts.union(duplicate_candidates.distinct())


def clean_returns(raw: DataFrame) -> DataFrame:
    """Parse returns and add reason descriptions. Quantities and refunds are non-negative."""
    typed = cast_to_silver_schema(raw, "post_devoluciones", number=parse_quantity)
    return typed.withColumn(
        "motivo_desc", recode("motivo_cod", RETURN_REASONS, OTHER_REASON)
    )
