"""Split raw sales into a clean, deduplicated table and a quarantine with rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.config import ANONYMOUS_MEMBER_ID, TRADING_PERIOD, Period
from trastienda.functions.labels import first_match
from trastienda.layers.silver import (
    clean_sales,
    member_or_anonymous,
    compute_sale_amounts,
)
from trastienda.operators.copies import (
    collapse_duplicates,
    replicate_rows,
    split_duplicate_candidates,
)
from trastienda.operators.frames import materialise, union_all
from trastienda.operators.joins import flag_matched
from trastienda.quality import anomalies
from trastienda.session import map_in_parallel
from trastienda.sources import schemas
from trastienda.sources.tables import Layer, TableSet

# A sale to an unknown member is still revenue, so it is accepted as an anonymous sale.
ACCEPTED_OUTCOMES = ["OK", anomalies.INVALID_CUSTOMER]

SCREENING_SCHEMAS = {
    "accepted": f"{schemas.SILVER['trans_ventas']}, outcome string",
    "quarantine": f"{schemas.SOURCE['trans_ventas']}, copy_no bigint, outcome string",
}


def screen_sales(
    source: TableSet, folder: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Clean and write accepted sales, and write rejected sales to quarantine unchanged.

    Return the outcome of each row, read back from the two tables.
    """
    classified = materialise(_classify_sales(source, period))
    is_accepted = F.col("outcome").isin(ACCEPTED_OUTCOMES)
    member_id = member_or_anonymous("is_member")
    accepted_sales = classified.filter(is_accepted).withColumn("id_miembro", member_id)
    replicated = replicate_rows(
        classified.filter((F.col("copies") > 1) | ~is_accepted)
    ).withColumn(
        "outcome",
        F.when(F.col("copy_no") > 1, anomalies.DUPLICATE).otherwise(F.col("outcome")),
    )
    tables = {
        "accepted": clean_sales(accepted_sales),
        "quarantine": replicated.filter(~is_accepted),
    }
    target = Layer(source.spark, folder, SCREENING_SCHEMAS)
    map_in_parallel(source.spark, lambda name: target.write(name, tables[name]), tables)
    return union_all(map(target.read, tables)).select(
        "id_trans",
        F.coalesce("copy_no", F.lit(1)).cast("int").alias("copy_no"),
        "outcome",
        is_accepted.alias("accepted"),
    )


def _classify_sales(source: TableSet, period: Period) -> DataFrame:
    """Deduplicate raw sales, adding a `copies` count and the `outcome` of the first occurrence."""
    sales = source.read("trans_ventas")
    sales = flag_matched(sales, source.read("mstr_articulos"), "art_id", "is_article")
    sales = flag_matched(sales, source.read("mstr_tiendas"), "id_tienda", "is_store")
    sales = flag_matched(sales, source.read("crm_miembros"), "id_miembro", "is_member")
    anomaly_conditions = {
        anomalies.OUT_OF_RANGE: anomalies.is_outside(period),
        anomalies.NEGATIVE_NET: anomalies.is_negative(),
        "UNKNOWN_ARTICLE": ~F.col("is_article"),
        "UNKNOWN_STORE": ~F.col("is_store"),
        anomalies.INVALID_CUSTOMER: (F.col("id_miembro") != ANONYMOUS_MEMBER_ID)
        & ~F.col("is_member"),
    }
    unique_rows, candidates = split_duplicate_candidates(sales, "id_trans")
    deduplicated_parts = [
        unique_rows.withColumn("copies", F.lit(1)),
        collapse_duplicates(candidates, "id_trans"),
    ]
    with_amounts = compute_sale_amounts(
        union_all(deduplicated_parts).withColumn("delivered", F.struct("*"))
    )
    return with_amounts.select(
        "delivered.*", first_match(anomaly_conditions, "OK").alias("outcome")
    )
