"""Recency, frequency and monetary (RFM) scores for active customers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.config import BusinessRules
from trastienda.functions.amounts import exact_sum, to_cents
from trastienda.layers.dimensions import select_gold_columns, exclude_anonymous
from trastienda.layers.facts import deduplicate_sales
from trastienda.operators.frames import scalar_aggregate
from trastienda.operators.ordered import with_rank

MEASURE_COLUMNS = ["recencia_dias", "frecuencia_90d", "valor_monetario_90d"]
SCORE_COLUMNS = ["r_score", "f_score", "m_score"]

# Score combinations of the best customers, and the names of the two value segments.
CHAMPION_SCORES = ["R5-F5-M5", "R5-F4-M5", "R4-F5-M5", "R5-F5-M4"]
CHAMPIONS_SEGMENT = "Champions"
REGULAR_SEGMENT = "Segmento regular"


def build_rfm_fact(sales: DataFrame, rules: BusinessRules) -> DataFrame:
    """Build the RFM fact with measures, scores and segments for each active member."""
    return select_gold_columns(
        score(compute_rfm_measures(sales, rules)), "fact_rfm_clientes"
    )


def compute_rfm_measures(sales: DataFrame, rules: BusinessRules) -> DataFrame:
    """Compute RFM measures for each active member as of the latest sale to any member."""
    member_sales = exclude_anonymous(sales)
    # Compare the date directly with the scalar subquery so Parquet pushdown can skip older sales.
    window_start = scalar_aggregate(
        member_sales, F.date_sub(F.max("fec_trans"), rules.rfm_window_days)
    )
    purchases = get_member_purchases(
        member_sales.filter(F.col("fec_trans") >= window_start)
    )
    cutoff_date = F.date_add(window_start, rules.rfm_window_days)
    return compute_measures_at_cutoffs(
        purchases.withColumn("corte", cutoff_date), rules
    ).drop("corte")


def get_member_purchases(sales: DataFrame) -> DataFrame:
    """Deduplicate sales and select the columns required for the RFM measures."""
    return deduplicate_sales(sales, "id_miembro", "fec_trans", "vr_venta_neto")


def compute_measures_at_cutoffs(
    purchases: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Compute RFM measures per member and `corte`, a cutoff date on or after the sale date."""
    return (
        purchases.filter(
            F.col("fec_trans") >= F.date_sub("corte", rules.rfm_window_days)
        )
        .groupBy("corte", "id_miembro")
        .agg(
            F.max("fec_trans").alias("ultima_transaccion"),
            F.count("*").alias("frecuencia_90d"),
            exact_sum("vr_venta_neto", weight="copies").alias("valor_monetario_90d"),
        )
        .withColumn(
            "recencia_dias", F.datediff("corte", "ultima_transaccion").cast("bigint")
        )
        .filter(F.col("recencia_dias") <= rules.active_customer_window_days)
    )


def score_ranking_columns() -> list[Column]:
    """Return the sort expression for each of `SCORE_COLUMNS`; higher is better."""
    return [
        -F.col("recencia_dias").cast("double"),
        F.col("frecuencia_90d").cast("double"),
        to_cents("valor_monetario_90d"),
    ]


def score(measures: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add exact quintile scores and segments, ranking each `partition_by` group separately.

    Ties are broken by member id. The three rankings share one distributed sort.
    """
    unpivoted = measures.select(
        "*", F.posexplode(F.array(*score_ranking_columns())).alias("contest", "merit")
    )
    ranked = with_rank(unpivoted, [*partition_by, "contest"], ["merit", "id_miembro"])
    quintile = _quintile(F.col("rank"), F.col("group_rows"))
    scored = ranked.groupBy(*measures.columns).agg(
        *(
            F.max(F.when(F.col("contest") == index, quintile)).alias(name)
            for index, name in enumerate(SCORE_COLUMNS)
        )
    )
    label = F.concat(
        F.lit("R"), "r_score", F.lit("-F"), "f_score", F.lit("-M"), "m_score"
    )
    segment = F.when(label.isin(CHAMPION_SCORES), CHAMPIONS_SEGMENT).otherwise(
        REGULAR_SEGMENT
    )
    return scored.withColumns({"segmento_rfm": label, "segmento_valor": segment})


def _quintile(rank: Column, group_size: Column) -> Column:
    """Map a rank to a quintile, with boundaries evenly spaced from the first rank to the last.

    A single member scores 3. Seven members score 1, 1, 2, 3, 4, 5, 5, which differs from `ntile`.
    """
    bucket = F.ceil(5 * (rank - 1) / (group_size - 1)).cast("int")
    return F.when(group_size == 1, 3).otherwise(F.greatest(bucket, F.lit(1)))
