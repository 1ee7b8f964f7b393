"""Approximate aggregates with known error bounds, using sketches to avoid shuffling every sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.layers import rfm
from trastienda.layers.dimensions import join_dimension, exclude_anonymous
from trastienda.marts.sales import with_month
from trastienda.operators.frames import materialise, scalar_aggregate
from trastienda.operators.ordered import top_n_per_group

# 2^14 registers give a standard error of 0.8% and use at most 8 kB per country and day.
HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

SALE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUINTILE_PROBABILITIES = [0.2, 0.4, 0.6, 0.8]


def daily_buyer_sketches(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of purchasing members per country and day."""
    group_keys = ["id_pais", "fec_trans"]
    return (
        join_dimension(exclude_anonymous(sales), stores, "id_pais")
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("filas"),
            F.hll_sketch_agg("id_miembro", HLL_LG_CONFIG_K).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers by country and month, and by each alone."""
    return (
        with_month(sketches)
        .groupingSets([["id_pais", "mes"], ["id_pais"], ["mes"]], "id_pais", "mes")
        .agg(
            F.sum("filas").alias("filas"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("clientes_aprox"),
        )
    )


def estimate_sale_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of the net amount by category and channel."""
    quantiles = F.percentile_approx(
        "vr_venta_neto", list(SALE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_dimension(sales, products, "categoria_n1")
        .groupBy("categoria_n1", "canal_venta")
        .agg(
            F.count("*").alias("filas"),
            *(quantiles[i].alias(name) for i, name in enumerate(SALE_QUANTILES)),
        )
    )


def estimate_rfm_scores(measures: DataFrame) -> DataFrame:
    """Compute RFM scores from approximate quintiles. Avoids a sort, and ties get the same score."""
    measures = materialise(measures.select("id_miembro", *rfm.MEASURE_COLUMNS))
    ranking_cols = dict(
        zip(rfm.SCORE_COLUMNS, rfm.score_ranking_columns(), strict=True)
    )
    boundaries = (
        F.percentile_approx(col, QUINTILE_PROBABILITIES, QUANTILE_ACCURACY).alias(name)
        for name, col in ranking_cols.items()
    )
    scores = {
        name: sum(
            ((col > F.col("limits")[name][i]).cast("int") for i in range(4)), F.lit(1)
        )
        for name, col in ranking_cols.items()
    }
    with_boundaries = measures.withColumn(
        "limits", scalar_aggregate(measures, F.struct(*boundaries))
    )
    return with_boundaries.withColumns(scores).drop("limits")


def top_articles(
    sales: DataFrame, stores: DataFrame, products: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top `n` articles by number of sales in each country, using exact counts.

    A frequent-items sketch accurate enough to rank a large catalogue is as large as a task's exact
    counts, and all of a country's sketches would be merged in a single task. Exact counts are
    partitioned by article instead.
    """
    country_sales = join_dimension(sales, stores, "id_pais").dropna(subset="id_pais")
    counts = country_sales.groupBy("id_pais", "art_id").agg(
        F.count("*").alias("filas_aprox")
    )
    counts = materialise(counts.join(products, "art_id", "left_semi"))
    totals = counts.groupBy("id_pais").agg(F.sum("filas_aprox").alias("filas_pais"))
    top_n = top_n_per_group(counts, ["id_pais"], [F.desc("filas_aprox"), "art_id"], n)
    return top_n.drop("place").join(totals, "id_pais")
