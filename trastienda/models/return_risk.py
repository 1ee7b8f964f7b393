"""Return risk prediction for individual sales."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.config import Period
from trastienda.layers.dimensions import join_dimension
from trastienda.models.logistic import fit_logistic_regression
from trastienda.operators.frames import materialise, scalar_aggregate
from trastienda.operators.joins import skew_aware_join

# Features known at sale time. All are low-cardinality, so identical examples train as one weighted row.
CATEGORICAL_FEATURES = ["categoria_n1", "canal_venta"]
NUMERIC_FEATURES = ["log_price", "supplier_grade", "ungraded"]

# Pseudo-count of returns that shrinks each categorical value's return rate towards the overall rate.
SMOOTHING = 5.0


def predict_return_risk(
    sales: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    period: Period,
    return_period_days: int = 30,
) -> DataFrame:
    """Predict the probability that each sale in `period` is returned within `return_period_days`.

    The model trains on sales whose return period ended before `period` began.
    `devuelta` is the actual outcome, derived from `returns`.
    """
    sale_date = F.col("fec_trans")
    labelled_sales = _with_return_label(
        sales.filter(sale_date <= period.last), returns, return_period_days
    )
    examples = materialise(_with_features(labelled_sales, products))
    mature_examples = examples.filter(
        sale_date < period.first - timedelta(return_period_days)
    )
    training = materialise(
        mature_examples.groupBy(
            *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "devuelta"
        ).agg(F.count("*").alias("weight"))
    )
    probability = fit_logistic_regression(
        _target_encode(training, training),
        [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        "devuelta",
    )
    holdout = _target_encode(examples.filter(sale_date >= period.first), training)
    return holdout.select("id_trans", "devuelta", probability.alias("probabilidad"))


def _with_return_label(
    sales: DataFrame, returns: DataFrame, return_period_days: int
) -> DataFrame:
    """Deduplicate and label sales. The collected set is bounded by distinct dates, not return volume."""
    return_dates = returns.groupBy(F.col("id_trans_origen").alias("id_trans")).agg(
        F.collect_set("fec_devolucion").alias("return_days")
    )
    is_returned = F.exists(
        "return_days",
        lambda day: F.datediff(day, "fec_trans").between(0, return_period_days),
    )
    return (
        sales.select(
            "id_trans", "art_id", "fec_trans", "canal_venta", "precio_unitario_venta"
        )
        .dropDuplicates(["id_trans"])
        .join(return_dates, "id_trans", "left")
        .withColumn("devuelta", F.coalesce(is_returned, F.lit(False)))
    )


def _with_features(sales: DataFrame, products: DataFrame) -> DataFrame:
    rating = F.col("calificacion_calidad")
    rating_bucket = F.when((rating > 0) & (rating <= 5), F.rint(rating * 2))
    return join_dimension(
        sales, products, "categoria_n1", "calificacion_calidad"
    ).select(
        "id_trans",
        "fec_trans",
        "devuelta",
        *CATEGORICAL_FEATURES,
        F.rint(F.log2(F.greatest("precio_unitario_venta", F.lit(1.0)))).alias(
            "log_price"
        ),
        F.coalesce(rating_bucket, F.lit(0.0)).alias("supplier_grade"),
        rating_bucket.isNull().cast("double").alias("ungraded"),
    )


def _target_encode(df: DataFrame, training: DataFrame) -> DataFrame:
    """Encode categorical values as the smoothed log ratio of actual to expected returns (0 if unseen)."""
    actual_returns = F.sum(F.col("weight") * F.col("devuelta").cast("int"))
    expected_returns = F.col("sales") * scalar_aggregate(
        training, actual_returns / F.sum("weight")
    )
    log_lift = F.log((F.col("returned") + SMOOTHING) / (expected_returns + SMOOTHING))
    for feature in CATEGORICAL_FEATURES:
        counts = training.groupBy(feature).agg(
            actual_returns.alias("returned"), F.sum("weight").alias("sales")
        )
        df = skew_aware_join(
            df, counts.select(feature, log_lift.alias("lift")), [feature]
        )
        df = df.withColumn(feature, F.coalesce("lift", F.lit(0.0))).drop("lift")
    return df
