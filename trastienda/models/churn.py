"""Churn prediction for active members."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.config import BusinessRules
from trastienda.functions.dates import explode_dates
from trastienda.layers.dimensions import exclude_anonymous
from trastienda.models.logistic import fit_logistic_regression
from trastienda.operators.frames import materialise

FEATURE_COLUMNS = [
    "log_recency",
    "log_visits",
    "log_recent_visits",
    "log_known_days",
    "silent_share",
]


def predict_churn(
    sales: DataFrame, cutoff: date, rules: BusinessRules, horizon_days: int = 90
) -> DataFrame:
    """Predict the probability that each member active at `cutoff` buys nothing within `horizon_days`.

    The model trains on a snapshot from one horizon earlier, whose labels are fully observed by
    the cutoff. `abandono` is the actual outcome, derived from later sales.
    """
    training_cutoff = cutoff - timedelta(horizon_days)
    snapshots = materialise(
        _build_feature_snapshots(sales, [training_cutoff, cutoff], rules, horizon_days)
    )
    training = snapshots.filter(F.col("corte") == training_cutoff).withColumn(
        "weight", F.lit(1)
    )
    probability = fit_logistic_regression(training, FEATURE_COLUMNS, "abandono")
    return snapshots.filter(F.col("corte") == cutoff).select(
        "id_miembro", "recencia_dias", "abandono", probability.alias("probabilidad")
    )


def _build_feature_snapshots(
    sales: DataFrame, cutoffs: list[date], rules: BusinessRules, horizon_days: int
) -> DataFrame:
    """Build recency and frequency features and the churn label for members active at each cutoff."""
    days_ago = F.datediff("corte", "fec_trans").cast("bigint")
    days_since_purchase = F.when(days_ago >= 0, days_ago)
    return (
        exclude_anonymous(sales)
        .select("id_miembro", "fec_trans")
        .distinct()
        .withColumn("corte", explode_dates(cutoffs))
        .filter(days_ago.between(-horizon_days, rules.active_customer_window_days))
        .groupBy("corte", "id_miembro")
        .agg(
            F.min(days_since_purchase).alias("recencia_dias"),
            (F.min(days_ago) >= 0).alias("abandono"),
            F.log1p(F.min(days_since_purchase)).alias("log_recency"),
            F.log1p(F.count(days_since_purchase)).alias("log_visits"),
            F.log1p(F.count_if(days_since_purchase < horizon_days)).alias(
                "log_recent_visits"
            ),
            F.log1p(F.max(days_since_purchase)).alias("log_known_days"),
            (F.min(days_since_purchase) / (F.max(days_since_purchase) + 1)).alias(
                "silent_share"
            ),
        )
        .filter("recencia_dias IS NOT NULL")
    )
