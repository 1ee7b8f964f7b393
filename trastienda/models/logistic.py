"""Weighted logistic regression, scored as a column expression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 25


def fit_logistic_regression(
    training: DataFrame, feature_cols: list[str], label_col: str
) -> Column:
    """Fit a model and return P(`label_col` is true) as an expression over the numeric `feature_cols`.

    Training rows are weighted by the `weight` column. The L2 penalty corresponds to a standard
    normal prior, so it limits overfitting on small samples and weakens as the data grows.
    """
    examples = training.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
        "weight",
    )
    totals = examples.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).first()
    n_samples, n_positives = (total or 0 for total in totals)
    if n_positives in (0, n_samples):
        # A classifier needs both classes, so fall back to Laplace's rule of succession.
        return F.lit((n_positives + 1) / (n_samples + 2))
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / n_samples, maxIter=MAX_ITERATIONS
    )
    model = regression.fit(examples)
    terms = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (F.col(name) * coefficient for name, coefficient in terms),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
