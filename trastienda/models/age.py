"""Naive Bayes prediction of members' age ranges from their preferences and purchases.

Members are split into folds and predicted out-of-fold to prevent label leakage. The model consists
only of counts, so a single aggregation trains it for all folds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.labels import first_match
from trastienda.layers.dimensions import join_dimension
from trastienda.layers.silver import AGE_MIDPOINTS, NOT_PROVIDED
from trastienda.operators.frames import materialise, union_all
from trastienda.operators.joins import skew_aware_join

AGE_RANGES = list(AGE_MIDPOINTS)
NUM_FOLDS = 5

# Pseudo-count added to each age range, spread according to the overall feature distribution.
SMOOTHING = 50.0

# A feature that occurs once per member, so its counts give the class priors.
_PRIOR_FEATURE = "member"
_RANGE_COLUMNS = [f"range_{index}" for index in range(len(AGE_RANGES))]


def predict_age_ranges(
    members: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each member's declared, predicted and final age range, preferring the declared one.

    `members` must be typed but not imputed, so that the model trains only on declared ranges.
    """
    declared_range = F.when(F.col("rango_edad").isin(AGE_RANGES), F.col("rango_edad"))
    fold = F.pmod(F.xxhash64("id_miembro"), F.lit(NUM_FOLDS))
    labels = members.select(
        "id_miembro", declared_range.alias("rango_declarado"), fold.alias("fold")
    )
    features = materialise(
        _count_features(members, sales, products).join(labels, "id_miembro")
    )

    scores = [F.sum(F.col("times") * F.col(name)) for name in _RANGE_COLUMNS]
    max_score = F.greatest(*scores)
    argmax_conditions = {
        name: score == max_score for name, score in zip(AGE_RANGES, scores, strict=True)
    }
    return (
        skew_aware_join(features, _log_likelihoods(features), ["fold", "kind", "value"])
        .groupBy("id_miembro", "rango_declarado")
        .agg(first_match(argmax_conditions, NOT_PROVIDED).alias("rango_previsto"))
        .withColumn("rango_edad", F.coalesce("rango_declarado", "rango_previsto"))
    )


def _count_features(
    members: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the occurrences (`times`) of each feature (`kind`, `value`) per member."""
    profile_features = members.withColumn(_PRIOR_FEATURE, F.lit("")).unpivot(
        "id_miembro", [_PRIOR_FEATURE, "canal_pref", "genero"], "kind", "value"
    )
    # Repeat purchases add no information, so count each article once per member.
    purchase_features = (
        join_dimension(
            sales.select("id_miembro", "art_id").distinct(), products, "categoria_n1"
        )
        .groupBy("id_miembro", F.col("categoria_n1").alias("value"))
        .agg(F.lit("category").alias("kind"), F.count("*").alias("times"))
    )
    return union_all(
        [profile_features.withColumn("times", F.lit(1)), purchase_features]
    ).dropna(subset="value")


def _log_likelihoods(features: DataFrame) -> DataFrame:
    """Estimate the out-of-fold log-likelihood of each feature value given each age range."""
    class_counts = [
        F.when(F.col("rango_declarado") == r, F.col("times")).otherwise(0)
        for r in AGE_RANGES
    ]
    counts = materialise(
        features.filter("rango_declarado IS NOT NULL")
        .groupBy(F.col("fold").alias("seen_in"), "kind", "value")
        .agg(
            *(
                F.sum(count).alias(name)
                for count, name in zip(class_counts, _RANGE_COLUMNS, strict=True)
            )
        )
        .withColumn(
            "fold", F.explode(F.lit(list(range(NUM_FOLDS))).cast("array<bigint>"))
        )
        .filter("fold <> seen_in")
        .groupBy("fold", "kind", "value")
        .agg(*(F.sum(name).alias(name) for name in _RANGE_COLUMNS))
    )
    totals = counts.groupBy("fold", "kind").agg(
        *(F.sum(n).alias(f"all_{n}") for n in _RANGE_COLUMNS)
    )
    marginal_prob = sum(map(F.col, _RANGE_COLUMNS)) / sum(
        F.col(f"all_{name}") for name in _RANGE_COLUMNS
    )
    likelihoods = {
        name: F.when(F.col("kind") == _PRIOR_FEATURE, F.col(name) + 0.5).otherwise(
            (F.col(name) + SMOOTHING * marginal_prob)
            / (F.col(f"all_{name}") + SMOOTHING)
        )
        for name in _RANGE_COLUMNS
    }
    return skew_aware_join(counts, totals, ["fold", "kind"]).select(
        "fold",
        "kind",
        "value",
        *(F.log(value).alias(name) for name, value in likelihoods.items()),
    )
