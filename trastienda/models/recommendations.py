"""Recommendations of articles that a member has not yet purchased.

The model is a set of item-to-item association rules mined from each member's consecutive
first-time purchases. The cost is linear rather than quadratic in the number of purchases, and
members are never cross-joined with the catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.layers.dimensions import exclude_anonymous
from trastienda.operators.copies import replicate_rows
from trastienda.operators.frames import materialise, union_all
from trastienda.operators.joins import skew_aware_join
from trastienda.operators.ordered import (
    top_n_per_group,
    with_trailing_aggregates,
    with_rank,
)
from trastienda.session import run_in_parallel

# A rule's minimum observation count, and its minimum share of its antecedent's observations.
MIN_SUPPORT = 2
MIN_CONFIDENCE = 0.025

# Added to the confidence denominator to down-weight rules from rarely purchased articles.
SHRINKAGE = 20


def recommend(history: DataFrame, n: int = 10) -> DataFrame:
    """Recommend the top `n` unpurchased articles for each member in the sales `history`.

    If the rules yield too few candidates, fall back to the articles with the most buyers.
    """
    spark = history.sparkSession
    purchases = materialise(
        exclude_anonymous(history)
        .groupBy("id_miembro", "art_id")
        .agg(
            F.min("fec_trans").alias("first_day"), F.min("id_trans").alias("first_sale")
        )
    )
    members, popularity = run_in_parallel(
        spark,
        lambda: materialise(
            purchases.groupBy("id_miembro").agg(F.count("*").alias("articles"))
        ),
        lambda: materialise(_rank_by_popularity(purchases)),
    )
    rule_candidates = skew_aware_join(
        purchases, _rules(purchases), ["art_id"], "inner"
    ).select(
        "id_miembro",
        F.col("other").alias("art_id"),
        F.col("confidence").alias("points"),
    )
    # Take one extra popular article per purchased article, so `n` remain after exclusions.
    candidate_ranks = replicate_rows(
        members.withColumn("copies", F.col("articles") + n)
    )
    # Spark estimates `candidate_ranks` to be as small as `members`, so an inner join would broadcast it.
    # Ranks beyond the last article get a null score and are filtered out with the exclusions.
    popular_candidates = candidate_ranks.join(
        popularity, F.col("copy_no") == F.col("rank"), "left"
    ).select(
        "id_miembro", "art_id", (MIN_CONFIDENCE / (F.col("rank") + 1)).alias("points")
    )
    exclusions = purchases.select(
        "id_miembro", "art_id", F.lit(float("-inf")).alias("points")
    )
    scores = (
        union_all([rule_candidates, popular_candidates, exclusions])
        .groupBy("id_miembro", "art_id")
        .agg((F.rint(F.sum("points") * 1e9) / 1e9).alias("puntuacion"))
        .filter("puntuacion >= 0")
    )
    top_n = top_n_per_group(
        scores, ["id_miembro"], [F.desc("puntuacion"), "art_id"], n, "ranking"
    )
    return top_n.select("id_miembro", "ranking", "art_id", "puntuacion")


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank articles by their number of buyers."""
    buyer_counts = purchases.groupBy("art_id").count()
    return with_rank(buyer_counts, [], [F.desc("count"), "art_id"]).select(
        "art_id", "rank"
    )


def _rules(purchases: DataFrame) -> DataFrame:
    """Mine `art_id` -> `other` rules and their `confidence` from adjacent purchases, in either order."""
    order_by = ["first_day", "first_sale", "art_id"]
    symmetric_pairs = F.stack(F.lit(2), "art_id", "previous", "previous", "art_id")
    pair_counts = materialise(
        with_trailing_aggregates(
            purchases, ["id_miembro"], order_by, 1, previous=F.max("art_id")
        )
        .filter("previous IS NOT NULL")
        .select(symmetric_pairs.alias("art_id", "other"))
        .groupBy("art_id", "other")
        .agg(F.count("*").alias("support"))
    )
    totals = pair_counts.groupBy("art_id").agg(F.sum("support").alias("observations"))
    return (
        skew_aware_join(
            pair_counts.filter(F.col("support") >= MIN_SUPPORT), totals, ["art_id"]
        )
        .withColumn(
            "confidence", F.col("support") / (F.col("observations") + SHRINKAGE)
        )
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
    )
