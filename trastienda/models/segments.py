"""Customer segmentation by k-means clustering on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.labels import recode
from trastienda.layers import rfm
from trastienda.operators.frames import materialise
from trastienda.session import map_in_parallel

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2)
MAX_ITERATIONS = 40
TOLERANCE = 0.01


def rfm_clusters(measures: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Assign each member a k-means cluster (`segmento`), numbered from 1 by ascending mean spend."""
    members = materialise(measures.select("id_miembro", *rfm.MEASURE_COLUMNS))
    if members.isEmpty():
        return members.withColumn("segmento", F.lit(1))
    # Seeded initialisation samples rows by position, so fix the order for reproducible segments.
    sorted_members = members.repartition("id_miembro").sortWithinPartitions(
        "id_miembro"
    )
    training = sorted_members.withColumn("features", _standardise_features(members))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=n_clusters, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row")
    models = map_in_parallel(
        members.sparkSession,
        lambda seed: kmeans.fit(training, {kmeans.seed: seed}),
        SEEDS,
    )
    predictions = min(
        models.values(), key=lambda model: model.summary.trainingCost
    ).transform(training)
    mean_spend = dict(
        predictions.groupBy("prediction").avg("valor_monetario_90d").collect()
    )
    segment_ids = {
        cluster: rank
        for rank, cluster in enumerate(sorted(mean_spend, key=mean_spend.get), 1)
    }
    return predictions.select(
        *members.columns, recode("prediction", segment_ids).alias("segmento")
    )


def _standardise_features(members: DataFrame) -> Column:
    """Return RFM z-scores, log-transforming long-tailed frequency and spend. Constant features become 0."""
    features = [
        F.col("recencia_dias"),
        F.log1p("frecuencia_90d"),
        F.log1p("valor_monetario_90d"),
    ]
    moments = members.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]
    return array_to_vector(F.array(*scaled))
