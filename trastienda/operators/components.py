"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never increases, and the number of iterations is logarithmic in the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import materialise, release
from trastienda.operators.joins import skew_aware_join


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Return each connected `node` with its `component`, identified by its smallest node."""
    edges = df.select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    edges = materialise(_small_star(_large_star(edges.filter("high <> low"))))
    while (
        not _neighbourhoods(edges).filter("component < node AND degree > 1").isEmpty()
    ):
        previous_edges = edges
        edges = materialise(_small_star(_large_star(edges)))
        release(previous_edges)
    return _neighbourhoods(edges).drop("degree")


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's degree and the minimum of the node and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("component"), F.count("*").alias("degree")
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_aware_join(edges, min_neighbours, ["low"])
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = skew_aware_join(edges, _smallest_neighbours(edges), ["high"])
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
