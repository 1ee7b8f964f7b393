"""Market basket analysis: article pairs, frequent itemsets and affinity groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.layers.dimensions import exclude_anonymous
from trastienda.operators.components import connected_components
from trastienda.operators.cooccurrence import Baskets
from trastienda.operators.frames import materialise
from trastienda.operators.joins import skew_aware_join

# Composite key of a ticket: the sales that were paid for together.
TICKET_KEY = ["id_miembro", "id_tienda", "fec_trans", "hra_trans"]


def build_baskets(sales: DataFrame, min_tickets: int) -> Baskets:
    """Group sales into baskets, excluding anonymous sales, which cannot be assigned to a ticket."""
    purchases = (
        exclude_anonymous(sales).filter("qty_vendida > 0").dropna(subset=TICKET_KEY)
    )
    return Baskets(
        purchases.withColumnRenamed("art_id", "item"), TICKET_KEY, min_tickets
    )


def article_pairs(sales: DataFrame, min_tickets: int = 3) -> DataFrame:
    """Return article pairs that share at least `min_tickets` tickets, with confidence and lift."""
    baskets = build_baskets(sales, min_tickets)
    pair = _article_struct("head"), _article_struct("item")
    a = F.least(*pair)
    b = F.greatest(*pair)
    pair_count = F.col("baskets")
    return baskets.frequent_pairs().select(
        a["art_id"].alias("art_a"),
        b["art_id"].alias("art_b"),
        pair_count.alias("tickets"),
        a["tickets"].alias("tickets_a"),
        b["tickets"].alias("tickets_b"),
        (pair_count / a["tickets"]).alias("confianza_ab"),
        (pair_count / b["tickets"]).alias("confianza_ba"),
        (pair_count / a["tickets"] / (b["tickets"] / baskets.count)).alias("lift"),
    )


def _article_struct(col_name: str) -> Column:
    return F.struct(
        F.col(col_name).alias("art_id"), F.col(f"{col_name}_baskets").alias("tickets")
    )


def frequent_itemsets(sales: DataFrame, min_tickets: int = 10) -> DataFrame:
    """Return all itemsets of two or more articles that occur in at least `min_tickets` tickets."""
    baskets = build_baskets(sales, min_tickets)
    return baskets.frequent_itemsets().select(
        F.col("items").alias("articulos"),
        F.size("items").alias("n_articulos"),
        F.col("baskets").alias("tickets"),
        (F.col("baskets") / baskets.count).alias("soporte"),
    )


def affinity_groups(
    sales: DataFrame, products: DataFrame, min_tickets: int = 3, min_percent: int = 2
) -> DataFrame:
    """Label each article with the smallest id in its connected component of the co-purchase graph.

    Two articles have an edge if they share at least `min_tickets` tickets and those make up at
    least `min_percent` percent of each article's tickets. This stops very common items, such as
    carrier bags, from connecting everything.
    """
    pairs = build_baskets(sales, min_tickets).frequent_pairs()
    meets_min_confidence = (
        F.col("baskets") * 100
        >= F.greatest("head_baskets", "item_baskets") * min_percent
    )
    edges = materialise(pairs.filter(meets_min_confidence).select("head", "item"))

    components = connected_components(edges, "head", "item").toDF("art_id", "grupo")
    component_sizes = components.groupBy("grupo").agg(F.count("*").alias("n_articulos"))
    endpoints = edges.select(F.explode(F.array("head", "item")).alias("art_id"))
    degrees = endpoints.groupBy("art_id").agg(F.count("*").alias("enlaces"))
    return (
        products.join(
            skew_aware_join(components, component_sizes, ["grupo"]), "art_id", "left"
        )
        .join(degrees, "art_id", "left")
        .select(
            "art_id",
            F.coalesce("grupo", "art_id").alias("grupo"),
            "n_articulos",
            "enlaces",
        )
        .fillna({"n_articulos": 1, "enlaces": 0})
    )
