"""Merkle trees of documents, built with native Spark functions only.

The leaves are paragraphs (the lines of a text), grouped into sections by content-defined chunking:
a section ends at an empty line or after a paragraph whose digest is below a threshold. Boundaries
move with the content, so inserting a paragraph changes one section instead of all later ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.llm.expressions import let, split_where
from trastienda.llm.tasks import text_or_empty

# Non-root SHA-256 digests are truncated to 128 bits.
NODE_HASH_LENGTH = 32
# A digest below this threshold ends a section (one in four, on average).
SECTION_END = "4"


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as a struct of `root` and `sections`.

    Each section has a `digest` and `paragraphs`, each with a `digest`, `number` and `length`.
    Two roots are equal if and only if the texts are. Null text is treated as empty.
    """

    def build_leaf(line: Column, index: Column) -> Column:
        digest = _digest("paragraph", line)
        length = F.length(line).alias("length")
        return F.struct(digest, index.alias("number"), length)

    def is_section_start(previous: Column, _: Column) -> Column:
        return (previous["length"] == 0) | (previous["digest"] < SECTION_END)

    def build_section(paragraphs: Column) -> Column:
        return F.struct(
            _digest("section", paragraphs["digest"]), paragraphs.alias("paragraphs")
        )

    def build_tree(sections: Column) -> Column:
        root = F.sha2(F.concat_ws(":", F.lit("root"), sections["digest"]), 256)
        return F.struct(root.alias("root"), sections.alias("sections"))

    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), build_leaf)
    return let(
        F.transform(split_where(leaves, is_section_start), build_section), build_tree
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the Merkle `tree` of each document's full text.

    The output has exactly one row per input row, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    return docs.select("doc_id", merkle_tree(text_or_empty()).alias("tree"))


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Dice similarity (0 to 1) of two trees' distinct paragraphs."""

    def distinct_leaves(tree: Column) -> Column:
        paragraphs = F.flatten(tree["sections"]["paragraphs"])
        leaf_keys = F.transform(
            paragraphs, lambda leaf: F.concat(leaf["digest"], leaf["length"])
        )
        return F.array_distinct(leaf_keys)

    def total_weight(leaf_keys: Column) -> Column:
        def add_weight(acc: Column, leaf: Column) -> Column:
            return acc + 1 + F.substr(leaf, F.lit(NODE_HASH_LENGTH + 1)).cast("long")

        return F.aggregate(leaf_keys, F.lit(0).cast("long"), add_weight)

    def dice(pair: Column) -> Column:
        return (
            2
            * total_weight(F.array_intersect(pair[0], pair[1]))
            / total_weight(F.flatten(pair))
        )

    is_equal = left["root"] == right["root"]
    return F.when(is_equal, 1.0).otherwise(
        let(F.array(distinct_leaves(left), distinct_leaves(right)), dice)
    )


def diff_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two outputs of `fingerprints`.

    Each row has `doc_id`, the `change` (removed, added or moved), the 0-based `section` and
    `paragraph` indices, and the paragraph's `length`. Indices refer to the old text for removals
    and to the new text otherwise. Only differing subtrees are expanded. A document present on one
    side only is reported as fully removed or added. Rows with a null id are dropped, and if an id
    has several trees, the one with the largest root is used.
    """

    def deduplicate_by_id(trees: DataFrame, alias: str) -> DataFrame:
        return (
            trees.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(F.max("tree").alias(alias))
        )

    sections = (
        deduplicate_by_id(old, "old")
        .join(deduplicate_by_id(new, "new"), "doc_id", "full")
        .filter("NOT old.root <=> new.root")
        .unpivot("doc_id", ["old", "new"], "side", "tree")
        .select(
            "doc_id", "side", F.posexplode("tree.sections").alias("section", "node")
        )
        .select("doc_id", "side", "section", "node.*")
    )
    paragraphs = (
        _find_unmatched_or_moved(sections, "section")
        .select("doc_id", "side", "section", F.inline("paragraphs"))
        .withColumnRenamed("number", "paragraph")
    )
    change = F.when(F.col("paired"), "moved").when(F.col("side") == "old", "removed")
    return (
        _find_unmatched_or_moved(paragraphs, "paragraph")
        .filter("side = 'new' OR NOT paired")
        .withColumn("change", change.otherwise("added"))
        .select("doc_id", "change", "section", "paragraph", "length")
    )


def _find_unmatched_or_moved(nodes: DataFrame, order_col: str) -> DataFrame:
    """Return nodes with no match on the other side, and `paired` nodes that are out of order."""
    occurrence = F.row_number().over(
        Window.partitionBy("doc_id", "side", "digest").orderBy(order_col)
    )
    pair_window = Window.partitionBy("doc_id", "digest", "copy")
    rank = F.row_number().over(
        Window.partitionBy("doc_id", "side", "paired").orderBy(order_col)
    )
    return (
        nodes.repartition("doc_id")
        .withColumn("copy", occurrence)
        .withColumn("paired", F.count("*").over(pair_window) == 2)
        .withColumn("turn", rank)
        .withColumn(
            "in_order",
            F.min("turn").over(pair_window) == F.max("turn").over(pair_window),
        )
        .filter("NOT (paired AND in_order)")
    )


def _digest(level: str, content: Column) -> Column:
    """Hash `content` prefixed with its tree level, so a paragraph cannot collide with a section."""
    digest = F.sha2(F.concat_ws(":", F.lit(level), content), 256)
    return F.substring(digest, 1, NODE_HASH_LENGTH).alias("digest")
