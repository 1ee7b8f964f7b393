"""Mine frequent pairs and itemsets with exact support counts.

Generating all item pairs in a basket is quadratic, so it is done only for baskets within a size
limit. Larger baskets go through a lossless prefix filter, as used in set similarity joins: each
item's `support - 1` largest baskets form its suffix, and the rest form its prefix. If two items
share `support` baskets, the smallest of those is in both prefixes. The prefix lines therefore
generate every frequent pair as a candidate, and the suffix is only probed for those candidates.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import materialise, release, union_all
from trastienda.operators.ordered import top_n_per_group
from trastienda.session import run_in_parallel

# Baskets up to this size are paired directly; larger ones are filtered, then paired in blocks.
BLOCK_SIZE = 64

# In a pair, the `head` is the less frequent of the two items.
_HEAD_RENAMES = {"item": "head", "item_baskets": "head_baskets"}
_PAIR_COLUMNS = ["head", "head_baskets", "item", "item_baskets"]


class Baskets:
    """Baskets prepared for mining itemsets that occur in at least `support` baskets.

    `lines` must have an `item` column and the `key` columns that identify a basket, all non-null.
    """

    def __init__(self, lines: DataFrame, key: Sequence[str], support: int) -> None:
        if support < 1:
            raise ValueError("support must be at least 1")
        self._key, self._support = list(key), support
        lines = materialise(lines.select(*key, "item").distinct())
        item_counts = lines.groupBy("item").agg(F.count("*").alias("item_baskets"))
        # Aggregate to one row per large basket, plus one row counting all the small baskets.
        large_basket = F.when(F.col("size") > BLOCK_SIZE, F.struct(*key, "size")).alias(
            "large"
        )
        basket_counts = (
            lines.groupBy(*key)
            .agg(F.count("*").alias("size"))
            .groupBy(large_basket)
            .count()
        )
        frequent_items, basket_counts = run_in_parallel(
            lines.sparkSession,
            partial(materialise, item_counts.filter(F.col("item_baskets") >= support)),
            partial(materialise, basket_counts),
        )
        self._lines = lines.join(frequent_items, "item")
        self._large = basket_counts.dropna(subset="large").select("large.*")
        total_baskets, self._large_count = basket_counts.agg(
            F.sum("count"), F.count("large")
        ).first()
        self.count: int = total_baskets or 0

    def frequent_pairs(self) -> DataFrame:
        """Return frequent (`head`, `item`) pairs with basket counts for the pair and each item."""
        return self._frequent(self._pair_occurrences(), _PAIR_COLUMNS)

    def frequent_itemsets(self) -> DataFrame:
        """Return frequent sets of two or more sorted `items`, with their support in `baskets`.

        Itemsets grow by one item per iteration: within a basket, two frequent itemsets that differ
        only in their last item form a candidate. Items are ordered by ascending frequency, so the
        most common ones, which appear in most frequent itemsets, are never a prefix to extend.
        """
        candidates = self._pair_occurrences().withColumn("prefix", F.array("head"))
        levels, active_stages = [], []
        while True:
            levels.append(materialise(self._frequent(candidates, ["prefix", "item"])))
            if levels[-1].groupBy("prefix").count().filter("count > 1").isEmpty():
                release(*active_stages)
                items = F.sort_array(F.array_append("prefix", F.col("item")))
                return union_all(levels).select(items.alias("items"), "baskets")
            occurrences = candidates.join(levels[-1], ["prefix", "item"], "left_semi")
            occurrences = materialise(
                occurrences.select(*self._key, "prefix", *_HEAD_RENAMES)
            )
            release(*active_stages)
            active_stages = [occurrences]
            candidates = _generate_pairs(
                occurrences, occurrences, [*self._key, "prefix"]
            ).withColumn("prefix", F.array_append("prefix", F.col("head")))

    def _frequent(self, occurrences: DataFrame, columns: list[str]) -> DataFrame:
        support_counts = occurrences.groupBy(*columns).agg(
            F.count("*").alias("baskets")
        )
        return support_counts.filter(F.col("baskets") >= self._support)

    def _pair_occurrences(self) -> DataFrame:
        """Return one row for each candidate pair and basket that contains it."""
        if not self._large_count:
            return _generate_pairs(self._lines, self._lines, self._key)
        item_keys = [*self._key, "item"]
        head_keys = [*self._key, "head"]
        small_basket_lines = self._lines.join(self._large, self._key, "left_anti")
        large_basket_lines = materialise(self._lines.join(self._large, self._key))
        largest_per_item = top_n_per_group(
            large_basket_lines,
            ["item"],
            [F.desc("size"), *self._key],
            self._support - 1,
        )
        suffix_lines = materialise(largest_per_item.select(*item_keys))
        prefix_lines = materialise(
            large_basket_lines.join(suffix_lines, item_keys, "left_anti")
        )
        direct_pairs = _generate_pairs(
            small_basket_lines, small_basket_lines, self._key
        ).unionByName(_generate_pairs_in_blocks(prefix_lines, self._key))
        direct_pairs = materialise(direct_pairs)

        candidates = direct_pairs.select(*_PAIR_COLUMNS).distinct()
        head_in_suffix = candidates.join(
            suffix_lines.withColumnsRenamed(_HEAD_RENAMES), "head"
        )
        item_in_suffix = candidates.join(suffix_lines, "item")
        suffix_pairs = [
            head_in_suffix.join(large_basket_lines, item_keys, "left_semi"),
            item_in_suffix.join(
                prefix_lines.withColumnsRenamed(_HEAD_RENAMES), head_keys, "left_semi"
            ),
        ]
        return union_all([direct_pairs, *suffix_pairs])


def _generate_pairs(
    heads: DataFrame, tails: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join on `join_keys` to pair each row of `tails` with every less frequent item in `heads`."""
    head_items = heads.select(*join_keys, *_HEAD_RENAMES).withColumnsRenamed(
        _HEAD_RENAMES
    )
    head_is_rarer = (
        "head_baskets < item_baskets OR head_baskets = item_baskets AND head < item"
    )
    return (
        tails.join(head_items, join_keys)
        .filter(head_is_rarer)
        .select(*join_keys, *_PAIR_COLUMNS)
    )


def _generate_pairs_in_blocks(lines: DataFrame, key: list[str]) -> DataFrame:
    """Run `_generate_pairs` on baskets split into blocks, to spread large baskets across tasks."""
    n_blocks = F.ceil(F.col("size") / BLOCK_SIZE)
    tails = lines.withColumn("block", F.pmod(F.xxhash64("item"), n_blocks))
    heads = lines.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    return _generate_pairs(heads, tails, [*key, "block"]).drop("block")
