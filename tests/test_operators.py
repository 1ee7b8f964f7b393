"""Compare distributed operators with brute-force implementations on skewed data."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from trastienda.operators import cooccurrence, copies, ordered
from trastienda.operators.components import connected_components
from trastienda.operators.frames import filter_without_pushdown, create_local_dataframe


def ranking_window() -> WindowSpec:
    return Window.partitionBy("team").orderBy("points", "id")


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    rng = random.Random(5)
    teams = ["hot"] * 12 + ["a", "z", None]
    rows = [(n, rng.choice(teams), rng.choice([None, *range(9)])) for n in range(2_500)]
    return create_local_dataframe(
        spark, [*rows, (-1, "alone", 4)], "id bigint, team string, points bigint"
    )


def largest_partition_share(df: DataFrame, key) -> float:
    sizes = [row["count"] for row in df.groupBy(key).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_key_is_distributed_across_slices(skewed):
    sliced = ordered.sort_into_slices(skewed, ["team", "points", "id"])
    assert largest_partition_share(sliced, ordered.SLICE_COLUMN) < 0.33


def test_ranks_match_window_function(skewed):
    group_size = F.count("*").over(Window.partitionBy("team"))
    expected = skewed.select("*", F.row_number().over(ranking_window()), group_size)
    ranked = ordered.with_rank(skewed, ["team"], ["points", "id"])
    assert_same_rows(ranked.collect(), expected.collect())


@pytest.mark.parametrize(
    ("operator", "aggregate"),
    [(ordered.with_running_sums, F.sum), (ordered.with_running_maxima, F.max)],
)
def test_running_aggregates_match_window_function(skewed, operator, aggregate):
    value = F.when(F.col("points") < 3, F.col("id") % 17)
    sliced = ordered.sort_into_slices(skewed, ["team", "points", "id"])
    result = operator(sliced, ["team"], so_far=value).select("id", "so_far")
    expected = skewed.select("id", aggregate(value).over(ranking_window()))
    assert_same_rows(result.collect(), expected.collect())


@pytest.mark.parametrize("rows", [1, 7, 1_200])
def test_trailing_aggregates_span_block_boundaries(skewed, rows):
    result = ordered.with_trailing_aggregates(
        skewed, ["team"], ["points", "id"], rows, total=F.sum("id")
    )
    expected = skewed.select(
        "*", F.sum("id").over(ranking_window().rowsBetween(-rows, -1))
    )
    assert_same_rows(result.collect(), expected.collect())


def test_get_latest_records_preserves_nulls_and_treats_null_order_as_oldest(spark):
    rows = [(1, None, "first"), (1, 2, None), (1, 1, "second"), (2, None, "only")]
    versions = create_local_dataframe(spark, rows, "id int, at int, note string")
    latest = copies.get_latest_records(versions, ["id"], ["at"])
    assert_same_rows(latest.collect(), [(1, 2, None), (2, None, "only")])


def test_replicate_rows_numbers_copies_consecutively_across_partitions(spark):
    num_copies = 40 * copies.COPIES_PER_TASK + 3
    replicated = copies.replicate_rows(
        create_local_dataframe(
            spark, [(1, 2), (2, num_copies)], "id int, copies bigint"
        )
    )
    counts = replicated.groupBy("id").agg(
        F.count("*"), F.count_distinct("copy_no"), F.max("copy_no")
    )
    assert_same_rows(
        counts.collect(), [(1, 2, 2, 2), (2, num_copies, num_copies, num_copies)]
    )
    assert largest_partition_share(replicated, F.spark_partition_id()) < 0.5


def test_filter_without_pushdown_drops_false_and_null(skewed):
    condition = F.col("points") > 4
    assert_same_rows(
        filter_without_pushdown(skewed, condition).collect(),
        skewed.filter(condition).collect(),
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((900, n) for n in range(500, 600)),
        (700, 701),
        (701, 702),
    ]
    edges += [(702, 700), (701, 700), (800, 800)]
    result = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    groups = [range(200), [*range(500, 600), 900], range(700, 703)]
    assert dict(result.collect()) == {
        node: min(group) for group in groups for node in group
    }


def make_baskets(spark, transactions: list, support: int) -> cooccurrence.Baskets:
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    df = create_local_dataframe(spark, rows, "basket int, item int")
    return cooccurrence.Baskets(df, ["basket"], support)


@pytest.mark.parametrize(("block_size", "support"), [(64, 4), (3, 1), (3, 4), (6, 7)])
def test_frequent_itemsets_match_brute_force(spark, monkeypatch, block_size, support):
    monkeypatch.setattr(cooccurrence, "BLOCK_SIZE", block_size)
    rng = random.Random(support)
    transactions = [
        rng.choices(range(14), k=rng.choice([1, 2, 3, 4, 11])) for _ in range(50)
    ]
    counts = Counter(
        items
        for basket in transactions
        for size in range(2, len(basket) + 1)
        for items in combinations(sorted(set(basket)), size)
    )
    baskets = make_baskets(spark, transactions, support)
    result = {tuple(items): n for items, n in baskets.frequent_itemsets().collect()}
    assert baskets.count == len(transactions)
    assert result == {items: n for items, n in counts.items() if n >= support}


def test_large_baskets_are_fully_counted_without_pair_explosion(spark):
    """Generating all pairs for either large basket would produce five billion rows."""
    transactions = [range(100_000), range(100_000), [7, 8], [7, 9], [7, 9]]
    pairs = make_baskets(spark, transactions, support=3).frequent_pairs()
    assert_same_rows(
        pairs.select("head", "item", "baskets").collect(), [(8, 7, 3), (9, 7, 4)]
    )
