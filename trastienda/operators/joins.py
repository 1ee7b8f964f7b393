"""Join a large table to a lookup table that has one row per join key.

These joins never force a table to be broadcast. Spark broadcasts a side that it measures to be
small; otherwise it shuffles both sides and splits the partitions skewed by hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 18


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to an aggregated `lookup` so that skewed partitions of `facts` can be split."""
    return facts.join(hide_partitioning(lookup, join_keys), list(join_keys), how)


def hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide from the optimiser that `df` is partitioned by `keys`.

    Spark splits a skewed join only when both sides come directly from a shuffle. An aggregate or
    window on the join keys does not, because it is already partitioned. Wrapping the keys in an
    identity expression forces a shuffle, which re-enables skew join handling.
    """
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def filter_matched(facts: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of `facts` whose `join_key` exists in `lookup`."""
    return facts.join(lookup.select(join_key), join_key, "left_semi")


def flag_matched(
    facts: DataFrame, lookup: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true if the row's `join_key` is in `lookup`, whose keys must be unique."""
    joined = facts.join(
        lookup.select(join_key, F.lit(True).alias(flag_column)), join_key, "left"
    )
    return joined.select(*facts.columns, F.isnotnull(flag_column).alias(flag_column))


def split_by_bitmap_filter(
    df: DataFrame, lookup: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose integer `join_key` may be in `lookup`, and the remaining rows.

    A fixed-size bitmap avoids shuffling `df`. Its false positive rate grows with the number of
    keys, so the first result must still go through an exact join.
    """
    key_hash = F.xxhash64(F.col(join_key).cast("long"))
    word_index = F.pmod(key_hash, F.lit(BITMAP_WORDS))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = lookup.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_match = (word_index == F.col("sieve_word")) & (
        F.bit_get("sieve_bits", bit_index) == 1
    )
    return tuple(
        df.join(F.broadcast(bitmap), might_match, how)
        for how in ("left_semi", "left_anti")
    )
