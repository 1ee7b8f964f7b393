"""Count terms across a corpus and join per-term values back to the documents.

Term frequencies are heavily skewed. Frequent terms are joined map-side against a size-limited
broadcast table, which avoids both a shuffle and hot keys. Only the rare terms are shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.arrays import sum_by_group, to_lists
from trastienda.llm.tasks import LARGE_SLICE_BYTES, Columns, map_slices, select_texts
from trastienda.llm.words import Splitter, count_pairs
from trastienda.operators.frames import materialise

MAX_BROADCAST_TERMS = 1 << 18
BROADCAST_TERM_BYTES = 64


def count_terms(
    docs_df: DataFrame, splitter: Splitter, subset_filter: Column | None = None
) -> DataFrame:
    """Return one row per distinct `term` with its counts.

    `occurrences` covers all documents, and `in_subset` only those matching `subset_filter`.
    """

    def count_batch_terms(batch: pa.RecordBatch) -> Columns:
        words = splitter(batch["text"])
        encoded = words.strings().dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_terms = len(encoded.dictionary)
        subset_mask = np.repeat(
            batch["chosen"].to_numpy(zero_copy_only=False), words.counts
        )
        return {
            "term": encoded.dictionary,
            "occurrences": np.bincount(codes, minlength=n_terms),
            "in_subset": np.bincount(codes[subset_mask], minlength=n_terms),
        }

    is_in_subset = (
        F.lit(False)
        if subset_filter is None
        else F.coalesce(subset_filter, F.lit(False))
    )
    schema = "term string, occurrences long, in_subset long"
    counts_df = map_slices(
        select_texts(docs_df, is_in_subset.alias("chosen")),
        count_batch_terms,
        schema,
        LARGE_SLICE_BYTES,
    )
    total_cols = (F.sum(name).alias(name) for name in ("occurrences", "in_subset"))
    return counts_df.groupBy("term").agg(*total_cols)


def get_top_terms(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` rows with the highest `occurrences`, avoiding a global sort.

    `counts_df` is scanned twice and should already be materialised.
    """
    frequency_bucket = F.floor(4 * F.log2("occurrences"))
    min_bucket, cumulative_rows = float("inf"), 0
    for bucket, n_rows in sorted(
        counts_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows <= limit:
            min_bucket = bucket
    return counts_df.filter(frequency_bucket >= min_bucket).toArrow().combine_chunks()


def sum_over_terms(
    texts_df: DataFrame,
    splitter: Splitter,
    vocabulary_df: DataFrame,
    value_cols: Sequence[str],
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Replace each row's `text` with `n_terms` and the sum of each of `value_cols` over its terms.

    `vocabulary_df` is the materialised output of `count_terms` on the same rows, with `value_cols`
    added. `max_broadcast_terms` shifts work between the broadcast and shuffle joins and does not
    affect the result.
    """
    short_terms_df = vocabulary_df.filter(
        F.octet_length("term") <= BROADCAST_TERM_BYTES
    )
    frequent_terms = get_top_terms(
        short_terms_df.select("term", "occurrences", *value_cols), max_broadcast_terms
    )
    terms_broadcast = texts_df.sparkSession.sparkContext.broadcast(frequent_terms)
    passthrough_schema = texts_df.drop("text").schema

    def join_frequent_terms(batch: pa.RecordBatch) -> Columns:
        words = splitter(batch["text"])
        lookup = terms_broadcast.value
        encoded = words.strings().dictionary_encode()
        rows, codes, frequencies = count_pairs(words.rows, encoded.indices.to_numpy())
        lookup_idx = (
            pc.index_in(encoded.dictionary, lookup["term"])
            .fill_null(-1)
            .to_numpy()[codes]
        )
        rare_idx = np.flatnonzero(lookup_idx < 0)
        rare_terms = pa.StructArray.from_arrays(
            [encoded.dictionary.take(codes[rare_idx]), frequencies[rare_idx]],
            ["term", "frequency"],
        )
        partial_sums = {
            name: sum_by_group(
                rows, frequencies * np.append(lookup[name], 0)[lookup_idx], len(batch)
            )
            for name in value_cols
        }
        return {
            **{name: batch[name] for name in passthrough_schema.names},
            "n_terms": words.counts,
            "rare": to_lists(
                rare_terms, np.searchsorted(rows[rare_idx], np.arange(len(batch) + 1))
            ),
            **partial_sums,
        }

    schema = f"{passthrough_schema.toDDL()}, n_terms long, rare array<struct<term:string,frequency:int>>"
    schema += "".join(f", {name} double" for name in value_cols)
    partial_df = map_slices(texts_df, join_frequent_terms, schema, LARGE_SLICE_BYTES)
    partial_df = materialise(
        partial_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    rare_sums_df = (
        partial_df.select("row_no", F.inline("rare"))
        .join(vocabulary_df, "term")
        .groupBy("row_no")
        .agg(
            *(
                F.sum(F.col("frequency") * F.col(name)).alias(f"rare_{name}")
                for name in value_cols
            )
        )
    )
    total_cols = (
        (F.col(name) + F.zeroifnull(f"rare_{name}")).alias(name) for name in value_cols
    )
    return partial_df.join(rare_sums_df, "row_no", "left").select(
        *passthrough_schema.names, "n_terms", *total_cols
    )
