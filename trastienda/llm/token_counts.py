"""Compute exact token counts without materialising each document's token ids."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm.subwords import BroadcastTokenizer
from trastienda.llm.tasks import Columns, map_slices, select_texts
from trastienda.llm.terms import MAX_BROADCAST_TERMS, count_terms, sum_over_terms
from trastienda.llm.words import WordSpans
from trastienda.operators.frames import materialise


def count_tokens(
    docs_df: DataFrame,
    tokenizer: BroadcastTokenizer,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each document, without truncation.

    Each distinct pre-token in the corpus is tokenized once. Its token count is joined to its
    frequency in each document, and the products are summed per document.

    Returns one row per input row, including duplicates and rows with a null id, so empty input
    gives an empty result. Null or empty text has zero bytes and tokens. Other columns are ignored.
    """

    def pre_tokenize(texts: pa.Array) -> WordSpans:
        return tokenizer.open().pretokens(texts)

    def count_subwords(batch: pa.RecordBatch) -> Columns:
        n_subwords = tokenizer.open().pieces(batch["term"]).value_lengths()
        return {
            "term": batch["term"],
            "occurrences": batch["occurrences"],
            "pieces": n_subwords,
        }

    term_counts_df = count_terms(docs_df, pre_tokenize).select("term", "occurrences")
    schema = "term string, occurrences long, pieces int"
    vocabulary_df = materialise(
        map_slices(term_counts_df, count_subwords, schema, measured="term")
    )
    texts_df = select_texts(docs_df).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    totals_df = sum_over_terms(
        texts_df, pre_tokenize, vocabulary_df, ["pieces"], max_broadcast_terms
    )
    return totals_df.select(
        "doc_id", "n_bytes", F.col("pieces").cast("long").alias("n_tokens")
    )
