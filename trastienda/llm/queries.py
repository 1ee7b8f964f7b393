"""Queries that run each corpus operator with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm import packing
from trastienda.llm.corpus import in_fold, pseudonym_key, read_table
from trastienda.llm.decontamination import Decontaminator
from trastienda.llm.jaccard_join import JaccardJoin
from trastienda.llm.language_model import ROW_KEYS, attention_scores, unigram_scores
from trastienda.llm.pseudonyms import Pseudonymiser
from trastienda.llm.quality import fit_quality_model
from trastienda.llm.quotations import link_quotations
from trastienda.llm.subwords import BroadcastTokenizer
from trastienda.llm.token_counts import count_tokens
from trastienda.llm.toxicity import fit_toxicity_model

TOKEN_LIMIT = 1_024
SEQUENCE_LENGTH = 2_048
EOS_TOKEN_ID = 1


def reply_ordered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes from each message and order it after the message it replies to."""
    return link_quotations(read_table(spark, data_dir, "conversations"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), BroadcastTokenizer(spark)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the personal identifiers in each document and list the pseudonyms used."""
    return Pseudonymiser(pseudonym_key(spark)).report(
        read_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under two models trained with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1)
    join_key = F.struct(*ROW_KEYS).alias("key")
    scores = attention_scores(docs, ~held_out, BroadcastTokenizer(spark))
    scores = scores.select(join_key, "score", "n_subwords").dropDuplicates(["key"])
    joined = unigram_scores(docs, ~held_out).select(join_key, "*").join(scores, "key")
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )
    return joined.select("doc_id", held_out.alias("held_out"), *metric_cols)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Chunk and pack `docs`, replacing each chunk's token ids with a checksum."""
    tokenizer = BroadcastTokenizer(docs.sparkSession)
    chunks = packing.tokenize_and_chunk(docs, tokenizer, SEQUENCE_LENGTH, EOS_TOKEN_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack(chunk_metadata, SEQUENCE_LENGTH)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good prose, using heuristic labels only."""
    docs = read_table(spark, data_dir, "documents")
    return fit_quality_model(docs).classify(docs)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(shingle_words=4, threshold=0.85).classes(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability, holding out the labels of 20% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms", "neighbours"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and where."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().report(docs, benchmark)
