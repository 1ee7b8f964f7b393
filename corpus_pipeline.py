"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages but the last preserve the input columns, whatever their names. Empty input yields empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from trastienda.llm.corpus import pseudonym_key, read_table
from trastienda.llm.decontamination import Decontaminator
from trastienda.llm.jaccard_join import JaccardJoin
from trastienda.llm.pseudonyms import Pseudonymiser
from trastienda.llm.quality import fit_quality_model
from trastienda.llm.queries import packing_manifest
from trastienda.operators.frames import materialise, release


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on `docs` and drop rejected rows, including null and empty texts."""
    return fit_quality_model(docs).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row per group of exact or near duplicates. Rows with a null ID are kept."""
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts never match."""
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal identifiers in each row, preserving text length and nulls."""
    return Pseudonymiser(pseudonym_key(spark)).rewrite(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. A null or empty text contributes only its end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialise(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
