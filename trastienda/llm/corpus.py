"""Corpus table schemas and configuration shared by all corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.session import prepare

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.trastienda.pseudonyms.secret"
DEMO_KEY = "a public key for trial runs"
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        prepare(spark).read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's `PSEUDONYM_KEY_CONF` value, falling back to `DEMO_KEY`.

    The demo key is public, so anyone can reverse pseudonyms generated with it.
    """
    return spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)


def in_fold(fold: int) -> Column:
    """Return whether a document is in the given fold, based only on a hash of `doc_id`."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(fold)
