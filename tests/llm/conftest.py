"""Shared tokenizer and small-corpus fixtures for the corpus operator tests."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trastienda.llm.subwords import DEFAULT_TOKENIZER, BroadcastTokenizer
from trastienda.operators.frames import create_local_dataframe

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "score keep term ids row lot training chosen cell rank result tree text_hash".split()


@pytest.fixture(scope="session")
def corpus(spark) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a three-partition DataFrame from (ID, text) pairs.

    The DataFrame includes extra columns that must not affect the results.
    """

    def create_corpus(rows: Iterable[tuple]) -> DataFrame:
        docs = create_local_dataframe(
            spark, rows, "doc_id long, text string"
        ).repartition(3)
        return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})

    return create_corpus


@pytest.fixture(scope="session")
def tokenizer(spark) -> BroadcastTokenizer:
    return BroadcastTokenizer(spark)


@pytest.fixture(scope="session")
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
