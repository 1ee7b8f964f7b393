"""Pipeline integration tests: each stage applies its rules and preserves clean documents."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_ROWS, replace_words, make_prose
from trastienda.operators.frames import materialise, create_local_dataframe

ITEM = make_prose(500, 30)
# Synthetic card number.
CARD = "4111111111111111"


@pytest.fixture
def folder(spark, tmp_path) -> Path:
    benchmark = create_local_dataframe(spark, [(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_each_stage_drops_or_modifies_only_targeted_documents(spark, corpus, folder):
    rows = [(n, make_prose(n + 1, 120)) for n in range(40)]
    rows += [
        (50, "$$$ ### %%% " * 20),
        (51, make_prose(1, 120)),
        (52, replace_words(make_prose(2, 120), 60)),
        (53, f"{make_prose(53, 80)} {ITEM}"),
        (54, f"{make_prose(54, 80)} {CARD}"),
        *EDGE_CASE_ROWS[:-1],
    ]
    docs, dropped_by_stage = corpus(rows), {}
    ids = Counter(doc_id for doc_id, _ in rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_columns, docs = docs.columns, materialise(stage(spark, docs, str(folder)))
        input_ids = ids
        ids = Counter(row.doc_id for row in docs.collect())
        dropped_by_stage[name] = sorted((input_ids - ids).elements())
        assert docs.columns == input_columns and not ids - input_ids
    assert dropped_by_stage == {
        "quality": [50, 901, 902, 903],
        "near_duplicates": [51, 52, 905],
        "decontamination": [53],
        "pseudonyms": [],
    }
    assert [row.doc_id for row in docs.collect() if row[:2] not in rows] == [54]
    first_chunks = (
        corpus_pipeline.pack(spark, docs, str(folder)).filter("start = 0").collect()
    )
    assert Counter(chunk.doc_id for chunk in first_chunks) == ids


@pytest.mark.parametrize("n_documents", [0, 3])
def test_run_packs_deduplicated_documents(spark, corpus, folder, n_documents):
    rows = [(n, make_prose(n % 2, 50)) for n in range(n_documents)]
    corpus(rows).write.parquet(str(folder / "documents.parquet"))
    chunks = corpus_pipeline.run(spark, str(folder)).collect()
    assert sorted(chunk.doc_id for chunk in chunks) == [0, 1][:n_documents]
