"""Tests for how Python workers use and release executor memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tests.llm.texts import make_prose
from trastienda.llm.jaccard_join import JaccardJoin
from trastienda.llm.tasks import LARGE_SLICE_BYTES, map_slices


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    texts = spark.range(3_000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    batch_stats = texts.mapInArrow(measure_batches, "rows long, size long").collect()
    assert sum(batch.rows for batch in batch_stats) == 3_000
    assert max(batch.size for batch in batch_stats) < 1.1 * LARGE_SLICE_BYTES


def test_shingle_counting_has_bounded_peak_memory_per_word():
    texts = [make_prose(n, 1_000) for n in range(1_000)] + [
        "one two three four five"
    ] * 3
    batch = pa.record_batch({"doc_id": np.arange(len(texts))[::-1] + 7, "text": texts})
    tracemalloc.start()
    frequent_shingles = JaccardJoin()._frequent_in_slice(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (3, 7) in zip(
        frequent_shingles["n"], frequent_shingles["first"], strict=True
    )
    assert peak_bytes < 60 * sum(len(text.split()) for text in texts)


def test_worker_releases_free_memory_after_each_task(corpus, monkeypatch):
    release_count = corpus([]).sparkSession.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "trastienda.llm.tasks.return_free_memory", lambda: release_count.add(1)
    )
    docs = corpus([(n, "some text") for n in range(30)])
    ids = map_slices(
        docs, lambda batch: {"doc_id": batch["doc_id"]}, "doc_id long"
    ).collect()
    assert len(ids) == 30 and release_count.value == 3
