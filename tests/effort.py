"""Helpers for collecting Spark's shuffle and task metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import shake_128

from pyspark.sql import SparkSession

from tests.rows import sale

SALES, BYTES_PER_SALE = 4_000, 400


@dataclass
class JobMetrics:
    shuffled_bytes: int = 0
    most_tasks: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect metrics for jobs started in the block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if (stage := tracker.getStageInfo(stage_id)) and stage.numCompletedTasks:
            last_attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_bytes += last_attempt.shuffleWriteBytes()
            metrics.most_tasks = max(metrics.most_tasks, stage.numTasks)


def incompressible_sales() -> list[dict]:
    """Generate sales, including two duplicates, with incompressible synthetic payment types."""
    sale_ids = [*range(SALES), 5, 6]
    return [
        sale(n, tipo_pago=shake_128(b"%d" % n).hexdigest(BYTES_PER_SALE // 2))
        for n in sale_ids
    ]


def assert_sales_not_shuffled(metrics: JobMetrics) -> None:
    assert 0 < metrics.shuffled_bytes < SALES * BYTES_PER_SALE / 3
