"""Spark session setup, shared scratch space and parallel job execution."""

import os
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from trastienda.sources.files import TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

_SCRATCH_SETTING = "trastienda.scratch"

# Settings that must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

# Defaults that the jobs rely on. Values set by the deployment take precedence.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing a few years of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # A sale is only ~12 bytes in Parquet, and a scan task's aggregation or sort must fit in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Let a task write to a few output partitions without buffering and sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # An Arrow batch sent to Python is held in several copies, all of them off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Batch jobs favour throughput over short GC pauses, and load many generated classes.
LOCAL_JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=256m"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the UI disabled, on the master set by `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("trastienda").config(map=STARTUP_SETTINGS)
    return prepare(builder.config(map=dict(settings or {})).getOrCreate())


def local_settings(cores: int | None = None, memory: str = "4g") -> dict[str, str]:
    """Return settings for local mode, where per-job overhead outweighs data processing time."""
    cores = cores or os.cpu_count()
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": LOCAL_JAVA_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "4m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def prepare(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_DEFAULTS` to a session without overriding existing values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder in the shared checkpoint directory, deleted when the application exits."""
    return create_temporary_folder(spark, prefix).address


def create_temporary_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Like `create_scratch_folder`, but return a handle to write small files or delete it early."""
    return TemporaryFolder(spark, _checkpoint_root(spark), prefix)


def resolve_work_folder(spark: SparkSession, folder: str | None) -> str:
    """Return a job's output folder: `folder` if given, or a new scratch folder for a trial run."""
    return folder or create_scratch_folder(spark, "trial")


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope scratch folders to this block and its parallel jobs, and delete them on exit."""
    sc = spark.sparkContext
    folder = create_temporary_folder(spark, "job")
    previous_root = sc.getLocalProperty(_SCRATCH_SETTING)
    sc.setLocalProperty(_SCRATCH_SETTING, folder.address)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SETTING, previous_root)
        folder.remove()


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return sc.getLocalProperty(_SCRATCH_SETTING) or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trastienda-"))
    return sc.getCheckpointDir()


def map_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` on the items concurrently, so small tables use task slots large ones leave idle.

    All jobs finish before this returns or raises, so a retry never races with a running job.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run distinct `jobs` concurrently and return their results in order."""
    return list(map_in_parallel(spark, lambda job: job(), jobs).values())
