"""Base classes for streaming jobs.

Sales, stock snapshots and run events can arrive weeks late and must still be processed. That rules
out a watermark, so Spark's state store would grow without bound. Jobs instead keep state in the
tables they maintain, and each micro-batch reads only the affected partitions. Within a
micro-batch, duplicates are also reduced before the shuffle and skewed joins are split.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trastienda.operators.frames import cached
from trastienda.sources.versioned import Partitioning, VersionedTable


class StreamJob(ABC):
    """A streaming job with its tables and checkpoint in `folder`. Reuse the folder to resume."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Process `stream` at the given trigger interval until the returned query is stopped."""
        return self._checkpointed(stream).trigger(processingTime=every).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint, then stop and return `result()`."""
        self._checkpointed(stream).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def _checkpointed(self, stream: DataFrame) -> DataStreamWriter:
        return self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )


class MergingJob(StreamJob):
    """A job that merges each micro-batch into versioned tables."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the stream."""
        return stream

    @abstractmethod
    def apply(self, rows: DataFrame, batch_no: int) -> None:
        """Write one prepared micro-batch. Must be idempotent: any failure causes a full replay."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(rows: DataFrame, batch_no: int) -> None:
            with cached(rows):
                self.apply(rows, batch_no)

        return self.prepare(stream).writeStream.foreachBatch(process_batch)

    def table(
        self, name: str, schema: str, partitioning: Partitioning, **options: int
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, partitioning, **options
        )


def has_batch(table: VersionedTable, batch_no: int) -> bool:
    """Return whether the commit metadata of `table` shows that `batch_no` was already written."""
    return table.marks.get("batch_no", -1) >= batch_no
