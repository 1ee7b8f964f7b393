"""Streaming ingestion of incoming files into Bronze, with audit columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trastienda.sources import schemas
from trastienda.streaming.job import StreamJob

_DATE_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}


class BronzeStream(StreamJob):
    """Append the raw rows of a source `table` to Bronze with per-micro-batch audit columns.

    Spark's file sink logs the files of each micro-batch, and the checkpoint records the batch
    timestamp. A restart therefore neither duplicates rows nor changes their audit values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        source_system: str = "file_drop",
    ) -> None:
        super().__init__(spark, f"{folder}/progress/{table}")
        self.source_system = source_system
        self.path = f"{folder}/{table}"
        self.schema = f"{schemas.SOURCE[table]}, {schemas.AUDIT}"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        now = F.current_timestamp()
        now_utc = F.convert_timezone(None, F.lit("UTC"), now.cast("timestamp_ntz"))
        audit_columns = {
            "ingestion_timestamp": now_utc,
            "source_system": F.lit(self.source_system),
            "batch_id": F.concat(F.lit("stream-"), F.unix_millis(now)),
        }
        partition_columns = {
            name: F.date_format(F.to_date(now_utc), fmt)
            for name, fmt in _DATE_PARTITION_FORMATS.items()
        }
        sink = stream.withColumns(audit_columns | partition_columns).writeStream.format(
            "parquet"
        )
        return sink.partitionBy(*partition_columns).option("path", self.path)

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .drop(*_DATE_PARTITION_FORMATS)
        )
