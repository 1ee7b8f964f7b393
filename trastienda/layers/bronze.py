"""Bronze layer: all source rows, unmodified, with batch audit columns added."""

import re
import time
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import timestamp_ntz_lit
from trastienda.operators.frames import union_all
from trastienda.session import map_in_parallel
from trastienda.sources import schemas
from trastienda.sources.evidence import Evidence
from trastienda.sources.files import BYTES_PER_MB, Folder
from trastienda.sources.tables import SUCCESS_MARKER, FolderTables, TableSet, store

_LOG_SCHEMA = schemas.FEEDS["ctl_ingest_log"]
_LOG_METRICS = ("records_processed", "file_size_mb", "duration_seconds")


@dataclass(frozen=True)
class Batch:
    """Audit metadata shared by all rows in an ingestion batch."""

    ingestion_timestamp: datetime
    source_system: str
    batch_id: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", self.batch_id):
            raise ValueError(f"{self.batch_id!r} cannot name a batch's folder")

    def location(self, table_name: str) -> str:
        """Return this batch's partition path for a table, relative to the Bronze folder."""
        date_partition = f"{self.ingestion_timestamp:year=%Y/month=%m/day=%d}"
        return f"{table_name}/{date_partition}/batch={self.batch_id}"

    def stamp(self, df: DataFrame) -> DataFrame:
        audit_cols = {
            "ingestion_timestamp": timestamp_ntz_lit(self.ingestion_timestamp),
            "source_system": F.lit(self.source_system),
            "batch_id": F.lit(self.batch_id),
        }
        return df.withColumns(audit_cols)


class BronzeBatch(FolderTables):
    """Reader for the source tables of a single batch, excluding the audit columns."""

    def __init__(self, spark: SparkSession, folder: str, batch: Batch) -> None:
        super().__init__(spark, folder, schemas.SOURCE)
        self.batch = batch

    def exists(self, name: str) -> bool:
        return self.folder.exists(f"{self.batch.location(name)}/{SUCCESS_MARKER}")

    def read(self, name: str) -> DataFrame:
        path = self.folder / self.batch.location(name)
        return self.spark.read.schema(self.declared[name]).parquet(path)


class Bronze:
    """Manages the batches and ingestion log in a Bronze folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)

    def ingest(
        self, source: TableSet, batch: Batch, evidence: Evidence
    ) -> dict[str, int]:
        """Append the source tables as a new batch and return their row counts.

        An existing batch ID is treated as a retry: the first attempt's audit metadata is reused
        and only the tables it did not finish are copied.
        """
        source.require(schemas.SOURCE)
        if not self.folder.exists(_batch_header_path(batch.batch_id)):
            self.folder.write_record(
                _batch_header_path(batch.batch_id), asdict(batch), exclusive=True
            )
        batch = self.tables(batch.batch_id).batch
        ingest_log = map_in_parallel(
            self.spark, lambda name: self._copy(source, name, batch), schemas.SOURCE
        )

        entries = ingest_log.values()
        rows = [
            [entry[name] for name in schemas.column_names(_LOG_SCHEMA)]
            for entry in entries
        ]
        totals = {
            f"total {name}": round(sum(e[name] for e in entries), 4)
            for name in _LOG_METRICS
        }
        evidence.record(
            "bronze_ingest", rows, asdict(batch) | {"tables": len(rows)} | totals
        )
        return {name: entry["records_processed"] for name, entry in ingest_log.items()}

    def tables(self, batch_id: str) -> BronzeBatch:
        """Return the tables of one batch, as input for the Silver layer."""
        header = self.folder.read_record(_batch_header_path(batch_id))
        if header is None:
            raise FileNotFoundError(f"No batch {batch_id!r} in {self.folder.address}")
        ingested_at = datetime.fromisoformat(header["ingestion_timestamp"])
        batch = Batch(ingested_at, header["source_system"], batch_id)
        return BronzeBatch(self.spark, self.folder.address, batch)

    def log(self) -> DataFrame:
        """Return the row count, size and duration per table and batch. Used by volume checks."""
        return self.spark.read.json(
            self.folder / "log", _LOG_SCHEMA, recursiveFileLookup=True
        )

    def contents(self) -> DataFrame:
        """Return the ingestion log with partition paths and the actual stored row counts."""
        join_keys = ["table_name", "batch_id"]
        reader = self.spark.read.schema(schemas.AUDIT)
        stored_rows = union_all(
            reader.parquet(self.folder / name).select(
                F.lit(name).alias("table_name"), "batch_id"
            )
            for name in schemas.SOURCE
        )
        date_partition = F.date_format(
            F.to_date("ingestion_timestamp"), "'year='yyyy'/month='MM'/day='dd"
        )
        return (
            self.log()
            .join(stored_rows.groupBy(*join_keys).count(), join_keys, "left")
            .select(
                *join_keys,
                "source_system",
                "ingestion_timestamp",
                date_partition.alias("partition_path"),
                F.coalesce("count", F.lit(0)).alias("records_processed"),
                "file_size_mb",
                "duration_seconds",
            )
        )

    def _copy(self, source: TableSet, name: str, batch: Batch) -> dict:
        """Copy a table unless it is already logged for this batch, and return its log entry."""
        log_path = f"log/{batch.batch_id}/{name}.json"
        if entry := self.folder.read_record(log_path):
            return entry | asdict(batch)
        start_time = time.monotonic()
        location = batch.location(name)
        row_count = store(
            batch.stamp(source.read(name)), self.folder / location
        ).count()
        entry = asdict(batch) | {
            "table_name": name,
            "records_processed": row_count,
            "file_size_mb": round(self.folder.size(location) / BYTES_PER_MB, 4),
            "duration_seconds": round(time.monotonic() - start_time, 2),
        }
        self.folder.write_record(log_path, entry)
        return entry


def _batch_header_path(batch_id: str) -> str:
    return f"batches/{batch_id}.json"
