"""Audit evidence for a run: a small CSV file and a human-readable summary per job."""

import csv
import io
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from trastienda import clock
from trastienda.operators.frames import create_local_dataframe
from trastienda.session import create_scratch_folder
from trastienda.sources import schemas
from trastienda.sources.csv_files import read_csv
from trastienda.sources.tables import FolderTables

# Evidence table schemas, keyed by the job that writes them. Each has one row per table, rule or
# run, so its size is independent of data volume.
EVIDENCE = {
    "source_db_load": "source_table string, db_table string, row_count bigint",
    "bronze_ingest": schemas.FEEDS["ctl_ingest_log"],
    "kpi_partitioned_write": "table_name string, row_count bigint, files bigint",
    "quality_report": """
        layer string, table_name string, check_name string, status string, detail string""",
    "expectation_suite": """
        table_name string, expectation string, success boolean, unexpected_count bigint,
        details string""",
    "error_table": """
        error_timestamp timestamp_ntz, table_name string, error_type string,
        error_description string, severity string, records_affected bigint""",
    "silver_profile": """
        table_name string, total_rows bigint, duplicate_rows bigint, rows_with_nulls bigint,
        conforming_rows bigint, conforming_pct double""",
    "volume_alert": """
        batch_id string, table_name string, records_processed bigint, expected double,
        diff_pct double""",
    "run_history": schemas.RUN_HISTORY,
    "execution_report": "section string, available boolean, entries bigint, problems bigint",
    "run_notification": """
        checks_total bigint, checks_passed bigint, checks_failed bigint,
        expectations_status string, errors_status string""",
}


class Evidence(FolderTables):
    """The latest results of each job, stored as `<job>.csv` and `<job>.txt` in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, EVIDENCE)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        return cls(spark, create_scratch_folder(spark, "evidence"))

    def exists(self, name: str) -> bool:
        return self.folder.exists(f"{name}.csv")

    def read(self, name: str) -> DataFrame:
        return read_csv(self.spark, self.folder / f"{name}.csv", self.declared[name])

    def record(
        self, name: str, rows: Sequence[Sequence], summary: Mapping[str, object]
    ) -> DataFrame:
        """Overwrite a job's result rows and summary, and return the rows as a DataFrame."""
        buffer = io.StringIO()
        header = schemas.column_names(self.declared[name])
        csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
        self.folder.write_text(f"{name}.csv", buffer.getvalue())
        self.summarise(name, summary)
        return create_local_dataframe(self.spark, rows, self.declared[name])

    def summarise(self, name: str, summary: Mapping[str, object]) -> None:
        self.folder.write_text(f"{name}.txt", format_text_report(name, summary))

    def summary(self, name: str) -> dict[str, str]:
        """Read the metrics written by `summarise`, as strings."""
        _, *lines = self.folder.read_text(f"{name}.txt").splitlines()
        return dict(line.split(": ", 1) for line in lines)


def format_text_report(title: str, metrics: Mapping[str, object]) -> str:
    """Format a report with a timestamped heading and one line per metric."""
    heading = f"{title} at {clock.utc_now():%Y-%m-%d %H:%M:%S} UTC"
    return "\n".join(
        [heading, *(f"{label}: {value}" for label, value in metrics.items()), ""]
    )
