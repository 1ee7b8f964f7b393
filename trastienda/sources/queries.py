"""Entry points for running the CSV jobs on a folder of input Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from trastienda.session import resolve_work_folder
from trastienda.sources.csv_files import CsvExtracts
from trastienda.sources.landing import land_sales
from trastienda.sources.tables import InputTables


def csv_landing_read(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest store sales lines and return each line's parsed fields or quarantine reason."""
    lines = InputTables(spark, data_dir).read("landing_ventas")
    return land_sales(lines, resolve_work_folder(spark, folder))


def csv_export_reload(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the article master table to CSV and read it back."""
    extracts = CsvExtracts(spark, resolve_work_folder(spark, folder))
    extracts.export(InputTables(spark, data_dir), ["mstr_articulos"])
    return extracts.read("mstr_articulos")
