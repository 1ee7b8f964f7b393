"""Data lake storage for a single deployment."""

from typing import Self

from pyspark.sql import SparkSession

from trastienda.config import REPORT_ONLY, Config, StoragePaths, RunPolicy
from trastienda.layers.bronze import Bronze
from trastienda.layers.gold import GoldLayer
from trastienda.session import create_scratch_folder
from trastienda.sources import schemas
from trastienda.sources.evidence import EVIDENCE, Evidence
from trastienda.sources.tables import Layer

DAILY_KPI_TABLE = "kpi_ventas_diarias"


def make_scratch_config(spark: SparkSession) -> Config:
    """Create a config with new shared scratch folders, no quality gates and a short retry delay."""
    folders = StoragePaths.under(create_scratch_folder(spark, "lake"))
    return Config(folders, quality=REPORT_ONLY, run=RunPolicy(first_retry_seconds=1))


class Lake:
    """Access to the stored layers and evidence tables in the configured `folders`."""

    def __init__(self, spark: SparkSession, folders: StoragePaths) -> None:
        self.spark = spark
        self.folders = folders
        self.bronze = Bronze(spark, folders.bronze)
        self.silver = Layer(spark, folders.silver, schemas.SILVER)
        self.gold = GoldLayer(spark, folders.gold)
        partitioned_schemas = {
            DAILY_KPI_TABLE: f"{schemas.GOLD[DAILY_KPI_TABLE]}, year int, month int"
        }
        self.gold_partitioned = Layer(
            spark, folders.gold_partitioned, partitioned_schemas
        )
        self.errors = Layer(
            spark, folders.errors, {"error_table": EVIDENCE["error_table"]}
        )
        self.evidence = Evidence(spark, folders.evidence)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the shared scratch space for a trial run."""
        return cls(spark, make_scratch_config(spark).folders)
