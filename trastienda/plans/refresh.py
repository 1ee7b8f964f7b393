"""Full refresh: rebuild Silver and Gold from the source extracts and run the quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.config import Config
from trastienda.layers import builds
from trastienda.layers.lake import Lake
from trastienda.operators.frames import create_local_dataframe
from trastienda.quality import checks
from trastienda.session import map_in_parallel, run_in_parallel
from trastienda.sources import schemas
from trastienda.sources.csv_files import CsvExtracts
from trastienda.sources.tables import TableSet


def full_refresh(
    spark: SparkSession, config: Config, source: TableSet | None = None
) -> DataFrame:
    """Rebuild and validate Silver and Gold, and return row and failed check counts per table.

    `source` serves as the Bronze layer and defaults to the configured CSV extracts. With quality
    gates enabled, failed checks raise `QualityGateError` after all output is written.
    """
    source = source or CsvExtracts.configured(spark, config)
    lake = Lake(spark, config.folders)
    builds.build_silver(source, lake.silver)
    builds.build_gold(lake.silver, lake.gold, config.business_rules)
    report, bronze_counts, silver_counts, gold_counts = run_in_parallel(
        spark,
        lambda: checks.run_quality_checks(source, lake, config.quality),
        lambda: map_in_parallel(
            spark, lambda name: source.read(name).count(), schemas.SOURCE
        ),
        lake.silver.row_counts,
        lake.gold.row_counts,
    )
    counts_by_layer = {
        "bronze": bronze_counts,
        "silver": silver_counts,
        "gold": gold_counts,
    }
    row_counts = create_local_dataframe(
        spark,
        [
            (layer, name, n_rows)
            for layer, counts in counts_by_layer.items()
            for name, n_rows in counts.items()
        ],
        "layer string, table_name string, row_count bigint",
    )
    failure_counts = report.groupBy("layer", "table_name").agg(
        F.count_if(F.col("status") == checks.FAIL).alias("failed_checks")
    )
    return row_counts.join(failure_counts, ["layer", "table_name"])
