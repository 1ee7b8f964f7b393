"""Trial runs on a folder of input Parquet tables, in temporary storage with quality gates off."""

from pyspark.sql import DataFrame, SparkSession

from trastienda import clock
from trastienda.config import REPORT_ONLY
from trastienda.layers import builds
from trastienda.layers.bronze import Batch
from trastienda.layers.lake import Lake, make_scratch_config
from trastienda.quality import checks
from trastienda.session import run_in_parallel
from trastienda.sources.tables import InputTables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Bronze, Silver and Gold layers and return their quality check results."""
    lake = Lake.temporary(spark)
    source = InputTables(spark, data_dir)
    batch = Batch(clock.utc_now(), "files", "trial")
    # Bronze is an unchanged copy of the source, so the other layers need not wait for it.
    run_in_parallel(
        spark,
        lambda: _build(source, lake),
        lambda: lake.bronze.ingest(source, batch, lake.evidence),
    )
    return checks.run_quality_checks(
        lake.bronze.tables(batch.batch_id), lake, REPORT_ONLY
    )


def _build(source: InputTables, lake: Lake) -> None:
    builds.build_silver(source, lake.silver)
    builds.build_gold(lake.silver, lake.gold)
