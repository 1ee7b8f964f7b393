"""Route sales that fall behind the watermark to a side table instead of dropping them.

Spark's built-in watermark silently drops late rows and advances per micro-batch. This watermark
advances per load, so results do not depend on how loads are split into micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.functions.amounts import exact_sum
from trastienda.functions.labels import first_match
from trastienda.incremental.sales import LOADED_AT
from trastienda.layers.silver import clean_sales
from trastienda.operators.frames import cached
from trastienda.session import map_in_parallel
from trastienda.sources import schemas
from trastienda.sources.versioned import VersionedTable, by_month
from trastienda.streaming.job import MergingJob, has_batch

ON_TIME, LATE, INVALID = VERDICTS = ("on_time", "late", "invalid")

_BRONZE_SALES_FEED = schemas.FEEDS["bronze_ventas"]
_LOAD_STATS_SCHEMA = f"""
    {LOADED_AT} timestamp_ntz, watermark date, latest_day date, on_time_rows bigint,
    late_rows bigint, invalid_rows bigint, late_net double"""


class LateSalesStream(MergingJob):
    """Split Bronze sales loads, which must arrive in order, into a `main` and a `side` table.

    A load's watermark is the latest valid sale date in all earlier loads, minus `grace_days`.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 3) -> None:
        super().__init__(spark, folder)
        self.grace_days = grace_days
        self.main = self.table("main", _BRONZE_SALES_FEED, by_month(LOADED_AT))
        self.side = self.table(
            "side", f"{_BRONZE_SALES_FEED}, reason string", by_month(LOADED_AT)
        )
        self.accounts = self.table("accounts", _LOAD_STATS_SCHEMA, by_month(LOADED_AT))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Add `day` and net amount to raw rows. `day` is null for sales dated after their load."""
        cleaned = clean_sales(stream.withColumn("delivered", F.struct("*")))
        sale_date = F.when(
            F.col("fec_trans") <= F.to_date(LOADED_AT), F.col("fec_trans")
        )
        return cleaned.select("delivered.*", sale_date.alias("day"), "vr_venta_neto")

    def apply(self, rows: DataFrame, batch_no: int) -> None:
        status_conditions = {
            INVALID: F.isnull("day"),
            LATE: F.col("day") < F.col("watermark"),
        }
        with cached(self._watermarks(rows)) as watermarks:
            # Materialise the cache so Spark has the size statistics to choose a broadcast join.
            watermarks.count()
            joined = rows.join(watermarks, LOADED_AT)
            self._store(
                joined.withColumn("reason", first_match(status_conditions, ON_TIME)),
                batch_no,
            )

    def result(self) -> DataFrame:
        """Return each load's watermark, row counts by status and net amount of late sales."""
        return (
            self.accounts.read()
            .groupBy(LOADED_AT)
            .agg(
                F.max("watermark").alias("watermark"),
                *(
                    F.sum(f"{status}_rows").alias(f"{status}_rows")
                    for status in VERDICTS
                ),
                exact_sum("late_net").alias("late_net"),
            )
        )

    def _store(self, classified: DataFrame, batch_no: int) -> None:
        reason = F.col("reason")
        rows_by_table = {
            self.main: classified.filter(reason == ON_TIME),
            self.side: classified.filter(reason != ON_TIME),
            self.accounts: classified.groupBy(LOADED_AT, "watermark").agg(
                F.max("day").alias("latest_day"),
                *(
                    F.count_if(reason == status).alias(f"{status}_rows")
                    for status in VERDICTS
                ),
                exact_sum(F.when(reason == LATE, F.col("vr_venta_neto"))).alias(
                    "late_net"
                ),
            ),
        }

        def append_batch(table: VersionedTable) -> None:
            if not has_batch(table, batch_no):
                table.append(rows_by_table[table], batch_no=batch_no)

        map_in_parallel(self.spark, append_batch, rows_by_table)

    def _watermarks(self, rows: DataFrame) -> DataFrame:
        """Compute watermarks for all loads so far. The global window has only one row per load."""
        stored_dates = self.accounts.read().select(
            LOADED_AT, F.col("latest_day").alias("day")
        )
        sale_dates = stored_dates.unionByName(rows.select(LOADED_AT, "day"))
        loads = sale_dates.groupBy(LOADED_AT).agg(F.max("day").alias("day"))
        prior_loads_window = Window.orderBy(LOADED_AT).rowsBetween(
            Window.unboundedPreceding, -1
        )
        watermark = F.date_sub(F.max("day").over(prior_loads_window), self.grace_days)
        return loads.select(LOADED_AT, watermark.alias("watermark"))
