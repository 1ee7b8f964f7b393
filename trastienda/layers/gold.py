"""Storage for the Gold layer, with the sales fact partitioned by month."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.sources import schemas
from trastienda.sources.tables import Layer

SALES = "fact_ventas"
# Partition column in YYYYMM form, such as 202506. Sales with a null date go to partition 0.
PERIOD_COLUMN = "periodo"


class GoldLayer(Layer):
    """The star schema. Reads return the declared columns regardless of partitioning."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, schemas.GOLD)

    def read(self, name: str) -> DataFrame:
        return super().read(name).drop(PERIOD_COLUMN)

    def write_sales(self, sales: DataFrame) -> None:
        period = F.zeroifnull(F.year("fec_trans") * 100 + F.month("fec_trans"))
        self.write(
            SALES,
            sales.withColumn(PERIOD_COLUMN, period).hint("rebalance", PERIOD_COLUMN),
            [PERIOD_COLUMN],
        )

    def recent_sales(self, days: int, condition: Column | None = None) -> DataFrame:
        """Read only the partitions covering `days` before the latest sale matching `condition`."""
        sales = super().read(SALES)
        partition_paths = self.folder.glob(f"{SALES}/{PERIOD_COLUMN}=*")
        for period in sorted(
            {int(path.rpartition("=")[2]) for path in partition_paths} - {0},
            reverse=True,
        ):
            if (
                condition is None
                or not sales.filter(
                    (F.col(PERIOD_COLUMN) == period) & condition
                ).isEmpty()
            ):
                month_start = date(max(period // 100, 1), period % 100, 1)
                window_start = month_start - min(
                    timedelta(days), month_start - date.min
                )
                start_period = min(window_start.year * 100 + window_start.month, period)
                return sales.filter(
                    F.col(PERIOD_COLUMN).between(start_period, period)
                ).drop(PERIOD_COLUMN)
        return sales.drop(PERIOD_COLUMN).limit(0)
