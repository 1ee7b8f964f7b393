"""Join the returns stream to the sales stream, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.layers.silver import cast_to_silver_schema
from trastienda.operators.frames import union_all
from trastienda.sources.versioned import IDS_PER_PARTITION, by_id_range
from trastienda.streaming.job import MergingJob

_SALE_ID = "id_trans_origen"
_RETURN_COLUMNS = ["id_devolucion", _SALE_ID, "fec_devolucion"]
_SALE_COLUMNS = ["fec_trans", "precio_unitario_venta"]


def sales_and_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Cast and union the raw streams for `ReturnsMatchStream`. Sales have a null return ID."""
    sales = cast_to_silver_schema(
        sales.select(F.col("id_trans").alias(_SALE_ID), *_SALE_COLUMNS), "trans_ventas"
    )
    return union_all(
        [
            sales,
            cast_to_silver_schema(
                returns.select(*_RETURN_COLUMNS), "post_devoluciones"
            ),
        ]
    )


class ReturnsMatchStream(MergingJob):
    """Left-join each return to its sale, if the sale was at most `return_period_days` earlier.

    Both tables are partitioned by sale ID, so a micro-batch reads the same few partitions to find
    the sales for its new returns and the pending returns for its new sales.
    """

    SALES = f"{_SALE_ID} bigint, fec_trans date, precio_unitario_venta double"
    MATCHES = f"""
        id_devolucion bigint, {_SALE_ID} bigint, fec_devolucion date, matched boolean,
        fec_trans date, precio_unitario_venta double, dias_desde_venta bigint"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        return_period_days: int = 30,
        ids_per_partition: int = IDS_PER_PARTITION,
    ) -> None:
        super().__init__(spark, folder)
        self.return_period_days = return_period_days
        partitioning = by_id_range(_SALE_ID, ids_per_partition)
        self.sales = self.table("sales", self.SALES, partitioning)
        self.matches = self.table("matches", self.MATCHES, self.sales.partitioning)

    def apply(self, rows: DataFrame, batch_no: int) -> None:
        partitions = self.sales.partitions_of(rows)
        batch_sales = (
            rows.filter("id_devolucion IS NULL")
            .select(_SALE_ID, *_SALE_COLUMNS)
            .distinct()
        )
        self.sales.append(
            batch_sales.join(self.sales.read(partitions), _SALE_ID, "left_anti")
        )

        batch_returns = rows.filter("id_devolucion IS NOT NULL")
        returns = (
            union_all([self.matches.read(partitions), batch_returns])
            .select(*_RETURN_COLUMNS)
            .distinct()
        )
        self.matches.replace(
            partitions, self._match(returns, self.sales.read(partitions))
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _match(self, returns: DataFrame, sales: DataFrame) -> DataFrame:
        days_since_sale = F.datediff("fec_devolucion", "fec_trans").cast("bigint")
        is_matched = F.coalesce(
            days_since_sale.between(0, self.return_period_days), F.lit(False)
        )
        return returns.join(sales, _SALE_ID, "left").select(
            *_RETURN_COLUMNS,
            is_matched.alias("matched"),
            *(F.when(is_matched, F.col(name)).alias(name) for name in _SALE_COLUMNS),
            F.when(is_matched, days_since_sale).alias("dias_desde_venta"),
        )
