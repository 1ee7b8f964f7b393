"""Streaming jobs that build the sales fact, hourly aggregates and daily KPIs from raw sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.amounts import exact_sum
from trastienda.functions.parsing import parse_hour
from trastienda.incremental.kpi import IncrementalKpi
from trastienda.layers import facts, kpis, silver
from trastienda.layers.warehouse import Warehouse
from trastienda.operators.frames import cached
from trastienda.sources import schemas
from trastienda.sources.versioned import IDS_PER_PARTITION, by_id_range, by_month
from trastienda.streaming.job import MergingJob, has_batch


class SalesFactStream(MergingJob):
    """Maintain a deduplicated sales fact table, regardless of how late duplicates arrive.

    Member, article and store master data is read from `warehouse` as of job start.
    """

    def __init__(
        self,
        folder: str,
        warehouse: Warehouse,
        ids_per_partition: int = IDS_PER_PARTITION,
    ) -> None:
        super().__init__(warehouse.spark, folder)
        self.masters = warehouse
        partitioning = by_id_range("id_trans", ids_per_partition)
        self.fact = self.table("fact_ventas", schemas.GOLD["fact_ventas"], partitioning)

    def prepare(self, stream: DataFrame) -> DataFrame:
        read_raw = self.masters.raw
        sales = silver.resolve_member_ids(
            silver.clean_sales(stream), read_raw("crm_miembros")
        )
        return facts.build_sales_fact(
            sales, read_raw("mstr_articulos"), read_raw("mstr_tiendas")
        )

    def apply(self, rows: DataFrame, batch_no: int) -> None:
        self.fact.append(self.fact.unseen(rows.distinct(), "id_trans"))

    def result(self) -> DataFrame:
        return self.fact.read()


class HourlySalesStream(MergingJob):
    """Aggregate sales by store and event-time hour, including late-arriving sales."""

    SCHEMA = """
        id_tienda bigint, hora timestamp_ntz, transacciones bigint, unidades_vendidas double,
        ventas_netas double"""

    def __init__(
        self,
        folder: str,
        warehouse: Warehouse,
        ids_per_partition: int = IDS_PER_PARTITION,
    ) -> None:
        super().__init__(warehouse.spark, folder)
        self.masters = warehouse
        self.hours = self.table("hours", self.SCHEMA, by_month("hora"))
        partitioning = by_id_range("id_trans", ids_per_partition)
        self.counted = self.table("counted", "id_trans bigint", partitioning)

    def prepare(self, stream: DataFrame) -> DataFrame:
        read_raw = self.masters.raw
        sales = silver.clean_sales(stream)
        hour_offset = F.make_dt_interval(hours=parse_hour("hra_trans"))
        return facts.filter_matched_sales(
            sales, read_raw("mstr_articulos"), read_raw("mstr_tiendas")
        ).select(
            "id_trans",
            "id_tienda",
            (F.col("fec_trans").cast("timestamp_ntz") + hour_offset).alias("hora"),
            F.col("qty_vendida").alias("unidades_vendidas"),
            F.col("vr_venta_neto").alias("ventas_netas"),
        )

    def apply(self, rows: DataFrame, batch_no: int) -> None:
        """Merge new sales into the hourly totals.

        Sale IDs are committed last, so a retry of an interrupted batch sees the same new sales.
        """
        with cached(
            self.counted.unseen(rows.dropna(subset="hora").distinct(), "id_trans")
        ) as new_sales:
            if not has_batch(self.hours, batch_no):
                sales = new_sales.withColumn("transacciones", F.lit(1).cast("bigint"))
                self.hours.merge(sales, _sum_by_hour, batch_no=batch_no)
            self.counted.append(new_sales)

    def result(self) -> DataFrame:
        return self.hours.read()


def _sum_by_hour(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id_tienda", "hora").agg(
        F.sum("transacciones").alias("transacciones"),
        exact_sum("unidades_vendidas").alias("unidades_vendidas"),
        exact_sum("ventas_netas").alias("ventas_netas"),
    )


class DailyKpiStream(MergingJob):
    """Maintain daily KPIs from Bronze loads. Later versions of a sale supersede earlier ones."""

    def __init__(self, folder: str, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, folder)
        self.daily = IncrementalKpi(folder, warehouse.dim_tiendas, warehouse.catalogue)

    def apply(self, rows: DataFrame, batch_no: int) -> None:
        self.daily.apply(rows)

    def result(self) -> DataFrame:
        metric_columns = [
            "ventas_netas",
            "unidades_vendidas",
            "transacciones",
            "ticket_promedio",
        ]
        return self.daily.kpi.read().select(*kpis.KPI_KEYS, *metric_columns)
