"""Queries that build layers and tables directly from a folder of source Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trastienda.layers import builds, facts
from trastienda.layers.bronze import Batch
from trastienda.layers.lake import DAILY_KPI_TABLE, Lake
from trastienda.layers.warehouse import Warehouse
from trastienda.sources.tables import InputTables

# Two nightly ingestion batches, plus a retry of the second.
SAMPLE_BATCHES = (
    Batch(datetime(2025, 6, 8, 2), "postgresql_local", "b1"),
    Batch(datetime(2025, 6, 9, 2), "postgresql_local", "b2"),
    Batch(datetime(2025, 6, 9, 2), "postgresql_local", "b2"),
)


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven Silver tables and return their control totals."""
    lake = Lake.temporary(spark)
    builds.build_silver(InputTables(spark, data_dir), lake.silver)
    return builds.compute_control_totals(lake.silver)


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and then the nine Gold tables, and return the Gold control totals."""
    lake = Lake.temporary(spark)
    builds.build_silver(InputTables(spark, data_dir), lake.silver)
    builds.build_gold(lake.silver, lake.gold)
    return builds.compute_control_totals(lake.gold).drop("null_dates")


def kpi_partitioned_write(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Write the daily KPI to the same year/month partitions `runs` times and read it back."""
    lake = Lake.temporary(spark)
    lake.gold.write(DAILY_KPI_TABLE, kpi_ventas_diarias(spark, data_dir))
    for _ in range(runs):
        builds.write_partitioned_daily_kpi(lake)
    return lake.gold_partitioned.read(DAILY_KPI_TABLE)


def silver_proveedores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed supplier master."""
    return Warehouse.over(spark, data_dir).silver_proveedores


def silver_articulos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed article master."""
    return Warehouse.over(spark, data_dir).silver_articulos


def silver_tiendas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store master with format display names and distribution zones."""
    return Warehouse.over(spark, data_dir).silver_tiendas


def silver_miembros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members with standardised gender, imputed age range and tenure."""
    return Warehouse.over(spark, data_dir).silver_miembros


def silver_ventas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with gross and net amounts, mapping unknown buyers to the anonymous member."""
    return Warehouse.over(spark, data_dir).silver_ventas


def silver_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed stock snapshots with non-negative quantities."""
    return Warehouse.over(spark, data_dir).silver_stock


def silver_devoluciones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed returns table with reason descriptions."""
    return Warehouse.over(spark, data_dir).silver_devoluciones


def dim_productos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles with their supplier and estimated margin."""
    return Warehouse.over(spark, data_dir).dim_productos


def dim_tiendas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores with their format, location and distribution zone."""
    return Warehouse.over(spark, data_dir).dim_tiendas


def dim_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members and the anonymous customer, with hashed ids."""
    return Warehouse.over(spark, data_dir).dim_clientes


def fact_ventas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales that have a matching article and store."""
    return Warehouse.over(spark, data_dir).fact_ventas


def consumption_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily units per article and store over the last two weeks of sales."""
    warehouse = Warehouse.over(spark, data_dir)
    return facts.compute_average_consumption(warehouse.sales, warehouse.rules)


def fact_inventario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock snapshots with days of cover and stock-out alerts."""
    return Warehouse.over(spark, data_dir).fact_inventario


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of units returned to units sold per article."""
    warehouse = Warehouse.over(spark, data_dir)
    return facts.compute_return_rates(warehouse.silver_devoluciones, warehouse.sales)


def fact_devoluciones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the returns fact with original sale, categories and article return rate."""
    return Warehouse.over(spark, data_dir).fact_devoluciones


def fact_rfm_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers scored in exact quintiles of recency, frequency and spend."""
    return Warehouse.over(spark, data_dir).fact_rfm_clientes


def kpi_ventas_diarias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by country, channel and category, with week-over-week change."""
    return Warehouse.over(spark, data_dir).kpi_ventas_diarias


def kpi_top_articulos_categoria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling articles in each category."""
    return Warehouse.over(spark, data_dir).kpi_top_articulos_categoria
