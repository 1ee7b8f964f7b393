"""Jobs that write the Silver and Gold layers, and control totals to reconcile their output."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.config import ANONYMOUS_MEMBER_ID, DEFAULT_RULES, BusinessRules
from trastienda.functions.amounts import exact_sum
from trastienda.functions.labels import any_null
from trastienda.layers import dimensions, facts, kpis, rfm
from trastienda.layers.gold import GoldLayer
from trastienda.layers.lake import DAILY_KPI_TABLE, Lake
from trastienda.layers.silver import resolve_member_ids
from trastienda.layers.warehouse import Warehouse
from trastienda.operators.frames import union_all
from trastienda.session import map_in_parallel, own_scratch, run_in_parallel
from trastienda.sources import schemas
from trastienda.sources.tables import Layer, TableSet

# The column summed to produce each table's control total.
CONTROL_COLUMNS = {
    "mstr_proveedores": "tiempo_repo_dias",
    "mstr_articulos": "precio_lista",
    "mstr_tiendas": "metros_cuadrados",
    "crm_miembros": "antiguedad_dias",
    "trans_ventas": "vr_venta_neto",
    "inv_stock_diario": "stock_fisico",
    "post_devoluciones": "vr_reembolso",
    "dim_productos": "margen_estimado_valor",
    "dim_tiendas": "metros_cuadrados",
    "dim_clientes": "antiguedad_dias",
    "fact_ventas": "vr_venta_neto",
    "fact_inventario": "promedio_consumo_14dias",
    "fact_devoluciones": "vr_reembolso",
    "fact_rfm_clientes": "valor_monetario_90d",
    "kpi_ventas_diarias": "ventas_netas",
    "kpi_top_articulos_categoria": "ventas_netas",
}


def build_silver(source: TableSet, silver: Layer) -> None:
    """Clean the seven source tables into `silver`. Sales depend on members being written first."""
    source.require(schemas.SOURCE)
    warehouse = Warehouse(source)

    def write_table(name: str) -> None:
        silver.write(name, warehouse.silver_table(name))
        if name == "crm_miembros":
            silver.write(
                "trans_ventas",
                resolve_member_ids(warehouse.delivered_sales, silver.read(name)),
            )

    map_in_parallel(silver.spark, write_table, schemas.SILVER.keys() - {"trans_ventas"})


def build_gold(
    silver: Layer, gold: GoldLayer, rules: BusinessRules = DEFAULT_RULES
) -> None:
    """Build the star schema from `silver` and write it to `gold`, overwriting existing tables.

    The dimensions and the sales fact are written first. The other five tables then read them
    back from storage, scanning only the columns and months they need.
    """
    silver.require(schemas.SILVER)
    articles = silver.read("mstr_articulos")
    stores = silver.read("mstr_tiendas")
    suppliers = silver.read("mstr_proveedores")
    members = silver.read("crm_miembros")
    dimension_builders = {
        "dim_productos": lambda: dimensions.build_product_dimension(
            articles, suppliers
        ),
        "dim_tiendas": lambda: dimensions.build_store_dimension(stores),
        "dim_clientes": lambda: dimensions.build_customer_dimension(members),
    }
    run_in_parallel(
        gold.spark,
        lambda: gold.write_sales(
            facts.build_sales_fact(silver.read("trans_ventas"), articles, stores)
        ),
        lambda: _store(gold, dimension_builders),
    )

    sales = gold.read("fact_ventas")
    products = gold.read("dim_productos")
    stock = silver.read("inv_stock_diario")
    returns = silver.read("post_devoluciones")
    is_member_sale = F.col("id_miembro") != ANONYMOUS_MEMBER_ID
    consumption_sales = gold.recent_sales(rules.consumption_window_days)
    derived_builders = {
        "fact_rfm_clientes": lambda: rfm.build_rfm_fact(
            gold.recent_sales(rules.rfm_window_days, is_member_sale), rules
        ),
        "fact_devoluciones": lambda: facts.build_returns_fact(returns, sales, products),
        "fact_inventario": lambda: facts.build_inventory_fact(
            stock, consumption_sales, rules
        ),
        DAILY_KPI_TABLE: lambda: kpis.build_daily_sales_kpi(
            sales, gold.read("dim_tiendas"), products
        ),
        "kpi_top_articulos_categoria": lambda: kpis.build_top_articles_kpi(
            sales, products, rules
        ),
    }
    with own_scratch(gold.spark):
        _store(gold, derived_builders)


def _store(layer: Layer, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
    map_in_parallel(
        layer.spark, lambda name: layer.write(name, builders[name]()), builders
    )


def write_partitioned_daily_kpi(lake: Lake) -> int:
    """Write a copy of the daily KPI table partitioned by year and month; return its row count.

    This enables partition pruning by period. All partitions of the previous copy are replaced.
    """
    partition_cols = {"year": F.year("fec_trans"), "month": F.month("fec_trans")}
    kpi = (
        lake.gold.read(DAILY_KPI_TABLE)
        .withColumns(partition_cols)
        .hint("rebalance", *partition_cols)
    )
    lake.gold_partitioned.write(DAILY_KPI_TABLE, kpi, partition_by=partition_cols)
    written_kpi = lake.gold_partitioned.read(DAILY_KPI_TABLE)
    row_count = written_kpi.count()
    file_count = len(written_kpi.inputFiles())
    summary = {
        "partitioned by": ", ".join(partition_cols),
        "rows": row_count,
        "files": file_count,
    }
    lake.evidence.record(
        "kpi_partitioned_write", [(DAILY_KPI_TABLE, row_count, file_count)], summary
    )
    return row_count


def compute_control_totals(layer: Layer) -> DataFrame:
    """Return each table's row count, number of rows with a null date, and control total."""

    def compute_table_totals(name: str) -> DataFrame:
        df = layer.read(name)
        has_null_date = any_null(
            column for column, dtype in df.dtypes if dtype == "date"
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(has_null_date).alias("null_dates"),
            exact_sum(CONTROL_COLUMNS[name]).alias("control_total"),
        )

    return union_all(map(compute_table_totals, layer.declared))
