"""Dependencies between the source, Silver and Gold tables."""

from collections.abc import Iterable
from functools import cache, cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from trastienda.config import DEFAULT_RULES, BusinessRules, StoragePaths
from trastienda.layers import dimensions, facts, kpis, rfm, silver
from trastienda.layers.lake import Lake
from trastienda.operators.frames import materialise
from trastienda.operators.joins import filter_matched
from trastienda.session import map_in_parallel
from trastienda.sources import schemas
from trastienda.sources.tables import InputTables, Layer, TableSet

# Maps each source table to the `Warehouse` attribute that holds its Silver table.
SILVER_ATTRIBUTES = {
    "mstr_proveedores": "silver_proveedores",
    "mstr_articulos": "silver_articulos",
    "mstr_tiendas": "silver_tiendas",
    "crm_miembros": "silver_miembros",
    "trans_ventas": "silver_ventas",
    "inv_stock_diario": "silver_stock",
    "post_devoluciones": "silver_devoluciones",
}

# Sales columns required by downstream fact tables and their checks.
CORE_SALE_COLUMNS = [
    *("id_trans", "id_miembro", "id_tienda", "art_id", "fec_trans", "canal_venta"),
    *("qty_vendida", "precio_unitario_venta", "vr_venta_neto"),
]


class Warehouse:
    """Silver and Gold tables as query plans over raw `source` tables, built on first access.

    Spark prunes each plan to the columns that a job selects, so only those are read and cleaned.
    """

    def __init__(self, source: TableSet, rules: BusinessRules = DEFAULT_RULES) -> None:
        self.spark = source.spark
        self.raw = cache(source.read)
        self.rules = rules

    @staticmethod
    def over(spark: SparkSession, folder: str) -> "Warehouse":
        """Create a warehouse from a folder of source Parquet tables or from a lake root."""
        lake_paths = StoragePaths.under(folder)
        if Layer(spark, lake_paths.gold, schemas.GOLD).exists("fact_ventas"):
            return StoredWarehouse(Lake(spark, lake_paths))
        return Warehouse(InputTables(spark, folder))

    def with_sales_stored(self) -> Self:
        """Materialise `CORE_SALE_COLUMNS` so a job deriving several tables cleans them once."""
        self._derive_from(materialise(self.fact_ventas.select(*CORE_SALE_COLUMNS)))
        return self

    def _derive_from(self, sales: DataFrame) -> None:
        self.fact_ventas = sales
        self.sales = self.store_sales = sales.drop("id_miembro")
        self.member_sales = dimensions.exclude_anonymous(sales)

    def silver_table(self, source_name: str) -> DataFrame:
        return getattr(self, SILVER_ATTRIBUTES[source_name])

    def silver_tables(self) -> dict[str, DataFrame]:
        return {name: self.silver_table(name) for name in SILVER_ATTRIBUTES}

    def gold_tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Build the named Gold tables in parallel, since some materialise intermediate results."""
        return map_in_parallel(self.spark, lambda name: getattr(self, name), names)

    @cached_property
    def silver_proveedores(self) -> DataFrame:
        return silver.clean_suppliers(self.raw("mstr_proveedores"))

    @cached_property
    def silver_articulos(self) -> DataFrame:
        return silver.clean_articles(self.raw("mstr_articulos"))

    @cached_property
    def silver_tiendas(self) -> DataFrame:
        return silver.clean_stores(self.raw("mstr_tiendas"))

    @cached_property
    def silver_miembros(self) -> DataFrame:
        return silver.clean_members(self.raw("crm_miembros"))

    @cached_property
    def silver_ventas(self) -> DataFrame:
        return silver.resolve_member_ids(self.delivered_sales, self.raw("crm_miembros"))

    @cached_property
    def silver_stock(self) -> DataFrame:
        return silver.clean_stock(self.raw("inv_stock_diario"))

    @cached_property
    def silver_devoluciones(self) -> DataFrame:
        return silver.clean_returns(self.raw("post_devoluciones"))

    @cached_property
    def dim_productos(self) -> DataFrame:
        return dimensions.build_product_dimension(
            self.silver_articulos, self.silver_proveedores
        )

    @cached_property
    def dim_tiendas(self) -> DataFrame:
        return dimensions.build_store_dimension(self.silver_tiendas)

    @cached_property
    def dim_clientes(self) -> DataFrame:
        return dimensions.build_customer_dimension(self.silver_miembros)

    @cached_property
    def fact_ventas(self) -> DataFrame:
        return facts.build_sales_fact(self.silver_ventas, *self._masters)

    @cached_property
    def fact_inventario(self) -> DataFrame:
        return facts.build_inventory_fact(self.silver_stock, self.sales, self.rules)

    @cached_property
    def fact_devoluciones(self) -> DataFrame:
        return facts.build_returns_fact(
            self.silver_devoluciones, self.sales, self.catalogue
        )

    @cached_property
    def fact_rfm_clientes(self) -> DataFrame:
        return rfm.build_rfm_fact(self.member_sales, self.rules)

    @cached_property
    def kpi_ventas_diarias(self) -> DataFrame:
        return kpis.build_daily_sales_kpi(
            self.delivered_sales, self.dim_tiendas, self.catalogue
        )

    @cached_property
    def kpi_top_articulos_categoria(self) -> DataFrame:
        return kpis.build_top_articles_kpi(self.store_sales, self.catalogue, self.rules)

    # Spark keeps an outer join even if none of its columns is used. The views below omit
    # the joins that most jobs do not need.

    @cached_property
    def catalogue(self) -> DataFrame:
        """`dim_productos` without the supplier attributes."""
        return dimensions.catalogue(self.silver_articulos)

    @cached_property
    def delivered_sales(self) -> DataFrame:
        """`silver_ventas` before member ids are resolved."""
        return silver.clean_sales(self.raw("trans_ventas"))

    @cached_property
    def store_sales(self) -> DataFrame:
        """Sales with a known store, for jobs that drop unknown articles after aggregating."""
        return filter_matched(
            self.delivered_sales, self.raw("mstr_tiendas"), "id_tienda"
        )

    @cached_property
    def sales(self) -> DataFrame:
        """`fact_ventas` without the member id."""
        return facts.filter_matched_sales(
            self.delivered_sales.drop("id_miembro"), *self._masters
        )

    @cached_property
    def member_sales(self) -> DataFrame:
        """`fact_ventas` without anonymous sales, which are filtered out before any shuffle."""
        matched_sales = facts.filter_matched_sales(self.delivered_sales, *self._masters)
        identified_sales = dimensions.exclude_anonymous(matched_sales)
        return filter_matched(identified_sales, self.raw("crm_miembros"), "id_miembro")

    @property
    def _masters(self) -> tuple[DataFrame, DataFrame]:
        """Raw article and store masters, usable for joins as cleaning leaves ids unchanged."""
        return self.raw("mstr_articulos"), self.raw("mstr_tiendas")


class StoredWarehouse(Warehouse):
    """A warehouse backed by the tables a run has written, so reports need not recompute them.

    The few jobs that need raw rows read them as Parquet from the lake's extracts folder.
    """

    def __init__(self, lake: Lake, rules: BusinessRules = DEFAULT_RULES) -> None:
        super().__init__(InputTables(lake.spark, lake.folders.extracts), rules)
        for name, attribute in SILVER_ATTRIBUTES.items():
            setattr(self, attribute, lake.silver.read(name))
        for name in schemas.GOLD:
            setattr(self, name, lake.gold.read(name))
        self.catalogue = self.dim_productos
        self._derive_from(self.fact_ventas)

    def with_sales_stored(self) -> Self:
        return self
