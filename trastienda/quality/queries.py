"""Data quality jobs that run directly on a folder of source Parquet tables, with gates disabled."""

from pyspark.sql import DataFrame, SparkSession

from trastienda.config import REPORT_ONLY, QualityRules
from trastienda.layers.lake import Lake
from trastienda.layers.warehouse import Warehouse
from trastienda.operators.frames import union_all
from trastienda.quality import (
    checks,
    cleaning_report,
    masters,
    profile,
    quarantine,
    reconciliation,
)
from trastienda.session import resolve_work_folder
from trastienda.sources import schemas
from trastienda.sources.evidence import Evidence
from trastienda.sources.tables import InputTables


def check_row_counts(
    spark: SparkSession, data_dir: str, rules: QualityRules = REPORT_ONLY
) -> DataFrame:
    """Check minimum row counts for source tables and exact row counts for Gold tables."""
    warehouse = Warehouse.over(spark, data_dir).with_sales_stored()
    source = {name: warehouse.raw(name) for name in rules.minimum_rows}
    gold = warehouse.gold_tables(rules.exact_rows)
    return union_all(checks.check_row_counts(source, gold, rules))


def check_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity from the fact tables to customers, products, stores and sales."""
    warehouse = Warehouse.over(spark, data_dir).with_sales_stored()
    gold = warehouse.gold_tables(
        name for name in checks.FOREIGN_KEY_TABLES if name != "dim_productos"
    )
    return union_all(
        checks.check_foreign_keys(gold | {"dim_productos": warehouse.catalogue})
    )


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the six Gold layer business rules."""
    gold = (
        Warehouse.over(spark, data_dir)
        .with_sales_stored()
        .gold_tables(checks.BUSINESS_RULE_TABLES)
    )
    return union_all(checks.check_business_rules(gold))


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, duplicates and rows with nulls in each Silver table."""
    tables = Warehouse.over(spark, data_dir).silver_tables()
    return profile.record_profile(tables, Evidence.temporary(spark))


def silver_profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of each Silver table by descending null rate."""
    return profile.profile_nulls(Warehouse.over(spark, data_dir).silver_tables())


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable numbers and dates per source column."""
    read = InputTables(spark, data_dir).read
    return cleaning_report.unreadable_values(
        {name: read(name) for name in schemas.SOURCE}
    )


def master_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List master data issues for articles and stores."""
    warehouse = Warehouse.over(spark, data_dir)
    return masters.audit_masters(
        warehouse.silver_articulos,
        warehouse.silver_proveedores,
        warehouse.silver_tiendas,
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver sales with downstream layers, reporting dropped rows by reason."""
    warehouse = Warehouse.over(spark, data_dir)
    return reconciliation.reconcile_layers(
        warehouse.delivered_sales, warehouse.catalogue, warehouse.dim_tiendas
    )


def returns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each return against its original sale."""
    warehouse = Warehouse.over(spark, data_dir)
    return reconciliation.audit_returns(warehouse.silver_devoluciones, warehouse.sales)


def ventas_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Accept or quarantine each raw sale, and report the reason."""
    return quarantine.screen_sales(
        InputTables(spark, data_dir), resolve_work_folder(spark, folder)
    )
