"""Entry points that run each report directly on a directory of source Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from trastienda.config import TRADING_PERIOD
from trastienda.layers import rfm
from trastienda.layers.silver import clean_receipts
from trastienda.layers.warehouse import Warehouse
from trastienda.marts import (
    baskets,
    estimates,
    returns,
    sales,
    stock,
    stock_flows,
    suppliers,
    web,
)
from trastienda.session import resolve_work_folder
from trastienda.sources.tables import store

MONTH_ENDS = TRADING_PERIOD.month_ends

# Skip the first two month ends, which lack a full RFM lookback window.
RFM_CUTOFFS = MONTH_ENDS[2:]


def sales_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and customers by store, with subtotals for city, country and chain."""
    warehouse = Warehouse.over(spark, data_dir)
    return sales.geo_rollup(warehouse.fact_ventas, warehouse.dim_tiendas)


def category_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales, discounts and estimated margin at each level of the category hierarchy."""
    warehouse = Warehouse.over(spark, data_dir)
    return sales.category_margin_rollup(warehouse.store_sales, warehouse.catalogue)


def channel_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per country and channel, broken down by payment type."""
    warehouse = Warehouse.over(spark, data_dir)
    return sales.channel_payment_mix(warehouse.sales, warehouse.dim_tiendas)


def store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per store, with moving averages and month-to-date totals."""
    warehouse = Warehouse.over(spark, data_dir)
    return sales.store_trend(warehouse.sales, warehouse.dim_tiendas)


def article_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's rank by net sales and its ABC class."""
    warehouse = Warehouse.over(spark, data_dir)
    return sales.abc_classes(warehouse.store_sales, warehouse.catalogue)


def web_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily purchase conversion rate of web sessions."""
    return web.daily_conversion(Warehouse.over(spark, data_dir).raw("events"))


def stock_replenishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose replenishment orders for stock that will run low within the supplier's lead time."""
    warehouse = Warehouse.over(spark, data_dir)
    return stock.plan_replenishment(
        warehouse.silver_stock,
        warehouse.sales,
        warehouse.dim_productos,
        warehouse.dim_tiendas,
        warehouse.rules,
    )


def stock_alerts_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stock-out alerts and sales at risk by distribution zone and category."""
    warehouse = Warehouse.over(spark, data_dir)
    return stock.alerts_by_zone(
        warehouse.fact_inventario, warehouse.catalogue, warehouse.dim_tiendas
    )


def stock_coverage_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of cover and alerts as of each stock snapshot, using its two-week sales rate."""
    warehouse = Warehouse.over(spark, data_dir)
    return stock.coverage_as_of(
        warehouse.silver_stock, warehouse.sales, warehouse.rules
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-stock periods of each article and store."""
    return stock.stockout_episodes(Warehouse.over(spark, data_dir).silver_stock)


def stock_month_end_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end stock by store and category, valued at list prices."""
    warehouse = Warehouse.over(spark, data_dir)
    return stock.stock_value(
        warehouse.silver_stock, warehouse.catalogue, warehouse.dim_tiendas, MONTH_ENDS
    )


def stock_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shrinkage in units between consecutive stock snapshots of each article and store."""
    warehouse = Warehouse.over(spark, data_dir)
    receipts = clean_receipts(warehouse.raw("inv_recepciones"))
    delivered_sales = warehouse.delivered_sales
    return stock_flows.compute_shrinkage(
        warehouse.silver_stock, receipts, delivered_sales, warehouse.silver_devoluciones
    )


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose transfers of surplus stock to stores in the same zone that are below minimum stock."""
    warehouse = Warehouse.over(spark, data_dir)
    return stock_flows.plan_transfers(
        warehouse.silver_stock, warehouse.catalogue, warehouse.dim_tiendas
    )


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and value of stock on hand, allocated to lots on a FIFO basis."""
    warehouse = Warehouse.over(spark, data_dir)
    receipts = clean_receipts(warehouse.raw("inv_recepciones"))
    return stock_flows.compute_fifo_ageing(
        warehouse.silver_stock, receipts, warehouse.catalogue, warehouse.dim_tiendas
    )


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's actual delivery lead times."""
    warehouse = Warehouse.over(spark, data_dir)
    receipts = clean_receipts(warehouse.raw("inv_recepciones"))
    return suppliers.compute_lead_times(
        warehouse.silver_proveedores, warehouse.catalogue, receipts
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales, returns and stock-out alerts for each supplier's articles."""
    warehouse = Warehouse.over(spark, data_dir).with_sales_stored()
    return suppliers.build_scorecard(
        warehouse.silver_proveedores,
        warehouse.catalogue,
        warehouse.sales,
        warehouse.silver_devoluciones,
        warehouse.fact_inventario,
    )


def returns_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns by store, category and reason, with refunds and median days to return."""
    warehouse = Warehouse.over(spark, data_dir)
    return returns.returns_by_reason(
        warehouse.silver_devoluciones, warehouse.sales, warehouse.catalogue
    )


def return_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit return rate by the category and channel of the original sale."""
    warehouse = Warehouse.over(spark, data_dir)
    return returns.rate_by_channel(
        warehouse.sales, warehouse.silver_devoluciones, warehouse.catalogue
    )


def sales_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by store and channel, with refunds attributed to the month of sale."""
    warehouse = Warehouse.over(spark, data_dir)
    return returns.sales_after_refunds(warehouse.sales, warehouse.silver_devoluciones)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of articles that are bought together, with confidence and lift."""
    return baskets.article_pairs(Warehouse.over(spark, data_dir).member_sales)


def basket_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two or more articles."""
    return baskets.frequent_itemsets(Warehouse.over(spark, data_dir).member_sales)


def article_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalogue into connected components of the co-purchase graph."""
    warehouse = Warehouse.over(spark, data_dir)
    return baskets.affinity_groups(warehouse.member_sales, warehouse.catalogue)


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by country and month from persisted daily sketches."""
    warehouse = Warehouse.over(spark, data_dir)
    sketches = estimates.daily_buyer_sketches(
        warehouse.member_sales, warehouse.dim_tiendas
    )
    return estimates.estimate_distinct_buyers(
        store(sketches, f"{resolve_work_folder(spark, folder)}/buyers")
    )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of sale amounts by category and channel."""
    warehouse = Warehouse.over(spark, data_dir)
    return estimates.estimate_sale_quantiles(warehouse.sales, warehouse.catalogue)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintiles. Tied members get the same score."""
    warehouse = Warehouse.over(spark, data_dir)
    return estimates.estimate_rfm_scores(
        rfm.compute_rfm_measures(warehouse.member_sales, warehouse.rules)
    )


def approx_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently sold articles in each country."""
    warehouse = Warehouse.over(spark, data_dir)
    return estimates.top_articles(
        warehouse.store_sales, warehouse.dim_tiendas, warehouse.catalogue
    )
