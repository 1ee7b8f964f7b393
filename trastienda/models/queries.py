"""Entry points that train and validate the models on a directory of source Parquet tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.config import TRADING_PERIOD, Period
from trastienda.layers import rfm, silver
from trastienda.layers.warehouse import Warehouse
from trastienda.models import age, churn, demand, recommendations, return_risk, segments

# Training cutoffs leave enough of the trading period as a holdout to evaluate each model.
CUSTOMER_CUTOFF = TRADING_PERIOD.last - timedelta(90)
FORECAST_HISTORY = Period(TRADING_PERIOD.first, TRADING_PERIOD.last - timedelta(14))
RETURN_RISK_PERIOD = Period(date(2025, 3, 1), date(2025, 5, 15))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    tables = Warehouse.over(spark, data_dir)
    return segments.rfm_clusters(
        rfm.compute_rfm_measures(tables.member_sales, tables.rules)
    )


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Predict the probability that each active member buys nothing in the 90 days after `cutoff`."""
    tables = Warehouse.over(spark, data_dir)
    return churn.predict_churn(tables.member_sales, cutoff, tables.rules)


def article_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Recommend ten articles each member has not yet purchased, based on sales up to `cutoff`."""
    sales = Warehouse.over(spark, data_dir).member_sales
    return recommendations.recommend(sales.filter(F.col("fec_trans") <= cutoff))


def age_range_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's declared age range and the one predicted from preferences and purchases."""
    tables = Warehouse.over(spark, data_dir)
    members = silver.parse_members(tables.raw("crm_miembros"))
    return age.predict_age_ranges(members, tables.member_sales, tables.catalogue)


def return_risk_scores(
    spark: SparkSession, data_dir: str, period: Period = RETURN_RISK_PERIOD
) -> DataFrame:
    """Predict the probability that each sale in `period` is returned within 30 days."""
    tables = Warehouse.over(spark, data_dir)
    return return_risk.predict_return_risk(
        tables.sales, tables.silver_devoluciones, tables.dim_productos, period
    )


def demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily demand per article and store from intermittent sales."""
    return demand.smoothed_demand(Warehouse.over(spark, data_dir).sales)


def demand_forecast(
    spark: SparkSession, data_dir: str, history: Period = FORECAST_HISTORY
) -> DataFrame:
    """Return two weeks of forecast and actual daily units by country and category."""
    tables = Warehouse.over(spark, data_dir)
    return demand.forecast_demand(
        tables.sales, tables.dim_tiendas, tables.catalogue, history
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of quantity per sale for each category."""
    tables = Warehouse.over(spark, data_dir)
    return demand.price_elasticity(tables.store_sales, tables.catalogue)
