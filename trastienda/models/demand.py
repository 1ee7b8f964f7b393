"""Demand models: intermittent demand smoothing, short-term forecasting and price elasticity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.config import TRADING_PERIOD, Period
from trastienda.functions.amounts import exact_sum, safe_ratio
from trastienda.functions.dates import explode_period, is_in_period
from trastienda.layers.facts import ARTICLE_STORE_KEYS, deduplicate_sales
from trastienda.layers.kpis import with_country_and_category
from trastienda.operators.frames import (
    filter_without_pushdown,
    materialise,
    scalar_aggregate,
)

# Forecast weight of each week relative to the following week.
WEEKLY_DECAY = 0.85
BASELINE_DAYS = 14

_SERIES_KEY = ["id_pais", "categoria_n1"]


def smoothed_demand(
    sales: DataFrame, period: Period = TRADING_PERIOD, smoothing: float = 0.1
) -> DataFrame:
    """Estimate daily demand per article and store using Croston's method for intermittent demand.

    Demand sizes and intervals are exponentially smoothed. The recursion unrolls into a weighted
    sum, so no loop is needed: a day's weight decays with each later day of demand.
    """
    reverse_window = Window.partitionBy(*ARTICLE_STORE_KEYS).orderBy(
        F.desc("fec_trans")
    )
    previous_date = F.lead("fec_trans").over(reverse_window)
    decay = F.pow(F.lit(1 - smoothing), F.row_number().over(reverse_window) - 1)
    interval = F.datediff(
        "fec_trans", F.coalesce(previous_date, F.lit(period.first - timedelta(1)))
    )
    return (
        _units_by_day(_distinct_sales_in_period(sales, period), ARTICLE_STORE_KEYS)
        .filter("units > 0")
        .withColumns(
            {
                "gap": interval,
                "weight": decay * F.nvl2(previous_date, F.lit(smoothing), F.lit(1)),
            }
        )
        .groupBy(*ARTICLE_STORE_KEYS)
        .agg(
            F.count("*").alias("dias_con_demanda"),
            F.sum(F.col("weight") * F.col("units")).alias("cantidad"),
            F.sum(F.col("weight") * F.col("gap")).alias("intervalo"),
        )
        .withColumn("demanda_diaria", F.col("cantidad") / F.col("intervalo"))
    )


def forecast_demand(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    history: Period,
    horizon_days: int = 14,
) -> DataFrame:
    """Return forecast and actual daily units by country and category for the days after `history`.

    Each series' weekly level is distributed using chain-wide day-of-week seasonality, since a
    single series is too noisy to estimate its own. `base` is a trailing-mean baseline.
    """
    forecast_period = Period.ending(
        history.last + timedelta(horizon_days), horizon_days
    )
    period_sales = _distinct_sales_in_period(
        sales, Period(history.first, forecast_period.last)
    )
    enriched_sales = with_country_and_category(period_sales, stores, products).dropna(
        subset=_SERIES_KEY
    )
    daily_units = materialise(_units_by_day(enriched_sales, _SERIES_KEY))

    weeks_ago = F.floor(F.datediff(F.lit(history.last), "fec_trans") / 7)
    weighted_units = F.sum(F.col("units") * F.pow(F.lit(WEEKLY_DECAY), weeks_ago))
    weighted_weeks = (
        sum(WEEKLY_DECAY ** (days_ago // 7) for days_ago in range(len(history.days)))
        / 7
    )
    baseline_units = F.when(
        is_in_period("fec_trans", Period.ending(history.last, BASELINE_DAYS)),
        F.col("units"),
    )
    training = daily_units.filter(F.col("fec_trans") <= history.last)
    levels = training.groupBy(*_SERIES_KEY).agg(
        (weighted_units / weighted_weeks).alias("weekly"),
        (exact_sum(baseline_units) / BASELINE_DAYS).alias("base"),
    )
    weekday = F.weekday("fec_trans").alias("weekday")
    seasonality = training.groupBy(weekday).agg(weighted_units.alias("on_weekday"))
    forecast = F.col("weekly") * safe_ratio(
        "on_weekday", scalar_aggregate(training, weighted_units)
    )
    return (
        levels.withColumn("fec_trans", explode_period(forecast_period))
        .withColumn("weekday", weekday)
        .join(seasonality, "weekday", "left")
        .join(daily_units, [*_SERIES_KEY, "fec_trans"], "left")
        .select(
            *_SERIES_KEY,
            F.col("fec_trans").alias("fecha"),
            F.coalesce("units", F.lit(0.0)).alias("unidades_reales"),
            "base",
            F.greatest(forecast, F.lit(0.0)).alias("unidades_previstas"),
        )
    )


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate price elasticity per category by log-log regression with article fixed effects.

    Variance and covariance are already centred on each article's means, so there is no need to
    join those means back to the sales.
    """
    price = F.col("precio_unitario_venta")
    quantity = F.col("qty_vendida")
    observations = sales.select("id_trans", "art_id", price, quantity)
    article_stats = (
        filter_without_pushdown(observations, (price > 0) & (quantity > 0))
        .distinct()
        .groupBy("art_id")
        .agg(
            F.count("*").alias("sales"),
            F.regr_sxy(F.log(quantity), F.log(price)).alias("sxy"),
            F.regr_sxx(F.log(quantity), F.log(price)).alias("sxx"),
            (F.min(price) < F.max(price)).alias("repriced"),
        )
    )
    slope = F.when(F.bool_or("repriced"), F.try_divide(F.sum("sxy"), F.sum("sxx")))
    return (
        article_stats.join(products.select("art_id", "categoria_n1").dropna(), "art_id")
        .groupBy("categoria_n1")
        .agg(
            F.sum("sales").alias("ventas"),
            F.count("*").alias("articulos"),
            slope.alias("elasticidad"),
        )
    )


def _distinct_sales_in_period(sales: DataFrame, period: Period) -> DataFrame:
    columns = [*ARTICLE_STORE_KEYS, "fec_trans", "qty_vendida"]
    period_sales = filter_without_pushdown(
        sales.select("id_trans", *columns), is_in_period("fec_trans", period)
    )
    return deduplicate_sales(period_sales, *columns)


def _units_by_day(sales: DataFrame, series_keys: list[str]) -> DataFrame:
    return sales.groupBy(*series_keys, "fec_trans").agg(
        exact_sum("qty_vendida").alias("units")
    )
