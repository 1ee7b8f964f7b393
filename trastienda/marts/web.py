"""Web shop sessionisation and conversion rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.dates import time_bucket

SESSION_GAP = timedelta(minutes=30)


def sessionise(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's events into sessions separated by more than `gap` of inactivity.

    Events in the same `gap`-sized time bucket always share a session, so they are pre-aggregated
    before the shuffle. This limits skew: even a crawler with a third of all events has one row per bucket.
    """
    buckets = (
        events.dropna(subset=["user_id", "ts"])
        .groupBy("user_id", time_bucket("ts", gap).alias("slot"))
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.bool_or(F.col("event_type").eqNullSafe("purchase")).alias("purchased"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = F.col("first") <= F.lag("last").over(user_window) + gap
    return (
        buckets.withColumn(
            "opens", F.when(is_same_session, None).otherwise(F.col("first"))
        )
        .withColumn("started_at", F.max("opens").over(user_window))
        .groupBy("user_id", "started_at")
        .agg(F.max("last").alias("ended_at"), F.bool_or("purchased").alias("purchased"))
    )


def daily_conversion(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute session counts, distinct users and conversion rate by session start date."""
    return (
        sessionise(events, gap)
        .groupBy(F.to_date("started_at").alias("fecha"))
        .agg(
            F.count("*").alias("sesiones"),
            F.count_distinct("user_id").alias("usuarios"),
            F.count_if("purchased").alias("sesiones_con_compra"),
        )
        .withColumn("tasa_conversion", F.col("sesiones_con_compra") / F.col("sesiones"))
    )
