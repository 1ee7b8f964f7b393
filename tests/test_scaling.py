"""Query plan properties that jobs need in order to scale to much larger datasets."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tests.rows import sale, values
from trastienda.layers.facts import with_original_sale
from trastienda.layers.gold import GoldLayer
from trastienda.layers.warehouse import Warehouse
from trastienda.operators.frames import materialise, release
from trastienda.operators.joins import skew_aware_join
from trastienda.operators.ordered import top_n_per_group
from trastienda.registry import QUERIES
from trastienda.session import CHECKPOINT_SETTING, own_scratch, run_in_parallel


@pytest.fixture
def cluster(spark, settings) -> SparkSession:
    """Return a session with automatic broadcast joins disabled and low skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_prunes_unused_columns(spark, delivered, capsys):
    plan = explain_plan(QUERIES["consumption_14d"](spark, delivered), capsys)
    scanned_columns = re.findall(
        r"[<,](\w+):", " ".join(re.findall("ReadSchema.*", plan))
    )
    assert set(scanned_columns) == {"art_id", "id_tienda", "fec_trans", "qty_vendida"}


def test_top_n_applies_group_limit_before_shuffle(spark, capsys):
    df = spark.range(1_000).withColumn("team", F.col("id") % 3)
    plan = explain_plan(top_n_per_group(df, ["team"], ["id"], 10), capsys)
    assert "WindowGroupLimit" in plan and "10, Partial" in plan


def test_hot_key_is_split_when_joined_to_aggregate(cluster):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    df = cluster.range(90_000, numPartitions=12)
    facts = df.select(key.alias("key"), F.rand(1).alias("payload"))
    joined = skew_aware_join(facts, facts.groupBy("key").count(), ["key"])
    by_partition = joined.groupBy(F.spark_partition_id())
    partition_stats = by_partition.agg(F.count("count").alias("rows"), F.sum("payload"))
    sizes = [partition.rows for partition in partition_stats.collect()]
    assert sum(sizes) == 90_000 and max(sizes) < 9_000


def test_planning_sales_fact_triggers_no_spark_job(spark, settings, awkward):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    QUERIES["fact_ventas"](spark, awkward)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []


def test_daily_kpi_aggregates_amounts_before_shuffle(spark, delivered, capsys):
    plan = explain_plan(QUERIES["kpi_ventas_diarias"](spark, delivered), capsys)
    shuffles = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffles and not re.search("vr_venta_neto|qty_vendida", "".join(shuffles))


def test_joining_returns_to_sales_avoids_sort_aggregate(cluster, delivered, capsys):
    tables = Warehouse.over(cluster, delivered)
    matched = with_original_sale(
        tables.silver_devoluciones, tables.sales, "canal_venta"
    )
    assert "SortAggregate" not in explain_plan(matched, capsys)


def test_replicated_recommendation_rows_are_not_broadcast(spark, awkward, capsys):
    plan = explain_plan(QUERIES["article_recommendations"](spark, awkward), capsys)
    broadcasts = re.findall(r"\) BroadcastExchange\nInput.*", plan)
    assert broadcasts and "copy_no" not in "".join(broadcasts)


def test_facts_built_from_materialised_sales_do_not_scan_raw_sales(spark, delivered):
    tables = Warehouse.over(spark, delivered).with_sales_stored()
    for table in tables.gold_tables(["fact_ventas", "fact_inventario"]).values():
        assert not any("trans_ventas" in file for file in table.inputFiles())


def test_recent_sales_prunes_month_partitions(spark, tmp_path, warehouse, capsys):
    sales = [
        ("2025-01-31", 1),
        ("2025-02-28", 1),
        ("2025-03-02", 1),
        ("2025-06-01", 0),
        (None, 1),
    ]
    rows = [
        sale(n, fec_trans=day, id_miembro=member_id)
        for n, (day, member_id) in enumerate(sales)
    ]
    gold = GoldLayer(spark, str(tmp_path / "gold"))
    gold.write_sales(warehouse(trans_ventas=rows).fact_ventas)
    assert values(gold.recent_sales(14), "id_trans") == [3]
    assert values(gold.recent_sales(14, F.col("id_miembro") != 0), "id_trans") == [1, 2]
    assert re.search(
        "PartitionFilters.*202505", explain_plan(gold.recent_sales(14), capsys)
    )


def test_job_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = materialise(spark.range(1))
    with own_scratch(spark):
        (inner_df,) = run_in_parallel(
            spark, lambda: materialise(spark.range(1, numPartitions=1))
        )
        file = Path(urlparse(inner_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists() and outer_df.count() == 1
    with pytest.raises(KeyError):
        release(spark.read.parquet(*outer_df.inputFiles()))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (file,) = materialise(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file
