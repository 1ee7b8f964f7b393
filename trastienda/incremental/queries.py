"""Incremental jobs over a folder of input Parquet tables.

When rerun with the same `folder`, a job resumes from the tables it previously wrote there.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trastienda.config import DEFAULT_LOADS, LoadPolicy
from trastienda.incremental import members
from trastienda.layers.warehouse import Warehouse
from trastienda.operators.frames import materialise, create_local_dataframe, union_all
from trastienda.session import resolve_work_folder
from trastienda.sources.tables import InputTables, store

# Upper bounds for successive runs: the third repeats the second, and the last is unbounded.
RUN_CUTOFFS = (
    datetime(2025, 6, 19),
    datetime(2025, 6, 22),
    datetime(2025, 6, 22),
    None,
)
# Upper bounds for the nightly incremental runs; the last run finds no new data.
NIGHTLY_CUTOFFS = (datetime(2025, 6, 20), None, None)
REPLAY_TIMESTAMP = datetime(2025, 3, 15)


def silver_miembros_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = REPLAY_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time snapshot of the Silver members."""
    return members.get_members_as_of(_read_member_extracts(spark, data_dir), as_of)


def miembros_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between successive member extracts."""
    return members.build_change_feed(_read_member_extracts(spark, data_dir))


def miembros_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge all extracts and return each member's latest record with a soft-delete flag."""
    current_members = members.CurrentMembers(spark, resolve_work_folder(spark, folder))
    current_members.catch_up(_read_member_extracts(spark, data_dir))
    return current_members.table.read()


def miembros_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 customer dimension, with each version's validity period."""
    history = members.build_member_history(_read_member_extracts(spark, data_dir))
    return store(history, f"{resolve_work_folder(spark, folder)}/dim_clientes_history")


def ventas_member_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with the member's attributes as of the sale date."""
    warehouse = Warehouse.over(spark, data_dir)
    history = members.build_member_history(warehouse.raw("bronze_miembros"))
    return members.with_member_as_of(warehouse.delivered_sales, history)


def _read_member_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("bronze_miembros")
