"""Derive the change feed, history and current state of members from successive full snapshots.

A load consists of all extract rows with the same ingestion timestamp. After deduplication a member
has at most one row per load, so each member's window partition is bounded by the number of loads.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.functions.dates import timestamp_ntz_lit
from trastienda.functions.labels import first_match
from trastienda.incremental.sales import LOADED_AT
from trastienda.layers.silver import clean_members, parse_members
from trastienda.operators.frames import materialise, scalar_aggregate
from trastienda.operators.joins import hide_partitioning
from trastienda.sources import schemas
from trastienda.sources.versioned import VersionedTable, by_id_range

# A change to any of these columns creates a new version of the member.
TRACKED_COLUMNS = ["id_ciudad", "rango_edad", "canal_pref", "activo"]

_MEMBER_COLUMNS = schemas.column_names(schemas.SOURCE["crm_miembros"])


def get_members_as_of(extracts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the Silver members from the latest load at or before `as_of`."""
    loaded_at = F.col(LOADED_AT)
    latest_ts = scalar_aggregate(
        extracts.filter(loaded_at <= timestamp_ntz_lit(as_of)), F.max(loaded_at)
    )
    snapshot = materialise(
        extracts.filter(loaded_at == latest_ts)
        .select(*_MEMBER_COLUMNS, LOADED_AT)
        .distinct()
    )
    return clean_members(snapshot).select(
        *_MEMBER_COLUMNS, "antiguedad_dias", LOADED_AT
    )


def build_change_feed(extracts: DataFrame) -> DataFrame:
    """Return inserts, updates (with their changed columns) and deletes between successive loads."""
    is_update = F.col("change_type") == "update"
    changed_columns = [
        F.when(
            is_update & ~F.col(f"after.{name}").eqNullSafe(F.col(f"before.{name}")),
            name,
        )
        for name in sorted(TRACKED_COLUMNS)
    ]
    return _detect_changes(extracts).select(
        "id_miembro",
        LOADED_AT,
        "change_type",
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
    )


def build_member_history(extracts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 member history. A version is valid until the next update or delete."""
    member_window = Window.partitionBy("id_miembro").orderBy(LOADED_AT)
    return (
        _detect_changes(extracts)
        .withColumn("valid_to", F.lead(LOADED_AT).over(member_window))
        .filter("change_type <> 'delete'")
        .select(
            "id_miembro",
            F.row_number().over(member_window).alias("version"),
            "after.*",
            F.col(LOADED_AT).alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )


def with_member_as_of(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate sales and left join the member version valid at the start of each sale date."""
    sales = sales.select(
        "id_trans", "id_miembro", "fec_trans", "vr_venta_neto"
    ).distinct()
    versions = hide_partitioning(history, ["id_miembro"]).withColumnRenamed(
        "id_miembro", "member"
    )
    day_start = F.col("fec_trans").cast("timestamp_ntz")
    is_valid = (F.col("valid_from") <= day_start) & (
        F.col("is_current") | (F.col("valid_to") > day_start)
    )
    return sales.join(
        versions, (F.col("id_miembro") == F.col("member")) & is_valid, "left"
    ).select(*sales.columns, "version", "id_ciudad", "rango_edad", "canal_pref")


def _detect_changes(extracts: DataFrame) -> DataFrame:
    """Return all change events, with `before` and `after` values for inserts and updates."""
    loads = extracts.select(LOADED_AT).distinct()
    loads = loads.withColumn(
        "next_load", F.lead(LOADED_AT).over(Window.orderBy(LOADED_AT))
    )
    member_window = Window.partitionBy("id_miembro").orderBy(LOADED_AT)
    snapshots = (
        parse_members(extracts)
        .select("id_miembro", LOADED_AT, *TRACKED_COLUMNS)
        .distinct()
        .join(loads, LOADED_AT)
        .withColumn("after", F.struct(*TRACKED_COLUMNS))
        .withColumns(
            {
                "before": F.lag("after").over(member_window),
                "due_at": F.lag("next_load").over(member_window),
                "next_seen": F.lead(LOADED_AT).over(member_window),
            }
        )
    )
    upsert_conditions = {
        "insert": ~F.equal_null("due_at", LOADED_AT),
        "update": F.col("before") != F.col("after"),
    }
    delete_label = F.when(~F.equal_null("next_seen", "next_load"), "delete")
    events = F.stack(
        F.lit(2), LOADED_AT, first_match(upsert_conditions), "next_load", delete_label
    )
    return snapshots.select(
        "id_miembro", "before", "after", events.alias(LOADED_AT, "change_type")
    ).filter("change_type IS NOT NULL")


class CurrentMembers:
    """Latest state of every member. Removed members are soft-deleted so past sales still join."""

    SCHEMA = f"""
        {schemas.project_schema(schemas.SILVER["crm_miembros"], _MEMBER_COLUMNS)},
        first_seen timestamp_ntz, last_seen timestamp_ntz, deleted boolean"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(
            spark, folder, self.SCHEMA, by_id_range("id_miembro")
        )

    def catch_up(self, extracts: DataFrame) -> None:
        """Merge unprocessed loads in chronological order, with one commit per load."""
        loaded_at = F.col(LOADED_AT).cast("string")
        available_loads = {
            load_ts for (load_ts,) in extracts.select(loaded_at).distinct().collect()
        }
        for load_ts in sorted(
            available_loads.difference(self.table.marks.get("loads", []))
        ):
            merged_loads = [*self.table.marks.get("loads", []), load_ts]
            self.merge(
                extracts.filter(F.col(LOADED_AT) == timestamp_ntz_lit(load_ts)),
                loads=merged_loads,
            )

    def merge(self, extracts: DataFrame, **commit_metadata: object) -> None:
        """Upsert one or more loads; equivalent to merging each in chronological order."""
        seen_cols = [
            F.col(LOADED_AT).alias(name) for name in ("first_seen", "last_seen")
        ]
        incoming = parse_members(extracts).select(*_MEMBER_COLUMNS, *seen_cols)
        combined = self.table.read().drop("deleted").unionByName(incoming)
        merged = (
            combined.groupBy("id_miembro")
            .agg(
                F.max_by(F.struct(*_MEMBER_COLUMNS[1:]), "last_seen").alias("latest"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .select("id_miembro", "latest.*", "first_seen", "last_seen")
            .withColumn(
                "deleted",
                F.col("last_seen") < scalar_aggregate(combined, F.max("last_seen")),
            )
        )
        self.table.replace(self.table.partitions, merged, **commit_metadata)
