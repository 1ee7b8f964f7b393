"""Generate failure and timeout alerts from the stream of run events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import timestamp_ntz_lit, time_bucket
from trastienda.monitoring.runs import FAILED
from trastienda.operators.joins import skew_aware_join
from trastienda.sources.versioned import by_id_range
from trastienda.streaming.job import MergingJob, has_batch

FAILURE, TIMEOUT = "FAILED", "TIMEOUT"
RUN_TIMEOUT = timedelta(minutes=60)
SLOTS_PER_PARTITION = 720

_REPORT_SCHEMA = (
    "source_system string, run_id string, event_time timestamp_ntz, slot bigint"
)


class RunAlertsStream(MergingJob):
    """Alert on failed runs and on start events with no matching end event within `timeout`.

    An end event from the same system matches if its run ID is the same or null. The `alerts`
    table holds every unresolved start. A start appears in the result once event time passes its
    deadline, and is removed if a matching end event arrives late.

    Events are bucketed into slots of length `timeout`. A start is resolved if the last end in its
    slot is at or after it, or the first end in the next slot is at or before its deadline. This
    needs only equi-joins on aggregates, regardless of the number of runs per system.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = RUN_TIMEOUT
    ) -> None:
        super().__init__(spark, folder)
        self.timeout = timeout
        partitioning = by_id_range("slot", SLOTS_PER_PARTITION)
        self.ends = self.table("ends", _REPORT_SCHEMA, partitioning)
        alert_schema = (
            f"event_id bigint, {_REPORT_SCHEMA}, alert string, alert_time timestamp_ntz"
        )
        self.alerts = self.table("alerts", alert_schema, partitioning)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_start = F.col("event_type") == "start"
        event_time = F.col("event_time")
        has_failed = (F.col("event_type") == "end") & (F.col("run_status") == FAILED)
        return stream.withColumns(
            {
                "slot": time_bucket("event_time", self.timeout),
                "alert": F.when(is_start, TIMEOUT).when(has_failed, FAILURE),
                "alert_time": F.when(is_start, event_time + self.timeout).otherwise(
                    event_time
                ),
            }
        )

    def apply(self, rows: DataFrame, batch_no: int) -> None:
        slot = F.col("slot")
        affected_slots = rows.select(
            F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
        )
        partitions = self.alerts.partitions_of(affected_slots)
        (max_event_time,) = rows.agg(
            F.greatest(F.max("event_time"), self._now()).cast("string")
        ).first()

        if not has_batch(self.ends, batch_no):
            self.ends.append(rows.filter("event_type = 'end'"), batch_no=batch_no)
        new_alerts = rows.filter("alert IS NOT NULL").select(*self.alerts.columns)
        alerts = new_alerts.unionByName(self.alerts.read(partitions)).distinct()
        self.alerts.replace(
            partitions,
            _filter_unresolved_alerts(alerts, self.ends.read(partitions)),
            now=max_event_time,
        )

    def result(self) -> DataFrame:
        is_due = (F.col("alert") == FAILURE) | (F.col("alert_time") < self._now())
        return self.alerts.read().filter(is_due).drop("event_time", "slot")

    def _now(self) -> Column:
        """Return the latest event time processed so far."""
        return timestamp_ntz_lit(self.alerts.marks.get("now"))


def _filter_unresolved_alerts(alerts: DataFrame, end_events: DataFrame) -> DataFrame:
    is_resolved = F.expr("last_in_slot >= event_time OR first_in_next <= alert_time")
    is_unresolved = (F.col("alert") == FAILURE) | ~F.coalesce(is_resolved, F.lit(False))
    match_rules = [
        (end_events.filter("run_id IS NOT NULL"), ["source_system", "run_id"]),
        (end_events.filter("run_id IS NULL"), ["source_system"]),
    ]
    for events, join_keys in match_rules:
        joined = skew_aware_join(
            alerts, _ends_by_slot(events, join_keys), [*join_keys, "slot"]
        )
        alerts = joined.filter(is_unresolved).select(*alerts.columns)
    return alerts


def _ends_by_slot(end_events: DataFrame, keys: list[str]) -> DataFrame:
    slot_offset = F.col("slots_ahead")
    event_time = F.col("event_time")
    return (
        end_events.withColumn("slots_ahead", F.explode(F.lit([0, 1])))
        .groupBy(*keys, (F.col("slot") - slot_offset).alias("slot"))
        .agg(
            F.max(F.when(slot_offset == 0, event_time)).alias("last_in_slot"),
            F.min(F.when(slot_offset == 1, event_time)).alias("first_in_next"),
        )
    )
