"""Build the run history by replaying start and end events.

The history is derived from an append-only event log, so events may arrive late, be duplicated,
or come from multiple writers.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trastienda.functions.amounts import exact_sum
from trastienda.functions.dates import to_microseconds
from trastienda.monitoring import unnamed_ends
from trastienda.operators.copies import get_latest_records
from trastienda.operators.frames import materialise, create_local_dataframe, union_all
from trastienda.operators.joins import skew_aware_join, hide_partitioning
from trastienda.operators.ordered import sort_into_slices, with_running_maxima
from trastienda.session import run_in_parallel
from trastienda.sources import schemas
from trastienda.sources.csv_files import write_csv
from trastienda.sources.tables import store

cloudpickle.register_pickle_by_value(unnamed_ends)

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"

REPORT_SCHEMA = schemas.FEEDS["ctl_run_events"]

_EVENT_ORDER = ["source_system", "event_time", "event_id"]


def record_reports(events: DataFrame, folder: str) -> DataFrame:
    """Append `events` to the log in `folder`, then rebuild, save and return the run history.

    A missing or unreadable log is treated as empty. End events with no matching run are written
    to the `run_errors` table, along with the `file_name` of each skipped log file.
    """
    spark = events.sparkSession
    log_path = f"{folder}/run_reports"
    events.write.mode("append").parquet(log_path)
    logged_events = (
        spark.read.schema(REPORT_SCHEMA)
        .option("ignoreCorruptFiles", True)
        .parquet(log_path)
    )
    history, unmatched_ends = replay_reports(logged_events)
    saved_history, _ = run_in_parallel(
        spark,
        lambda: save_history(history, folder),
        lambda: store(
            union_all([unmatched_ends, _find_corrupt_files(logged_events, log_path)]),
            f"{folder}/run_errors",
        ),
    )
    return saved_history


def _find_corrupt_files(logged_events: DataFrame, log_path: str) -> DataFrame:
    """Find log files missing the trailing Parquet magic bytes, opening only those with no rows."""
    spark = logged_events.sparkSession
    file_name = F.col("_metadata.file_name")
    reader = spark.read.format("binaryFile")
    files_without_rows = (
        reader.load(log_path)
        .select(file_name)
        .subtract(logged_events.select(file_name).distinct())
        .collect()
    )
    if not files_without_rows:
        return create_local_dataframe(spark, [], "file_name string")
    file_contents = reader.load(
        [f"{log_path}/{file.file_name}" for file in files_without_rows]
    )
    corrupt_files = file_contents.where(~F.endswith("content", F.lit(b"PAR1")))
    return corrupt_files.select(file_name, F.lit("UNREADABLE_LOG").alias("error_type"))


def save_history(history: DataFrame, folder: str) -> DataFrame:
    """Write the history as Parquet and as human-readable CSV, and return the saved table."""
    saved_history = store(history, f"{folder}/run_history")
    write_csv(saved_history, f"{folder}/run_history.csv")
    return saved_history


def replay_reports(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest state of each run, and the end events that match no run."""
    events = materialise(_with_last_opened_run(events))
    starts = events.where("event_type = 'start'")
    ends = events.where("event_type = 'end'")
    unmatched_ends = ends.where("run IS NULL").select(
        *schemas.column_names(REPORT_SCHEMA),
        F.lit("END_WITHOUT_RUN").alias("error_type"),
    )
    matched_ends = ends.where("run IS NOT NULL").join(
        _resolve_unnamed_ends(events), "event_id", "left"
    )
    outcomes = matched_ends.select(
        F.coalesce("start_event_id", "run.event_id").alias("start_event_id"),
        F.col("event_time").alias("finished_at"),
        "event_id",
        F.coalesce("run_status", F.lit(SUCCESS)).alias("run_status"),
        "tables_processed",
        "records_processed",
    )
    latest_outcomes = get_latest_records(
        outcomes, ["start_event_id"], ["finished_at", "event_id"]
    )
    return _build_run_history(starts, latest_outcomes), unmatched_ends


def summarise_runs(history: DataFrame) -> DataFrame:
    """Aggregate runs by source system and status, adding each system's total and latest run."""
    recency = F.struct("updated_at", "start_event_id", "run_id", "run_status")
    mean_duration = F.try_divide(
        exact_sum("duration_seconds"), F.count("duration_seconds")
    )
    by_status = history.groupBy("source_system", "run_status").agg(
        F.count("*").alias("runs"),
        mean_duration.alias("mean_duration_seconds"),
        F.max(recency).alias("last"),
    )
    by_status = materialise(by_status)
    by_system = by_status.groupBy("source_system").agg(
        F.sum("runs").alias("total_runs"),
        *(
            F.max("last")[field].alias(f"last_{field}")
            for field in ("run_id", "run_status", "updated_at")
        ),
    )
    return skew_aware_join(by_status.drop("last"), by_system, ["source_system"])


def _with_last_opened_run(events: DataFrame) -> DataFrame:
    """Deduplicate events and add `run`, the most recently started run with the same run ID.

    An event without a run ID gets the most recently started run of any ID. Start events are keyed
    by both their own ID and null, so a single running maximum handles both cases.
    """
    is_start = F.col("event_type") == "start"
    run_id = F.col("run_id")
    lookup_keys = F.when(is_start & run_id.isNotNull(), F.array(run_id, F.lit(None)))
    keyed_events = (
        events.where(F.col("event_type").isin("start", "end"))
        .distinct()
        .withColumn("filed_under", F.explode(lookup_keys.otherwise(F.array(run_id))))
    )
    group_keys = ["source_system", "filed_under"]
    events_with_run = with_running_maxima(
        sort_into_slices(keyed_events, [*group_keys, "event_time", "event_id"]),
        group_keys,
        run=F.when(is_start, F.struct("event_time", "event_id")),
    )
    return events_with_run.where(run_id.eqNullSafe(F.col("filed_under"))).select(
        *events.columns, "run"
    )


def _resolve_unnamed_ends(events: DataFrame) -> DataFrame:
    """Map `event_id` to `start_event_id` for end events with no run ID that match an active run."""
    unnamed_end_systems = events.where("event_type = 'end' AND run_id IS NULL").select(
        "source_system"
    )
    systems = hide_partitioning(unnamed_end_systems.distinct(), ["source_system"])
    events = events.join(systems, "source_system", "left_semi")
    steps = events.where("run IS NOT NULL").select(
        "source_system",
        to_microseconds("event_time").alias("event_time"),
        "event_id",
        to_microseconds("run.event_time").alias("run_time"),
        F.col("run.event_id").alias("start_event_id"),
        F.expr(f"event_type = 'start' OR run_status <=> '{RUNNING}'").alias("running"),
        F.expr("event_type = 'end' AND run_id IS NULL").alias("unnamed"),
        F.lit(False).alias("settled"),
        F.lit(None).cast("bigint").alias("depth"),
    )
    first_pass = materialise(
        _replay(unnamed_ends.replay_range, steps.repartitionByRange(*_EVENT_ORDER))
    )
    unresolved = _prune_unmatchable_steps(first_pass.where("NOT settled")).repartition(
        "source_system"
    )
    resolved = [
        first_pass.where("settled"),
        _replay(unnamed_ends.replay_rest, unresolved),
    ]
    return union_all(resolved).select("event_id", "start_event_id")


def _prune_unmatchable_steps(steps: DataFrame) -> DataFrame:
    """Drop active runs too deep in the stack to be closed, and end events with no run left."""
    counts = steps.groupBy("source_system").agg(
        F.count_if(F.isnull("depth") | F.col("unnamed")).alias("ends"),
        F.count_if("running").alias("opened"),
    )
    steps_with_counts = skew_aware_join(steps, counts, ["source_system"], "inner")
    is_matchable = "depth IS NULL OR depth < IF(running, ends, opened)"
    return steps_with_counts.where(is_matchable).select(*steps.columns)


def _replay(replay: unnamed_ends.Replay, steps: DataFrame) -> DataFrame:
    schema = steps.schema.toNullable()
    replay_partition = partial(
        unnamed_ends.over_batches, replay, to_arrow_schema(schema)
    )
    return steps.sortWithinPartitions(*_EVENT_ORDER).mapInArrow(
        replay_partition, schema
    )


def _build_run_history(starts: DataFrame, outcomes: DataFrame) -> DataFrame:
    started_runs = starts.select(
        F.col("event_id").alias("start_event_id"),
        F.col("event_time").alias("started_at"),
        "source_system",
        "run_id",
        "execution_mode",
        "orchestrator",
    )
    is_open = F.isnull("finished_at")
    elapsed_micros = to_microseconds("finished_at") - to_microseconds("started_at")
    state_columns = {
        "run_status": F.coalesce("run_status", F.lit(RUNNING)),
        "duration_seconds": F.round(elapsed_micros, -4) / 1e6,
        "tables_processed": F.when(is_open, 0).otherwise(F.col("tables_processed")),
        "records_processed": F.when(is_open, 0).otherwise(F.col("records_processed")),
        "updated_at": F.coalesce("finished_at", "started_at"),
    }
    runs = started_runs.join(outcomes, "start_event_id", "left").withColumns(
        state_columns
    )
    return runs.select(*schemas.column_names(schemas.RUN_HISTORY))
