"""Run history and volume checks."""

from datetime import timedelta
from itertools import pairwise
from operator import attrgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql
from tests.rows import LOAD_TIME, as_arrow, ingest_log_entry, report, values
from trastienda.monitoring import queries, runs
from trastienda.monitoring.unnamed_ends import RunTransition, replay_range, replay_rest

REPORTS = st.lists(
    st.tuples(
        st.sampled_from(["start", "named", "unnamed"]), st.integers(0, 9), st.booleans()
    ),
    max_size=40,
)


@settings(max_examples=1_000, deadline=None, database=None)
@given(REPORTS, st.sets(st.integers(0, 41)))
def test_partitioned_replay_matches_sequential_replay(reports, boundaries):
    steps, is_running, expected = [], {}, {}
    for i, (kind, choice, stays_running) in enumerate([("start", 0, True), *reports]):
        started = list(is_running)
        start_id = (
            i
            if kind == "start"
            else started[choice % len(started) if kind == "named" else -1]
        )
        running = kind == "start" or stays_running
        steps.append(
            RunTransition("erp", i, i, start_id, start_id, running, kind == "unnamed")
        )
        if kind == "unnamed":
            expected[i] = max(filter(is_running.get, started), default=start_id)
        is_running[expected.get(i, start_id)] = running

    ranges = pairwise(sorted({0, len(steps), *boundaries}))
    first_pass = [
        step for low, high in ranges for step in replay_range(steps[low:high])
    ]
    resolved = [
        step
        for step in [*first_pass, *replay_rest(reachable_steps(first_pass))]
        if step.settled
    ]
    fallbacks = {step.event_id: step.start_event_id for step in steps if step.unnamed}
    assert len({step.event_id for step in resolved}) == len(resolved)
    assert (
        fallbacks | {step.event_id: step.start_event_id for step in resolved}
        == expected
    )


def reachable_steps(steps: list[RunTransition]) -> list[RunTransition]:
    unresolved = sorted(
        (step for step in steps if not step.settled), key=attrgetter("position")
    )
    num_ends = sum(step.depth is None or step.unnamed for step in unresolved)
    num_running = sum(step.running for step in unresolved)
    return [
        s
        for s in unresolved
        if s.depth is None or s.depth < (num_ends if s.running else num_running)
    ]


def test_runs_with_two_end_events_do_not_skew_final_replay(spark, monkeypatch):
    events = [("start", None), ("end", "success"), ("end", "failed")] * 3_000
    reports = [
        report(n, event_type=kind, run_status=status)
        for n, (kind, status) in enumerate(events)
    ]
    replay_inputs, replay = {}, runs._replay
    monkeypatch.setattr(
        runs,
        "_replay",
        lambda func, df: replay(func, replay_inputs.setdefault(func, df)),
    )
    reports_df = spark.createDataFrame(
        as_arrow("ctl_run_events", reports), runs.REPORT_SCHEMA
    )
    history, _ = runs.replay_reports(reports_df)
    assert values(history, "run_status") == ["failed"] * 3_000
    assert replay_inputs[replay_rest].count() < 20


@pytest.fixture
def record(spark, tmp_path):
    def record_reports(reports: list[dict]):
        reports_df = spark.createDataFrame(
            as_arrow("ctl_run_events", reports), runs.REPORT_SCHEMA
        )
        return runs.record_reports(reports_df, str(tmp_path))

    return record_reports


def test_handles_out_of_order_and_duplicate_reports(record, awkward, awkward_tables):
    reports = awkward_tables["ctl_run_events"]
    record(reports[150:])
    assert_matches_sql(record(reports[:200]), "run_history", awkward)


def test_corrupt_log_is_treated_as_empty_and_unmatched_ends_are_errors(
    spark, tmp_path, record
):
    (tmp_path / "run_reports").mkdir()
    # A deliberately corrupted file.
    (tmp_path / "run_reports" / "part-0.parquet").write_text("not Parquet")
    end_time = LOAD_TIME + timedelta(seconds=1.005)
    history = record(
        [
            report(1, run_id="a"),
            report(2, event_type="end", event_time=end_time),
            report(3, event_type="end", event_time=end_time, run_id="unknown"),
        ]
    )
    assert values(history, "run_id", "run_status", "duration_seconds") == [
        ("a", "success", 1.01)
    ]
    assert values(
        spark.read.csv(f"{tmp_path}/run_history.csv", header=True), "run_id"
    ) == ["a"]
    errors = values(
        spark.read.parquet(f"{tmp_path}/run_errors"), "event_id", "file_name"
    )
    assert errors == [(None, "part-0.parquet"), (3, None)]


@pytest.mark.parametrize(
    ("rows", "anomaly"), [(910, False), (911, True), (490, False), (489, True)]
)
def test_volume_anomaly_requires_deviation_above_thirty_percent(
    spark, data, rows, anomaly
):
    volumes = {"a": 700, "b": None, "c": rows}
    log = [ingest_log_entry(batch, records_processed=n) for batch, n in volumes.items()]
    result = queries.volume_anomaly(spark, data(ctl_ingest_log=log))
    assert values(result, "expected", "anomaly") == [(None, False), (700, anomaly)]
