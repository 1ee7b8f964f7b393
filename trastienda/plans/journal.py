"""Persist the state of nightly runs and their tasks so that they can resume after a restart."""

import logging
import re
import uuid
from collections import Counter
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from trastienda import clock
from trastienda.config import RunPolicy
from trastienda.monitoring.runs import RUNNING, SUCCESS, save_history
from trastienda.sources import schemas
from trastienda.sources.evidence import Evidence
from trastienda.sources.files import Folder

log = logging.getLogger(__name__)

WARNING = "warning"

_RUN_RECORD_PATH = "runs/{:08d}.json"
_LAST_RUN_FIELDS = ("run_id", "run_status", "updated_at", "records_processed")


class RunConflictError(RuntimeError):
    """Raised when another run or process has taken ownership of the lake."""


@dataclass(frozen=True)
class TaskState:
    """A task's status, attempt count and reported record count."""

    state: str = "pending"
    starts: int = 0
    records: int | None = None

    @property
    def finished(self) -> bool:
        return self.state in (SUCCESS, WARNING)


class RunJournal:
    """The journal of one run. A run acquires the lock by claiming the next run number."""

    def __init__(self, folder: str, evidence: Evidence, run_id: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_id):
            raise ValueError(f"{run_id!r} cannot name a run's folder")
        self.spark = evidence.spark
        self.folder = Folder(self.spark, folder)
        self.evidence = evidence
        self.run_id = run_id
        self._run: dict = {}
        self._holder = uuid.uuid4().hex

    @property
    def started_at(self) -> datetime:
        return datetime.fromisoformat(self._run["started_at"])

    def claim(self, policy: RunPolicy) -> None:
        """Acquire the run lock, either starting a new run or resuming the latest one."""
        last_run_number = self.folder.last_number(_RUN_RECORD_PATH)
        try:
            latest_run = (
                self.folder.read_record(_RUN_RECORD_PATH.format(last_run_number)) or {}
            )
        except ValueError as error:
            log.warning(
                "The latest run's record is unreadable and is left out: %s", error
            )
            latest_run = {}
        if latest_run.get("run_id") == self.run_id:
            self._run = latest_run
            self._update(run_status=RUNNING, finished_at=None, duration_seconds=None)
            return
        if latest_run.get("run_status") == RUNNING:
            raise RunConflictError(
                f"Run {latest_run['run_id']} is active; if it died, resume it"
            )
        if self.folder.exists(f"tasks/{self.run_id}"):
            raise RunConflictError(
                f"A later run has replaced the tables of run {self.run_id}"
            )
        self._update(
            start_event_id=last_run_number + 1,
            source_system=policy.source_system,
            run_id=self.run_id,
            run_status=RUNNING,
            execution_mode="batch",
            orchestrator=policy.orchestrator,
            started_at=str(clock.utc_now()),
            tables_processed=0,
            records_processed=0,
        )

    def close(
        self, status: str, tables_processed: int = 0, records_processed: int = 0
    ) -> None:
        """Record the run's final `status`, releasing the lock for the next run."""
        self._check_still_held()
        now = clock.utc_now()
        self._update(
            run_status=status,
            finished_at=now,
            duration_seconds=round((now - self.started_at).total_seconds(), 2),
            tables_processed=tables_processed,
            records_processed=records_processed,
        )
        self.save_history()

    def save_history(self) -> DataFrame:
        """Save all readable run records as a table and as evidence, and return the history."""
        reader = self.spark.read.option("ignoreCorruptFiles", True)
        records = reader.json(self.folder / "runs", schemas.RUN_HISTORY)
        history = save_history(
            records.dropna(subset="start_event_id"), self.folder.address
        )
        runs = sorted(history.collect())
        status_counts = Counter(run.run_status for run in runs)
        summary = {
            **{
                f"{status} runs": count for status, count in status_counts.most_common()
            },
            "unreadable runs": self._run["start_event_id"] - len(runs),
            **{f"last {name}": runs[-1][name] for name in _LAST_RUN_FIELDS},
        }
        self.evidence.record("run_history", runs, summary)
        return history

    def task(self, name: str) -> TaskState:
        return TaskState(**self.folder.read_record(self._task_record(name)) or {})

    def set_task(self, name: str, state: TaskState) -> None:
        self._check_still_held()
        self.folder.write_record(self._task_record(name), asdict(state))

    def _check_still_held(self) -> None:
        """Raise if another process has resumed this run, fencing off the stale lock holder."""
        stored_run = self.folder.read_record(
            _RUN_RECORD_PATH.format(self._run["start_event_id"])
        )
        if stored_run["holder"] != self._holder:
            raise RunConflictError(f"Another process has resumed run {self.run_id}")

    def _task_record(self, name: str) -> str:
        return f"tasks/{self.run_id}/{name}.json"

    def _update(self, **values: object) -> None:
        run = (
            self._run | values | {"updated_at": clock.utc_now(), "holder": self._holder}
        )
        record_path = _RUN_RECORD_PATH.format(run["start_event_id"])
        try:
            self.folder.write_record(record_path, run, exclusive=not self._run)
        except FileExistsError as error:
            raise RunConflictError("Another run started at the same moment") from error
        self._run = run
