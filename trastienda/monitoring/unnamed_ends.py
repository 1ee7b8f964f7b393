"""Match unnamed end events (those without a run ID) to their runs.

An unnamed end belongs to the most recently started run that is still active, which depends on
every earlier event. No window function can express that, so events are replayed in order. To
distribute a high-volume source system across the cluster, each task replays one range of events
and resolves the ends whose run started in that range. An end with no active run in its range can
only close a run that another range left active, and closes at most one. The number of such runs
therefore limits how many ends are forwarded to a second, much shorter pass.

This module has no imports from the package, so it can be pickled by value for the executors.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple, Self

import pyarrow as pa

ROWS_PER_BATCH = 10_000

# An event's sort key within its source system: (time, ID). A run uses the key of its start event.
Position = tuple[int, int]


class RunTransition(NamedTuple):
    """An event that sets whether a run is `running`.

    An `unnamed` end carries the most recently started run as a fallback in case none is active.
    For a run still active at the end of a range, `depth` counts the range's later active runs.
    For an end with no run to close in its range, it counts the preceding ends that also had to
    close runs from before the range.
    """

    source_system: str
    event_time: int
    event_id: int
    run_time: int
    start_event_id: int
    running: bool
    unnamed: bool = False
    settled: bool = False
    depth: int | None = None

    @property
    def position(self) -> Position:
        return self.event_time, self.event_id

    @property
    def run(self) -> Position:
        return self.run_time, self.start_event_id

    def settle_on(self, run: Position) -> Self:
        return self._replace(run_time=run[0], start_event_id=run[1], settled=True)


Replay = Callable[[Iterable[RunTransition]], Iterator[RunTransition]]


def replay_range(steps: Iterable[RunTransition]) -> Iterator[RunTransition]:
    """Replay one range of a source system's steps without knowing which runs were already active.

    Yield the ends that can be resolved locally. Steps that affect earlier runs, and runs left
    active, are yielded unresolved: they are the only state that affects other ranges.
    """
    running: list[Position] = []
    known_state_start, unresolved_count = None, 0
    for step in steps:
        known_state_start = known_state_start or step.position
        if step.unnamed and running:
            step = step.settle_on(running[-1])
            yield step
            _apply_transition(step, running)
        elif step.unnamed and not step.running:
            yield step._replace(depth=unresolved_count)
            unresolved_count += 1
        elif step.unnamed:
            # This step may reopen any earlier run, so their state is now unknown too.
            known_state_start = step.position
            unresolved_count = 0
            yield step
        elif step.run < known_state_start:
            unresolved_count = 0 if step.running else unresolved_count
            yield step
        else:
            _apply_transition(step, running)
    for depth, run in enumerate(reversed(running)):
        yield RunTransition(
            step.source_system, *step.position, *run, running=True, depth=depth
        )


def replay_rest(steps: Iterable[RunTransition]) -> Iterator[RunTransition]:
    """Resolve the remaining unnamed ends from the steps forwarded by one system's ranges."""
    running: list[Position] = []
    for step in steps:
        if step.unnamed:
            step = step.settle_on(running[-1] if running else step.run)
            yield step
        _apply_transition(step, running)


def _apply_transition(step: RunTransition, running: list[Position]) -> None:
    """Insert the step's run into the sorted `running` list, or remove it."""
    index = bisect_left(running, step.run)
    was_running = index < len(running) and running[index] == step.run
    if step.running and not was_running:
        running.insert(index, step.run)
    elif was_running and not step.running:
        del running[index]


def over_batches(
    replay: Replay, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply `replay` to each source system in a partition sorted by system and position."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    steps_by_system = groupby(
        map(RunTransition._make, rows), attrgetter("source_system")
    )
    results = (step for _, steps in steps_by_system for step in replay(steps))
    for chunk in batched(results, ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), schema=schema)
