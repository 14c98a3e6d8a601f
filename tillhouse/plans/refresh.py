"""Full refresh pipeline: raw load, then quality checks and star schema, then marts.

Each stage reads only the previous stage's output and overwrites all of its own tables. Stages are
therefore safe to rerun: a failed run can resume from the stage that failed, and any stage can be
run on its own.
"""

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple
from urllib.parse import quote

from tillhouse.ingest.raw import load_raw_layer
from tillhouse.marts.build import build_marts
from tillhouse.marts.tables import MARTS
from tillhouse.operators.parallel import run_concurrently, run_with_timeout
from tillhouse.quality.log import (
    QUALITY_LOG,
    log_checks,
    read_raw_tables,
    summarise_by_status,
)
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sources.tables import Table, TableSource
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.build import build_star
from tillhouse.star.tables import STAR_TABLES

logger = logging.getLogger(__name__)

MAX_STAGE_ATTEMPTS = 2
RETRY_DELAY = timedelta(seconds=60)
STAGE_TIMEOUT = timedelta(hours=6)


class Stage(NamedTuple):
    """A pipeline stage that reads the upstream tables in `needs` and overwrites its `tables`."""

    number: int
    name: str
    tables: tuple[Table, ...]
    needs: tuple[Table, ...] = ()


RAW_STAGE = Stage(1, "raw load", RAW_TABLES)
SILVER_STAGE = Stage(
    2, "checks and star schema", (QUALITY_LOG, *STAR_TABLES), needs=RAW_TABLES
)
SEMANTIC_STAGE = Stage(3, "marts", MARTS, needs=STAR_TABLES)
STAGES = (RAW_STAGE, SILVER_STAGE, SEMANTIC_STAGE)
WAREHOUSE_TABLES = tuple(table for stage in STAGES for table in stage.tables)


class StageFailedError(RuntimeError):
    """Raised when a stage fails. `can_retry` indicates whether any attempts remain."""

    def __init__(self, stage: Stage, run_id: str, attempts: int):
        super().__init__(
            f"run {run_id} stopped in stage {stage.number} ({stage.name}),"
            f" attempt {attempts} of {MAX_STAGE_ATTEMPTS}"
        )
        self.stage = stage
        self.can_retry = attempts < MAX_STAGE_ATTEMPTS

    @property
    def timed_out(self) -> bool:
        """Whether the failure was caused by a timeout."""
        return isinstance(self.__cause__, TimeoutError)


class RunJournal:
    """Tracks a run's started and finished stages using marker files in the warehouse."""

    def __init__(self, warehouse: Warehouse, run_id: str, as_of: datetime):
        self._folder = warehouse.folder("_journal")
        self._run = quote(f"{run_id}@{as_of.isoformat()}", safe="")

    def record(self, stage: Stage, event: str) -> None:
        self._folder.mark(
            f"{len(self._folder.names()) + 1:08d}.{stage.number}.{event}.{self._run}"
        )

    def attempts(self, stage: Stage) -> int:
        return self._entries().count([str(stage.number), "started", self._run])

    def finished(self, stage: Stage) -> bool:
        return [str(stage.number), "finished", self._run] in self._entries()

    def overtaken(self) -> bool:
        """Return whether another run has written to the warehouse since this run's last write."""
        runs = [run for _, _, run in self._entries()]
        return self._run in runs and runs[-1] != self._run

    def _entries(self) -> list[list[str]]:
        return [name.split(".", 3)[1:] for name in self._folder.names()]


def check_and_build_star(
    warehouse: Warehouse, source: TableSource, as_of: datetime
) -> None:
    """Overwrite the quality log and star schema. Failed checks are logged but are non-blocking."""
    tables = read_raw_tables(source)

    def run_quality_checks() -> None:
        run_id = log_checks(warehouse, tables, as_of)
        for status, count in summarise_by_status(
            warehouse.read(QUALITY_LOG), run_id
        ).collect():
            logger.info("quality run %s: %d checks %s", run_id, count, status)

    run_concurrently(
        warehouse.spark,
        [run_quality_checks, lambda: build_star(warehouse, source, as_of)],
    )


def refresh(
    warehouse: Warehouse,
    source: TableSource | None,
    as_of: datetime,
    run_id: str | None = None,
    stages: Sequence[Stage] = STAGES,
    time_limit: timedelta = STAGE_TIMEOUT,
) -> RunJournal:
    """Run `stages` (all by default), or resume the run identified by `run_id`.

    Only the raw load reads `source`. Each stage attempt times out after `time_limit`.

    Raises:
        StageFailedError: a stage failed; downstream stages were not started.
        LockHeld: another run holds the warehouse lock.
        LookupError: a stage's upstream tables are missing.
    """
    if RAW_STAGE in stages and source is None:
        raise ValueError("the raw load needs a source")
    run_id = run_id or uuid.uuid4().hex
    journal = RunJournal(warehouse, run_id, as_of)
    stage_funcs: dict[int, Callable[[Warehouse], None]] = {
        RAW_STAGE.number: lambda target: load_raw_layer(target, source, as_of),
        SILVER_STAGE.number: lambda target: check_and_build_star(target, target, as_of),
        SEMANTIC_STAGE.number: lambda target: build_marts(target, as_of),
    }
    logger.info(
        "run %s refreshes %s as of %s", run_id, warehouse.root, as_of.isoformat()
    )
    with warehouse.locked() as locked_warehouse:
        if journal.overtaken():
            raise ValueError(
                f"run {run_id} cannot be resumed: a later run has replaced its tables"
            )
        for stage in stages:
            if journal.finished(stage):
                continue
            if journal.attempts(stage) >= MAX_STAGE_ATTEMPTS:
                raise StageFailedError(stage, run_id, journal.attempts(stage))
            if missing := locked_warehouse.missing(stage.needs):
                raise LookupError(
                    f"stage {stage.number} needs the tables {', '.join(missing)}"
                )
            journal.record(stage, "started")
            try:
                _run_stage_attempt(
                    locked_warehouse, stage_funcs[stage.number], time_limit
                )
            except Exception as error:
                raise StageFailedError(
                    stage, run_id, journal.attempts(stage)
                ) from error
            locked_warehouse.confirm()
            journal.record(stage, "finished")
            logger.info(
                "run %s finished stage %d (%s)", run_id, stage.number, stage.name
            )
    return journal


def refresh_with_retry(
    warehouse: Warehouse,
    source: TableSource | None,
    as_of: datetime,
    run_id: str | None = None,
    pause: timedelta = RETRY_DELAY,
    stages: Sequence[Stage] = STAGES,
    time_limit: timedelta = STAGE_TIMEOUT,
) -> RunJournal:
    """Run `refresh`, retrying a failed stage after `pause` until its attempts are exhausted."""
    run_id = run_id or uuid.uuid4().hex
    while True:
        try:
            return refresh(warehouse, source, as_of, run_id, stages, time_limit)
        except StageFailedError as error:
            if not error.can_retry:
                raise
            logger.warning("%s: %s", error, error.__cause__)
            time.sleep(pause.total_seconds())


def run_stage(
    stage: Stage,
    warehouse: Warehouse,
    as_of: datetime,
    time_limit: timedelta = STAGE_TIMEOUT,
    source: TableSource | None = None,
    pause: timedelta = RETRY_DELAY,
) -> RunJournal:
    """Run a single stage against the existing upstream layer, retrying once on failure."""
    return refresh_with_retry(
        warehouse, source, as_of, None, pause, [stage], time_limit
    )


def _run_stage_attempt(
    warehouse: Warehouse, stage_func: Callable[[Warehouse], None], time_limit: timedelta
) -> None:
    """Run `stage_func`, cancelling its Spark jobs and blocking its commits after `time_limit`."""
    deadline = time.monotonic() + time_limit.total_seconds()

    def check_deadline() -> None:
        if time.monotonic() >= deadline:
            raise TimeoutError(f"not finished within {time_limit}")

    run_with_timeout(
        warehouse.spark,
        time_limit,
        lambda: stage_func(warehouse.guarded(check_deadline)),
    )
