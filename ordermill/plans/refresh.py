"""Refresh pipeline: run the ingest, model, quality gate and publish stages as one resumable run.

Stages exchange data only through stored tables, and each run checkpoints its progress in the warehouse.
Restarting with the same run ID, from any process, therefore resumes at the stage that stopped.
A run that rejected its input restarts from the sources instead, since they may have been fixed.
"""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from ordermill.plans.bootstrap import bootstrap
from ordermill.plans.gate import require_non_empty_fact
from ordermill.plans.ingest import ingest, read_landed
from ordermill.plans.model import ModelOptions, build_models
from ordermill.plans.publish import publish_marts
from ordermill.plans.warehouse import ProgressCallback, Refusal, Warehouse
from ordermill.sources.files import Folder
from ordermill.sources.raw import Sources

log = logging.getLogger(__name__)

DONE = "done"
DONE_EARLIER = "done_earlier"
FAILED = "failed"


@dataclass(frozen=True)
class RefreshOptions(ModelOptions):
    """Refresh options, in addition to those of the model stage.

    ``invent_sources`` first generates synthetic data for missing raw tables, for a trial installation.
    ``strict`` publishes only if no quality check fails.

    Each stage is attempted at most ``max_attempts`` times per run, including restarts. If ``retry_after``
    is set, the run waits that many seconds after an error and retries automatically; otherwise, retries
    are left to the scheduler.
    """

    invent_sources: bool = False
    strict: bool = False
    max_attempts: int = 3
    retry_after: float | None = None


class StageResult(NamedTuple):
    """A stage's duration and outcome: ``done``, ``done_earlier``, ``failed``, or a rejection reason."""

    stage: str
    outcome: str
    seconds: float


class RefreshError(RuntimeError):
    """A stage aborted the run. ``results`` ends with that stage, and ``__cause__`` is the underlying error."""

    def __init__(self, results: list[StageResult], cause: Exception):
        self.results = results
        self.stage, self.outcome, _ = results[-1]
        super().__init__(
            f"the refresh stopped at stage {self.stage} ({self.outcome}): {cause}"
        )


def _publish(
    warehouse: Warehouse, strict: bool, on_published: ProgressCallback
) -> None:
    # Recheck the fact table: another run may have replaced it between passing the gate and a restart.
    require_non_empty_fact(warehouse.mart)
    publish_marts(warehouse.mart, warehouse.published, strict, on_published)


def _run_stage(
    checkpoint_folder: Folder,
    stage: str,
    stage_fn: Callable[[], object],
    options: RefreshOptions,
) -> str:
    if checkpoint_folder.exists(f"{stage}-done"):
        return DONE_EARLIER
    for attempt in range(
        len(checkpoint_folder.numbers(f"{stage}-attempt-")) + 1,
        options.max_attempts + 1,
    ):
        checkpoint_folder.create(f"{stage}-attempt-{attempt}")
        try:
            stage_fn()
        except Exception as error:
            if (
                isinstance(error, Refusal)
                or options.retry_after is None
                or attempt == options.max_attempts
            ):
                raise
            log.warning(
                "refresh: attempt %d at %s failed", attempt, stage, exc_info=True
            )
            time.sleep(options.retry_after)
        else:
            checkpoint_folder.create(f"{stage}-done")
            return DONE
    raise RuntimeError(
        f"all {options.max_attempts} attempts are used up; start a run with a new id"
    )


def refresh(
    sources: Sources,
    warehouse: Warehouse,
    run_id: str | None = None,
    options: RefreshOptions = RefreshOptions(),
    on_stored: Callable[[str, str], None] = lambda stage, table: None,
) -> list[StageResult]:
    """Refresh the published marts from the sources, and return each stage's outcome and duration.

    Returns only after all seven tables are published. Raises :class:`RefreshError` at the first stage that
    fails or rejects its input. ``on_stored`` receives the stage and table name for each table modelled or published.
    """
    stages = {"bootstrap": lambda: bootstrap(sources)} if options.invent_sources else {}
    stages |= {
        "ingest": lambda: ingest(sources, warehouse.landed),
        "model": lambda: build_models(
            read_landed(warehouse.landed),
            warehouse,
            options,
            partial(on_stored, "model"),
        ),
        "gate": lambda: require_non_empty_fact(warehouse.mart),
        "publish": lambda: _publish(
            warehouse, options.strict, partial(on_stored, "publish")
        ),
    }
    run_name = f"run-{quote(run_id or uuid.uuid4().hex, safe='')}"
    run_folder = warehouse.folder.subfolder(f"_runs/{run_name}")
    results = []

    def record_result(stage: str, outcome: str, start_time: float) -> None:
        results.append(StageResult(stage, outcome, time.monotonic() - start_time))
        run_folder.replace_json("stages.json", [result._asdict() for result in results])
        log.info("refresh: stage %s: %s after %.1f s", *results[-1])

    with warehouse.lease(run_name) as lease:
        rejection_count = len(run_folder.numbers("refused-"))
        checkpoint_folder = (
            run_folder.subfolder(f"after-refusal-{rejection_count}")
            if rejection_count
            else run_folder
        )
        for stage, stage_fn in stages.items():
            start_time = time.monotonic()
            try:
                lease.require_held()
                record_result(
                    stage,
                    _run_stage(checkpoint_folder, stage, stage_fn, options),
                    start_time,
                )
            except Exception as error:
                if isinstance(error, Refusal):
                    run_folder.create(f"refused-{rejection_count + 1}")
                record_result(
                    stage,
                    error.outcome if isinstance(error, Refusal) else FAILED,
                    start_time,
                )
                raise RefreshError(results, error) from error
    log.info("refresh: %s published all tables", run_name)
    return results
