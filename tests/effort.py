"""Count the rows that a block of code reads, shuffles and writes, including in eagerly executed jobs."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Per-stage row counts, shuffle write bytes and peak execution memory."""

    read: list[int] = field(default_factory=list)
    shuffled: list[int] = field(default_factory=list)
    written: list[int] = field(default_factory=list)
    shuffled_bytes: list[int] = field(default_factory=list)
    held_bytes: list[int] = field(default_factory=list)


def _get_latest_stage_id(spark: SparkSession) -> int:
    """Run a marker job and return its stage id once the listener bus has processed all earlier stages."""
    sc = spark.sparkContext
    spark.range(0, 1, 1, 1).collect()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)


@contextmanager
def effort_of(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield a :class:`StageMetrics` that is populated when the block exits."""
    metrics = StageMetrics()
    start_stage_id = _get_latest_stage_id(spark)
    yield metrics
    status_store = spark.sparkContext._jsc.sc().statusStore()
    for stage_id in range(start_stage_id + 1, _get_latest_stage_id(spark)):
        # In a long session, Spark soon evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.read.append(stage.inputRecords())
            metrics.shuffled.append(stage.shuffleWriteRecords())
            metrics.written.append(stage.outputRecords())
            metrics.shuffled_bytes.append(stage.shuffleWriteBytes())
            metrics.held_bytes.append(stage.peakExecutionMemory())
