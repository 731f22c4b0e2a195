"""Stream Parquet deliveries from an inbox folder into an incremental job.

Deliveries must appear atomically and in arrival order, for example by renaming a folder.
Each micro-batch reads all available files, so no delivery is split across batches. There are no watermarks: an
order may arrive a year late and must still be counted, and one bad date must not finalize days early.
"""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.incremental.job import IncrementalJob, split_by_arrival
from ordermill.schemas import SOURCE_SCHEMAS
from ordermill.session import run_concurrently
from ordermill.sources.files import Folder
from ordermill.sources.scratch import create_scratch_folder

# By default Spark skips files over a week older than the latest one, which would drop a late delivery.
_INBOX_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Keep state off-heap in RocksDB for streams started in this block, unless the session already sets a provider."""
    with _STREAM_START_LOCK, ExitStack() as cleanup:
        if spark.conf.get(_STATE_STORE_SETTING, None) is None:
            spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
            cleanup.callback(spark.conf.unset, _STATE_STORE_SETTING)
        yield


def start_stream(
    job: IncrementalJob, inbox_path: str, every: str | None = None
) -> StreamingQuery:
    """Start streaming from ``inbox_path`` into ``job``, resuming from the last checkpoint.

    The stream stops after processing all available files, unless ``every`` sets a trigger interval such as
    ``5 minutes``. The checkpoint is stored in the job's folder, next to the tables it must stay consistent with.
    """
    stream_df = job.spark.readStream.load(
        inbox_path, "parquet", SOURCE_SCHEMAS[job.source], **_INBOX_OPTIONS
    )
    writer = (
        job.prepare(stream_df).writeStream.outputMode("update").foreachBatch(job.apply)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(job.spark):
        return writer.start(checkpointLocation=job.log.folder.path_of("_checkpoint"))


def replay(
    job: IncrementalJob, archive_df: DataFrame, num_deliveries: int
) -> DataFrame:
    """Replay an archived feed through a new job as a stream, and return the job's stored result.

    The feed is split into ``num_deliveries`` deliveries, and the stream is stopped and resumed between them.
    """
    deliveries = split_by_arrival(archive_df, num_deliveries)
    staging = Folder(job.spark, create_scratch_folder(job.spark, "deliveries"))
    inbox = Folder(job.spark, create_scratch_folder(job.spark, "inbox"))
    run_concurrently(
        job.spark,
        lambda i: deliveries[i].write.parquet(staging.path_of(f"delivery-{i}")),
        range(len(deliveries)),
    )
    for i in range(len(deliveries)):
        staging.move(f"delivery-{i}", inbox, f"delivery-{i}")
        start_stream(job, inbox.path).awaitTermination()
    return job.read()
