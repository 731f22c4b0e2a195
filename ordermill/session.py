"""SparkSession setup for the CLI, and general session utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import reduce
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SORTABLE_BYTES = 16 << 20
_MAX_OPEN_FILES = 16

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join when a lookup table's partitions are this small, to avoid sorting the orders.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates more classes than the default codegen cache holds, and recompiled classes need JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_writes_lock = Lock()
_open_writes: dict[object, list[ExitStack]] = {}


def build_session(
    name: str = "ordermill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from the cluster or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap input and shuffle partition sizes so that tasks can sort or aggregate in memory.

    Rows are much larger in memory than they are compressed.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    keys_to_cap = [
        key
        for key in _PARTITION_SIZE_SETTINGS
        if parse_bytes(spark.conf.get(key)) > _SORTABLE_BYTES
    ]
    return settings(spark, dict.fromkeys(keys_to_cap, str(_SORTABLE_BYTES)))


@contextmanager
def unsorted_writes(spark: SparkSession, partition_by: Sequence[str]) -> Iterator[None]:
    """Temporarily enable concurrent output writers to avoid sorting rows by the partition columns.

    The sort would buffer or spill a task's entire output. Spark still sorts if a task exceeds the writer limit.
    A write planned without the sort needs the setting until it runs, so only the last context to exit restores it.
    """
    if not partition_by:
        yield
        return
    key = "spark.sql.maxConcurrentOutputFileWriters"
    session = spark._jsparkSession
    with _writes_lock:
        if session not in _open_writes:
            stack = ExitStack()
            stack.enter_context(
                settings(
                    spark,
                    (
                        {key: str(_MAX_OPEN_FILES)}
                        if int(spark.conf.get(key)) <= 0
                        else {}
                    ),
                )
            )
            _open_writes[session] = [stack]
        else:
            _open_writes[session].append(ExitStack())
    try:
        yield
    finally:
        with _writes_lock:
            _open_writes[session].pop().close()
            if not _open_writes[session]:
                del _open_writes[session]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as a job report. Reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. They must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a Spark action for each item concurrently, so that large tables do not block small ones.

    Waits for all actions before returning or raising. Actions inherit the caller's job group and scheduler pool.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
