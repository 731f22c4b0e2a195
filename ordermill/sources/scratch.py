"""Shared scratch storage under ``spark.checkpoint.dir``, so that intermediate results survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import settings
from ordermill.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory, creating one inside the SQL warehouse if none is configured."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not scratch_dir:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        scratch_dir = Folder(spark, warehouse_dir).make_temporary_subfolder("_scratch")
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its path."""
    return Folder(spark, get_scratch_root(spark)).make_temporary_subfolder(prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def _write_and_read_back(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table that is deleted on application exit.

    Unlike a checkpoint, the table supports column pruning and gives downstream joins accurate size statistics.
    """
    return _write_and_read_back(
        f"{create_scratch_folder(df.sparkSession, 'intermediate')}/rows", df
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits.

    Any result used afterwards must be materialized separately. Within the context, shuffle files are cleaned up as
    soon as each query ends, so a multi-step job needs disk space for its largest step rather than for all steps.
    """
    counter = itertools.count()
    with Folder(spark, get_scratch_root(spark)).borrow_subfolder(
        "steps"
    ) as temp_dir, settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        yield lambda df: _write_and_read_back(f"{temp_dir}/{next(counter)}", df)
