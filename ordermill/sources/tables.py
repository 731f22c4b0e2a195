"""Table storage and data layers.

A table is a plain directory of data files. A metadata file containing its schema is written last. It serves as
the commit marker, and preserves the column order and types of empty and partitioned tables.

To avoid copying data, the metadata may also reference other directories: ``folders`` holds the base rows, and
``changes`` holds rows that are upserted by ``key`` on read. Both are relative to ``base``, which is itself
relative to the table directory.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.dedup import get_latest_rows_per_key
from ordermill.operators.joins import upsert
from ordermill.operators.pruning import SMALL_PAGE_OPTIONS
from ordermill.schemas import PARTITION_COLUMNS, LOOKUP_KEYS
from ordermill.session import create_local_df, use_small_partitions, unsorted_writes
from ordermill.sources.files import Folder

METADATA_FILE = "_table.json"

# Write options for persistent Parquet tables. Zstandard output is much smaller than Snappy's.
ZSTD_OPTIONS = {"compression": "zstd"}

_SPARK_COMMIT_MARKER = "_SUCCESS"
_SWITCH_PREFIX = "switch-"
_LAYER_STATE = "_state"
_REWRITING, _COMPLETE = "rewriting", "complete"


class MissingTableError(LookupError):
    """Raised when the requested table or version does not exist."""


class IncompleteTableError(RuntimeError):
    """Raised when the last write did not complete."""


def validate_table_name(name: str) -> str:
    """Validate and return a table name, rejecting names that could allow path traversal."""
    if not re.fullmatch(r"[A-Za-z]\w*", name):
        raise ValueError(f"not a table name: {name!r}")
    return name


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    replace: bool = False,
    check: Callable[[DataFrame], None] | None = None,
    composition: Callable[[], Mapping] = dict,
    **options: str,
) -> None:
    """Write ``df`` to ``path``, which must not exist unless ``replace`` is set.

    ``check`` validates the written data before the metadata file is written, and may raise to abort the commit.
    ``composition`` is called next and returns metadata referencing any other directories that belong to the table.
    """
    mode = "overwrite" if replace else "errorifexists"
    if file_format == "parquet":
        options = ZSTD_OPTIONS | options
    with unsorted_writes(df.sparkSession, partition_by):
        df.write.save(
            path,
            file_format,
            mode,
            list(partition_by),
            partitionOverwriteMode="static",
            **options,
        )
    if check is not None:
        check(df.sparkSession.read.load(path, file_format, df.schema))
    metadata = {"format": file_format, "schema": df.schema.jsonValue(), **composition()}
    Folder(df.sparkSession, path).write_json(METADATA_FILE, metadata)


def _read_composite_table(
    folder: Folder, metadata: Mapping, schema: StructType
) -> DataFrame:
    base_path = folder.subfolder(metadata["base"]).full_path()

    def scan(folders: Sequence[str]) -> DataFrame:
        paths = [f"{base_path}/{name}" for name in folders]
        return folder.spark.read.load(
            paths, metadata["format"], schema, basePath=base_path
        )

    df = scan(metadata["folders"]).to(schema.toNullable())
    if changes := metadata["changes"]:
        key = metadata["key"]
        df = upsert(
            df,
            (
                get_latest_rows_per_key(scan(changes), [key], "version")
                if changes[1:]
                else scan(changes)
            ),
            key,
        )
    return df


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a committed table, optionally overriding its schema. Also supports Parquet output from other Spark jobs."""
    folder = Folder(spark, path)
    file_format = "parquet"
    if folder.exists(METADATA_FILE):
        metadata = folder.read_json(METADATA_FILE)
        file_format = metadata["format"]
        schema = schema or StructType.fromJson(metadata["schema"])
        if "base" in metadata:
            return _read_composite_table(folder, metadata, schema)
    elif not folder.exists():
        raise MissingTableError(f"there is no table at {path}")
    elif not folder.exists(_SPARK_COMMIT_MARKER):
        raise IncompleteTableError(f"the table at {path} was not written completely")
    df = spark.read.load(path, file_format, schema)
    return (
        df
        if schema is None or df.columns == schema.names
        else df.to(schema.toNullable())
    )


class Layer:
    """A directory of named Parquet tables. Writes overwrite the existing table."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = Folder(spark, base_path)

    def path_of(self, name: str) -> str:
        return self.folder.path_of(validate_table_name(name))

    def exists(self, name: str) -> bool:
        return self.folder.exists(validate_table_name(name))

    def write(self, name: str, df: DataFrame) -> None:
        path = self.path_of(name)
        partition_by = PARTITION_COLUMNS.get(name, ())
        if name not in LOOKUP_KEYS:
            write_table(df, path, partition_by, replace=True)
            return
        with use_small_partitions(self.spark):
            write_table(
                df.sortWithinPartitions(LOOKUP_KEYS[name]),
                path,
                partition_by,
                replace=True,
                **SMALL_PAGE_OPTIONS,
            )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return read_table(self.spark, self.path_of(name), schema)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        self.write(name, df)
        return self.read(name)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it is missing. A corrupt table still raises."""
        return (
            self.read(name)
            if self.exists(name)
            else create_local_df(self.spark, [], schema)
        )

    def replace_partition(self, name: str, partition_value: int, df: DataFrame) -> None:
        """Overwrite one partition of an existing table with the matching rows of ``df``.

        Existing files are kept until the new ones are written, and other partitions are unaffected.
        """
        (partition_col,) = PARTITION_COLUMNS[name]
        partition_df = df.select(*self.read(name).columns).filter(
            F.col(partition_col) == partition_value
        )
        observation = Observation()
        with unsorted_writes(partition_df.sparkSession, [partition_col]):
            partition_df.observe(
                observation, F.expr("count(*) AS row_count")
            ).write.save(
                self.path_of(name),
                "parquet",
                "overwrite",
                partition_col,
                partitionOverwriteMode="dynamic",
                **ZSTD_OPTIONS,
            )
        if not observation.get["row_count"]:
            # Dynamic partition overwrite skips partitions with no incoming rows, so clear this one explicitly.
            empty_df = partition_df.drop(partition_col).limit(0)
            empty_df.write.parquet(
                f"{self.path_of(name)}/{partition_col}={partition_value:d}",
                mode="overwrite",
            )

    @contextmanager
    def rewriting(self, scope: str | None = None) -> Iterator[None]:
        """Group related writes. If they are interrupted, :meth:`require_complete` fails until a successful rerun.

        A partial rewrite, identified by ``scope``, cannot repair a layer left incomplete by a different rewrite,
        so it raises in that case.
        """
        state = _REWRITING if scope is None else f"{_REWRITING} {scope}"
        if scope is not None and self._state() != state:
            self.require_complete()
        self.folder.create(_LAYER_STATE, state, overwrite=True)
        yield
        self.folder.create(_LAYER_STATE, _COMPLETE, overwrite=True)

    def _state(self) -> str:
        return (
            self.folder.read_text(_LAYER_STATE)
            if self.folder.exists(_LAYER_STATE)
            else _COMPLETE
        )

    def is_complete(self) -> bool:
        return self._state() == _COMPLETE

    def require_complete(self) -> None:
        """Raise if the last rewrite is incomplete, as the layer may contain a mix of old and new tables."""
        if not self.is_complete():
            raise IncompleteTableError(
                f"the last rewrite of {self.folder.path} has not finished"
            )


class BlueGreenLayer:
    """A layer whose tables are all replaced in one atomic switch.

    It keeps two copies, in the subdirectories ``a`` and ``b``. A rewrite populates the inactive copy and
    then switches to it, so a failed rewrite leaves the last good tables in place.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = Folder(spark, base_path)
        self._switches = self.folder.subfolder("_switches")

    def _copy(self, switch_id: int) -> Layer:
        return Layer(self.spark, self.folder.path_of("ab"[switch_id % 2]))

    def current(self) -> Layer:
        """Return the active copy, which has no tables until the first rewrite completes."""
        return self._copy(self._switches.next_number(_SWITCH_PREFIX) - 1)

    @contextmanager
    def rewriting(self) -> Iterator[Layer]:
        """Yield the inactive copy for a rewrite of all tables, and activate it if the context exits without error."""
        switch_id = self._switches.next_number(_SWITCH_PREFIX)
        yield self._copy(switch_id)
        self._switches.create(f"{_SWITCH_PREFIX}{switch_id}")
