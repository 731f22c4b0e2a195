"""Versioned tables whose previous versions remain readable.

Each version is a separate table in a ``version=<n>`` folder, numbered from 0. Nothing is ever
overwritten or deleted, so readers are isolated from writers. An interrupted write leaves a folder
that is invisible to readers, and its version number is not reused. Because folders are immutable, a
version can reference older ones instead of copying their rows.
"""

import posixpath
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.joins import upsert
from ordermill.operators.skew import estimated_bytes, can_broadcast
from ordermill.schemas import PARTITION_COLUMNS
from ordermill.session import run_concurrently
from ordermill.sources.files import Folder
from ordermill.sources.tables import (
    METADATA_FILE,
    Layer,
    MissingTableError,
    validate_table_name,
    read_table,
    write_table,
)

_VERSION_PREFIX = "version="
_MAX_DELTAS = 16
_MAX_DELTA_FRACTION = 0.1


def _needs_compaction(changes_df: DataFrame, table_df: DataFrame, key: str) -> bool:
    """Return whether the changes are large relative to the table and would force a shuffle if merged on read."""
    if can_broadcast(changes_df.select(key)):
        return False
    return estimated_bytes(changes_df) > _MAX_DELTA_FRACTION * estimated_bytes(table_df)


class TableStats(NamedTuple):
    """Statistics for one version of a table."""

    row_count: int
    column_count: int
    version: int
    file_count: int


class VersionedTable:
    """A table and its version history."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.partition_by = partition_by
        self.file_format = file_format

    def _is_complete(self, version: int) -> bool:
        return self.folder.exists(f"{_VERSION_PREFIX}{version}/{METADATA_FILE}")

    def resolve(self, version: int | None) -> int:
        """Return the version number to read, defaulting to the latest committed version."""
        resolved = self.latest_version() if version is None else version
        if resolved is None or not self._is_complete(resolved):
            raise MissingTableError(
                f"{self.folder.path} has no version {'yet' if version is None else version}"
            )
        return resolved

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return list(filter(self._is_complete, self.folder.numbers(_VERSION_PREFIX)))

    def latest_version(self) -> int | None:
        """Return the latest committed version, if any."""
        return next(
            filter(self._is_complete, reversed(self.folder.numbers(_VERSION_PREFIX))),
            None,
        )

    def publish(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> int:
        """Write ``df``, which may derive from a previous version, as a new version and return its number.

        ``check`` validates the written rows before they are visible to readers. If it raises, nothing is committed.
        """
        version = self.folder.next_number(_VERSION_PREFIX)
        write_table(
            df,
            self.folder.path_of(f"{_VERSION_PREFIX}{version}"),
            self.partition_by,
            self.file_format,
            check=check,
        )
        return version

    def _description(self, version: int | None = None) -> dict:
        version_folder = f"{_VERSION_PREFIX}{self.resolve(version)}"
        return {
            "base": "..",
            "folders": [version_folder],
            "changes": [],
        } | self.folder.read_json(f"{version_folder}/{METADATA_FILE}")

    def _next_folder(self) -> str:
        return f"{_VERSION_PREFIX}{self.folder.next_number(_VERSION_PREFIX)}"

    def publish_as_is(self, source: "VersionedTable") -> int:
        """Publish the latest version of ``source`` to this table, as a shallow clone if they can share files."""
        metadata = source._description()
        version = self.folder.next_number(_VERSION_PREFIX)
        new_folder = self.folder.subfolder(f"{_VERSION_PREFIX}{version}")
        target = new_folder.full_path()
        base = Folder(self.spark, f"{source.path_of()}/{metadata['base']}").full_path()
        if (
            metadata["format"] != self.file_format
            or urlsplit(target)[:2] != urlsplit(base)[:2]
        ):
            return self.publish(source.read())
        new_folder.write_json(
            METADATA_FILE, metadata | {"base": posixpath.relpath(base, target)}
        )
        return version

    def amend(self, changes_df: DataFrame, key: str) -> None:
        """Upsert ``changes_df`` as a new version, replacing all rows with matching keys and inserting new keys.

        Only a delta is written, until there are too many deltas to merge on read. Large changes are compacted
        immediately, which shuffles the table once instead of on every read.
        """
        metadata, new_folder, current_df = (
            self._description(),
            self._next_folder(),
            self.read(),
        )
        can_append_delta = metadata["base"] == ".." and metadata.get("key", key) == key
        if (
            not can_append_delta
            or metadata["changes"][_MAX_DELTAS:]
            or _needs_compaction(changes_df, current_df, key)
        ):
            self.publish(upsert(current_df, changes_df, key))
            return
        metadata |= {"changes": [*metadata["changes"], new_folder], "key": key}
        delta_df = changes_df.to(current_df.schema.toNullable())
        path = self.folder.path_of(new_folder)
        write_table(
            delta_df,
            path,
            self.partition_by,
            metadata["format"],
            composition=lambda: metadata,
        )

    def replace_partition(self, value: int, df: DataFrame) -> None:
        """Create a version that replaces one partition with the matching rows of ``df`` and reuses all other files."""
        (column,), metadata, new_folder, current_df = (
            self.partition_by,
            self._description(),
            self._next_folder(),
            self.read(),
        )
        partition_df = df.select(*current_df.columns).filter(F.col(column) == value)
        if metadata["base"] != ".." or metadata["changes"]:
            self.publish(
                current_df.filter(~F.col(column).eqNullSafe(value)).unionByName(
                    partition_df
                )
            )
            return

        def list_partitions(name: str) -> list[str]:
            paths = [
                f"{name}/{entry}"
                for entry in self.folder.subfolder(name).names()
                if entry.startswith(column)
            ]
            return [name] if "/" in name else paths

        def build_metadata() -> dict:
            existing = [
                path for name in metadata["folders"] for path in list_partitions(name)
            ]
            folders = [
                path for path in existing if not path.endswith(f"/{column}={value:d}")
            ] + list_partitions(new_folder)
            return metadata | {"folders": folders or [new_folder]}

        write_table(
            partition_df,
            self.folder.path_of(new_folder),
            self.partition_by,
            metadata["format"],
            composition=build_metadata,
        )

    def all_folders(self) -> list[str]:
        """Return the full path of every version folder, including uncommitted ones."""
        return [
            f"{self.folder.full_path()}/{_VERSION_PREFIX}{version}"
            for version in self.folder.numbers(_VERSION_PREFIX)
        ]

    def needed_folders(self, version: int) -> set[str]:
        """Return the full paths of the version folders needed to read ``version``, including those of other tables."""
        metadata = self._description(version)
        version_folder = Folder(self.spark, self.path_of(version))
        base = version_folder.subfolder(metadata["base"]).full_path()
        referenced_folders = metadata["folders"] + metadata["changes"]
        return {
            version_folder.full_path(),
            *(f"{base}/{name.partition('/')[0]}" for name in referenced_folders),
        }

    def path_of(self, version: int | None = None) -> str:
        """Return the path of the given version, defaulting to the latest committed one."""
        return self.folder.path_of(f"{_VERSION_PREFIX}{self.resolve(version)}")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest committed one."""
        return read_table(self.spark, self.path_of(version))

    def stats(self, version: int | None = None) -> TableStats:
        """Compute statistics for the given version as stored, defaulting to the latest committed one."""
        version = self.resolve(version)
        df = self.read(version)
        return TableStats(df.count(), len(df.columns), version, len(df.inputFiles()))


class VersionedLayer(Layer):
    """A layer in which each write creates a new version, so that published versions can share its files."""

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, super().path_of(name), PARTITION_COLUMNS.get(name, ())
        )

    def is_versioned(self, name: str) -> bool:
        """Return False if the table is missing or another job wrote it as an unversioned folder."""
        return self.table(name).latest_version() is not None

    def path_of(self, name: str) -> str:
        version = self.table(name).latest_version()
        return super().path_of(name) + (
            "" if version is None else f"/{_VERSION_PREFIX}{version}"
        )

    def write(self, name: str, df: DataFrame) -> None:
        self.table(name).publish(df)

    def replace_partition(self, name: str, value: int, df: DataFrame) -> None:
        if self.is_versioned(name):
            self.table(name).replace_partition(value, df)
        else:
            super().replace_partition(name, value, df)


class PublishedArea:
    """A collection of versioned tables stored by name under one folder."""

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.file_format = file_format

    def table(self, name: str) -> VersionedTable:
        path = self.folder.path_of(validate_table_name(name))
        return VersionedTable(
            self.spark, path, PARTITION_COLUMNS.get(name, ()), self.file_format
        )

    def publish_from(self, layer: Layer, name: str) -> int:
        """Publish a layer's table as a new version, sharing files where possible unless the layer may overwrite them."""
        if isinstance(layer, VersionedLayer) and layer.is_versioned(name):
            return self.table(name).publish_as_is(layer.table(name))
        return self.table(name).publish(layer.read(name))

    def stats(self, names: Iterable[str]) -> dict[str, TableStats]:
        """Compute statistics for the latest version of each named table, skipping unpublished tables."""
        published = [
            name for name in names if self.table(name).latest_version() is not None
        ]
        return run_concurrently(
            self.spark, lambda name: self.table(name).stats(), published
        )
