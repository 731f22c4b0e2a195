"""Incrementally loaded tables with manifest-based commits.

A load writes Parquet directories ``<table>/load=<n>`` without rewriting existing data, then commits one manifest
listing each table's directories. Readers use the latest manifest, so a load is atomic across tables. A failed
load leaves only orphaned directories that no manifest references. Only one writer is supported at a time: a
load fails to commit if another has started or committed in the meantime.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.operators.dedup import get_latest_rows_per_key
from ordermill.operators.joins import semi_join
from ordermill.operators.pruning import SMALL_PAGE_OPTIONS, cluster_by_key, read_by_keys
from ordermill.schemas import INT, build_schema
from ordermill.session import create_local_df, unsorted_writes
from ordermill.sources.files import Folder
from ordermill.sources.tables import ZSTD_OPTIONS

_STARTED, _MANIFEST = "started-", "manifest-"


class TableSpec(NamedTuple):
    """A table's schema and layout. With ``keys``, loads are upserts: new rows replace all earlier rows for a key.

    ``sorted_by`` names a string column to cluster by, which enables data skipping for lookups on that column.
    """

    schema: StructType
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sorted_by: str | None = None


class ConcurrentLoadError(RuntimeError):
    """Raised when a load conflicts with a concurrent writer on the same tables."""


class Snapshot:
    """A view of the tables as of one manifest, isolated from later loads."""

    def __init__(
        self, folder: Folder, specs: Mapping[str, TableSpec], manifest: Mapping
    ):
        self.folder = folder
        self.specs = specs
        self.loads: dict[str, list[int]] = dict(manifest.get("loads", {}))
        self.folded_in: dict[str, int] = dict(manifest.get("folded_in", {}))
        self.last_batch: int | None = manifest.get("last_batch")

    def _scan(self, name: str, load_ids: Sequence[int]) -> DataFrame:
        schema = build_schema(self.specs[name].schema, load=INT)
        if not load_ids:
            return create_local_df(self.folder.spark, [], schema)
        base_path = self.folder.path_of(name)
        return self.folder.spark.read.load(
            [f"{base_path}/load={load_id}" for load_id in load_ids],
            "parquet",
            schema,
            basePath=base_path,
        )

    def has(self, name: str) -> bool:
        """Return whether any load has written to the table."""
        return name in self.loads

    def recent_loads(self, name: str) -> list[int]:
        """Return the load IDs after the last compaction or, if none, after the (usually large) initial load."""
        load_ids = self.loads[name]
        return [
            load_id
            for load_id in load_ids
            if load_id > self.folded_in.get(name, load_ids[0])
        ]

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read a table (empty before its first load). ``among`` filters a sorted or keyed table to the given keys."""
        spec = self.specs[name]
        load_ids = self.loads.get(name, [])
        df = self._scan(name, load_ids)
        if among is not None and spec.sorted_by and load_ids:
            df = read_by_keys(df, among, spec.sorted_by)
        elif among is not None and load_ids:
            df = semi_join(df, among.select(*spec.keys).distinct(), *spec.keys)
        if spec.keys and len(load_ids) > 1:
            df = get_latest_rows_per_key(df, spec.keys, "load")
        return df.selectExpr(*spec.schema.names)


class LoadTransaction(Snapshot):
    """A load in progress. Reads include its own uncommitted writes."""

    def __init__(
        self,
        folder: Folder,
        specs: Mapping[str, TableSpec],
        manifest: Mapping,
        load_id: int,
    ):
        super().__init__(folder, specs, manifest)
        self.number = load_id

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and read them back. Each table can be written at most once per load."""
        spec = self.specs[name]
        path = self.folder.path_of(f"{name}/load={self.number}")
        df = df.to(spec.schema)
        writer = (
            cluster_by_key(df, spec.sorted_by).write.options(**SMALL_PAGE_OPTIONS)
            if spec.sorted_by
            else df.write
        )
        with unsorted_writes(df.sparkSession, spec.partition_by):
            writer.parquet(path, partitionBy=list(spec.partition_by), **ZSTD_OPTIONS)
        self.loads[name] = [*self.loads.get(name, []), self.number]
        return self._scan(name, [self.number]).to(spec.schema)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's entire contents with ``df``."""
        self.add(name, df)
        self.loads[name] = [self.number]

    def fold(self, name: str) -> None:
        """Compact a table: rewrite it without superseded rows if keyed, otherwise merge its recent loads into one."""
        if self.specs[name].keys:
            self.replace(name, self.read(name))
        else:
            recent_load_ids = self.recent_loads(name)
            self.add(name, self._scan(name, recent_load_ids))
            self.loads[name] = [
                load_id
                for load_id in self.loads[name]
                if load_id not in recent_load_ids
            ]
        self.folded_in[name] = self.number


class LoadLog:
    """The transaction log for a group of tables in one directory."""

    def __init__(
        self, spark: SparkSession, base_path: str, specs: Mapping[str, TableSpec]
    ):
        self.folder = Folder(spark, base_path)
        self.specs = specs
        self._records = self.folder.subfolder("_loads")

    def _newest_manifest(self) -> dict:
        committed_ids = self._records.numbers(_MANIFEST)
        return (
            self._records.read_json(f"{_MANIFEST}{committed_ids[-1]}")
            if committed_ids
            else {}
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot as of the latest committed load."""
        return Snapshot(self.folder, self.specs, self._newest_manifest())

    @contextmanager
    def new_load(self, batch_id: int | None = None) -> Iterator[LoadTransaction]:
        """Start a load that commits if the context exits without error. Records the streaming ``batch_id``, if any."""
        load_id = self._records.next_number(_STARTED)
        self._records.create(f"{_STARTED}{load_id}")
        base_manifest = self._newest_manifest()
        txn = LoadTransaction(self.folder, self.specs, base_manifest, load_id)
        yield txn
        if (
            self._records.exists(f"{_STARTED}{load_id + 1}")
            or self._newest_manifest() != base_manifest
        ):
            raise ConcurrentLoadError(
                f"load {load_id} of {self.folder.path} overlapped with another one"
            )
        last_batch = txn.last_batch if batch_id is None else batch_id
        manifest = {
            "loads": txn.loads,
            "folded_in": txn.folded_in,
            "last_batch": last_batch,
        }
        self._records.write_json(f"{_MANIFEST}{load_id}", manifest)

    def compact(self, max_loads: int) -> None:
        """Compact tables that have accumulated more than ``max_loads`` loads since their last compaction."""
        snapshot = self.snapshot()
        tables_to_compact = [
            name
            for name in snapshot.loads
            if len(snapshot.recent_loads(name)) > max_loads
        ]
        if tables_to_compact:
            with self.new_load() as txn:
                for name in tables_to_compact:
                    txn.fold(name)

    def replaced_folders(self) -> list[str]:
        """Return the full paths of load directories that predate the latest manifest and are not referenced by it."""
        active_loads = self.snapshot().loads
        latest_load_id = self._records.next_number(_MANIFEST) - 1
        return [
            f"{self.folder.full_path()}/{name}/load={load_id}"
            for name in active_loads
            for load_id in self.folder.subfolder(name).numbers("load=")
            if load_id < latest_load_id and load_id not in active_loads[name]
        ]
