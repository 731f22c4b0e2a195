"""Shared batch job components: the warehouse layout, the input rejection error and the progress callback."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from ordermill.plans.lock import Lease
from ordermill.sources.files import Folder
from ordermill.sources.tables import BlueGreenLayer, Layer
from ordermill.sources.versions import PublishedArea, VersionedLayer

# Called with the table name as soon as a job has written that table.
ProgressCallback = Callable[[str], None]


def no_progress(table: str) -> None:
    """No-op progress callback."""


class Refusal(Exception):
    """A job rejected its input. Retrying with the same data will not succeed."""

    outcome: str


class Warehouse:
    """The storage layers through which jobs exchange tables, under one root folder."""

    def __init__(
        self, spark: SparkSession, root_dir: str, published_format: str = "parquet"
    ):
        self.spark = spark
        self.folder = Folder(spark, root_dir)
        self.landed = BlueGreenLayer(spark, self.folder.path_of("landed"))
        self.staging = Layer(spark, self.folder.path_of("staging"))
        self.quarantine = Layer(spark, self.folder.path_of("quarantine"))
        self.mart = VersionedLayer(spark, self.folder.path_of("mart"))
        self.published = PublishedArea(
            spark, self.folder.path_of("published"), published_format
        )

    def delivery_state(self) -> Folder:
        """Return the state folder for deliveries since the last full model build.

        It is keyed by the ``dim_date`` version, which only a full build changes.
        """
        return self.folder.subfolder(
            f"deliveries/model={self.mart.table('dim_date').resolve(None)}"
        )

    def lease(self, holder: str) -> Lease:
        """Return the lease that a job must hold while writing to the layers, to prevent concurrent writers."""
        return Lease(self.folder.subfolder("_lease"), holder)
