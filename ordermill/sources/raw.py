"""Readers for raw tables from the shop's source systems."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.operators.dedup import INGEST_SEQ, union_with_source_rank
from ordermill.operators.joins import lookup
from ordermill.operators.ordering import with_running_total
from ordermill.sources.scratch import materialize

RAW_TABLES = ("raw_orders", "raw_customers", "raw_products")
DELIVERY_TABLES = ("order_feed", "customer_updates", "product_updates")
BUSINESS_KEYS = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
}


class ShopTables(NamedTuple):
    """Orders, customers and products at the same pipeline stage."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame


class Sources:
    """A source directory with one file or subdirectory per table, named ``<table>.<format>``.

    ``file_format`` is any self-describing format that the session can read. ``paths`` overrides the
    locations of individual tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        file_format: str = "parquet",
        paths: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = str(base_path).rstrip("/")
        self.file_format = file_format
        self._paths = paths or {}

    def path_of(self, table: str) -> str:
        return self._paths.get(table, f"{self.folder}/{table}.{self.file_format}")

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema.

        Missing columns are read as null, except ``ingest_seq``, which is derived from file and row order.
        """
        df = self.spark.read.load(
            self.path_of(table), self.file_format, schemas.SOURCE_SCHEMAS[table]
        )
        if INGEST_SEQ not in schemas.SOURCE_SCHEMAS[
            table
        ].names or self._stores_arrival(table, df):
            return df
        return with_ingest_seq(df.drop(INGEST_SEQ))

    def _stores_arrival(self, table: str, df: DataFrame) -> bool:
        files = df._jdf.inputFiles()
        if not len(files):
            return True
        if self.file_format != "parquet":
            return INGEST_SEQ in self.read_as_stored(table).columns
        # Read one Parquet footer on the driver to avoid a schema inference job for every query.
        jvm = self.spark._jvm
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        path = getattr(jvm, "org.apache.hadoop.fs.Path")(
            getattr(jvm, "java.net.URI")(files[0])
        )
        footer = reader.readFooter(self.spark._jsc.hadoopConfiguration(), path)
        return footer.getFileMetaData().getSchema().containsField(INGEST_SEQ)

    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table with the merged schema of its files, since validation must see the actual columns."""
        return self.spark.read.load(
            self.path_of(table), self.file_format, mergeSchema="true"
        )

    def raw_tables(self) -> ShopTables:
        return ShopTables(*map(self.read, RAW_TABLES))

    def orders_with_feed(self, before: date | None = None) -> DataFrame:
        """Return the raw orders followed by the daily feed, optionally limited to batches earlier than ``before``."""
        feed_df = self.read("order_feed")
        if before is not None:
            feed_df = feed_df.filter(F.col("batch_date") < before)
        return union_with_source_rank(
            self.read("raw_orders"), feed_df.drop("batch_date")
        )


def read_source(spark: SparkSession, base_path: str, table: str) -> DataFrame:
    """Read a Parquet source table with its declared schema."""
    return Sources(spark, base_path).read(table)


def _build_column_casts(stored: DataFrame, table: str) -> dict[str, Column]:
    declared_types = {
        field.name: field.dataType for field in schemas.SOURCE_SCHEMAS[table]
    }
    mismatched_cols = [
        field.name
        for field in stored.schema
        if declared_types.get(field.name, field.dataType) != field.dataType
    ]
    return {
        name: F.col(name).try_cast(declared_types[name]) for name in mismatched_cols
    }


def with_declared_types(stored: DataFrame, table: str) -> DataFrame:
    """Cast columns to their declared types, using null for failed casts. No columns are added or dropped."""
    return stored.withColumns(_build_column_casts(stored, table))


def count_cast_failures(stored: DataFrame, table: str) -> dict[str, int]:
    """Count the values per column that :func:`with_declared_types` would fail to cast, omitting zero counts."""
    casts = _build_column_casts(stored, table)
    count_exprs = [
        F.count_if(F.isnotnull(name) & cast.isNull()).alias(name)
        for name, cast in casts.items()
    ]
    return (
        {
            name: count
            for name, count in stored.agg(*count_exprs).first().asDict().items()
            if count
        }
        if count_exprs
        else {}
    )


def with_ingest_seq(df: DataFrame) -> DataFrame:
    """Add ``ingest_seq`` to a Parquet scan if it is missing, numbering rows by file path and row index."""
    if INGEST_SEQ in df.columns:
        return df
    if "row_index" not in df.select("_metadata.*").columns:
        raise ValueError(f"only Parquet sources may come without {INGEST_SEQ}")
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    offsets_df = with_running_total(
        indexed_df.groupBy("_file").count(), ["_file"], F.col("count")
    )
    joined_df = lookup(
        indexed_df,
        materialize(offsets_df.selectExpr("_file", "total_before AS _first_row")),
        "_file",
    )
    return joined_df.select(F.expr("_first_row + _row").alias(INGEST_SEQ), *df.columns)
