"""Exports for consumers that do not support native timestamp types."""

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType, TimestampType

from ordermill.functions.dates import format_timestamp
from ordermill.sources.tables import Layer


def format_timestamps(df: DataFrame) -> DataFrame:
    """Format all timestamp columns as ``yyyy-MM-dd HH:mm:ss`` strings. Nulls and other columns are unchanged."""
    ts_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampType | TimestampNTZType)
    ]
    return df.withColumns({name: format_timestamp(df[f"`{name}`"]) for name in ts_cols})


def export_table(df: DataFrame, layer: Layer, name: str) -> DataFrame:
    """Write a table with its timestamps formatted as strings, and read it back."""
    return layer.store(name, format_timestamps(df))
