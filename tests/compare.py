"""Helpers for comparing results with reference SQL or expected rows, and for inspecting query plans."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.definitions import get_sql_definition

# Columns rounded to cents must match exactly, with no floating-point tolerance.
ROUNDED_COLUMNS = {
    "margin",
    "total_spent",
    "total_profit",
    "avg_price",
    "avg_discount",
    "profit_margin_pct",
}


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 3) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only ``columns``."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    assert actual_rows == expected_rows, (actual_rows, expected_rows)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], (actual.schema, expected.schema)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sort_rows(_to_tuples(actual)), _sort_rows(_to_tuples(expected))
    ):
        for name, left, right in zip(actual.column_names, actual_row, expected_row):
            if (
                isinstance(left, float)
                and isinstance(right, float)
                and name not in ROUNDED_COLUMNS
            ):
                assert math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-7), (
                    name,
                    actual_row,
                    expected_row,
                )
            else:
                assert left == right, (name, actual_row, expected_row)


def assert_matches_reference(df: DataFrame, name: str, source_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL definition ``name``."""
    assert_same_table(df.toArrow(), run_sql(source_dir, get_sql_definition(name)))


def assert_same_rows(left_df: DataFrame, right_df: DataFrame) -> None:
    assert left_df.dtypes == right_df.dtypes, (left_df.dtypes, right_df.dtypes)
    assert_rows(left_df, collect_sorted_rows(right_df))


def get_reference_rows(name: str, source_dir: str) -> list[dict]:
    """Return the rows of a SQL definition, for computing expected results by brute force in Python."""
    return run_sql(source_dir, get_sql_definition(name)).to_pylist()


def get_parquet_mtimes(folder) -> dict[str, int]:
    """Map each Parquet part file under a folder to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*.parquet")
    }


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )
