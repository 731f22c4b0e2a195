"""Star join to two dimensions that are too large to broadcast, shuffling the fact table once instead of twice.

The partitions form a grid. A fact record's first key selects its grid row and its second key its grid column. Records of
the first dimension are replicated across their grid row and those of the second across their grid column, so all matches
are co-located. See Afrati and Ullman, "Optimizing joins in a map-reduce environment" (2010).
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup
from ordermill.operators.skew import (
    MAX_HASH_JOIN_BYTES,
    SALT_COLUMN,
    SkewConfig,
    estimated_bytes,
    can_broadcast,
    salt_hot_keys,
)
from ordermill.session import get_shuffle_partitions

_CELL_COLUMN = "_cell"

# Fact rows stream through a cell, so it can be as large as a scan partition. More cells mean more replication.
_STORED_BYTES_PER_CELL = 128 << 20


def _choose_grid_shape(
    source: DataFrame, first: DataFrame, second: DataFrame
) -> tuple[int, int] | None:
    """Return the grid (rows, columns) that minimizes replication, or None if two plain lookups would shuffle less."""
    if can_broadcast(first) or can_broadcast(second):
        return None
    spark = source.sparkSession
    fact_bytes, first_bytes, second_bytes = (
        max(estimated_bytes(df), 1) for df in (source, first, second)
    )
    min_grid_rows, min_grid_cols = (
        -(-size // MAX_HASH_JOIN_BYTES) for size in (first_bytes, second_bytes)
    )
    min_hash_join_cells = min_grid_rows * min_grid_cols
    target_cells = max(
        fact_bytes // _STORED_BYTES_PER_CELL,
        min_hash_join_cells,
        spark.sparkContext.defaultParallelism,
    )
    num_cells = min(target_cells, get_shuffle_partitions(spark))
    grid_cols = min(
        max(round(math.sqrt(num_cells * second_bytes / first_bytes)), 1), num_cells
    )
    if min_hash_join_cells <= num_cells:
        grid_cols = min(max(grid_cols, min_grid_cols), num_cells // min_grid_rows)
    grid_rows = num_cells // grid_cols
    return (
        (grid_rows, grid_cols)
        if (grid_cols - 1) * first_bytes + (grid_rows - 1) * second_bytes < fact_bytes
        else None
    )


def lookup_two_dimensions(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    skew: SkewConfig | None = None,
) -> DataFrame:
    """Left-join two ``dimensions``, keyed by join column. Equivalent to two successive :func:`lookup` calls.

    ``skew`` provides the size estimate for ``fact_df`` and enables salting of hot values in both join keys.
    """
    grid_shape = (
        None if skew is None else _choose_grid_shape(skew.source, *dimensions.values())
    )
    if grid_shape is None:
        for key, dim_df in dimensions.items():
            fact_df = lookup(fact_df, dim_df, key, skew=skew)
        return fact_df
    grid_rows, grid_cols = grid_shape

    def partition_by_cell(side: DataFrame, cell_id: Column) -> DataFrame:
        return side.withColumn(_CELL_COLUMN, cell_id).repartitionById(
            grid_rows * grid_cols, _CELL_COLUMN
        )

    output_cols = [
        *fact_df.columns,
        *(
            name
            for key, dim_df in dimensions.items()
            for name in dim_df.columns
            if name != key
        ),
    ]
    row_offsets = range(0, grid_rows * grid_cols, grid_cols)
    col_offsets = range(grid_cols)
    cell_id, joins = F.lit(0), []
    for (key, dim_df), hash_axis, replica_axis in zip(
        dimensions.items(), (row_offsets, col_offsets), (col_offsets, row_offsets)
    ):
        use_hash_join = estimated_bytes(dim_df) <= len(hash_axis) * MAX_HASH_JOIN_BYTES
        fact_df, dim_df, salt_cols = salt_hot_keys(
            fact_df, dim_df.filter(F.isnotnull(key)), key, skew
        )
        fact_df, dim_df = (
            side.withColumnRenamed(SALT_COLUMN, f"{SALT_COLUMN}_{key}")
            for side in (fact_df, dim_df)
        )
        join_keys = [key, f"{SALT_COLUMN}_{key}"] if salt_cols else [key]
        cell_offset = (
            F.pmod(F.xxhash64(*join_keys), F.lit(len(hash_axis))).cast("int")
            * hash_axis.step
        )
        replica_cells = F.sequence(
            cell_offset, cell_offset + replica_axis[-1], F.lit(replica_axis.step)
        )
        cell_id += cell_offset
        # A hash join avoids sorting the fact rows, but cannot spill.
        replicated = partition_by_cell(dim_df, F.explode(replica_cells)).hint(
            "shuffle_hash" if use_hash_join else "merge"
        )
        joins.append((replicated, [_CELL_COLUMN, *join_keys]))
    fact_df = partition_by_cell(fact_df, cell_id)
    for dim_df, join_keys in joins:
        fact_df = fact_df.join(dim_df, join_keys, "left")
    return fact_df.select(*output_cols)
