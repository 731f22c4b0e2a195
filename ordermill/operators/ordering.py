"""Distributed ranks, running totals and lags for windows that are too large for one task.

A window over a whole table, or over one hot key, sorts all its rows in a single task. These operators
range-partition the rows by the sort order instead. The window runs within each partition, and one
summary row per partition provides the state carried over to later partitions.

The partitioned data is checkpointed, so the summaries and the windows see the same boundaries even after
an executor is lost. These operators therefore evaluate their input eagerly.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.schemas import BIGINT, DOUBLE, INT, build_schema
from ordermill.session import create_local_df
from ordermill.sources.scratch import checkpoint

_RANGE_ID_COLUMN = "_range"


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def _join_partition_offsets(
    partitioned: DataFrame, offsets: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Assign each range its own task and broadcast-join its offset row. There is at most one per shuffle partition."""
    repartitioned = partitioned.repartitionById(
        max((offset[0] for offset in offsets), default=0) + 1, _RANGE_ID_COLUMN
    )
    return repartitioned.join(
        F.broadcast(create_local_df(partitioned.sparkSession, offsets, schema)),
        _RANGE_ID_COLUMN,
        "left",
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``total_before``, the sum of ``weight`` over all preceding rows, and ``grand_total``.

    ``order_by`` must be unique per row. Totals are exact for integer and decimal weights.
    """
    partitioned = _range_partition(df, order_by)
    summary = partitioned.groupBy(_RANGE_ID_COLUMN).agg(F.sum(weight).alias("_offset"))
    totals = {range_id: total or 0 for range_id, total in sorted(summary.collect())}
    offsets = list(zip(totals, accumulate(totals.values(), initial=0)))
    preceding_window = (
        Window.partitionBy(_RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _join_partition_offsets(partitioned, offsets, summary.schema).select(
        *df.columns,
        (
            F.col("_offset")
            + F.coalesce(F.sum(weight).over(preceding_window), F.lit(0))
        ).alias("total_before"),
        F.lit(sum(totals.values()))
        .cast(summary.schema["_offset"].dataType)
        .alias("grand_total"),
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must be unique per row."""
    running_counts = with_running_total(df, order_by, F.lit(1))
    return running_counts.withColumn(output_col, F.expr("total_before + 1")).drop(
        "total_before", "grand_total"
    )


def _compute_rank_offsets(summaries: Sequence[Row]) -> list[tuple]:
    """Return each range's ID, row offset, row count, and the average ranks of its highest and lowest values."""
    offset, ranges, first_position, last_position = 0, [], {}, {}
    for range_id, size, (highest, highest_count), (lowest, lowest_count) in sorted(
        summaries
    ):
        first_position.setdefault(highest, offset + 1)
        first_position.setdefault(lowest, offset + size - lowest_count + 1)
        last_position |= {highest: offset + highest_count, lowest: offset + size}
        ranges.append((range_id, offset, size, highest, lowest))
        offset += size
    avg_ranks = {
        value: (first + last_position[value]) / 2
        for value, first in first_position.items()
    }
    return [
        (range_id, offset, size, avg_ranks[highest], avg_ranks[lowest])
        for range_id, offset, size, highest, lowest in ranges
    ]


def with_average_rank(
    df: DataFrame, value_col: str, key: str, output_col: str = "rank"
) -> DataFrame:
    """Rank rows by ``value_col`` descending, giving ties their average rank. ``key`` uniquely identifies a row.

    A large group of ties spans several partitions. Only a partition's highest and lowest values can cross
    a boundary, so the ranks of those two are computed from the partition summaries.
    """
    partitioned = _range_partition(df, [F.desc(value_col), key])
    value_counts = partitioned.groupBy(
        _RANGE_ID_COLUMN, F.col(value_col).alias("value")
    ).count()
    summaries = value_counts.groupBy(_RANGE_ID_COLUMN).agg(
        F.sum("count"),
        F.expr("max(struct(value, count))"),
        F.expr("min(struct(value, count))"),
    )
    window = Window.partitionBy(_RANGE_ID_COLUMN).orderBy(F.desc(value_col))
    min_rank = F.rank().over(window)
    max_rank = F.count("*").over(window)
    rank = (
        F.when(min_rank == 1, F.col("_top_rank"))
        .when(max_rank == F.col("_size"), F.col("_bottom_rank"))
        .otherwise(F.col("_offset") + (min_rank + max_rank) / 2)
    )
    offset_schema = build_schema(
        _range=INT, _offset=BIGINT, _size=BIGINT, _top_rank=DOUBLE, _bottom_rank=DOUBLE
    )
    return _join_partition_offsets(
        partitioned, _compute_rank_offsets(summaries.collect()), offset_schema
    ).select(*df.columns, rank.alias(output_col))


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Score each measure from 1 to ``levels``: ``1 + levels * lower // n``, where ``lower`` rows have a lower value.

    Measures must not be null. Equal values are counted together, and only each score's minimum value is
    collected to the driver as a threshold. ``df`` is scanned twice, so it should be materialized.
    """
    values = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    running_counts = with_running_total(
        values.groupBy("measure", "value").count(), ["measure", "value"], F.col("count")
    )
    row_count_sql = f"(grand_total DIV {len(measures)})"
    score = F.expr(
        f"cast(1 + {levels:d} * (total_before % {row_count_sql}) DIV {row_count_sql} AS INT) AS score"
    )
    thresholds = running_counts.groupBy("measure", score).agg(F.min("value")).collect()

    names = list(measures)
    scores = dict.fromkeys(names, F.lit(1))
    for measure_index, level, threshold in sorted(thresholds):
        name = names[measure_index]
        scores[name] = F.when(measures[name] >= threshold, level).otherwise(
            scores[name]
        )
    return df.withColumns(scores)


def with_previous_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row with the same ``key``, or null if there is none.

    ``order_by`` is ascending and must be unique within each key.
    """
    partitioned = _range_partition(df, [key, *order_by])
    row_struct = F.struct(*df.columns)
    summary = partitioned.groupBy(_RANGE_ID_COLUMN).agg(
        F.max_by(row_struct, F.struct(key, *order_by)).alias("_carried")
    )
    last_rows = sorted(
        summary.toArrow().to_pylist(), key=lambda row: row[_RANGE_ID_COLUMN]
    )
    boundary_rows = [
        (curr[_RANGE_ID_COLUMN], prev["_carried"]) for prev, curr in pairwise(last_rows)
    ]
    local_lag = F.lag(row_struct).over(
        Window.partitionBy(key, _RANGE_ID_COLUMN).orderBy(*order_by)
    )
    boundary_lag = F.expr(f"if(_carried.`{key}` <=> `{key}`, _carried, NULL)")
    previous = F.coalesce(local_lag, boundary_lag).alias("previous")
    return _join_partition_offsets(partitioned, boundary_rows, summary.schema).select(
        *df.columns, previous
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or ``per`` group, with a 1-based ``position``.

    Each input partition is reduced to its local top rows before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    if per:
        return df.withColumn("position", position).filter(F.col("position") <= n)
    return df.orderBy(*order_by).limit(n).withColumn("position", position)
