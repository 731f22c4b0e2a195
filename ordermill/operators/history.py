"""Type 2 slowly changing dimensions (SCD2).

A history table has one row per version of a key, valid from ``valid_from`` (inclusive) to ``valid_to``
(exclusive). The latest version has ``is_current`` set and ends on 9999-12-31. Versions have daily
granularity, so a key has at most one per calendar day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.skew import SkewConfig, salt_hot_keys
from ordermill.sources.scratch import materialize

END_OF_TIME = date(9999, 12, 31)

_PERIOD_DAYS = 32
_MAX_HOT_KEYS = 10_000


def _validity_columns(
    valid_from: Column, valid_to: Column | None = None
) -> list[Column]:
    """Build the three SCD2 validity columns. A missing or null ``valid_to`` marks the current version."""
    valid_to = F.lit(None).cast("date") if valid_to is None else valid_to
    return [
        valid_from.alias("valid_from"),
        F.coalesce(valid_to, F.lit(END_OF_TIME)).alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    ]


def init_history(snapshot: DataFrame, valid_from: date) -> DataFrame:
    """Create a history table with each row of ``snapshot`` as the only version of its key."""
    return snapshot.select("*", *_validity_columns(F.lit(valid_from)))


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Merge a snapshot with one row per key into a history table.

    A change in ``tracked_cols`` closes the current version on ``as_of`` and opens a new one. Any other
    change, or a second change on the same day, overwrites the current version. New keys start on
    ``as_of``, keys missing from the snapshot are unchanged, and null snapshot keys are ignored. A tracked
    change dated before the current version began raises an error, because versions would overlap.
    """
    record = F.struct(*(name for name in snapshot.columns if name != key))
    existing_df = history.filter("is_current").select(
        key, record.alias("stored"), "valid_from"
    )
    incoming_df = snapshot.filter(F.col(key).isNotNull()).select(
        key, record.alias("offered")
    )

    effective_date = F.lit(as_of)
    valid_from = F.col("valid_from")
    unchanged_sql = " AND ".join(
        ["true", *(f"stored.`{name}` <=> offered.`{name}`" for name in tracked_cols)]
    )
    changed = F.expr(
        f"stored IS NOT NULL AND offered IS NOT NULL AND NOT ({unchanged_sql})"
    )
    out_of_order_error = F.raise_error(
        f"the history already has versions that begin after {as_of}"
    )
    should_close = F.when(
        changed & (valid_from > effective_date), out_of_order_error
    ).otherwise(changed & (valid_from < effective_date))
    new_valid_from = F.when(should_close, effective_date).otherwise(
        F.coalesce(valid_from, effective_date)
    )
    closed_version = F.when(
        should_close,
        F.struct(
            F.col("stored").alias("record"),
            *_validity_columns(valid_from, effective_date),
        ),
    )
    current_version = F.struct(
        F.coalesce("offered", "stored").alias("record"),
        *_validity_columns(new_valid_from),
    )

    merged = (
        existing_df.join(incoming_df, key, "full")
        .select(key, F.inline(F.array(closed_version, current_version)))
        .filter("record IS NOT NULL")
        .select(key, "record.*", "valid_from", "valid_to", "is_current")
    )
    return history.filter("NOT is_current").unionByName(merged)


def history_from_timeline(
    df: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a history table from a DataFrame with one row per key and ``date_col``.

    Consecutive rows with equal ``tracked_cols`` collapse into one version, which takes the last row's values.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    tracked_values = F.struct(*tracked_cols)
    with_boundaries = df.withColumns(
        {
            "_run_start": F.when(
                ~F.lag(tracked_values).over(window).eqNullSafe(tracked_values),
                F.col(date_col),
            ),
            "_ends_run": ~F.lead(tracked_values)
            .over(window)
            .eqNullSafe(tracked_values),
            "_next_day": F.lead(date_col).over(window),
        }
    )
    attributes = [name for name in df.columns if name != date_col]
    return (
        with_boundaries.withColumn("_run_start", F.max("_run_start").over(window))
        .filter("_ends_run")
        .select(
            *attributes, *_validity_columns(F.col("_run_start"), F.col("_next_day"))
        )
    )


def _period_sql(date_sql: str) -> str:
    """Return SQL for a date's range-join bin, capped at a hot key's last change. Other keys use a single bin."""
    return f"if(_last_change IS NULL, 0, floor(unix_date(least({date_sql}, _last_change)) / {_PERIOD_DAYS}))"


def lookup_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    timestamp_col: str,
    attributes: Sequence[str],
    skew: SkewConfig | None = None,
) -> DataFrame:
    """Point-in-time join: add ``valid_from`` and ``attributes`` from the version valid on the date of ``timestamp_col``.

    Unmatched rows get nulls. This uses a single range join. Joining on the key alone would compare each row
    with every version of its key, so the keys with the most versions are also joined on 32-day bins,
    which limits each row to 32 candidates regardless of history length.
    """
    version_cols = ["valid_from", *attributes]
    versions = materialize(
        history.filter("valid_from < valid_to").select(key, *version_cols, "valid_to")
    )
    version_stats = versions.groupBy(key).agg(
        F.expr("count(*) AS count"), F.expr("max(valid_from) AS _last_change")
    )
    hot_key_stats = (
        version_stats.filter(f"count > {_PERIOD_DAYS}")
        .orderBy(F.desc("count"), key)
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(hot_key_stats.drop("count"))

    dated_df, versions, salt_cols = salt_hot_keys(
        df.withColumn("_day", F.to_date(timestamp_col)), versions, key, skew
    )
    join_keys = [key, *salt_cols]
    candidates = versions.join(hot_keys, key, "left").select(
        *(F.col(name).alias(f"_other_{name}") for name in join_keys),
        F.struct(*version_cols, "valid_to").alias("_version"),
        F.expr(
            f"explode(sequence({_period_sql('valid_from')}, {_period_sql('date_sub(valid_to, 1)')})) AS _period"
        ),
    )
    key_condition = " AND ".join(f"`{name}` = `_other_{name}`" for name in join_keys)
    date_condition = f"{_period_sql('_day')} = _period AND _version.valid_from <= _day AND _day < _version.valid_to"
    joined = dated_df.join(hot_keys, key, "left").join(
        candidates, F.expr(f"{key_condition} AND {date_condition}"), "left"
    )
    return joined.select(*df.columns, *(f"_version.{name}" for name in version_cols))
