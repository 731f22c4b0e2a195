"""Tests for slowly changing dimension (SCD) Type 2 history tables."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from ordermill.operators.history import (
    END_OF_TIME,
    history_from_timeline,
    lookup_as_of,
    merge_snapshot,
    init_history,
)
from ordermill.session import create_local_df
from ordermill.sources.scratch import checkpoint
from tests.compare import assert_rows, assert_same_rows

RECORD_SCHEMA = "id string, name string, city string"
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture
def history(spark):
    records = [
        ("moves", "Ana", "X"),
        ("renamed", "Bo", None),
        ("absent", "Cy", "X"),
        (None, "Di", "X"),
    ]
    return init_history(create_local_df(spark, records, RECORD_SCHEMA), JANUARY)


def merge(history_df, records, as_of=MARCH):
    return merge_snapshot(
        history_df,
        create_local_df(history_df.sparkSession, records, RECORD_SCHEMA),
        "id",
        ["city"],
        as_of,
    )


def test_merge_expires_updates_inserts_and_preserves_rows(history):
    snapshot = [
        ("moves", "Anna", None),
        ("renamed", None, None),
        ("new", "Ed", "Y"),
        (None, "Flo", "Y"),
    ]
    merged_df = merge(history, snapshot)
    assert_rows(
        merged_df,
        [
            ("moves", "Ana", "X", JANUARY, MARCH, False),
            ("moves", "Anna", None, MARCH, END_OF_TIME, True),
            ("renamed", None, None, JANUARY, END_OF_TIME, True),
            ("absent", "Cy", "X", JANUARY, END_OF_TIME, True),
            (None, "Di", "X", JANUARY, END_OF_TIME, True),
            ("new", "Ed", "Y", MARCH, END_OF_TIME, True),
        ],
    )
    assert_same_rows(merge(merged_df, snapshot), merged_df)


def test_same_day_change_replaces_current_version(history):
    merged_twice_df = merge(
        merge(history, [("moves", "Ana", "Y")]), [("moves", "Ana", "Z")]
    )
    assert_same_rows(merged_twice_df, merge(history, [("moves", "Ana", "Z")]))


def test_merge_rejects_change_dated_before_current_version(history):
    with pytest.raises(PySparkException, match="begin after 2023-12-31"):
        merge(history, [("moves", "Ana", "Y")], as_of=date(2023, 12, 31)).collect()


def test_history_from_timeline_matches_daily_merges(spark):
    rng = random.Random(5)
    snapshots = {
        JANUARY
        + timedelta(days=offset): [
            (key, rng.choice("pq"), rng.choice(["X", "", None]))
            for key in rng.sample("abcdefgh", 6)
        ]
        for offset in range(5)
    }
    merged_df = init_history(create_local_df(spark, [], RECORD_SCHEMA), JANUARY)
    for day, records in snapshots.items():
        merged_df = checkpoint(merge(merged_df, records, day))
    timeline_df = create_local_df(
        spark,
        [(*record, day) for day in snapshots for record in snapshots[day]],
        f"{RECORD_SCHEMA}, day date",
    )
    assert_same_rows(
        history_from_timeline(timeline_df, "id", "day", ["city"]), merged_df
    )


def test_lookup_as_of_returns_version_valid_at_event_time(spark):
    start_date = date(1969, 11, 1)
    change_offsets = [0, 1, 2, 31, 32, 61, 62, 190]
    timeline = [
        ("a", str(offset), start_date + timedelta(days=offset))
        for offset in change_offsets
    ]
    timeline_df = create_local_df(spark, timeline, "id string, city string, day date")
    history_df = history_from_timeline(timeline_df, "id", "day", ["city"])
    base_ts = datetime(1969, 11, 1, 23, 59, 59)
    expected = [("a", None, None), (None, base_ts, None), ("b", base_ts, None)]
    for offset in range(-2, 230):
        versions_to_date = [
            str(change_offset)
            for change_offset in change_offsets
            if change_offset <= offset
        ]
        expected.append(
            (
                "a",
                base_ts + timedelta(days=offset),
                versions_to_date[-1] if versions_to_date else None,
            )
        )
    events_df = create_local_df(
        spark, [row[:2] for row in expected], "id string, moment timestamp_ntz"
    )
    assert_rows(
        lookup_as_of(events_df, history_df, "id", "moment", ["city"]).drop(
            "valid_from"
        ),
        expected,
    )
