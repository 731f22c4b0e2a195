"""Tests for column expressions, mostly using Python arithmetic and formatting as the reference."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.functions import dates, labels, money, text
from ordermill.functions.draws import SeededRandom
from ordermill.session import create_local_df

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` on a column ``x`` containing ``values`` and return the results as a list."""
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def test_parse_timestamp_accepts_only_valid_iso_dates(spark):
    valid_cases = {
        "2023-01-15": datetime(2023, 1, 15),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2023-03-12 02:30:00.25": datetime(2023, 3, 12, 2, 30, 0, 250000),
        "0001-01-01 00:00:00.000001": datetime(1, 1, 1, 0, 0, 0, 1),
    }
    # Synthetic malformed dates.
    invalid_inputs = [
        None,
        "",
        "n/a",
        "2023",
        "2023-1-5",
        "2023-02-30",
        "0000-01-01",
        "31/12/2022",
        " 2023-01-15",
    ]
    invalid_suffixes = [
        "\n",
        " ",
        " 10:00",
        " 24:00:00",
        " 23:59:60",
        " 10:00:00Z",
        " 10:00:00.",
        " 10:00:00.1234567",
    ]
    invalid_inputs += [f"2023-01-15{suffix}" for suffix in invalid_suffixes]
    parsed = evaluate(
        spark, dates.parse_timestamp("x"), [*valid_cases, *invalid_inputs]
    )
    assert parsed == [*valid_cases.values()] + [None] * len(invalid_inputs)


def test_format_timestamp_truncates_to_seconds_and_preserves_dst_gap_times(spark):
    timestamps = [datetime(2023, 3, 12, 2, 30, 0, 999999), datetime(2023, 1, 1), None]
    formatted = evaluate(
        spark, dates.format_timestamp(F.col("x")), timestamps, "timestamp_ntz"
    )
    assert formatted == ["2023-03-12 02:30:00", "2023-01-01 00:00:00", None]


@few_examples
@given(
    st.lists(st.text("aBzéÉñØиЖ4 '-.\t\n 　😀", max_size=20), min_size=40, max_size=40)
)
@example(
    [
        "\to'neil MARY-jane 4b\n",
        "ΟΔΟΣ ΩΣ",
        "ゼルク ヴォミナ",
        "İZMİR",
        "",
        " ",
        "x" + " " * 50_000 + "y",
    ]
)
def test_strip_and_title_case_match_python(spark, names):
    normalized = evaluate(spark, text.title_case(text.strip_text("x")), [*names, None])
    assert normalized == [name.strip().title() for name in names] + [None]


def test_row_hash_avoids_concatenation_collisions(spark):
    rows = [
        ("a", None, "b"),
        ("a", "b", None),
        ("a", "", "b"),
        ("a", "-", "b"),
        ("ab", "", ""),
        ("a1:b", None, None),
    ]
    hashes_df = create_local_df(spark, rows * 2, "a string, b string, c string").select(
        text.row_hash("a", "b", "c")
    )
    assert sorted(Counter(row[0] for row in hashes_df.collect()).values()) == [2] * len(
        rows
    )


def test_round_money_rounds_half_to_even_after_scaling(spark):
    rounded = evaluate(
        spark,
        money.round_money(F.col("x")),
        [0.125, 0.135, 1.015, -2.675, None],
        "double",
    )
    assert rounded == [0.12, 0.14, 1.01, -2.68, None]


@few_examples
@given(
    st.lists(st.decimals(-(10**8), 10**8, places=6), min_size=1, max_size=200),
    st.integers(1, 7),
)
def test_money_sum_is_exact_regardless_of_partitioning(spark, amounts, num_partitions):
    df = create_local_df(
        spark, [(float(amount),) for amount in amounts], "x double"
    ).repartition(num_partitions)
    total, mean = df.agg(money.money_sum("x"), money.money_mean("x")).first()
    assert (total, mean) == (float(sum(amounts)), float(sum(amounts)) / len(amounts))


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([], 0.0, None),
        ([None, math.nan], 0.0, None),
        ([1.5, None, math.nan], 1.5, 1.5),
        ([0.1, 0.2, -0.3], 0.0, 0.0),
        (
            [9e12, 9e12, 0.25, 0.25],
            float(Decimal("18000000000000.5")),
            4500000000000.125,
        ),
        ([1e300, 1.0], 1e300, 5e299),
        ([math.inf, 1.0], math.inf, math.inf),
    ],
)
def test_money_aggregates_handle_missing_and_extreme_values(
    spark, amounts, total, mean
):
    sum_and_mean = F.array(money.money_sum("x"), money.money_mean("x"))
    assert evaluate(spark, sum_and_mean, amounts, "double") == [[total, mean]]


@few_examples
@given(
    st.lists(
        st.integers(-(10**12), 10**12).map(lambda n: n / 20), min_size=40, max_size=40
    )
)
@example(
    [
        0.5,
        1.5,
        2.5,
        0.05,
        0.15,
        0.25,
        0.35,
        0.45,
        -0.04,
        -1200.0,
        1234567.5,
        1234450000.0,
        999.95,
    ]
)
def test_label_rounding_matches_python(spark, numbers):
    labels_expr = F.array(
        labels.format_money("x"),
        labels.format_millions("x"),
        labels.format_percent("x"),
    )
    expected = [[f"₹{x:,.0f}", f"₹{x / 1e6:.1f}M", f"{x:.1f}%"] for x in numbers]
    assert evaluate(spark, labels_expr, [*numbers, None], "double") == [
        *expected,
        [None] * 3,
    ]


def test_seeded_random_follows_weights_and_is_independent_of_partitioning(spark):
    def generate_samples(seed, num_partitions):
        rng = SeededRandom(seed)
        columns = [
            rng.weighted("coin", {"heads": 3, "tails": 1}),
            rng.integer("die", 1, 6),
        ]
        return (
            spark.range(6000, numPartitions=num_partitions).select(*columns).collect()
        )

    rows = generate_samples(seed=1, num_partitions=1)
    assert (
        rows
        == generate_samples(seed=1, num_partitions=7)
        != generate_samples(seed=2, num_partitions=1)
    )
    expected = {
        (side, face): count
        for side, count in (("heads", 750), ("tails", 250))
        for face in range(1, 7)
    }
    assert Counter(map(tuple, rows)) == pytest.approx(expected, abs=80)
