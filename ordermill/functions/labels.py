"""Number formatting for display. Rounding is half-even on the exact value of the double, and nulls are preserved."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_SIGN = "₹"


def _format_one_decimal(number: Column | str) -> Column:
    return F.replace(F.format_number(number, 1), F.lit(","))


def format_count(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return F.format_number(count, 0)


def format_money(amount: Column | str) -> Column:
    """Format an amount in whole currency units, e.g. ``₹1,234,568``."""
    return F.concat(F.lit(CURRENCY_SIGN), F.format_number(amount, 0))


def format_millions(amount: Column | str) -> Column:
    """Format an amount in millions, e.g. ``₹1234.5M``."""
    return F.concat(
        F.lit(CURRENCY_SIGN),
        _format_one_decimal(F.try_divide(amount, F.lit(1e6))),
        F.lit("M"),
    )


def format_percent(percentage: Column | str) -> Column:
    """Format a percentage to one decimal place, e.g. ``9.8%``."""
    return F.concat(_format_one_decimal(percentage), F.lit("%"))


def format_period(year: Column | str, month: Column | str) -> Column:
    """Format a year and month, e.g. ``2023-01``."""
    return F.format_string("%04d-%02d", year, month)


def bucket_label(value: Column, lower_bounds: Mapping[str, float]) -> Column:
    """Return the label of the bucket with the highest lower bound that ``value`` exceeds, or null if there is none."""
    label = F.lit(None).cast("string")
    for name in sorted(lower_bounds, key=lower_bounds.get):
        label = F.when(value > lower_bounds[name], name).otherwise(label)
    return label
