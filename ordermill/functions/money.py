"""Money arithmetic whose results do not depend on row order or partitioning.

Floating-point sums vary slightly with summation order, which is enough to change a rounded total
by a cent. Each amount is therefore split into whole units and micros (millionths). Both are
integers, which doubles add exactly up to 9e15, so the aggregation uses primitive buffers and is
several times faster than a decimal sum. The two totals are combined once per group.

Amounts are passed as column names or SQL expressions. Null and NaN values are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _split_units_micros(amount: str) -> tuple[str, str]:
    value = f"nanvl({amount}, NULL)"
    return f"rint({value})", f"rint(({value} - rint({value})) * 1e6)"


def _combine_units_micros(units: str, micros: str) -> Column:
    exact_amount = (
        f"try_cast({units} AS BIGINT) + try_cast({micros} AS BIGINT) * 0.000001"
    )
    return F.expr(f"coalesce(cast({exact_amount} AS DOUBLE), {units}, 0D)")


def money_sum(amount: str) -> Column:
    """Aggregate function: return the sum as a double, exact to six decimal places, or 0 if there are no values."""
    units, micros = _split_units_micros(amount)
    return _combine_units_micros(f"sum({units})", f"sum({micros})")


def money_mean(amount: str) -> Column:
    """Aggregate function: return the exact sum divided by the number of values, or null if there are none."""
    return F.try_divide(money_sum(amount), F.expr(f"count(nanvl({amount}, NULL))"))


def split_money(amount: str, prefix: str) -> list[Column]:
    """Split an amount into ``<prefix>_units`` and ``<prefix>_micros`` columns that can be stored and summed later."""
    units, micros = _split_units_micros(amount)
    return [
        F.expr(f"{units} AS {prefix}_units"),
        F.expr(f"{micros} AS {prefix}_micros"),
    ]


def combine_money(prefix: str) -> Column:
    """Combine the two columns from :func:`split_money` into one amount, or 0 if they are null."""
    return _combine_units_micros(f"{prefix}_units", f"{prefix}_micros")


def round_money(amount: Column) -> Column:
    """Round to two decimal places by applying half-even rounding to ``amount * 100``.

    The result differs from ``round`` at 0.125 and from ``bround`` at 1.015.
    """
    return F.rint(amount * 100) / 100


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100
