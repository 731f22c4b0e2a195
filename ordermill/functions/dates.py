"""Date parsing, formatting and calendar attributes. Results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss with up to six fractional digits. Year 0 is rejected.
ISO_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"


def date_literal(day: date) -> Column:
    """Build a date literal that is safe for any date in the data.

    ``lit`` converts through Java's legacy calendar, which fails on dates such as 0001-01-01.
    """
    return F.expr(f"DATE '{day.isoformat()}'")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO string as ``timestamp_ntz``. Other formats and invalid dates return null.

    A plain cast would also accept padding, time zones and partial dates such as ``2023`` or ``2023-1-5``.
    """
    return F.regexp_extract(text, ISO_TIMESTAMP, 0).try_cast("timestamp_ntz")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``.

    ``date_format`` would convert through the session time zone and shift times that fall in a daylight saving gap.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)


def date_key(day: Column | str) -> Column:
    """Return the integer date key, such as 20230115."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def day_name(day: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(F.to_date(day), "EEEE")


def month_name(day: Column | str) -> Column:
    """Return the full English name of the month."""
    return F.date_format(F.to_date(day), "MMMM")


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturday and Sunday, and false for other days or a null date."""
    return F.coalesce(F.weekday(day) >= 5, F.lit(False))
