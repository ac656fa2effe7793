"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, month, unix_micros, year

from stayline.functions.numbers import floor_div

MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index, so that differences count calendar months."""
    return year(date_col) * 12 + month(date_col)
