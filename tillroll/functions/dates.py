"""Calendar helpers that stay inside Spark's generated code."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def in_year(date_col: Column, year: int) -> Column:
    """True when the date falls in the calendar year.

    Written as a half-open range rather than ``year(d) = y`` so that Parquet
    scans can push both bounds down and skip row groups.
    """
    start = F.lit(dt.date(year, 1, 1))
    end = F.lit(dt.date(year + 1, 1, 1))
    return (date_col >= start) & (date_col < end)


def in_years(date_col: Column, first_year: int, last_year: int) -> Column:
    """True when the date falls in any year from first_year to last_year."""
    return (date_col >= F.lit(dt.date(first_year, 1, 1))) & (
        date_col < F.lit(dt.date(last_year + 1, 1, 1))
    )


def month_name(date_col: Column) -> Column:
    """Full English month name: 'January'."""
    return F.date_format(date_col, "MMMM")


def utc_date(ts_col: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts_col) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(date_col: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date_col, "month")
