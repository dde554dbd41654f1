"""Date, age and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, floor, lit, to_date, trunc

DAYS_PER_YEAR = 365.25


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. Dates are converted to midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def age_on(as_of_date: date | Column, birth_date_col: str = "birth_date") -> Column:
    """Return the age in whole years: negative for a future birth date, null for a missing one."""
    return floor(datediff(lit(as_of_date), birth_date_col) / DAYS_PER_YEAR).cast("int")


def within_days(column: str, day: date, min_offset: int, max_offset: int) -> Column:
    """Check whether a date is `min_offset` to `max_offset` days after `day`, inclusive."""
    return col(column).between(day + timedelta(min_offset), day + timedelta(max_offset))


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(column), "month")


def inclusive_date_range(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]
