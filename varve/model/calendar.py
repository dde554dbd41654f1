"""Default dates for jobs and reports."""

from datetime import date, datetime, time

SEED_DATE = date(2024, 12, 31)
"""Date of the initial full load, which marks the start of all history."""

RUN_DATE = date(2025, 3, 3)
"""Default run date."""


def end_of_day(run_date: date) -> datetime:
    """Return 23:59 on `run_date`. The time is fixed so that reruns write identical timestamps."""
    return datetime.combine(run_date, time(23, 59))
