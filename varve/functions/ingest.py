"""Ingestion metadata derived from a row's source file path and arrival time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    lit,
    octet_length,
    pmod,
    substring_index,
    to_date,
    when,
)

from varve.functions.dates import timestamp_ntz_literal

# Time-of-day window for the ingestion timestamps assigned to historical drops.
BACKDATED_WINDOW_START = timedelta(hours=10, minutes=30)
BACKDATED_WINDOW_SECONDS = 4020


def parse_folder_date(path: Column) -> Column:
    """Parse the first segment of a table-relative path as yyyy-mm-dd; return null if invalid."""
    folder_name = substring_index(path, "/", 1)
    return when(
        octet_length(folder_name) == len("yyyy-mm-dd"), folder_name.try_cast("date")
    )


def ingest_time(drop_date: Column, now: datetime) -> Column:
    """Return the ingestion timestamp: backdated to `drop_date` for past drops, otherwise `now`.

    Backdated timestamps depend only on the drop date, so backfills are deterministic.
    """
    seconds = pmod(F.hash(drop_date), lit(BACKDATED_WINDOW_SECONDS))
    since_midnight = seconds * timedelta(seconds=1) + BACKDATED_WINDOW_START
    backdated = drop_date.cast("timestamp_ntz") + since_midnight
    return when(drop_date < now.date(), backdated).otherwise(timestamp_ntz_literal(now))


def landing_delay_days() -> Column:
    """Return the number of days from a row's drop date to its landing date."""
    return datediff(to_date("landed_at"), "drop_date")
