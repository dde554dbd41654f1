"""Keys and IDs derived from a row's own values, without lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    length,
    lit,
    repeat,
    when,
    xxhash64,
)

STATION_PREFIX = "ST-"
STATION_DIGITS = 8


def surrogate_key(*id_cols: str) -> Column:
    """Return a 64-bit hash of a business key. IDs are cast to bigint so all types hash alike."""
    return xxhash64(*(col(name).cast("bigint") for name in id_cols))


def foreign_key(parent_id_col: str) -> Column:
    """Return the surrogate key of the referenced parent, or null if the ID is null."""
    return when(isnotnull(parent_id_col), surrogate_key(parent_id_col))


def dated_id(owner_id_col: str, day: date) -> Column:
    """Append the date as yyyymmdd to the owner ID; return null on bigint overflow."""
    return _with_suffix(owner_id_col, 10**8, lit(int(day.strftime("%Y%m%d"))))


def attempt_id(membership_id_col: str, attempt: Column) -> Column:
    """Append the attempt digit to the membership ID; return null on bigint overflow."""
    return _with_suffix(membership_id_col, 10, attempt)


def station_id(club_id_col: str) -> Column:
    """Return a club's weather station ID, such as ST-00000042. Long IDs are never truncated."""
    digits = col(club_id_col).cast("string")
    padding = repeat(lit("0"), STATION_DIGITS - length(digits))
    return concat(lit(STATION_PREFIX), padding, digits)


def _with_suffix(prefix_col: str, scale: int, suffix: Column) -> Column:
    return (col(prefix_col).cast("decimal(20, 0)") * scale + suffix).try_cast("bigint")
