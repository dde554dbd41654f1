"""Reference SQL for validating query results with an independent engine.

A query's reference SQL is stored in `sql/<function name>.sql` in the query's package. It targets
DuckDB and reads views named after the feeds. Three macros keep the files readable:

    current_<feed>    the latest row per non-null key, in drop order
    daily_<feed>      the latest row per non-null key and drop date
    first_<feed>      the earliest landed row per non-null key

In addition, `xxhash64(id)` and `xxhash64(id, seed)` expand to the XXH64 hash of a 64-bit integer.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from varve.model.feeds import DELIVERED_FEEDS, Feed

# Macro -> (partition columns besides the key, sort order). Each partition's first row is kept.
SQL_MACROS = {
    "current": ("", "drop_date DESC, drop_row DESC"),
    "daily": (", drop_date", "drop_row DESC"),
    "first": ("", "landed_at, drop_date, drop_row"),
}

# The five primes of the XXH64 specification.
PRIME_1 = 11400714785074694791
PRIME_2 = 14029467366897019727
PRIME_3 = 1609587929392839161
PRIME_4 = 9650029242287828579
PRIME_5 = 2870177450012600261
SPARK_HASH_SEED = 42


def expected_sql(query: Callable) -> str | None:
    """Return a query's expanded reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_macros(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_macros(statement: str) -> str:
    """Expand the feed macros and `xxhash64` calls in a SQL statement."""
    statement = re.sub(r"xxhash64\((\w+)(?:, (\w+))?\)", _xxhash64, statement)
    ctes = [
        _build_cte(macro, feed)
        for macro in SQL_MACROS
        for feed in DELIVERED_FEEDS
        if re.search(rf"\b{macro}_{feed.name}\b", statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _build_cte(macro: str, feed: Feed) -> str:
    extra_partition_by, order_by = SQL_MACROS[macro]
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in feed.key)
    window_spec = (
        f"PARTITION BY {', '.join(feed.key)}{extra_partition_by} ORDER BY {order_by}"
    )
    return (
        f"{macro}_{feed.name} AS (\n    SELECT * FROM {feed.name} WHERE {key_not_null}\n"
        f"    QUALIFY row_number() OVER ({window_spec}) = 1)"
    )


def _xxhash64(call: re.Match) -> str:
    """Build SQL that computes XXH64 of an 8-byte input using an unsigned 128-bit accumulator."""

    def to_uint128(number: int | str) -> str:
        return f"({number})::UHUGEINT"

    def to_unsigned(signed: str) -> str:
        return to_uint128(f"({signed}::HUGEINT + {2**64}) % {2**64}")

    def rotate_left(bits: int) -> str:
        return f"h * {to_uint128(2**bits)} + h // {to_uint128(2 ** (64 - bits))}"

    def xorshift(bits: int) -> str:
        return f"xor(h, h // {to_uint128(2**bits)})"

    value = call.group(1)
    seed = call.group(2) or str(SPARK_HASH_SEED)
    steps = (
        f"h * {to_uint128(PRIME_2)}",
        rotate_left(31),
        f"xor(h * {to_uint128(PRIME_1)}, {to_unsigned(seed)} + {to_uint128(PRIME_5 + 8)})",
        rotate_left(27),
        f"h * {to_uint128(PRIME_1)} + {to_uint128(PRIME_4)}",
        f"{xorshift(33)} * {to_uint128(PRIME_2)}",
        f"{xorshift(29)} * {to_uint128(PRIME_3)}",
        f"{xorshift(32)} + {to_uint128(2**63)}",
    )
    state = f"[{to_unsigned(value)}]"
    for step in steps:
        state = f"list_transform({state}, lambda h: ({step}) % {to_uint128(2**64)})"
    return f"({state}[1]::HUGEINT - {2**63})::BIGINT"
