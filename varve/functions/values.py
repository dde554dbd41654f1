"""Helper expressions for mapping values to flags, buckets and rates."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

Literal = str | int | float | None


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < math.inf, col(column))


def bucketize(
    value: Column, buckets: Mapping[float, Literal], default: Literal
) -> Column:
    """Map `value` to its bucket, where `buckets` is keyed by exclusive upper bound.

    Values at or above the highest bound map to `default`. Nulls are preserved.
    """
    case_expr = when(value.isNull(), None)
    for upper_bound in sorted(buckets):
        case_expr = case_expr.when(value < upper_bound, buckets[upper_bound])
    return case_expr.otherwise(default)


def map_with_default(
    value: Column, mapping: Mapping[str, Literal], default: Literal
) -> Column:
    """Look up `value` in `mapping` by exact match; return `default` if it is unmatched or null."""
    matches = (
        when(value == key, mapped_value) for key, mapped_value in mapping.items()
    )
    return coalesce(*matches, lit(default))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def element_at_index(numbers: Iterable[int], index_col: str) -> Column:
    """Return the element of `numbers` at the zero-based index in `index_col`."""
    literals = ", ".join(f"{number}L" for number in numbers) or "0L"
    return expr(f"array({literals})[{index_col}]")
