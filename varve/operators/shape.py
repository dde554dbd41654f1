"""Helpers for conforming and combining DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from varve.functions.text import trim_to_null


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())


def conform_to_schema(
    df: DataFrame,
    column_types: Mapping[str, str],
    required: Iterable[str] = (),
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select exactly the given columns by name and cast them to their SQL types.

    A missing column falls back to its alias. If neither is present, the column is filled with
    nulls, or `MissingColumnsError` is raised if it is `required`.
    """
    aliases, input_cols = aliases or {}, set(df.columns)
    source_cols = {
        name: alias for name, alias in aliases.items() if alias in input_cols
    }
    source_cols.update({name: name for name in input_cols})
    if missing := [name for name in required if name not in source_cols]:
        names = (
            f"{name} or {aliases[name]}" if name in aliases else name
            for name in missing
        )
        raise MissingColumnsError(f"missing required columns: {', '.join(names)}")
    source_exprs = {name: f"`{source}`" for name, source in source_cols.items()}
    return df.selectExpr(
        *(
            f"CAST({source_exprs.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
            for name, sql_type in column_types.items()
        )
    )


def clean_text(df: DataFrame) -> DataFrame:
    """Trim all string columns and replace empty results with null."""
    return df.withColumns(
        {name: trim_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    label_col: str, dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's key in `dfs`."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def row_count(df: DataFrame, output_col: str) -> DataFrame:
    """Return a single-row DataFrame with the row count in `output_col`."""
    return df.agg(count("*").alias(output_col))


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = union_all(totals)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
