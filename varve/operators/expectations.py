"""Data quality rules that warn, quarantine rows, or fail the batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from varve.functions.values import is_true


@dataclass(frozen=True)
class Rule:
    """A named SQL condition. A row fails the rule if the condition is false or null."""

    name: str
    condition: str

    def passes(self) -> Column:
        return is_true(expr(self.condition))


def not_null(column: str) -> Rule:
    return Rule(f"{column} not null", f"`{column}` IS NOT NULL")


def passes_all(rules: Sequence[Rule]) -> Column:
    return reduce(and_, (rule.passes() for rule in rules), lit(True))


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row fails, or null if it passes them all."""
    failed_names = concat_ws(", ", *(when(~rule.passes(), rule.name) for rule in rules))
    return when(~passes_all(rules), failed_names)


def build_rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count `passed_rows` and `failed_rows` for each `rule_name` in a single pass."""
    rule_counts = (
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(rule.passes()).alias("passed_rows"),
            count_if(~rule.passes()).alias("failed_rows"),
        )
        for rule in rules
    )
    return df.agg(array(*rule_counts).alias("outcomes")).select(inline("outcomes"))


def split_valid_invalid(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and invalid rows, adding `broken_rules` to the invalid ones."""
    is_valid = passes_all(rules)
    return df.where(is_valid), df.where(~is_valid).withColumn(
        "broken_rules", broken_rules(rules)
    )


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a lazy check that fails the job on an invalid row and reports the violated rules.

    The check is a filter, so it runs even when the checked column is dropped later. Including the
    partition ID in the message makes it non-deterministic, which prevents later filters from
    being pushed down past it.
    """
    message = format_string(
        "broken rule: %s (partition %d)", broken_rules(rules), spark_partition_id()
    )
    return df.where(when(passes_all(rules), True).otherwise(raise_error(message)))


def validate_batches(df: DataFrame, batch_col: str, rules: Sequence[Rule]) -> DataFrame:
    """Return `batch_rows`, `violations` and any `broken_rules` for each value of `batch_col`."""
    failed_names = (when(~bool_and(rule.passes()), rule.name) for rule in rules)
    return df.groupBy(batch_col).agg(
        count("*").alias("batch_rows"),
        count_if(~passes_all(rules)).alias("violations"),
        array_compact(array(*failed_names)).cast("array<string>").alias("broken_rules"),
    )
