"""Tests for data quality rules (warn, quarantine, fail) and schema conformance."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_sorted_rows
from varve.operators import expectations
from varve.operators.expectations import Rule, not_null
from varve.operators.shape import MissingColumnsError, conform_to_schema
from varve.session import materialize

RULES = [not_null("id"), Rule("positive", "amount > 0")]


@pytest.fixture
def rows(spark):
    values = [(1, 5, "a"), (2, 0, "b"), (3, None, "b"), (None, None, "c")]
    return spark.createDataFrame(values, "id int, amount int, batch string")


def test_null_predicate_result_counts_as_violation(rows):
    assert collect_sorted_rows(expectations.build_rule_report(rows, RULES)) == [
        ("id not null", 3, 1),
        ("positive", 1, 3),
    ]


def test_rules_are_reported_for_an_empty_table(rows):
    assert collect_sorted_rows(
        expectations.build_rule_report(rows.limit(0), RULES[:1])
    ) == [("id not null", 0, 0)]


def test_invalid_rows_list_violated_rules(rows):
    valid_df, invalid_df = expectations.split_valid_invalid(rows, RULES)
    assert collect_sorted_rows(valid_df, "id") == [(1,)]
    assert collect_sorted_rows(invalid_df, "id", "broken_rules")[:2] == [
        (None, "id not null, positive"),
        (2, "positive"),
    ]


def test_batch_validation_lists_violated_rules(rows):
    assert collect_sorted_rows(expectations.validate_batches(rows, "batch", RULES)) == [
        ("a", 1, 0, []),
        ("b", 2, 2, ["positive"]),
        ("c", 1, 1, ["id not null", "positive"]),
    ]


def test_enforced_rule_raises_despite_downstream_filter_and_projection(rows):
    validated_df = expectations.enforce_rules(materialize(rows), RULES[:1])
    with pytest.raises(PySparkException, match="id not null"):
        validated_df.where("id > 0").select("batch").collect()


def test_conform_to_schema_casts_renames_adds_and_drops_columns(spark):
    drifted_df = spark.createDataFrame(
        [("x", date(2025, 1, 2), "Run")], "note string, at date, title string"
    )
    target_schema = {"name": "string", "at": "timestamp_ntz", "prize": "bigint"}
    conformed_df = conform_to_schema(
        drifted_df, target_schema, required=["name"], aliases={"name": "title"}
    )
    assert conformed_df.dtypes == list(target_schema.items())
    assert collect_sorted_rows(conformed_df) == [("Run", datetime(2025, 1, 2), None)]
    with pytest.raises(MissingColumnsError, match="name, prize"):
        conform_to_schema(drifted_df, target_schema, required=target_schema)
