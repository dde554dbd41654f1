"""ID ranges never overlap, and allocation is idempotent across reruns."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_sorted_rows

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
REQUEST_SCHEMA = "request int, run_date date, owner string"


def test_rerun_reuses_range_and_new_owner_gets_next_range(spark, lake):
    def allocate(owner, n_rows, max_id):
        return lake.ledger.allocate(
            "addresses", owner, MONDAY, n_rows, spark.range(max_id + 1)
        )

    assert [
        allocate("members", 3, 10),
        allocate("members", 3, 13),
        allocate("clubs", 2, 10),
    ] == [
        10,
        10,
        13,
    ]
    assert collect_sorted_rows(lake.ledger.read(), "start_id", "end_id", "n_rows") == [
        (10, 13, 3),
        (13, 15, 2),
    ]
    with pytest.raises(ValueError, match="do not fit"):
        allocate("members", 4, 15)


def test_ids_start_at_one_in_an_empty_table(spark, lake):
    assert lake.ledger.allocate("clubs", "clubs", MONDAY, 2, spark.range(0)) == 0


def test_recording_preassigned_ids_is_idempotent(spark, lake):
    for _ in range(2):
        lake.ledger.record("members", "members", MONDAY, spark.range(5, 12, 3))
    assert collect_sorted_rows(lake.ledger.read()) == [
        ("members", "members", MONDAY, 4, 11, 3)
    ]


def test_bulk_range_allocation_is_idempotent(spark, lake):
    def allocate(*requests):
        requests_df = spark.createDataFrame(requests, REQUEST_SCHEMA)
        return collect_sorted_rows(
            lake.ledger.allocate_each("t", requests_df, "request", spark.range(11)),
            "request",
            "new_id",
        )

    first_batch = [
        (1, TUESDAY, "app"),
        (2, MONDAY, "web"),
        (3, MONDAY, "app"),
        (4, MONDAY, "web"),
    ]
    assert (
        allocate(*first_batch)
        == allocate(*first_batch)
        == [(1, 14), (2, 12), (3, 11), (4, 13)]
    )
    assert lake.ledger.read().count() == 3
    assert allocate((3, MONDAY, "app"), (5, MONDAY, "desk")) == [(3, 11), (5, 15)]
    with pytest.raises(PySparkException, match="recorded id range"):
        allocate((3, MONDAY, "app"), (6, MONDAY, "app"))
