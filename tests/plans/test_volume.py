"""Large loads keep shuffle and write volumes near the minimum. All members are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import count

from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    shuffled_bytes,
)
from varve.expected import expected_sql
from varve.files import HadoopFileSystem
from varve.model.entities import MEMBER
from varve.model.feeds import MEMBERS
from varve.operators.shape import conform_to_schema
from varve.plans.medallion import DEFAULT_CLOCK, refresh
from varve.plans.views import _count_changes
from varve.reports import quality
from varve.sources.archive import FeedArchive
from varve.streaming.bronze import BronzeTable

DAY = date(2025, 1, 1)
N_MEMBERS = 30_000
NAME_BYTES = 128 * N_MEMBERS


def members(spark, first=0, last=N_MEMBERS, row=1, day=DAY):
    """Generate members with long names that compress poorly."""
    df = spark.range(first, last, numPartitions=2).selectExpr(
        "id AS member_id",
        f"sha2(concat(id, '-', {row}), 512) AS last_name",
        f"'{day}' AS drop_date",
        f"{row} AS drop_row",
        f"'{day}' AS landed_at",
    )
    return conform_to_schema(df, MEMBERS.landed_columns)


def test_bronze_shuffles_only_rows_with_duplicate_keys(spark, lake):
    bronze = BronzeTable(lake, MEMBERS)
    duplicated_df = members(spark).union(members(spark, last=10))
    corrected_df = members(spark, N_MEMBERS - 5, 2 * N_MEMBERS).union(
        members(spark, last=3, row=2)
    )
    for owner, df in (("first", duplicated_df), ("second", corrected_df)):
        lake.landing.export(MEMBERS, df, DAY, owner)
        with shuffled_bytes(spark) as shuffle_sizes:
            bronze.ingest(DEFAULT_CLOCK)
        assert 0 < sum(shuffle_sizes) < NAME_BYTES / 4
    counts_df = bronze.log.read().groupBy("_is_correction", "drop_row").agg(count("*"))
    assert collect_sorted_rows(counts_df) == [(False, 1, 2 * N_MEMBERS), (True, 2, 3)]


@pytest.mark.usefixtures("as_if_large")
def test_table_versions_are_compared_without_shuffling_value_columns(spark, lake):
    def make_changes_df(*rows):
        return spark.createDataFrame(
            list(rows), "member_id bigint, email string, phone string"
        )

    table = lake.table("test", "members", ["member_id"])
    table.overwrite(members(spark).select("member_id", "last_name", "email", "phone"))
    table.upsert(make_changes_df((1, "x", None), (2, "x", None)))
    before_df = spark.sql(table.as_sql())
    table.upsert(make_changes_df((1, None, "x"), (2, "x", None), (-1, None, None)))
    with shuffled_bytes(spark) as shuffle_sizes:
        counts = collect_sorted_rows(
            _count_changes(MEMBER, before_df, spark.sql(table.as_sql()))
        )
    assert counts == [(N_MEMBERS, N_MEMBERS + 1, 1, 1)]
    assert 0 < sum(shuffle_sizes) < NAME_BYTES / 2


def test_lateness_report_scales_partitions_with_row_count(
    spark, unruly_dir, monkeypatch
):
    archive = FeedArchive(spark, unruly_dir)
    n_rows = sum(archive.rows(feed).count() for feed in quality.BUSIEST_FEEDS)
    rows_per_task = n_rows // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(quality, "ROWS_PER_TASK", rows_per_task)
    report_df = quality.landing_lateness_report(spark, unruly_dir)
    assert (
        get_physical_plan(report_df).count(
            f", {n_rows // rows_per_task + 1}), REPARTITION_BY_NUM"
        )
        == 2
    )
    assert_matches_sql(
        report_df, expected_sql(quality.landing_lateness_report), unruly_dir
    )


def test_every_layer_is_stored_compactly(spark, lake):
    lake.landing.deliver(MEMBERS, members(spark))
    refresh(lake, DEFAULT_CLOCK, [MEMBER])
    for layer in ("landing", "bronze", "silver", "gold"):
        assert (
            HadoopFileSystem(spark, lake.root).size(f"{lake.root}/{layer}")
            < 0.75 * NAME_BYTES
        )
