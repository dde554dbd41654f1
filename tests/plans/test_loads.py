"""Tests for the tables written by bootstrap, validated and schema-drift loads."""

from datetime import date

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    stopped_at,
    write_archive,
)
from varve.model.calendar import SEED_DATE
from varve.model.feeds import (
    ADDRESSES,
    COMPETITIONS,
    MEMBERSHIPS,
    PARTICIPATION,
    WAITLIST,
)
from varve.plans.bootstrap import bootstrap
from varve.plans.loads import append_valid_drops, load_drifted_drops
from varve.sources.archive import FeedArchive


def test_bootstrap_rerun_overwrites_tables_and_folders(
    spark, lake, unruly_dir, tmp_path
):
    bootstrap(lake, FeedArchive(spark, unruly_dir))
    addresses = [
        {"address_id": 1, "country": "old"},
        {"address_id": 1, "country": " new"},
        {},
    ]
    counts_df = bootstrap(
        lake, FeedArchive(spark, write_archive(tmp_path, addresses=addresses))
    )
    assert collect_sorted_rows(counts_df.where("seed_rows + exported_rows > 0")) == [
        ("addresses", "addresses/2024-12-31", 3, 1)
    ]
    exported_df = spark.read.parquet(lake.landing.folder(ADDRESSES, SEED_DATE))
    assert exported_df.dtypes == list(ADDRESSES.columns.items())
    assert collect_sorted_rows(exported_df, "country") == [(" new",)]
    assert_same_rows(
        collect_sorted_rows(lake.base(ADDRESSES).read()),
        collect_sorted_rows(exported_df),
    )


def test_null_key_rejects_entire_drop_even_if_key_column_is_not_written(
    spark, lake, tmp_path
):
    drop_dates = [date(2025, 1, n) for n in (1, 2, 2, 3, 3)]
    rows = [
        {"membership_id": n, "drop_date": day}
        for n, day in zip((1, 2, None, 3, 3), drop_dates)
    ]
    landed_df = FeedArchive(spark, write_archive(tmp_path, memberships=rows)).rows(
        MEMBERSHIPS
    )
    target = lake.log("test", "target")
    validation_log = lake.log("test", "verdicts")
    append_valid_drops(
        landed_df, MEMBERSHIPS.key_rules, target, validation_log, columns=["drop_row"]
    )
    assert collect_sorted_rows(target.read()) == [(1,), (4,), (5,)]
    rejected_df = validation_log.read().where("violations > 0")
    assert collect_sorted_rows(rejected_df, "drop_date", "broken_rules") == [
        (drop_dates[1], ["membership_id not null"])
    ]


def test_append_valid_drops_commits_exactly_once_across_interruption_and_retries(
    spark, lake, tmp_path
):
    rows = [{"membership_id": n, "drop_date": date(2025, 1, n)} for n in (1, 2)]
    landed_df = FeedArchive(spark, write_archive(tmp_path, memberships=rows)).rows(
        MEMBERSHIPS
    )
    target = lake.log("test", "target")
    validation_log = lake.log("test", "verdicts")
    with stopped_at(target, "_commit"):
        append_valid_drops(
            landed_df.where("drop_row = 1"),
            MEMBERSHIPS.key_rules,
            target,
            validation_log,
        )
    for _ in range(2):
        append_valid_drops(landed_df, MEMBERSHIPS.key_rules, target, validation_log)
        assert collect_sorted_rows(target.read(), "membership_id") == [(1,), (2,)]


def test_drifted_drops_are_conformed_to_feed_schema(spark, lake):
    for day, select_list in enumerate(
        ["'Old' AS name", "'New' AS competition_name, 'x' AS note"], 1
    ):
        df = spark.sql(f"SELECT {select_list}, {day} AS competition_id")
        lake.landing.export(COMPETITIONS, df, date(2025, 1, day))
    loaded_df = load_drifted_drops(lake, COMPETITIONS)
    assert loaded_df.dtypes == list(COMPETITIONS.landed_columns.items())
    assert collect_sorted_rows(loaded_df, "competition_id", "name") == [
        (1, "Old"),
        (2, "New"),
    ]
