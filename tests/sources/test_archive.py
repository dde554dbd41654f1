"""Tests for reading the feed archive."""

from datetime import date

from tests.support import get_physical_plan, collect_sorted_rows
from varve.model.feeds import CLUB_SPORTS, CLUBS, MEMBERS
from varve.sources.archive import FeedArchive
from varve.streaming.batches import process_available_batches


def test_scan_prunes_columns_and_pushes_down_date_filter(spark, small_dir):
    members_df = FeedArchive(spark, small_dir).until(date(2025, 1, 31)).current(MEMBERS)
    plan = get_physical_plan(members_df.select("email"))
    assert (
        "struct<member_id:bigint,email:string,drop_date:date,drop_row:bigint>" in plan
    )
    assert "LessThanOrEqual(drop_date,2025-01-31)" in plan


def test_streams_feed_from_multi_file_directory(spark, lake, unruly_dir, tmp_path):
    single_file_archive = FeedArchive(spark, unruly_dir)
    multi_file_archive = FeedArchive(spark, str(tmp_path))
    single_file_archive.rows(CLUBS).repartition(3).write.parquet(
        multi_file_archive.path(CLUBS.name)
    )
    sink = lake.log("test", "copy")
    process_available_batches(
        multi_file_archive.stream(CLUB_SPORTS),
        lake.checkpoint("test", "copy"),
        sink.append,
    )
    assert collect_sorted_rows(
        sink.read(), *CLUB_SPORTS.landed_columns
    ) == collect_sorted_rows(single_file_archive.rows(CLUB_SPORTS))
