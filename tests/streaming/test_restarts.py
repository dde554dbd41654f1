"""Streaming jobs produce correct results when every batch fails between writes and is retried."""

from datetime import date, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_matches_sql, collect_sorted_rows, stopped_at
from varve.expected import expected_sql
from varve.model.feeds import (
    COMPETITIONS,
    MEMBERS,
    MEMBERSHIPS,
    PARTICIPATION,
    PAYMENTS,
)
from varve.operators.shape import union_with_label
from varve.sources.archive import FeedArchive
from varve.sources.replay import replay
from varve.streaming.dedup import (
    BoundedDeduplicator,
    StreamDeduplicator,
    stream_dedup_bounded_state,
)
from varve.streaming.history import ChangeHistory, scd2_late_arrivals
from varve.streaming.occupancy import OccupancyAggregator, stream_competition_occupancy
from varve.streaming.payment_match import (
    PaymentMatcher,
    stream_membership_payment_match,
)


def consume_with_restarts(job, last_table, lake, data_dir, *feeds):
    for _ in replay(FeedArchive(lake.spark, data_dir), lake.landing, feeds):
        with stopped_at(last_table, "_commit"):
            job.consume(*map(lake.landing.stream, feeds))
        job.consume(*map(lake.landing.stream, feeds))


def test_change_history(lake, unruly_dir):
    job = ChangeHistory(lake, MEMBERS, ["address_id", "marketing_opt_in"])
    consume_with_restarts(job, job.versions, lake, unruly_dir, MEMBERS)
    assert_matches_sql(
        job.versions.read(), expected_sql(scd2_late_arrivals), unruly_dir
    )


def test_occupancy(spark, lake, unruly_dir):
    job = OccupancyAggregator(lake)
    consume_with_restarts(job, job.counts, lake, unruly_dir, PARTICIPATION)
    report = job.report(FeedArchive(spark, unruly_dir).current(COMPETITIONS))
    assert_matches_sql(report, expected_sql(stream_competition_occupancy), unruly_dir)


def test_payment_match(lake, unruly_dir):
    job = PaymentMatcher(lake)
    consume_with_restarts(job, job.matches, lake, unruly_dir, MEMBERSHIPS, PAYMENTS)
    assert_matches_sql(
        job.read(), expected_sql(stream_membership_payment_match), unruly_dir
    )


def test_bounded_dedup_evicts_expired_state(lake, unruly_dir):
    job = BoundedDeduplicator(lake, PAYMENTS)
    consume_with_restarts(job, job.remembered, lake, unruly_dir, PAYMENTS)
    routed = union_with_label(
        "route", {"kept": job.kept.read(), "late": job.late.read()}
    )
    routed = routed.select("payment_id", "drop_date", "route", "landed_at")
    assert_matches_sql(routed, expected_sql(stream_dedup_bounded_state), unruly_dir)
    watermark = routed.agg(F.max("landed_at")).first()[0].date() - timedelta(7)
    assert job.remembered.read().where(col("drop_date") < watermark).isEmpty()


def test_late_rows_split_and_merge_stored_versions(spark, lake):
    job = ChangeHistory(lake, MEMBERS, ["address_id"])

    def apply_and_get_versions(tag, *changes):
        rows = [(1, date(2025, 1, day), row, address) for day, row, address in changes]
        schema = "member_id bigint, drop_date date, drop_row bigint, address_id bigint"
        job.apply(spark.createDataFrame(rows, schema), tag)
        return collect_sorted_rows(
            job.versions.read().select(F.day("valid_from"), "address_id")
        )

    assert apply_and_get_versions("first", (1, 1, 10), (5, 1, 10)) == [(1, 10)]
    assert apply_and_get_versions("late", (3, 1, 20)) == [(1, 10), (3, 20), (5, 10)]
    assert apply_and_get_versions("late", (3, 1, 20)) == [(1, 10), (3, 20), (5, 10)]
    assert apply_and_get_versions("undone", (3, 2, 10)) == [(1, 10)]


def test_checkpoint_loss_causes_no_duplicate_or_missing_keys(
    spark, lake, unruly_dir, monkeypatch
):
    archive = FeedArchive(spark, unruly_dir)
    for batch_index, _ in enumerate(replay(archive, lake.landing, [MEMBERS], waves=2)):
        monkeypatch.setattr(
            lake, "checkpoint", lambda *_, n=batch_index: f"{lake.root}/checkpoint{n}"
        )
        job = StreamDeduplicator(lake, "members", ["member_id"])
        job.consume(lake.landing.stream(MEMBERS))
    assert collect_sorted_rows(job.kept.read(), "member_id") == collect_sorted_rows(
        archive.current(MEMBERS), "member_id"
    )
