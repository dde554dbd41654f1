"""Backfills match day-by-day runs, regardless of where they are interrupted."""

from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    read_current_records,
    md5_uniform,
    collect_sorted_rows,
    stopped_at,
)
from varve.functions.dates import inclusive_date_range
from varve.jobs.night import NightlyRun
from varve.model.calendar import RUN_DATE
from varve.model.feeds import COMPETITIONS, PARTICIPATION, PAYMENTS, WAITLIST
from varve.plans import backfill
from varve.sources.archive import FeedArchive


@pytest.fixture
def night(spark, lake, unruly_dir):
    return NightlyRun(lake, FeedArchive(spark, unruly_dir), RUN_DATE)


def day(offset):
    return RUN_DATE + timedelta(offset)


def test_settlement_resumes_with_different_date_range_after_interruption(
    night, lake, unruly_dir
):
    expected = {}
    for run_date in inclusive_date_range(RUN_DATE, day(9)):
        for row in read_current_records(unruly_dir, PAYMENTS):
            is_due = row.created_at and row.created_at.date() < run_date - timedelta(2)
            if (row.status, row.method) == ("pending", "invoice") and is_due:
                if md5_uniform(run_date, row.payment_id) < 0.35:
                    expected.setdefault(row.payment_id, run_date)

    night.load(PAYMENTS)
    backfill.settle_invoices(lake, RUN_DATE, day(1))
    with stopped_at(lake.landing, "export_drops"):
        backfill.settle_invoices(lake, RUN_DATE, day(4))
    for _ in range(2):
        backfill.settle_invoices(lake, RUN_DATE, day(9))

    assert_same_rows(
        collect_sorted_rows(lake.landing.read(PAYMENTS), "payment_id", "drop_date"),
        expected.items(),
    )
    payments_by_id = {row.payment_id: row for row in night.current(PAYMENTS).collect()}
    assert all(
        (payments_by_id[n].status, payments_by_id[n].paid_at.date())
        == ("paid", expected[n])
        for n in expected
    )


def simulate_waitlist_week(competition, entries, waitlist):
    """Compute one competition's cancelled, promoted, active and waiting counts by brute force."""
    active_entries = [
        [row.member_id, row.status]
        for row in entries
        if row.status not in (None, "cancelled")
    ]
    queue = sorted(
        (row.added_at is not None, row.added_at, row.waitlist_id, row.member_id)
        for row in waitlist
        if row.status == "waiting"
    )
    n_cancelled = n_promoted = 0
    for run_date in inclusive_date_range(RUN_DATE, day(6)):
        days_until_start = (competition.start_date - run_date).days
        for member_id, status in list(active_entries):
            is_sampled = (
                md5_uniform(run_date, competition.competition_id, member_id) < 0.03
            )
            if 0 <= days_until_start <= 7 and status == "registered" and is_sampled:
                active_entries.remove([member_id, status])
                n_cancelled += 1
        while (
            0 <= days_until_start <= 14
            and queue
            and len(active_entries) < (competition.capacity or 0)
        ):
            active_entries.append([queue.pop(0)[-1], "registered"])
            n_promoted += 1
    return n_cancelled, n_promoted, len(active_entries), len(queue)


def test_interrupted_waitlist_backfill_matches_brute_force(night, lake, unruly_dir):
    tables = [
        read_current_records(unruly_dir, feed) for feed in (PARTICIPATION, WAITLIST)
    ]
    expected = []
    for competition in read_current_records(unruly_dir, COMPETITIONS):
        if (
            competition.status == "scheduled"
            and competition.start_date in inclusive_date_range(RUN_DATE, day(20))
        ):
            competition_records = (
                [r for r in rows if r.competition_id == competition.competition_id]
                for rows in tables
            )
            expected.append(
                (
                    competition.competition_id,
                    *simulate_waitlist_week(competition, *competition_records),
                )
            )

    night.load(PARTICIPATION, WAITLIST)
    backfill.fill_waitlists(night, day(1))
    with stopped_at(lake.landing, "export"):
        backfill.fill_waitlists(night, day(6))
    backfill.fill_waitlists(night, day(6))

    assert_same_rows(
        collect_sorted_rows(backfill.waitlist_outcomes(night, day(6))), expected
    )
    id_ranges = collect_sorted_rows(lake.ledger.read(), "start_id", "end_id")
    new_ids = [n for start, end in id_ranges for n in range(start + 1, end + 1)]
    assert len(id_ranges) > 1 and len(new_ids) == sum(row[2] for row in expected)
    assert collect_sorted_rows(
        lake.landing.read(WAITLIST), "promoted_participation_id"
    ) == [(n,) for n in new_ids]
