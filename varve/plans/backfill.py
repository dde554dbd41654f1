"""Backfills over a range of run dates. Both resume after the last completed day."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    isnotnull,
    lit,
    to_date,
    when,
)

from varve.functions.dates import inclusive_date_range
from varve.functions.federation import (
    INVOICE_GRACE_DAYS,
    UPCOMING_DAYS,
    has_status,
    is_pending_invoice,
    counts_toward_capacity,
)
from varve.jobs import entries
from varve.jobs.night import CHANGE_KIND, NightlyRun, run_time
from varve.jobs.payments import mark_paid, settles_on
from varve.model.feeds import (
    COMPETITIONS,
    DROP_DATE,
    PARTICIPATION,
    PAYMENTS,
    WAITLIST,
    Feed,
)
from varve.operators.joins import semi_join
from varve.operators.shape import union_all
from varve.session import run_concurrently, materialize
from varve.sources.lakehouse import Lakehouse

SETTLEMENT = "settlement"
MAX_DAYS_PER_PASS = 31
SETTLEMENT_DAYS = 21
WAITLIST_DAYS = 7


def settle_invoices_between(
    payments: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the invoices that settle in the inclusive date range, marked as paid.

    `drop_date` holds the settlement date. Invoices settle independently, so running each day in
    turn is equivalent to finding each invoice's first settlement date. This takes a single scan
    instead of one per day.
    """

    def keep_first_settlement(acc: Column, run_ts: Column) -> Column:
        return coalesce(acc, when(settles_on(to_date(run_ts)), run_ts))

    run_times = array(*map(run_time, inclusive_date_range(start_date, end_date)))
    paid_at = aggregate(
        run_times, lit(None).cast("timestamp_ntz"), keep_first_settlement
    )
    pending = payments.where(is_pending_invoice()).withColumn("settled_at", paid_at)
    settled = mark_paid(pending.dropna(subset="settled_at"), col("settled_at"))
    return settled.select(*PAYMENTS.columns, to_date("paid_at").alias(DROP_DATE))


def settle_invoices(
    lake: Lakehouse, start_date: date, end_date: date, owner: str | None = None
) -> None:
    """Settle invoices in the payments table and export them to their settlement date's folder.

    Dates are processed in batches. Each batch is written to the journal before it is applied, so
    an interrupted batch is replayed as recorded, regardless of the next call's date range.
    """
    journal = lake.journal(SETTLEMENT)
    while True:
        batch_tags = [commit.tag for commit in journal.commits()]
        for tag in sorted(set(batch_tags) - lake.finished(SETTLEMENT)):
            settled = journal.written_as(tag)
            lake.base(PAYMENTS).upsert(settled.drop(DROP_DATE), f"{SETTLEMENT}.{tag}")
            lake.landing.export_drops(PAYMENTS, settled, lit(owner))
            lake.mark_finished(SETTLEMENT, tag)
        # Each batch is tagged with its end date.
        batch_start = max(
            [
                start_date,
                *(date.fromisoformat(tag) + timedelta(1) for tag in batch_tags),
            ]
        )
        if batch_start > end_date:
            return
        batch_end = min(end_date, batch_start + timedelta(MAX_DAYS_PER_PASS - 1))
        journal.append(
            settle_invoices_between(lake.base(PAYMENTS).read(), batch_start, batch_end),
            batch_end.isoformat(),
        )


def fill_waitlists(first_run: NightlyRun, end_date: date) -> None:
    """Run cancellations and promotions day by day, each on the previous day's output.

    Only competitions that are upcoming during the range can change, so they are filtered once.
    """
    lake = first_run.lake
    competitions = materialize(_upcoming_in_range(first_run, end_date))

    def make_subset_reader(feed: Feed) -> Callable[[], DataFrame]:
        subset = semi_join(lake.base(feed).read(), competitions, "competition_id")
        return lake.base(feed).keep_current(materialize(subset))

    read_entries, read_waitlist = run_concurrently(
        lake.spark, make_subset_reader, (PARTICIPATION, WAITLIST)
    )
    for day in inclusive_date_range(first_run.run_date, end_date):
        if day.isoformat() not in lake.finished(entries.JOB):
            run = replace(first_run, run_date=day)
            entries.cancel_and_promote(
                run,
                competitions,
                read_entries(),
                read_waitlist(),
                entries.cancel_by_chance,
            )
            lake.mark_finished(entries.JOB, day.isoformat())


def waitlist_outcomes(first_run: NightlyRun, end_date: date) -> DataFrame:
    """Count journalled changes and current entries for each competition upcoming in the range."""
    changes = first_run.lake.journal(entries.JOB).read()
    return entries.with_counts(
        _upcoming_in_range(first_run, end_date).select("competition_id"),
        n_cancelled=changes.where(col(CHANGE_KIND) == "cancelled"),
        n_promoted=changes.where(col(CHANGE_KIND) == "promoted"),
        n_active=first_run.current(PARTICIPATION).where(counts_toward_capacity()),
        n_waiting=first_run.current(WAITLIST).where(has_status("waiting")),
    )


def invoice_settlement_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three weeks of settlement and return each pending invoice's outcome and attempt count."""
    run = NightlyRun.trial(spark, data_dir, PAYMENTS)
    start_date = run.run_date
    end_date = run.run_date + timedelta(SETTLEMENT_DAYS - 1)
    settle_invoices(run.lake, start_date, end_date)

    settled = (
        run.lake.journal(SETTLEMENT).read().withColumnRenamed(DROP_DATE, "settled_on")
    )
    invoices = union_all([settled, run.current(PAYMENTS).where(is_pending_invoice())])
    overdue_from = date_add(to_date("created_at"), INVOICE_GRACE_DAYS + 1)
    first_attempt_date = greatest(overdue_from, lit(start_date))
    n_days = datediff(coalesce("settled_on", lit(end_date)), first_attempt_date) + 1
    n_tries = when(isnotnull("created_at") & (n_days > 0), n_days).otherwise(0)
    return invoices.select(
        "payment_id", "status", "settled_on", n_tries.alias("n_tries")
    )


def waitlist_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a week of cancellations and promotions and return counts per upcoming competition."""
    run = NightlyRun.trial(spark, data_dir, PARTICIPATION, WAITLIST)
    end_date = run.run_date + timedelta(WAITLIST_DAYS - 1)
    fill_waitlists(run, end_date)
    return waitlist_outcomes(run, end_date)


def _upcoming_in_range(first_run: NightlyRun, end_date: date) -> DataFrame:
    """Return the competitions that are upcoming on at least one run date in the range."""
    in_range = col("start_date").between(
        first_run.run_date, end_date + timedelta(UPCOMING_DAYS)
    )
    return first_run.current(COMPETITIONS).where(has_status("scheduled") & in_range)
