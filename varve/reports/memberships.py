"""Membership and payment reports: spells, retention, reconciliation and the collection workload."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    first,
    floor,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    to_date,
    when,
    zeroifnull,
)

from varve.functions.dates import month_start
from varve.functions.federation import has_status, is_collectable
from varve.model.calendar import RUN_DATE
from varve.model.feeds import MEMBERSHIPS, PAYMENTS
from varve.operators.periods import merge_periods
from varve.sources.archive import FeedArchive

COLLECTION_WORKLOAD = 2000
DAYS_BETWEEN_CHECKS = 365
RENEWAL_GRACE_DAYS = 30


def build_membership_spells(memberships: DataFrame) -> DataFrame:
    """Merge each member's valid periods into continuous spells, with a count and total price."""
    valid_memberships = memberships.where(
        "member_id IS NOT NULL AND end_date >= start_date"
    )
    return merge_periods(
        valid_memberships,
        ["member_id"],
        n_periods=lit(1),
        total_nok=zeroifnull("price_nok"),
    )


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's continuous membership spells and the gap in days between them."""
    spells = build_membership_spells(FeedArchive(spark, data_dir).current(MEMBERSHIPS))
    return spells.withColumnsRenamed(
        {"start_date": "spell_start", "end_date": "spell_end", "gap_days": "days_away"}
    )


def cohort_retention(spells: DataFrame, run_date: date) -> DataFrame:
    """Compute the retention rate by monthly cohort and years since joining.

    Retention is checked at each anniversary plus a grace period. Each check falls within one spell
    or the gap after it, so checks are generated per spell and no join is needed.
    """
    member_window = Window.partitionBy("member_id").orderBy("start_date")
    first_start = first("start_date").over(member_window)
    observation_end = least(
        date_sub(lead("start_date").over(member_window), 1), lit(run_date)
    )

    def years_until(day: Column | str) -> Column:
        return (datediff(day, first_start) - RENEWAL_GRACE_DAYS) / DAYS_BETWEEN_CHECKS

    check_ranges = spells.select(
        month_start(first_start).alias("cohort_month"),
        greatest(ceil(years_until("start_date")), lit(1))
        .cast("int")
        .alias("first_year"),
        floor(years_until(observation_end)).cast("int").alias("last_year"),
        years_until("end_date").alias("covered_years"),
    )
    return (
        check_ranges.where("first_year <= last_year")
        .withColumn("years_on", explode(sequence("first_year", "last_year")))
        .groupBy("cohort_month", "years_on")
        .agg(
            count("*").alias("n_observed"),
            count_if(col("years_on") <= col("covered_years")).alias("n_retained"),
        )
        .withColumn("retention", col("n_retained") / col("n_observed"))
    )


def membership_cohort_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the share of each monthly cohort that still held a membership in each later year."""
    return cohort_retention(
        build_membership_spells(FeedArchive(spark, data_dir).current(MEMBERSHIPS)),
        run_date,
    )


def reconcile_payments(memberships: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each membership's price, paid, pending and refunded totals, and settlement status."""
    status_sums = (
        F.sum(when(has_status(status), col("amount_nok"))).alias(f"{status}_nok")
        for status in ("paid", "pending", "refunded")
    )
    totals = payments.groupBy("membership_id").agg(
        count("*").alias("n_attempts"), *status_sums
    )
    balance = col("price_nok") - col("paid_nok")
    settlement_status = (
        when(balance.isNull(), "no_price")
        .when(balance == 0, "settled")
        .when(balance < 0, "overpaid")
        .when(col("pending_nok") > 0, "pending")
        .when(col("paid_nok") > 0, "part_paid")
        .otherwise("unpaid")
    )
    return (
        memberships.select("membership_id", "member_id", "price_nok")
        .join(totals, "membership_id", "left")
        .fillna(0, totals.columns)
        .withColumns({"balance_nok": balance, "verdict": settlement_status})
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile memberships with payments to find those that are unpaid, underpaid or overpaid."""
    archive = FeedArchive(spark, data_dir)
    return reconcile_payments(archive.current(MEMBERSHIPS), archive.current(PAYMENTS))


def oldest_pending_invoices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the daily collection workload: the oldest overdue invoices, ranked by age."""
    invoices = (
        FeedArchive(spark, data_dir).current(PAYMENTS).where(is_collectable(run_date))
    )
    sort_columns = ["created_at", "payment_id"]
    workload = invoices.orderBy(sort_columns).limit(COLLECTION_WORKLOAD)
    return workload.select(
        "payment_id",
        row_number().over(Window.orderBy(sort_columns)).alias("queue_no"),
        "member_id",
        "amount_nok",
        "created_at",
        datediff(lit(run_date), to_date("created_at")).alias("days_open"),
    )
