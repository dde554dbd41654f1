"""Feed history reports: SCD Type 2 versions, change logs and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    struct,
    to_date,
)

from varve.functions.keys import surrogate_key
from varve.functions.text import trim_to_null
from varve.model.calendar import SEED_DATE
from varve.model.feeds import (
    ADDRESSES,
    DROP_DATE,
    DROP_ORDER_COLUMNS,
    MEMBERS,
    MEMBERSHIPS,
    PARTICIPATION,
    PAYMENTS,
)
from varve.operators import history
from varve.operators.dedup import latest_per_key, latest_with_aggregates
from varve.operators.expectations import not_null, split_valid_invalid
from varve.operators.history import N_STATES, VALID_FROM, VALID_TO, VERSION_NO
from varve.operators.shape import clean_text
from varve.sources.archive import FeedArchive, drop_null_keys
from varve.sources.lakehouse import Lakehouse
from varve.sources.tables import AppendOnlyTable

MONTH_ENDS = (date(2024, 12, 31), date(2025, 1, 31), date(2025, 2, 28))
AUDITED_MEMBER_COLUMNS = (
    "last_name",
    "address_id",
    "email",
    "phone",
    "marketing_opt_in",
)
OVERWRITTEN_ENTRY_COLUMNS = ("bib_number", "status_updated_at")


def scd2_change_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build change-only SCD2 member history, with the number of drops each version covers."""
    states = clean_text(FeedArchive(spark, data_dir).daily_states(MEMBERS))
    return history.build_change_history(states, MEMBERS.key, DROP_DATE).select(
        "member_id",
        VERSION_NO,
        VALID_FROM,
        VALID_TO,
        col(N_STATES).alias("n_drops"),
        "last_name",
        "address_id",
        "email",
    )


def scd2_track_except(
    spark: SparkSession,
    data_dir: str,
    untracked_columns: Sequence[str] = OVERWRITTEN_ENTRY_COLUMNS,
) -> DataFrame:
    """Build SCD2 entry history, overwriting `untracked_columns` instead of versioning them."""
    states = clean_text(FeedArchive(spark, data_dir).daily_states(PARTICIPATION))
    return history.build_change_history(
        states, PARTICIPATION.key, DROP_DATE, untracked_columns
    ).select(
        "participation_id",
        VALID_FROM,
        VALID_TO,
        "competition_id",
        "status",
        *OVERWRITTEN_ENTRY_COLUMNS,
    )


def build_event_history(
    events: DataFrame,
    key: Sequence[str],
    sequence_column: str,
    tracked_columns: Sequence[str],
    tie_break: str,
    quarantine: AppendOnlyTable,
) -> DataFrame:
    """Build change-only SCD2 history for any event feed, including feeds with skewed keys.

    Rows with a null key or sequence value go to `quarantine`. Rows with the same key and sequence
    value are deduplicated by keeping the greatest `tie_break`, then the greatest tracked values.
    """
    valid_df, rejected_df = split_valid_invalid(
        events, [not_null(name) for name in (*key, sequence_column)]
    )
    quarantine.append(rejected_df)
    cleaned_df = clean_text(
        valid_df.select(*key, sequence_column, tie_break, *tracked_columns)
    )
    states = latest_per_key(
        cleaned_df, [*key, sequence_column], [tie_break, *tracked_columns]
    ).drop(tie_break)
    return history.build_skewed_change_history(states, key, sequence_column)


def scd2_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 history of each user's event type, with the number of events per version."""
    events = spark.read.parquet(FeedArchive(spark, data_dir).path("events"))
    quarantine = Lakehouse.temporary(spark).log("quarantine", "events")
    versions = build_event_history(
        events, ["user_id"], "ts", ["event_type"], "event_id", quarantine
    )
    return versions.withColumnRenamed(N_STATES, "n_events")


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each payment's latest row by `updated_at`, flagging if an older one arrived after it."""
    payments = drop_null_keys(FeedArchive(spark, data_dir).rows(PAYMENTS), PAYMENTS)
    output_columns = [
        "payment_id",
        "membership_id",
        "amount_nok",
        "status",
        "paid_at",
        "updated_at",
    ]
    arrival_order = struct(*DROP_ORDER_COLUMNS)
    latest_df = latest_with_aggregates(
        payments.select(*output_columns, *DROP_ORDER_COLUMNS),
        PAYMENTS.key,
        ["updated_at", *DROP_ORDER_COLUMNS],
        n_rows=count("*"),
        last_dropped=F.max(arrival_order),
    )
    is_out_of_order = col("last_dropped") > arrival_order
    return latest_df.select(
        *output_columns, DROP_DATE, "n_rows", is_out_of_order.alias("overtaken")
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily entry state to the member version that was valid on its drop date."""
    archive = FeedArchive(spark, data_dir)
    entries = archive.daily_states(PARTICIPATION, "member_id")
    members = archive.versions(MEMBERS, "last_name", "address_id")
    members = members.withColumn("member_rk", surrogate_key("member_id"))
    return history.as_of(entries, members, "member_id", at=DROP_DATE).select(
        "participation_id",
        DROP_DATE,
        "member_id",
        "member_rk",
        col(VALID_FROM).alias("member_valid_from"),
        "last_name",
        "address_id",
    )


def point_in_time_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each payer's location as of the payment date, using member and address history.

    Payments that predate the history are looked up as of its first day, `SEED_DATE`.
    """
    archive = FeedArchive(spark, data_dir)
    payments = (
        archive.current(PAYMENTS, "member_id", "amount_nok", "paid_at")
        .dropna(subset="paid_at")
        .withColumn("as_of", greatest(to_date("paid_at"), lit(SEED_DATE)))
    )
    member_versions = archive.versions(MEMBERS, "address_id")
    address_versions = archive.versions(ADDRESSES, "municipality_name", "county_name")
    with_member_df = history.as_of(
        payments, member_versions, "member_id", at="as_of"
    ).drop(VALID_FROM, VALID_TO)
    with_address_df = history.as_of(
        with_member_df, address_versions, "address_id", at="as_of"
    )
    return with_address_df.drop("paid_at", VALID_FROM, VALID_TO)


def snapshot_as_of(
    spark: SparkSession, data_dir: str, snapshot_dates: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Return a point-in-time snapshot of the memberships for each of `snapshot_dates`."""
    versions = FeedArchive(spark, data_dir).versions(
        MEMBERSHIPS, "member_id", "membership_type", "status", "end_date", "price_nok"
    )
    return history.snapshots_as_of(versions, snapshot_dates)


def member_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of old and new values for member name, address, contact and consent."""
    states = FeedArchive(spark, data_dir).daily_states(MEMBERS, *AUDITED_MEMBER_COLUMNS)
    return history.build_change_log(
        clean_text(states), MEMBERS.key, DROP_DATE, AUDITED_MEMBER_COLUMNS
    )


def registration_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize entry status transitions per competition, with days spent in the prior status."""
    states = FeedArchive(spark, data_dir).daily_states(
        PARTICIPATION, "competition_id", "status"
    )
    states = states.withColumn(
        "status", coalesce(trim_to_null("status"), lit("unknown"))
    )
    days_in_status = datediff(DROP_DATE, "old_since")
    return (
        history.find_transitions(states, PARTICIPATION.key, DROP_DATE, "status")
        .withColumnsRenamed({"old_value": "from_status", "status": "to_status"})
        .groupBy("competition_id", "from_status", "to_status")
        .agg(
            count("*").alias("n_transitions"),
            avg(days_in_status).alias("mean_days"),
            F.max(days_in_status).alias("max_days"),
        )
    )
