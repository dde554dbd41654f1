"""Membership renewal prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_add,
    date_sub,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from varve.functions.dates import age_on
from varve.functions.federation import has_status
from varve.functions.values import is_true
from varve.learning.logistic import fit_logistic, one_hot_bins
from varve.model.feeds import MEMBERS, MEMBERSHIPS, PAYMENTS
from varve.operators.joins import lookup_join
from varve.session import materialize
from varve.sources.archive import FeedArchive

RENEWAL_WINDOW_DAYS = 30
TRAIN_BEFORE = date(2024, 6, 1)
PREDICT_BETWEEN = (date(2024, 7, 1), date(2025, 1, 31))

MEMBERSHIP_TYPES = ("trial", "youth", "senior", "family")
AGE_BIN_EDGES = (0, 16, 19, 23, 27, 31, 46, 67)
MAX_COUNTED_PERIODS = 4


def with_renewals(memberships: DataFrame) -> DataFrame:
    """Add the `renewed` label and `n_earlier`, the member's count of distinct prior start dates.

    A period is renewed if a later one starts within `RENEWAL_WINDOW_DAYS` of its end date. Start
    dates and renewal deadlines are combined into a timeline with at most one row per member and
    day. A cumulative window then gives the latest start and the number of starts before it.
    """
    deadline = date_add("end_date", RENEWAL_WINDOW_DAYS)
    events = array(
        struct(col("start_date").alias("day"), lit(True).alias("is_start")),
        struct(deadline.alias("day"), lit(False).alias("is_start")),
    )
    running_window = Window.partitionBy("member_id").orderBy("day")
    timeline = (
        memberships.select("member_id", inline(events))
        .groupBy("member_id", "day")
        .agg(bool_or("is_start").alias("is_start"))
        .withColumns(
            {
                "last_start": F.max(when(col("is_start"), col("day"))).over(
                    running_window
                ),
                "n_earlier": count_if("is_start").over(running_window) - 1,
            }
        )
    )

    def join_timeline(df: DataFrame, day: Column, column: str) -> DataFrame:
        lookup = timeline.select("member_id", "day", column)
        return lookup_join(df.withColumn("day", day), lookup, "member_id", "day").drop(
            "day"
        )

    with_prior_count = join_timeline(memberships, col("start_date"), "n_earlier")
    with_last_start = join_timeline(with_prior_count, deadline, "last_start")
    earliest_renewal = greatest(
        date_add("start_date", 1), date_sub("end_date", RENEWAL_WINDOW_DAYS)
    )
    return with_last_start.withColumn(
        "renewed", is_true(col("last_start") >= earliest_renewal)
    ).drop("last_start")


def renewal_examples(
    memberships: DataFrame, members: DataFrame, payments: DataFrame
) -> DataFrame:
    """Label memberships that have a member ID and dates, adding member and payment attributes."""
    periods = memberships.dropna(subset=["member_id", "start_date", "end_date"]).select(
        "membership_id", "member_id", "membership_type", "start_date", "end_date"
    )
    member_attrs = members.select("member_id", "birth_date", "marketing_opt_in")
    payment_flags = payments.groupBy("membership_id").agg(
        bool_or(has_status("paid")).alias("was_paid"),
        bool_or(has_status("failed")).alias("had_failure"),
    )
    examples = lookup_join(
        with_renewals(materialize(periods)), member_attrs, "member_id"
    )
    return examples.join(payment_flags, "membership_id", "left")


def renewal_features() -> dict[str, Column]:
    """Return feature expressions known by a period's end, with no leakage from later periods."""
    return {
        **{f"type_{name}": col("membership_type") == name for name in MEMBERSHIP_TYPES},
        **one_hot_bins("age", age_on(col("end_date")), AGE_BIN_EDGES),
        "loyalty": least("n_earlier", lit(MAX_COUNTED_PERIODS)),
        "declines_marketing": ~col("marketing_opt_in"),
        "was_paid": col("was_paid"),
        "had_failure": col("had_failure"),
    }


def renewal_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    predict_between: tuple[date, date] = PREDICT_BETWEEN,
) -> DataFrame:
    """Train on older memberships and predict the renewal probability of recently ended ones."""
    tables = map(FeedArchive(spark, data_dir).current, (MEMBERSHIPS, MEMBERS, PAYMENTS))
    examples = materialize(renewal_examples(*tables))
    training = examples.where(col("end_date") < train_before)
    model = fit_logistic(training, "renewed", renewal_features())
    held_out = examples.where(col("end_date").between(*predict_between))
    return held_out.select(
        "membership_id", "renewed", model.probability().alias("p_renew")
    )
