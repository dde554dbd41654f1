"""No-show prediction for competition entries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    floor,
    greatest,
    least,
    lit,
    to_date,
)

from varve.functions.dates import age_on
from varve.functions.federation import has_status
from varve.learning.logistic import fit_logistic, one_hot_bins
from varve.model.feeds import COMPETITIONS, MEMBERS, PARTICIPATION
from varve.operators.joins import lookup_join
from varve.session import materialize
from varve.sources.archive import FeedArchive

TRAIN_BEFORE = date(2025, 1, 1)

SOURCES = ("mobile", "club_admin", "waitlist_promo")
AGE_BIN_EDGES = (0, 16, 20, 26, 31)
MAX_COUNTED_WEEKS = 12

# A member's historical no-show rate is smoothed with a prior of 1 in 7 and binned in 5% steps.
ASSUMED_NO_SHOWS, ASSUMED_ENTRIES = 1, 7
HISTORY_RATE_STEPS = 20


def no_show_examples(
    entries: DataFrame, competitions: DataFrame, members: DataFrame, train_before: date
) -> DataFrame:
    """Label entries with a known outcome and add each member's training-period history.

    Each training entry is excluded from its own history counts to prevent target leakage.
    """
    resolved_entries = entries.where(has_status("checked_in", "dns"))
    competition_attrs = competitions.select(
        "competition_id", "start_date", "entry_fee_nok", "is_outdoor"
    )
    labeled = materialize(
        lookup_join(
            resolved_entries,
            competition_attrs.dropna(subset="start_date"),
            "competition_id",
            how="inner",
        )
        .withColumn("no_show", has_status("dns"))
        .withColumn("is_training", col("start_date") < train_before)
        .drop("status", "status_updated_at", "bib_number")
    )
    is_training = col("is_training")
    is_training_no_show = col("is_training") & col("no_show")
    member_history = (
        labeled.groupBy("member_id")
        .agg(
            count_if(is_training).alias("n_entered"),
            count_if(is_training_no_show).alias("n_missed"),
        )
        .join(members.select("member_id", "birth_date"), "member_id", "left")
    )
    return lookup_join(labeled, member_history, "member_id").withColumns(
        {
            "n_entered": col("n_entered") - is_training.cast("int"),
            "n_missed": col("n_missed") - is_training_no_show.cast("int"),
        }
    )


def no_show_features() -> dict[str, Column]:
    """Return feature expressions that use only data available before the competition starts."""
    weeks_ahead = floor(datediff("start_date", to_date("registered_at")) / 7)
    no_show_rate = (col("n_missed") + ASSUMED_NO_SHOWS) / (
        col("n_entered") + ASSUMED_ENTRIES
    )
    return {
        **{f"source_{name}": col("source") == name for name in SOURCES},
        **one_hot_bins("age", age_on(col("start_date")), AGE_BIN_EDGES),
        "weeks_ahead": least(greatest(weeks_ahead, lit(0)), lit(MAX_COUNTED_WEEKS)),
        "is_free": col("entry_fee_nok") == 0,
        "is_outdoor": col("is_outdoor"),
        "record": floor(no_show_rate * HISTORY_RATE_STEPS),
    }


def no_show_model(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier competitions and predict the no-show probability of held-out entries."""
    tables = map(
        FeedArchive(spark, data_dir).current, (PARTICIPATION, COMPETITIONS, MEMBERS)
    )
    examples = no_show_examples(*tables, train_before)
    model = fit_logistic(examples.where("is_training"), "no_show", no_show_features())
    held_out = examples.where("NOT is_training")
    return held_out.select(
        "participation_id", "no_show", model.probability().alias("p_no_show")
    )
