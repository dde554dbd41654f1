"""Table loads with schema enforcement, data quality checks, upserts or ID allocation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from varve.model.calendar import SEED_DATE
from varve.model.feeds import (
    DROP_DATE,
    DROP_ORDER_COLUMNS,
    MEMBERSHIPS,
    PARTICIPATION,
    PAYMENTS,
    Feed,
)
from varve.operators.dedup import first_per_key
from varve.operators.expectations import Rule, validate_batches
from varve.operators.shape import union_all
from varve.session import run_concurrently
from varve.sources.archive import FeedArchive, current_rows
from varve.sources.lakehouse import Lakehouse
from varve.sources.tables import AppendOnlyTable, KeyedTable

MERGE_FROM = date(2025, 2, 24)
MERGE_ACTION = "merge_action"


def load_drifted_drops(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Conform all landed rows to the feed's schema, overwrite its table and return the result."""
    return lake.table("conformed", feed.name, feed.key).overwrite(
        lake.landing.read_drifted(feed)
    )


def append_valid_drops(
    df: DataFrame,
    rules: Sequence[Rule],
    target: AppendOnlyTable,
    validation_log: AppendOnlyTable,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Append `columns` from each valid drop, rejecting a whole drop if any row violates a rule.

    Each drop's validation result, including the violated rules, is logged and returned. Drops are
    independent, so all are validated in one pass and the valid ones are committed in another.
    Drops that already passed are not validated or appended again, so the call is safe to retry.
    """

    def get_valid_drops(results: DataFrame) -> DataFrame:
        return broadcast(
            results.where("violations = 0")
        )  # Safe to broadcast: one row per day.

    pending_df = df
    if validation_log.exists():
        pending_df = df.join(
            get_valid_drops(validation_log.read()), DROP_DATE, "left_anti"
        )
    results = validation_log.append(validate_batches(pending_df, DROP_DATE, rules))
    for commit, tag in validation_log.unseen_by(target):
        valid_df = df.join(
            get_valid_drops(validation_log.read_commits(commit)), DROP_DATE, "left_semi"
        )
        target.append(valid_df.select(*columns), tag)
    return results


def upsert_with_action(table: KeyedTable, source: DataFrame, tag: str) -> None:
    """Upsert rows, setting `merge_action` to 'updated' or 'inserted' for each."""
    existing_keys = table.read_keys_of(source).select(
        *table.key, lit("updated").alias(MERGE_ACTION)
    )
    table.upsert(
        source.join(existing_keys, table.key, "left").fillna(
            "inserted", [MERGE_ACTION]
        ),
        tag,
    )


def expectation_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which membership and payment drops are committed and which abort on a null key."""
    archive = FeedArchive(spark, data_dir)
    lake = Lakehouse.temporary(spark)

    def load_feed(feed: Feed) -> DataFrame:
        target = lake.log("gated", feed.name)
        validation_log = lake.log("verdicts", feed.name)
        results = append_valid_drops(
            archive.rows(feed), feed.key_rules, target, validation_log
        )
        stored_counts = (
            target.read().groupBy(DROP_DATE).agg(count("*").alias("stored_rows"))
        )
        return results.join(stored_counts, DROP_DATE, "left").withColumn(
            "table_name", lit(feed.name)
        )

    drop_stats = union_all(
        run_concurrently(spark, load_feed, (MEMBERSHIPS, PAYMENTS))
    ).fillna(0, ["stored_rows"])
    cumulative_window = Window.partitionBy("table_name").orderBy(DROP_DATE)
    return drop_stats.select(
        "table_name",
        DROP_DATE,
        "batch_rows",
        "violations",
        when(col("violations") == 0, "committed").otherwise("aborted").alias("outcome"),
        "stored_rows",
        F.sum("stored_rows").over(cumulative_window).alias("total_rows"),
    )


def upsert_merge(
    spark: SparkSession, data_dir: str, merge_from: date = MERGE_FROM
) -> DataFrame:
    """Upsert the drops from `merge_from` onward and return all entries with their `merge_action`."""
    entries = FeedArchive(spark, data_dir).rows(PARTICIPATION)
    is_recent = col(DROP_DATE) >= merge_from
    table = Lakehouse.temporary(spark).base(PARTICIPATION)
    target, source = (
        current_rows(entries.where(predicate), PARTICIPATION).select(
            *PARTICIPATION.columns
        )
        for predicate in (~is_recent, is_recent)
    )
    table.upsert(target)
    upsert_with_action(table, source, f"since.{merge_from}")
    return table.read().fillna("kept", [MERGE_ACTION])


def allocate_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to entries added after the initial load, one range per day and source."""
    entries = FeedArchive(spark, data_dir).rows(PARTICIPATION)
    requests = (
        first_per_key(entries, PARTICIPATION.key, DROP_ORDER_COLUMNS)
        .where(col(DROP_DATE) > SEED_DATE)
        .selectExpr(
            PARTICIPATION.id,
            "drop_date AS run_date",
            "coalesce(source, 'unknown') AS owner",
        )
    )
    existing_ids = entries.where(col(DROP_DATE) <= SEED_DATE).select(PARTICIPATION.id)
    ledger = Lakehouse.temporary(spark).ledger
    return ledger.allocate_each(
        PARTICIPATION.name, requests, PARTICIPATION.id, existing_ids
    )
