"""Data quality reports: rule failures, late and duplicate rows, orphans, lost updates and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from varve.functions.ingest import landing_delay_days
from varve.functions.values import is_true, sum_or_zero
from varve.model import feeds
from varve.model.entities import ENTITIES, Entity
from varve.model.feeds import (
    DROP_DATE,
    DROP_ORDER_COLUMNS,
    DROP_ROW,
    LANDING_ORDER_COLUMNS,
    Feed,
)
from varve.operators.expectations import build_rule_report
from varve.operators.periods import aggregate_by_start_day
from varve.operators.shape import union_with_label, union_all
from varve.sources.archive import FeedArchive, drop_null_keys

BUSIEST_FEEDS = (
    feeds.MEMBERS,
    feeds.MEMBERSHIPS,
    feeds.PAYMENTS,
    feeds.PARTICIPATION,
    feeds.RESULTS,
)
INSERT_ONLY_FEEDS = (feeds.ADDRESSES, feeds.CLUBS, feeds.COMPETITIONS, feeds.RESULTS)

# Narrow numeric rows compress so well that partitions sized by shuffle bytes would not fit in memory.
ROWS_PER_TASK = 250_000
# Number of salt buckets used to spread the rows of one id in one drop across tasks.
SHARES_PER_ID = 1024


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows that pass and fail each warning rule of each feed."""
    archive = FeedArchive(spark, data_dir)
    checked_feeds = (*feeds.DELIVERED_FEEDS, feeds.CLUB_SPORTS)
    reports = {
        feed.name: build_rule_report(archive.rows(feed), feed.rules)
        for feed in checked_feeds
    }
    return union_with_label("table_name", reports)


def landing_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null-id, duplicate, superseded and late rows in each drop of the busiest feeds."""
    archive = FeedArchive(spark, data_dir)

    def read_deliveries(feed: Feed) -> DataFrame:
        return archive.rows(feed).select(
            DROP_DATE,
            col(feed.id).alias("id"),
            DROP_ROW,
            landing_delay_days().alias("delay"),
        )

    deliveries = union_with_label(
        "table_name", {feed.name: read_deliveries(feed) for feed in BUSIEST_FEEDS}
    )
    n_partitions = max(
        deliveries.count() // ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    record_key = ("table_name", DROP_DATE, "id")
    aggregations = [F.sum(name).alias(name) for name in ("copies", "different", "late")]
    aggregations.append(F.max("delay").alias("delay"))
    record_stats = (
        deliveries.withColumn("share", pmod(xxhash64(DROP_ROW), SHARES_PER_ID))
        .repartition(n_partitions, *record_key, "share")
        .groupBy(*record_key, "share", DROP_ROW)
        .agg(
            count("*").alias("copies"),
            lit(1).alias("different"),
            count_if(col("delay") > 0).alias("late"),
            F.max("delay").alias("delay"),
        )
        .groupBy(*record_key, "share")
        .agg(*aggregations)
        .repartition(n_partitions, *record_key)
        .groupBy(*record_key)
        .agg(*aggregations)
    )
    has_id = isnotnull("id")
    return record_stats.groupBy("table_name", DROP_DATE).agg(
        F.sum("copies").alias("n_rows"),
        sum_or_zero(when(~has_id, col("copies"))).alias("null_id_rows"),
        count("id").alias("n_ids"),
        sum_or_zero(when(has_id, col("copies") - col("different"))).alias(
            "repeated_rows"
        ),
        sum_or_zero(when(has_id, col("different") - 1)).alias("superseded_rows"),
        F.sum("late").alias("late_rows"),
        F.max("delay").alias("max_delay_days"),
    )


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current rows in which each foreign key is null or has no matching parent.

    Hashed keys are generated without a parent lookup, so no other step detects orphans.
    """
    archive = FeedArchive(spark, data_dir)
    children = [
        entity
        for entity in ENTITIES
        if entity.parents and entity.feed in feeds.DELIVERED_FEEDS
    ]
    parents = {
        parent.name: parent.feed
        for child in children
        for parent in child.parents.values()
    }
    parent_ids = union_with_label(
        "parent",
        {
            name: archive.rows(feed).selectExpr(f"{feed.id} AS id")
            for name, feed in parents.items()
        },
    )
    is_orphan = isnotnull("id") & isnull("exists")
    return (
        union_with_label(
            "table_name",
            {child.name: _foreign_key_values(archive, child) for child in children},
        )
        .groupBy("table_name", "column_name", "parent", "id")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(
            parent_ids.distinct().withColumn("exists", lit(True)),
            ["parent", "id"],
            "left",
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_or_zero(when(isnull("id"), col("n_rows"))).alias("null_rows"),
            sum_or_zero(when(is_orphan, col("n_rows"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def find_lost_updates(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return records whose current and first landed rows differ, with the changed columns."""
    value_columns = sorted(name for name in feed.columns if name != feed.id)
    state = struct(DROP_DATE, *value_columns)

    def name_if_changed(name: str) -> Column:
        return when(~col("kept")[name].eqNullSafe(col("current")[name]), name)

    return (
        drop_null_keys(rows, feed)
        .groupBy(col(feed.id).alias("record_id"))
        .agg(
            min_by(state, struct(*LANDING_ORDER_COLUMNS)).alias("kept"),
            max_by(state, struct(*DROP_ORDER_COLUMNS)).alias("current"),
        )
        .select(
            "record_id",
            col("kept.drop_date").alias("kept_drop_date"),
            col("current.drop_date").alias("current_drop_date"),
            array_compact(array(*map(name_if_changed, value_columns))).alias(
                "changed_columns"
            ),
        )
        .where(size("changed_columns") > 0)
    )


def bronze_lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records that are stale in gold because their bronze table is insert-only."""
    archive = FeedArchive(spark, data_dir)
    lost_updates = {
        feed.name: find_lost_updates(archive.rows(feed), feed)
        for feed in INSERT_ONLY_FEEDS
    }
    return union_with_label("table_name", lost_updates)


def audit_timelines(affiliations: DataFrame) -> DataFrame:
    """Assign each affiliation a `finding`: 'first', 'contiguous', 'gap', 'overlap' or 'inverted'.

    When a member's affiliations share a start date, the rest always overlap the first, so only
    the first needs to be compared with earlier affiliations.
    """
    is_inverted = is_true(col("end_date") < col("start_date"))
    gap_days = col("gap_days")
    finding = (
        when(gap_days.isNull(), "first")
        .when(gap_days == 0, "contiguous")
        .when(gap_days > 0, "gap")
    )
    first_per_day = aggregate_by_start_day(
        affiliations.where(~is_inverted),
        ["member_id"],
        F.min("affiliation_id").alias("affiliation_id"),
    )
    findings = first_per_day.select(
        "affiliation_id", finding.alias("finding"), gap_days
    )
    return affiliations.join(findings, "affiliation_id", "left").select(
        "affiliation_id",
        "member_id",
        coalesce("finding", when(is_inverted, "inverted").otherwise("overlap")).alias(
            "finding"
        ),
        when(gap_days > 0, gap_days).alias("gap_days"),
    )


def affiliation_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check members' affiliation timelines for gaps and overlaps."""
    return audit_timelines(FeedArchive(spark, data_dir).current(feeds.AFFILIATIONS))


def _foreign_key_values(archive: FeedArchive, child: Entity) -> DataFrame:
    """Unpivot the foreign keys of the child's current rows.

    A placeholder row with `n_rows` = 0 keeps an empty table's foreign keys in the report.
    """
    foreign_keys = (
        struct(
            lit(column).alias("column_name"),
            lit(parent.name).alias("parent"),
            col(column).alias("id"),
        )
        for column, parent in child.parents.items()
    )
    placeholder = archive.spark.range(1, numPartitions=1).toDF("n_rows")
    current = archive.current(child.feed, *child.parents).withColumn("n_rows", lit(1))
    return union_all([placeholder, current]).select(
        inline(array(*foreign_keys)), "n_rows"
    )
