"""Club reports: revenue, headcount, transfers and host candidates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    to_date,
)

from varve.functions.dates import month_start
from varve.functions.federation import has_status
from varve.jobs.places import LOCATION_COLUMNS, with_address_columns
from varve.model.calendar import RUN_DATE
from varve.model.feeds import (
    ADDRESSES,
    AFFILIATIONS,
    CLUBS,
    MEMBERSHIPS,
    PAYMENTS,
    SPORT_TYPES,
)
from varve.operators.joins import lookup_join
from varve.operators.ordering import with_lag
from varve.operators.periods import (
    count_by_day,
    find_covering_period,
    intersect_periods,
    merge_periods,
)
from varve.sources.archive import FeedArchive

FIRST_COUNT_DATE = date(2019, 1, 1)


def monthly_revenue(payments: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Sum paid fees by month and by the payer's club on the payment date (null if unaffiliated)."""
    daily_payments = (
        payments.where(has_status("paid"))
        .dropna(subset=["paid_at", "amount_nok"])
        .groupBy("member_id", to_date("paid_at").alias("paid_on"))
        .agg(count("*").alias("n_payments"), F.sum("amount_nok").alias("revenue_nok"))
    )
    periods = affiliations.select(
        "affiliation_id", "member_id", "club_id", "start_date", "end_date"
    )
    running_total_window = Window.partitionBy("club_id").orderBy("month_start")
    return (
        find_covering_period(
            daily_payments,
            periods,
            "member_id",
            day="paid_on",
            tie_break="affiliation_id",
        )
        .groupBy("club_id", month_start("paid_on").alias("month_start"))
        .agg(
            F.sum("n_payments").alias("n_payments"),
            F.sum("revenue_nok").alias("revenue_nok"),
        )
        .withColumn("running_nok", F.sum("revenue_nok").over(running_total_window))
    )


def club_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's monthly and cumulative membership fee revenue."""
    archive = FeedArchive(spark, data_dir)
    return monthly_revenue(archive.current(PAYMENTS), archive.current(AFFILIATIONS))


def daily_headcount(
    affiliations: DataFrame, memberships: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the affiliated members who held a membership, per club and day."""

    def clip_and_merge(periods: DataFrame, *group_columns: str) -> DataFrame:
        clipped_df = periods.dropna(subset=["member_id", "start_date"]).withColumns(
            {
                "start_date": greatest("start_date", lit(start_date)),
                "end_date": least("end_date", lit(end_date)),
            }
        )
        return merge_periods(clipped_df.where("start_date <= end_date"), group_columns)

    active_periods = intersect_periods(
        clip_and_merge(affiliations, "member_id", "club_id"),
        clip_and_merge(memberships, "member_id"),
        "member_id",
    )
    return count_by_day(active_periods, ["club_id"], "count_date", "n_members")


def club_daily_headcount(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each club's daily count of paying members up to the run date."""
    archive = FeedArchive(spark, data_dir)
    return daily_headcount(
        archive.current(AFFILIATIONS),
        archive.current(MEMBERSHIPS),
        FIRST_COUNT_DATE,
        run_date,
    )


def transfer_flows(affiliations: DataFrame) -> DataFrame:
    """Count transfers per source and destination club, both gross and net of the reverse flow."""
    destinations = affiliations.selectExpr(
        "affiliation_id", "member_id", "start_date", "club_id AS to_club_id"
    )
    order_columns = ["start_date", "affiliation_id"]
    club_columns = ("from_club_id", "to_club_id")
    pair_total = F.sum("n_transfers").over(
        Window.partitionBy(least(*club_columns), greatest(*club_columns))
    )
    return (
        with_lag(
            destinations, ["member_id"], order_columns, "to_club_id", "from_club_id"
        )
        .where("from_club_id != to_club_id")
        .groupBy(*club_columns)
        .agg(
            count("*").alias("n_transfers"),
            count_distinct("member_id").alias("n_members"),
            F.max("start_date").alias("last_transfer_on"),
        )
        .select(
            *club_columns,
            "n_transfers",
            "n_members",
            (2 * col("n_transfers") - pair_total).alias("net_transfers"),
            "last_transfer_on",
        )
    )


def club_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer counts for each pair of clubs, flagging pairs in the same county."""
    archive = FeedArchive(spark, data_dir)
    flows = transfer_flows(archive.current(AFFILIATIONS))
    clubs = with_address_columns(archive.current(CLUBS), archive.current(ADDRESSES))
    counties = clubs.select("club_id", "county_name")
    enriched_df = lookup_join(
        flows, counties.toDF("from_club_id", "from_county"), "from_club_id"
    )
    enriched_df = lookup_join(
        enriched_df, counties.toDF("to_club_id", "to_county"), "to_club_id"
    )
    return enriched_df.selectExpr(
        *flows.columns, "from_county = to_county AS same_county"
    )


def host_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clubs that offer each sport in each municipality."""
    archive = FeedArchive(spark, data_dir)
    clubs = with_address_columns(
        archive.current(CLUBS), archive.current(ADDRESSES)
    ).fillna("unknown", LOCATION_COLUMNS)
    sport_id = explode(array_distinct("sport_type_ids")).alias("sport_type_id")
    sports = archive.current(SPORT_TYPES, "sport_type_name")
    club_sports = lookup_join(
        clubs.select("club_id", *LOCATION_COLUMNS, sport_id),
        sports,
        "sport_type_id",
        how="inner",
    )
    county_key = ("sport_type_id", "county_name")
    hosts = club_sports.groupBy(
        *county_key, "municipality_name", "sport_type_name"
    ).agg(
        sort_array(collect_list("club_id")).alias("club_ids"),
        count("*").alias("n_clubs"),
    )
    county_counts = club_sports.groupBy(*county_key).agg(
        count("*").alias("n_clubs_in_county")
    )
    return lookup_join(hosts, county_counts, *county_key)
