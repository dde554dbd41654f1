"""Competition and result reports: capacity, rankings, medals, participation and seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    sequence,
    try_sum,
    year,
)

from varve.functions.dates import month_start
from varve.functions.federation import (
    has_status,
    is_upcoming,
    season_weight,
    counts_toward_capacity,
)
from varve.jobs.entries import with_counts
from varve.jobs.results import rank, results_of_starters
from varve.model import entities
from varve.model.calendar import RUN_DATE
from varve.model.entities import Entity
from varve.model.feeds import (
    COMPETITIONS,
    DROP_ORDER_COLUMNS,
    PARTICIPATION,
    RESULTS,
    SPORT_TYPES,
    WAITLIST,
)
from varve.operators.dedup import latest_per_key, top_n_per_key
from varve.operators.joins import semi_join, lookup_join
from varve.operators.shape import clean_text
from varve.session import materialize
from varve.sources.archive import FeedArchive, drop_null_keys
from varve.streaming.silver import with_hashed_keys

MEDAL_COLUMNS = ("n_gold", "n_silver", "n_bronze")
MIN_PLAUSIBLE_SECONDS = 60
FINISH_PERCENTILES = (10, 50, 90)

PERCENTILE_ACCURACY = 1000
"""Accuracy for `percentile_approx`. The relative rank error is at most 1 / accuracy."""

SKETCH_BITS = 14
"""HyperLogLog sketches use 2^14 registers, for a standard error of about 0.8%."""


def free_capacity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return upcoming competitions with free spots, and the total (null on 64-bit overflow)."""
    archive = FeedArchive(spark, data_dir)
    upcoming_df = archive.current(COMPETITIONS).where(is_upcoming(run_date))
    entry_counts = with_counts(
        upcoming_df.select("competition_id", "capacity"),
        n_active=archive.current(PARTICIPATION).where(counts_toward_capacity()),
        n_waiting=archive.current(WAITLIST).where(has_status("waiting")),
    )
    available_df = materialize(
        entry_counts.where("capacity > n_active").selectExpr(
            "*", "capacity - n_active AS free_spots"
        )
    )
    return available_df.withColumn(
        "total_free", available_df.select(try_sum("free_spots")).scalar()
    )


def rank_results(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank the results of each ended competition by time or score, depending on the sport."""
    archive = FeedArchive(spark, data_dir)
    results = results_of_starters(
        archive.current(RESULTS, "participation_id", "score", "time_seconds"),
        archive.current(PARTICIPATION),
        archive.current(COMPETITIONS).where(col("end_date") < run_date),
        archive.current(SPORT_TYPES),
    )
    output_columns = [
        "result_id",
        "competition_id",
        "member_id",
        "score",
        "time_seconds",
    ]
    ranked_df = rank(
        results.select(*output_columns, "finishing_order", "end_date"), run_date
    )
    return ranked_df.select(*output_columns, "position", "is_official")


def medal_table(results: DataFrame) -> DataFrame:
    """Count medals and rank clubs per sport and year. Tied clubs share the same `standing`."""
    finishers = results.dropna(subset="finishing_order")
    podiums = top_n_per_key(
        finishers,
        ["competition_id"],
        ["finishing_order", "result_id"],
        len(MEDAL_COLUMNS),
        "place",
    )
    season_key = ("sport_type_id", "season_year")
    medals = (
        podiums.dropna(subset="club_id")
        .withColumn("season_year", year("end_date"))
        .groupBy(*season_key, "club_id")
        .agg(
            *(
                count_if(col("place") == place).alias(name)
                for place, name in enumerate(MEDAL_COLUMNS, 1)
            )
        )
    )
    # Rank distinct medal count combinations: a season has few, regardless of the number of clubs.
    rank_window = Window.partitionBy(*season_key).orderBy(*map(desc, MEDAL_COLUMNS))
    standing = F.sum("count").over(rank_window) - col("count") + 1
    standings = (
        medals.groupBy(*season_key, *MEDAL_COLUMNS)
        .count()
        .withColumn("standing", standing.cast("int"))
    )
    return lookup_join(medals, standings, *season_key, *MEDAL_COLUMNS).select(
        *medals.columns, "standing"
    )


def club_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clubs per sport and year by medals won in completed competitions."""
    archive = FeedArchive(spark, data_dir)
    sports = archive.current(SPORT_TYPES)
    completed_df = archive.current(COMPETITIONS).where(has_status("completed"))
    results = results_of_starters(
        archive.current(RESULTS),
        archive.current(PARTICIPATION),
        semi_join(completed_df.dropna(subset="end_date"), sports, "sport_type_id"),
        sports,
    )
    return medal_table(results)


def surrogate_key_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to its member, club, competition and sport on hashed surrogate keys only."""
    archive = FeedArchive(spark, data_dir)

    def load_dimension(entity: Entity, key_alias: str, *columns: str) -> DataFrame:
        """Return the latest row per surrogate key, so joins on that key need no extra shuffle."""
        keyed_df = with_hashed_keys(
            drop_null_keys(archive.rows(entity.feed), entity.feed), entity
        )
        latest_df = latest_per_key(keyed_df, [entity.surrogate_key], DROP_ORDER_COLUMNS)
        return clean_text(
            latest_df.selectExpr(f"{entity.surrogate_key} AS {key_alias}", *columns)
        )

    id_columns = ("member_id", "club_id", "competition_id")
    entries = load_dimension(
        entities.ENTRY,
        "RES_PART_Rk",
        *id_columns,
        *entities.ENTRY.foreign_keys.values(),
    )
    members = load_dimension(entities.MEMBER, "PART_MEM_Rk", "last_name")
    clubs = load_dimension(entities.CLUB, "PART_CLB_Rk", "club_name")
    sports = load_dimension(entities.SPORT_TYPE, "COMP_SPTP_Rk", "sport_type_name")
    competitions = load_dimension(
        entities.COMPETITION, "PART_COMP_Rk", "name", "start_date", "COMP_SPTP_Rk"
    )

    joined_df = load_dimension(
        entities.RESULT, "RES_Rk", "result_id", "score", "time_seconds", "RES_PART_Rk"
    )
    joined_df = lookup_join(joined_df, entries, "RES_PART_Rk", hot=False)
    joined_df = lookup_join(joined_df, members, "PART_MEM_Rk", hot=False)
    joined_df = lookup_join(joined_df, clubs, "PART_CLB_Rk")
    joined_df = lookup_join(
        joined_df, competitions.join(sports, "COMP_SPTP_Rk", "left"), "PART_COMP_Rk"
    )
    return joined_df.selectExpr(
        "result_id",
        "score",
        "time_seconds",
        "member_id",
        "last_name",
        "club_id",
        "club_name",
        "competition_id",
        "name AS competition_name",
        "start_date",
        "sport_type_name",
    )


def approx_distinct_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct participants by sport and month, with subtotals and a grand total.

    Entries are scanned once to build a HyperLogLog sketch per sport and month. Totals are computed
    by merging those sketches.
    """
    archive = FeedArchive(spark, data_dir)
    competitions = archive.current(COMPETITIONS).select(
        "competition_id",
        "sport_type_id",
        month_start("start_date").alias("month_start"),
    )
    entries = archive.current(PARTICIPATION).where(counts_toward_capacity())
    return (
        lookup_join(entries, competitions.dropna(), "competition_id", how="inner")
        .groupBy("sport_type_id", "month_start")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("member_id", SKETCH_BITS).alias("members"),
        )
        .cube("sport_type_id", "month_start")
        .agg(
            F.sum("n").alias("n_entries"),
            hll_sketch_estimate(hll_union_agg("members")).alias("approx_members"),
        )
    )


def approx_finish_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each competition's finish time percentiles using mergeable quantile summaries."""
    archive = FeedArchive(spark, data_dir)
    finish_times = archive.current(RESULTS).where(
        col("time_seconds") >= MIN_PLAUSIBLE_SECONDS
    )
    entries = archive.current(PARTICIPATION, "competition_id")
    quantiles = [percentile / 100 for percentile in FINISH_PERCENTILES]
    estimates = percentile_approx("time_seconds", quantiles, PERCENTILE_ACCURACY)
    return (
        lookup_join(finish_times, entries, "participation_id", how="inner", hot=False)
        .groupBy("competition_id")
        .agg(
            count("*").alias("n_finishers"),
            *(
                estimates[i].alias(f"p{p}_seconds")
                for i, p in enumerate(FINISH_PERCENTILES)
            ),
        )
    )


def sport_season_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sport's expected share and actual competition count per calendar month."""
    archive = FeedArchive(spark, data_dir)
    competition_counts = (
        archive.current(COMPETITIONS)
        .groupBy("sport_type_id", month("start_date").alias("month_no"))
        .agg(count("*").alias("n_competitions"))
    )
    monthly_total_weight = F.sum("weight").over(Window.partitionBy("month_no"))
    return (
        archive.current(SPORT_TYPES)
        .withColumn("month_no", explode(sequence(lit(1), lit(12))))
        .select(
            "sport_type_id", "month_no", season_weight(col("month_no")).alias("weight")
        )
        .withColumn("expected_share", col("weight") / monthly_total_weight)
        .join(competition_counts, ["sport_type_id", "month_no"], "left")
        .fillna(0, ["n_competitions"])
    )
