"""Deterministic per-row random sampling from another table.

Options are indexed once. Each row draws a random index and joins on it, which avoids a cross join
with all options.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from varve.functions.draws import seeded_index, weighted_sample_key
from varve.operators.dedup import top_n_per_key
from varve.operators.joins import lookup_join, anti_join
from varve.operators.ordering import with_row_number
from varve.operators.sampling import PICK_NO
from varve.operators.shape import union_all
from varve.session import materialize

CATALOGUE_PAGE_SIZE = 1000
MAX_BROADCAST_OPTIONS = 250_000
INITIAL_PROPOSALS_PER_SLOT = 3
ACCEPTANCE_STEPS = 2**30


def sample_alternative(
    rows: DataFrame,
    options: DataFrame,
    key: str,
    option: str,
    group: str,
    same_group: Column,
    seed: int,
) -> DataFrame:
    """Add a `choice` column with a random option that differs from the row's current one.

    Where `same_group` is true, sample uniformly from the other options in the current group.
    Otherwise, sample uniformly from the other groups, then from the selected group's options.
    Rows with an unknown current option or no alternative are dropped.
    """
    indexed_options = materialize(
        with_row_number(options.select(option, group), [option], "_slot", by=[group])
    )
    group_sizes = indexed_options.groupBy(group).agg(F.max("_slot").alias("_n_slots"))
    groups = with_row_number(group_sizes, [group], "_group_no", size="_n_groups")
    current = lookup_join(
        lookup_join(rows, indexed_options, option, how="inner"),
        groups,
        group,
        how="inner",
    )

    def sample_other_index(index_col: str, count_col: str, salt: str) -> Column:
        offset = seeded_index(col(count_col) - 1, f"{seed}:{salt}", key)
        return (col(index_col) + offset) % col(count_col) + 1

    new_group = when(same_group, col("_group_no")).otherwise(
        sample_other_index("_group_no", "_n_groups", "group")
    )
    new_index = when(
        same_group, sample_other_index("_slot", "_n_slots", "slot")
    ).otherwise(seeded_index(col("_n_slots"), f"{seed}:slot", key) + 1)
    sampled = current.select(*rows.columns, "_slot", new_group.alias("_group_no"))
    sampled = lookup_join(sampled, groups, "_group_no", how="inner").withColumn(
        "_slot", new_index
    )
    choices = indexed_options.withColumnRenamed(option, "choice")
    return lookup_join(sampled, choices, group, "_slot", how="inner").select(
        *rows.columns, "choice"
    )


def sample_from_catalogue(
    rows: DataFrame,
    catalogue: DataFrame,
    key: str,
    item: str,
    weight: Column,
    n: int,
    seed: int,
) -> DataFrame:
    """Sample `n` distinct items per key from a small catalogue, by weight, numbered by `pick_no`.

    Every (key, item) pair gets a random score, so the sample is independent of item numbering.
    The catalogue is counted and packed into pages, which are broadcast if it is small enough and
    shuffled otherwise. Each task emits only the top `n` scores per key. For large catalogues, use
    `sample_from_pool`.
    """
    items = materialize(catalogue.select(item, weight.alias("_weight")))
    n_items = items.count()
    n_pages = max(1, math.ceil(n_items / CATALOGUE_PAGE_SIZE))
    pages = items.groupBy(pmod(F.hash(item), lit(n_pages)).alias("_page")).agg(
        collect_list(struct(item, "_weight")).alias("_items")
    )
    key_pages = rows.select(
        key, explode(sequence(lit(0), lit(n_pages - 1))).alias("_page")
    )
    scored = (
        lookup_join(key_pages, _apply_join_hint(pages, n_items), "_page", how="inner")
        .select(key, inline("_items"))
        .withColumn("_lot", weighted_sample_key(col("_weight"), seed, key, item))
    )
    return top_n_per_key(scored, [key], [desc("_lot"), item], n, PICK_NO).select(
        key, item, PICK_NO
    )


def sample_from_pool(
    rows: DataFrame,
    pool: DataFrame,
    key: str,
    item: str,
    places: str,
    appeal: Column,
    seed: int,
) -> DataFrame:
    """Sample distinct items for each row from a large pool, numbered by `pick_no`.

    `places` names the sample size column, and `appeal` is the acceptance probability of a
    (row, item) pair, in (0, 1]. Uses rejection sampling: each row proposes items uniformly at
    random and keeps the first ones accepted. This gives weighted sampling without replacement at
    a cost that scales with the sample size rather than the pool size. Rows with too few items
    retry with more proposals until they reach their sample size or exhaust the pool.
    """
    indexed_pool = with_row_number(pool, [item], "_slot")
    n_items = indexed_pool.count()
    pool_size = lit(n_items)
    pending = materialize(rows.withColumn(places, least(zeroifnull(places), pool_size)))
    pending = pending.where(col(places) > 0)
    proposed_index = seeded_index(pool_size, f"{seed}:propose", key, "_proposal") + 1
    acceptance_draw = seeded_index(
        lit(ACCEPTANCE_STEPS), f"{seed}:accept", key, "_proposal"
    )
    key_window = Window.partitionBy(key)
    # A few rows explode into many proposals, so use more partitions than the input size suggests.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    samples = []
    oversampling_factor = INITIAL_PROPOSALS_PER_SLOT
    while not samples or not pending.isEmpty():
        proposal_ids = explode(sequence(lit(1), col(places) * oversampling_factor))
        proposals = pending.repartition(n_partitions, key).withColumn(
            "_proposal", proposal_ids
        )
        accepted = (
            proposals.withColumn("_slot", proposed_index)
            .join(_apply_join_hint(indexed_pool, n_items), "_slot")
            .where(acceptance_draw < appeal * ACCEPTANCE_STEPS)
            .repartition(n_partitions, key)
            .groupBy(key, places, item)
            .agg(F.min("_proposal").alias("_proposal"))
            .withColumn(PICK_NO, row_number().over(key_window.orderBy("_proposal")))
            .withColumn("_n_accepted", count("*").over(key_window))
        )
        complete = accepted.where(col(places).between(col(PICK_NO), col("_n_accepted")))
        samples.append(materialize(complete.select(key, item, PICK_NO)))
        pending = materialize(anti_join(pending, samples[-1], key))
        oversampling_factor *= 4
    return union_all(samples)


def _apply_join_hint(options: DataFrame, n_options: int) -> DataFrame:
    """Hint a broadcast join if the option count is small, and a sort-merge join otherwise.

    Spark's size estimates ignore the rows added by `explode`, so without a hint it might
    broadcast the exploded side.
    """
    return options.hint("broadcast" if n_options <= MAX_BROADCAST_OPTIONS else "merge")
