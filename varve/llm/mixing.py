"""Sample a corpus to target token shares by source, language, topic or any other column.

Documents are aggregated into cells, one per combination of values. Iterative proportional fitting
(raking) then rescales the cell weights to each column's targets in turn, until all are met.
Only built-in DataFrame functions are used, and columns may have any cardinality.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from varve.functions.draws import DEFAULT_SEED, seeded_uniform
from varve.llm.documents import text_hash, sanitise_text
from varve.llm.sharing import store
from varve.operators.joins import lookup_join

TOLERANCE = 1e-3
MAX_SWEEPS = 20
CELLS_PER_TASK = 200_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LONG_WORD_PATTERN = r"\p{L}{7,}"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """The target token shares for the values of one column or expression.

    `weights` maps each value, cast to a string, to a relative share. The key None matches null,
    and unlisted values are not sampled. Without `weights`, shares are proportional to each value's
    token count raised to `exponent`: 1 preserves the distribution, and 0 makes it uniform.
    """

    value: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError("a weight cannot be negative")

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        cases = (
            when(value.eqNullSafe(key), float(share))
            for key, share in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))


def word_count() -> Column:
    """Count the words in `text`, as a proxy when token counts are unavailable."""
    return regexp_count(sanitise_text("text"), lit(WORD_PATTERN))


def minhash_topic(n_topics: int) -> Column:
    """Derive a coarse, zero-based topic ID for unlabelled `text` from a MinHash of its long words.

    The more long words two texts share, the more likely they are to get the same topic.
    """
    words = regexp_extract_all(sanitise_text("text"), lit(LONG_WORD_PATTERN), 0)
    min_hash = array_min(transform(words, lambda word: xxhash64(lower(word))))
    return pmod(zeroifnull(min_hash), n_topics)


def calibrate_sampling(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    token_share: float,
    tokens: Column | None = None,
    seed: int = DEFAULT_SEED,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Compute sampling probabilities. Returns each row of `docs` as the struct `row`, with:

        cell: a struct of its string value for each of the `margins`, keyed by margin name.
        n_tokens: the value of `tokens`, by default the word count; 0 if null or negative.
        probability: its sampling probability, which is constant within a cell.
        sampled: whether it is selected, based on the seed, its ID and its text.

    In expectation the sample contains `token_share` of all tokens and meets every margin to within
    `tolerance` of each target. Sampling is without replacement, so a value with too few tokens is
    included in full and misses its target. If targets conflict, the last margin is matched most
    closely, and a warning is logged if the weights do not converge within `max_sweeps`.

    Null is treated as a regular value. Rows without tokens are never sampled. Duplicate rows are
    each counted, and are sampled together or not at all. Other columns may have any names, and
    empty input produces empty output.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "give at least one margin, and a token share above 0 and at most 1"
        )
    margin_cols = (
        _to_column(margin.value).cast("string").alias(name)
        for name, margin in margins.items()
    )
    n_tokens = greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), lit(0)
    )
    rows = docs.select(
        struct("*").alias("row"),
        struct(*margin_cols).alias("cell"),
        n_tokens.alias("n_tokens"),
        text_hash().alias("text_hash"),
    )
    cells = store(
        rows.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    )
    cell_probabilities = _rake(cells, margins, token_share, tolerance, max_sweeps)
    probability = when(col("n_tokens") > 0, col("probability")).otherwise(0.0)
    is_sampled = seeded_uniform(seed, "row.doc_id", "text_hash") < probability
    return lookup_join(rows, cell_probabilities, "cell").select(
        "row",
        "cell",
        "n_tokens",
        probability.alias("probability"),
        is_sampled.alias("sampled"),
    )


def sample_mixture(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    token_share: float,
    tokens: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the rows of `docs` selected by `calibrate_sampling`, unchanged."""
    return (
        calibrate_sampling(docs, margins, token_share, tokens, seed)
        .where("sampled")
        .select("row.*")
    )


def _rake(
    cells: DataFrame,
    margins: Mapping[str, Margin],
    token_share: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Fit a `probability` per `cell`, until a sweep's relative changes are within `tolerance`."""
    n_cells, n_tokens = cells.agg(count("*"), zeroifnull(F.sum("tokens"))).first()
    # If the cells fit in a single partition, a sweep needs no shuffle.
    n_partitions = n_cells // CELLS_PER_TASK + 1
    targets = {
        name: _targets(
            cells.coalesce(n_partitions), name, margin, token_share * n_tokens
        )
        for name, margin in margins.items()
    }
    cells = cells.withColumn("weight", lit(float(token_share)))
    for _ in range(max_sweeps):
        initial = cells.coalesce(n_partitions).withColumn("change", lit(0.0))
        cells = store(
            reduce(
                lambda acc, name: _rescale_to_margin(acc, name, targets[name]),
                margins,
                initial,
            )
        )
        if cells.where(col("change") > tolerance).isEmpty():
            break
    else:
        log.warning(
            "the margins %s are not all met after %d sweeps", list(margins), max_sweeps
        )
    return cells.select("cell", _probability("weight").alias("probability"))


def _targets(
    cells: DataFrame, name: str, margin: Margin, token_budget: float
) -> DataFrame:
    """Compute the `target` token count for each `value` present in the cells."""
    totals = cells.groupBy(_value(name)).agg(F.sum("tokens").alias("tokens"))
    weight = margin.weight(col("value")[name], col("tokens"))
    weights = store(totals.select("value", weight.alias("target")))
    (max_weight,) = weights.agg(F.max("target")).first()
    relative_weight = col("target") / (max_weight or 1.0)
    (total,) = weights.agg(_deterministic_sum(relative_weight)).first()
    return weights.withColumn(
        "target", relative_weight * (token_budget / total if total else 0.0)
    )


def _rescale_to_margin(cells: DataFrame, name: str, targets: DataFrame) -> DataFrame:
    """Rescale the weights to one margin, tracking the largest relative `change` in probability."""
    old_probability = _probability("weight")
    expected_tokens = _deterministic_sum(col("tokens") * old_probability).alias(
        "expected"
    )
    expected = cells.groupBy(_value(name)).agg(expected_tokens)
    factors = expected.join(targets, "value").select(
        "value", zeroifnull(try_divide("target", "expected")).alias("factor")
    )
    weight = col("weight") * col("factor")
    change = greatest(
        "change", F.abs(try_divide(_probability(weight), old_probability) - 1)
    )
    joined = lookup_join(cells.select("*", _value(name)), factors, "value", how="inner")
    return joined.select(
        "cell", "tokens", weight.alias("weight"), change.alias("change")
    )


def _deterministic_sum(amount: Column) -> Column:
    """Sum as decimals so the result is order-independent and recomputation gives the same sample."""
    return F.sum(amount.cast("decimal(38, 20)")).cast("double")


def _value(name: str) -> Column:
    """Return a cell's value for one margin, wrapped in a struct as a null-safe join key."""
    return struct(col("cell")[name].alias(name)).alias("value")


def _probability(weight: Column | str) -> Column:
    return least(weight, lit(1.0))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
