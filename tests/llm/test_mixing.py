"""Raking satisfies all target margins, and sampling follows the calibrated probabilities."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows
from varve.llm.mixing import Margin, calibrate_sampling, sample_mixture, minhash_topic

SCHEMA = "doc_id bigint, text string, source string, lang string, topic int"


@pytest.fixture(scope="module")
def docs(spark):
    """Return a skewed corpus whose dominant source has a different language distribution."""
    rng = random.Random(1)
    rows = []
    for doc_id in range(6000):
        (source,) = rng.choices(["web", "books", None], [6, 2, 2])
        (lang,) = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])
        rows.append((doc_id, "w " * rng.randint(1, 20), source, lang, rng.randrange(3)))
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(2)
    ).cache()


def sum_tokens_by_margin(rows, margin_name, weight_col):
    totals = Counter()
    for row in rows:
        totals[row.cell[margin_name]] += row.n_tokens * row[weight_col]
    return totals


def test_all_margins_are_met(docs, caplog):
    targets = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"0": 0.2, "1": 0.3, "2": 0.5},
    }
    margins = {name: Margin(name, shares) for name, shares in targets.items()}
    rows = calibrate_sampling(docs, margins, token_share=0.3).collect()
    token_budget = 0.3 * sum(row.n_tokens for row in rows)
    for name, shares in targets.items():
        expected = {value: share * token_budget for value, share in shares.items()}
        assert sum_tokens_by_margin(rows, name, "probability") == pytest.approx(
            expected, rel=0.003
        )
        assert sum_tokens_by_margin(rows, name, "sampled") == pytest.approx(
            expected, rel=0.12
        )
    assert all(0 < row.probability <= 1 for row in rows)
    assert "not all met" not in caplog.text


def test_conflicting_margins_are_logged_and_last_margin_is_met(docs, caplog):
    margins = {
        "first": Margin("lang", {"en": 3, "de": 1}),
        "last": Margin("lang", {"en": 1, "de": 1}),
    }
    rows = calibrate_sampling(docs, margins, token_share=0.2, max_sweeps=2).collect()
    token_totals = sum_tokens_by_margin(rows, "last", "probability")
    assert token_totals["en"] == pytest.approx(token_totals["de"])
    assert "not all met after 2 sweeps" in caplog.text


def test_undersized_source_is_fully_sampled_and_unlisted_source_is_excluded(docs):
    margins = {"source": Margin("source", {"web": 1, "books": 3, "absent": 9})}
    rows = calibrate_sampling(docs, margins, token_share=0.4, tokens=lit(1)).collect()
    source_counts = Counter(row.cell.source for row in rows)
    expected = {"web": 0.1 * len(rows), "books": source_counts["books"], None: 0}
    assert sum_tokens_by_margin(rows, "source", "probability") == pytest.approx(
        expected
    )


def test_zero_exponent_balances_sources_regardless_of_partitioning(docs):
    margins = {"source": Margin("source", exponent=0)}
    sample_df = sample_mixture(docs, margins, token_share=0.3)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        sample_mixture(docs.repartition(5), margins, token_share=0.3)
    )
    assert list(
        Counter(collect_sorted_rows(sample_df, "source")).values()
    ) == pytest.approx([600] * 3, rel=0.12)
    assert_conflicting_columns_unchanged(sample_df)


def test_probabilities_are_independent_of_summation_order(docs, as_if_large, configure):
    margins = {name: Margin(name, exponent=0.6) for name in ("source", "lang")}
    margins["site"] = Margin(col("doc_id") % 97, exponent=0.3)
    results = []
    for n_partitions in ("3", "7"):
        configure({"spark.sql.shuffle.partitions": n_partitions})
        calibrated_df = calibrate_sampling(docs, margins, token_share=0.3, max_sweeps=2)
        results.append(
            {
                tuple(row)
                for row in calibrated_df.select("cell", "probability").collect()
            }
        )
    assert len(results[0] ^ results[1]) == 0


@pytest.mark.parametrize("unit", [1e-30, 1e30])
def test_weights_are_scale_invariant(docs, unit):
    margins = {"lang": Margin("lang", {"en": 3 * unit, "de": unit})}
    token_totals = sum_tokens_by_margin(
        calibrate_sampling(docs, margins, token_share=0.2).collect(),
        "lang",
        "probability",
    )
    assert (
        token_totals["en"] == pytest.approx(3 * token_totals["de"])
        and token_totals["de"] > 0
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_full_sample_includes_every_document_with_words(spark, rows):
    calibrated_df = calibrate_sampling(
        documents(spark, rows), {"topic": Margin(minhash_topic(4))}, token_share=1
    )
    actual = calibrated_df.select("row.doc_id", "n_tokens", "sampled").collect()
    word_counts = ((doc_id, len(split_words(text))) for doc_id, text in rows)
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, n, n > 0) for doc_id, n in word_counts
    )
