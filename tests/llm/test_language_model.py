"""Tests for language model token counts, probability normalisation and learning from context."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, ascii_lower, prose, split_words
from tests.support import assert_same_rows, collect_sorted_rows
from varve.llm.language_model import LanguageModel, ModelSize, _tokens
from varve.llm.log_bilinear import FAMILY, LogBilinear


def tokenize(text):
    return [*split_words(ascii_lower(text or "")), None]


def random_network(n_tokens):
    rng = np.random.default_rng(1)
    untrained = LogBilinear.untrained(
        rng.integers(1, 9, n_tokens), context=2, width=3, seed=1
    )
    return LogBilinear(rng.normal(0, 0.5, untrained.table.shape), untrained.noise)


def two_level_network(n_lower, stddev=0.5):
    rng = np.random.default_rng(1)
    upper_counts = rng.integers(1, 9, 3)
    lower_counts = rng.integers(1, 9, n_lower)
    untrained = LogBilinear.untrained(
        upper_counts, context=1, width=3, seed=1, lower=lower_counts
    )
    return replace(untrained, table=rng.normal(0, stddev, untrained.table.shape))


def test_base_scores_match_brute_force_for_any_held_tokens_limit(spark):
    rng = random.Random(10)
    train_rows = EDGE_CASE_ROWS + [(n, prose(rng, n)) for n in range(60)]
    rows = train_rows + [(n, prose(rng, n)) for n in range(60, 80)]
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1

    def compute_expected(text):
        token_counts = [counts[token] for token in tokenize(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((n + 1) / smoothed_total) for n in token_counts),
        )

    scores = []
    for held_tokens in (0, 300, 100_000):
        size = ModelSize(named_tokens=50, n_averagings=1, held_tokens=held_tokens)
        model = LanguageModel.train(documents(spark, train_rows), size)
        assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
        scores.append(
            collect_sorted_rows(model.score(documents(spark, rows)).drop("text_hash"))
        )
        assert_same_rows(
            (row[:-1] for row in scores[-1]),
            ((n, *compute_expected(t)) for n, t in rows),
        )
        assert_same_rows(scores[-1], scores[0])
    assert all(-math.inf < row[-1] < 0 for row in scores[0])


def test_model_learns_word_order(spark):
    rng = random.Random(10)

    def generate_cyclic_sequence(length):
        start = rng.randrange(30)
        return [f"n{(start + step) % 30}" for step in range(length)]

    train_rows = [(n, " ".join(generate_cyclic_sequence(500))) for n in range(900)]
    model = LanguageModel.train(documents(spark, train_rows))
    words = generate_cyclic_sequence(200)
    holdout_df = documents(
        spark, [(1, " ".join(words)), (2, " ".join(rng.sample(words, 200)))]
    )
    ordered, shuffled = model.score(holdout_df).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 5 * ordered.score


def test_model_learns_order_of_out_of_vocabulary_words(spark):
    words = [f"n{n % 30}" for n in range(300)]
    train_df = documents(spark, [(n, " ".join(words)) for n in range(900)])
    model = LanguageModel.train(train_df, ModelSize(named_tokens=1, held_tokens=0))
    texts = enumerate(map(" ".join, (words, random.Random(10).sample(words, 300))))
    ordered, shuffled = model.score(documents(spark, texts)).orderBy("doc_id").collect()
    assert shuffled.score < ordered.base_score < 2 * ordered.score


def test_next_token_probabilities_sum_to_one(spark):
    words = "a a a a b b b c c d e".split()
    size = ModelSize(named_tokens=3, context=1, n_averagings=0, held_tokens=3)
    model = LanguageModel.train(documents(spark, [(1, " ".join(words))]), size)
    docs = documents(spark, enumerate(["", *set(words), "unseen"]))
    eos_prob, *word_eos_probs = (
        10**score
        for _, score in collect_sorted_rows(model.score(docs), "doc_id", "score")
    )
    assert eos_prob + sum(word_eos_probs) / eos_prob == pytest.approx(1, abs=1e-5)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = LanguageModel.train(documents(spark, []))
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert model.score(documents(spark, [])).count() == 0


def test_network_is_normalised_for_every_context():
    all_examples = np.array(list(np.ndindex(7, 7, 7)))
    probabilities = np.exp(random_network(7).log_probabilities(all_examples))
    assert probabilities.reshape(49, 7).sum(1) == pytest.approx(1)


def test_noise_contrastive_gradient_matches_finite_differences():
    network = random_network(5)
    rng = np.random.default_rng(2)
    examples = rng.integers(0, 5, (6, 3))
    noise_samples = rng.integers(0, 5, (2, 4))

    def compute_objective(table):
        total = 0
        for (*context, target), noise in zip(examples, noise_samples.repeat(3, axis=0)):
            predicted = table[context, :-1].ravel() @ table[10:, :-1]
            odds = np.exp(table[5:10] @ [*predicted, 1]) / (4 * network.noise)
            total += (
                np.log(odds[target] / (1 + odds[target])) - np.log1p(odds[noise]).sum()
            )
        return total

    perturbations = 1e-6 * np.eye(network.table.size).reshape(-1, *network.table.shape)
    numerical_gradient = [
        (compute_objective(network.table + h) - compute_objective(network.table - h))
        / 2e-6
        for h in perturbations
    ]
    assert network.gradient(examples, noise_samples).ravel() == pytest.approx(
        numerical_gradient, abs=1e-5
    )


@pytest.mark.parametrize("spread", [0.5, 20])
def test_lower_level_probabilities_sum_to_parent_for_every_context(spread):
    n_lower = FAMILY + 5
    network = two_level_network(n_lower, spread)
    all_examples = np.array(list(np.ndindex(3 + n_lower, 3 + n_lower)))
    lifts = np.exp(network.log_lifts(all_examples)).reshape(3 + n_lower, -1)
    assert (lifts[:, :3] == 1).all() and lifts[:, 3:] @ network.noise[
        3:
    ] == pytest.approx(1)


def test_two_level_gradient_matches_finite_differences():
    network = two_level_network(4)
    rng = np.random.default_rng(2)
    examples = rng.integers(0, 7, (12, 2))
    upper_noise = rng.integers(0, 3, (2, 4))
    lower_noise = rng.integers(3, 7, (2, 4))

    def compute_objective(table):
        total = 0
        for n, (prev_token, next_token) in enumerate(examples):
            predicted = (table[prev_token] + (prev_token > 2) * table[2])[:-1] @ table[
                14:, :-1
            ]
            odds = np.exp(table[7:14] @ [*predicted, 1]) / (4 * network.noise)
            levels = [
                (min(next_token, 2), upper_noise[n // 6]),
                (next_token, lower_noise[n // 6]),
            ]
            for target, noise in levels[: 1 + (next_token > 2)]:
                total += (
                    np.log(odds[target] / (1 + odds[target]))
                    - np.log1p(odds[noise]).sum()
                )
        return total

    perturbations = 1e-6 * np.eye(network.table.size).reshape(-1, *network.table.shape)
    numerical_gradient = [
        (compute_objective(network.table + h) - compute_objective(network.table - h))
        / 2e-6
        for h in perturbations
    ]
    assert network.gradient(
        examples, upper_noise, lower_noise
    ).ravel() == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize(("context", "spread"), [(1, 0.5), (2, 0.5), (3, 0.5), (2, 3)])
def test_probabilities_match_reference_softmax(context, spread):
    rng = np.random.default_rng(3)
    untrained = LogBilinear.untrained(np.ones(600), context, width=3, seed=1)
    table = rng.normal(0, spread, untrained.table.shape).astype(np.float32)
    examples = rng.integers(0, 600, (2000, context + 1))
    predicted = (
        table[examples[:, :-1], :-1].reshape(2000, -1).astype(float) @ table[1200:, :-1]
    )
    logits = predicted @ table[600:1200, :-1].T + table[600:1200, -1]
    expected = logits[np.arange(2000), examples[:, -1]] - np.logaddexp.reduce(logits, 1)
    actual = replace(untrained, table=table).log_probabilities(examples)
    assert actual == pytest.approx(expected, abs=2e-5 * spread**3)


def test_exponentials_are_computed_per_token_not_per_context(monkeypatch):
    network = random_network(100)
    original_exp = np.exp
    input_sizes = []
    monkeypatch.setattr(
        np, "exp", lambda x, *out: input_sizes.append(x.size) or original_exp(x, *out)
    )
    network.log_probabilities(np.array(list(np.ndindex(100, 100, 1))))
    assert sum(input_sizes) == 2 * 100 * 100


def test_each_context_is_normalised_once_across_partitions(spark):
    n_exponentials = spark.sparkContext.accumulator(0)

    class ExpCountingArray(np.ndarray):
        def __array_wrap__(self, result, context=None, return_scalar=False):
            if context and context[0] is np.exp:
                n_exponentials.add(result.size)
            return super().__array_wrap__(result, context, return_scalar)

    text = " ".join(f"n{n}" for n in range(40))
    model = LanguageModel.train(
        documents(spark, [(1, text)]), ModelSize(n_averagings=0)
    )
    network = replace(model.network, table=model.network.table.view(ExpCountingArray))

    def count_exponentials(n_copies):
        initial_count = n_exponentials.value
        ids = spark.range(n_copies, numPartitions=n_copies)
        docs = ids.selectExpr("id AS doc_id", f"'{text}' AS text")
        assert len(replace(model, network=network).score(docs).collect()) == n_copies
        return n_exponentials.value - initial_count

    assert count_exponentials(6) == count_exponentials(1) > 0


@pytest.mark.parametrize(
    ("context", "small_tiles"), [(1, False), (2, True), (3, False)]
)
def test_distributed_normalisation_matches_local_scores(
    spark, monkeypatch, context, small_tiles
):
    rng = random.Random(10)
    rows = EDGE_CASE_ROWS + [(n, prose(rng, n)) for n in range(60)]
    docs = documents(spark, rows).repartition(3)
    model = LanguageModel.train(
        docs, ModelSize(100_000, context, width=3, n_averagings=0)
    )
    table = np.random.default_rng(3).normal(0, 1, model.network.table.shape)
    network = replace(model.network, table=table)
    vocabulary = model.common.value
    if small_tiles:
        monkeypatch.setattr(
            "varve.llm.normalisers.CONTEXTS_PER_TILE", model.n_tokens / 12
        )
        monkeypatch.setattr("varve.llm.normalisers.LONGEST_SIDE", 2)
        monkeypatch.setattr("varve.llm.normalisers.BYTES_AT_ONCE", 400)
        monkeypatch.setattr("varve.llm.sharing.SMALL_BATCH_BYTES", 200)

    def compute_expected(text):
        tokens = _tokens(pa.array([text], pa.string()))
        examples = vocabulary.examples(tokens, vocabulary.places(tokens), context)
        return float(network.log_probabilities(examples).sum()) / math.log(10)

    actual = collect_sorted_rows(
        replace(model, network=network).score(docs), "doc_id", "score"
    )
    assert_same_rows(actual, ((n, compute_expected(text)) for n, text in rows))


@pytest.mark.parametrize("factors_at_once", [50_000, 1 << 20])
def test_log_normalisers_match_logsumexp_for_frequent_and_rare_contexts(
    monkeypatch, factors_at_once
):
    monkeypatch.setattr("varve.llm.log_bilinear.FACTORS_AT_ONCE", factors_at_once)
    network = random_network(600)
    contexts = np.random.default_rng(3).zipf(1.2, (9000, 2)) % 600
    table = network.table
    predicted = table[contexts, :-1].reshape(9000, -1) @ table[1200:, :-1]
    logits = predicted @ table[600:1200, :-1].T + table[600:1200, -1]
    assert network.log_normalisers(contexts) == pytest.approx(
        np.logaddexp.reduce(logits, 1)
    )
