"""Score texts with a neural language model trained on the corpus itself.

The most frequent ("named") tokens have dedicated embeddings. The rest are hashed into buckets, each
with its own context and target embeddings. A bucket's probability is divided among its tokens by
count. Every token in the corpus is therefore counted and has its own probability, and the
probabilities given any context sum to 1, with one share reserved for unseen tokens.

The token count table grows with the corpus. Only a bounded number of the highest counts are
broadcast, which covers most of any text; the remaining tokens are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    floor,
    inline,
    log10,
    monotonically_increasing_id,
    pmod,
    rint,
    xxhash64,
    zeroifnull,
)

from varve.functions.draws import DEFAULT_SEED
from varve.llm.arrays import RaggedArray, matrix_to_arrow_lists, arrow_lists_to_matrix
from varve.llm.documents import select_texts
from varve.llm.log_bilinear import LogBilinear
from varve.llm.normalisers import pack_contexts, sum_log_normalisers
from varve.llm.sharing import broadcast, store
from varve.llm.text import split_batches, hash_words, encode_utf8
from varve.operators.joins import lookup_join

EOS_TOKEN = 0
CHUNK_BYTES = 1 << 22
# Part of the scoring work is done once per distinct token in a chunk.
SCORING_CHUNK_BYTES = 10 << 20
MIN_SQUARED_GRADIENTS = 1e-3
# Weighted deltas are summed in fixed point so that the result does not depend on row order.
STEPS_PER_UNIT = 1 << 10
# A replica's deltas for this many rows of the parameter table are shuffled as one record.
ROWS_PER_BLOCK = 256


@dataclass(frozen=True)
class ModelSize:
    """Model size and training hyperparameters.

    named_tokens: the number of tokens with dedicated embeddings.
    context, width: the context length in tokens, and the embedding dimension.
    n_averagings: the number of sequential training rounds, each on one shard of the texts. Each
        task trains a replica on its partition of the shard, and the replicas are averaged.
    held_tokens: the number of token counts to broadcast. Affects the plan, but not the scores.
    buckets: the number of hash buckets for tokens without dedicated embeddings.
    """

    named_tokens: int = 2048
    context: int = 2
    width: int = 16
    n_averagings: int = 3
    held_tokens: int = 500_000
    buckets: int = 1 << 15


DEFAULT_SIZE = ModelSize()


@dataclass(frozen=True)
class CommonTokens:
    """Hashes and counts of the most frequent tokens. The first `n_named` have dedicated embeddings.

    `by_bucket` holds the token ids for all other tokens, indexed by hash modulo the bucket count.
    """

    hashes: pd.Index
    counts: np.ndarray
    n_named: int
    by_bucket: np.ndarray

    def examples(
        self, tokens: RaggedArray, indices: RaggedArray, context: int
    ) -> np.ndarray:
        """Build a (context, target) row per token, given its vocabulary index or -1 if absent.

        The end-of-sequence (EOS) token, at index 0, also pads the start of each text.
        """
        is_named = (indices.values >= 0) & (indices.values < self.n_named)
        hashed_ids = self.by_bucket[tokens.values % len(self.by_bucket)]
        token_ids = RaggedArray(
            np.where(is_named, indices.values, hashed_ids).astype(np.int32),
            indices.offsets,
        )
        windows = sliding_window_view(
            token_ids.padded(before=context).values, context + 1
        )
        return windows[np.arange(len(token_ids.values)) + context * token_ids.rows]

    def places(self, tokens: RaggedArray) -> RaggedArray:
        return RaggedArray(self.hashes.get_indexer(tokens.values), tokens.offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` holds each training `token`, as a 64-bit hash, and its `count`.

    A text is tokenised by splitting on ASCII whitespace, lowercasing A-Z and appending EOS. A null
    text is treated as empty, so it contains only EOS. Texts are not truncated and other columns are
    ignored. A model trained on empty input treats every token as unseen, but can still score.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    common: Broadcast
    network: LogBilinear

    @classmethod
    def train(
        cls, docs: DataFrame, size: ModelSize = DEFAULT_SIZE, seed: int = DEFAULT_SEED
    ) -> LanguageModel:
        """Train on every token of every row, including duplicate rows.

        Token counts are exact. The network weights depend slightly on the input partitioning.
        """
        texts = select_texts(docs)
        counts = store(_count_tokens(texts))
        # Safe to collect: there are at most sqrt(2 * n_tokens) distinct counts.
        histogram = counts.groupBy("count").agg(F.count("*")).collect()
        n_tokens = sum(count * n for count, n in histogram)
        n_distinct = sum(n for _, n in histogram)
        vocab, bucket_weights = _build_vocabulary(counts, histogram, size)
        broadcast_vocab = broadcast(docs.sparkSession, vocab)

        class_weights = _class_weights(vocab, n_tokens + n_distinct + 1)
        network = LogBilinear.untrained(
            class_weights, size.context, size.width, seed, bucket_weights
        )
        for round_idx in range(size.n_averagings):
            shard = texts.where(
                pmod(xxhash64("doc_id"), size.n_averagings) == round_idx
            )
            network = _train_and_average(
                shard, network, broadcast_vocab, [seed, round_idx]
            )
        return cls(counts, n_tokens, n_distinct, broadcast_vocab, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row, including duplicates and null ids. Returns `doc_id`, `text_hash`, and:

        n_tokens, n_known: the number of tokens, and how many of them were seen in training.
        base_score: the log10 probability under a unigram model with add-one smoothing.
        score: the log10 probability under the full model.
        """
        with_row_ids = self._score_common(docs).withColumn(
            "row", monotonically_increasing_id()
        )
        scored = store(with_row_ids, small_batches=False)
        normalisers = store(sum_log_normalisers(scored, self.network))
        rare_tokens = inline(arrays_zip("uncommon", "lifts")).alias("token", "lift")
        rare_counts = lookup_join(
            scored.select("row", rare_tokens), self.counts, "token", how="inner"
        )
        rare_totals = rare_counts.groupBy("row").agg(
            F.count("*").alias("n_rest"),
            _exact_sum(log10(col("count") + 1)).alias("rest"),
            _exact_sum(col("lift")).alias("lift"),
        )
        rare_log_counts = zeroifnull("rest")
        log_total = math.log10(self._smoothed_total)
        with_normalisers = scored.drop("uncommon", "lifts", "contexts").join(
            normalisers, "row"
        )
        normalised_score = col("score") - col("normalisers")
        return with_normalisers.join(rare_totals, "row", "left").select(
            "doc_id",
            "text_hash",
            "n_tokens",
            (col("n_known") + zeroifnull("n_rest")).alias("n_known"),
            (col("log_counts") + rare_log_counts - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (normalised_score + rare_log_counts + zeroifnull("lift")).alias("score"),
        )

    @property
    def _smoothed_total(self) -> int:
        """The total token count after add-one smoothing, including one for the unseen token."""
        return self.n_tokens + self.n_distinct + 1

    def _score_common(self, docs: DataFrame) -> DataFrame:
        """Score texts, treating non-broadcast tokens as unseen and listing them in `uncommon`.

        `lifts` holds the context's contribution to each such token's score, to be added if it was
        seen in training. The score is unnormalised; `contexts` is returned to normalise it later.
        """
        broadcast_vocab = self.common
        network = self.network
        log_hashed_weight = math.log10(
            _class_weights(broadcast_vocab.value, self._smoothed_total)[-1]
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocab = broadcast_vocab.value
            for chunk in split_batches(batches, SCORING_CHUNK_BYTES):
                tokens = _tokens(chunk["text"])
                indices = vocab.places(tokens)
                examples = vocab.examples(tokens, indices, network.context)
                is_rare = indices.values < 0
                counts = np.where(is_rare, 0, vocab.counts[indices.values])
                log_counts = np.log10(counts + 1)
                lifts = RaggedArray(
                    network.log_lifts(examples) / math.log(10), tokens.offsets
                )
                in_class_scores = np.where(
                    examples[:, -1] >= vocab.n_named, log_counts - log_hashed_weight, 0
                )
                in_class_scores += np.where(is_rare, 0, lifts.values)
                scores = network.logits(examples) / math.log(10) + in_class_scores
                columns = {name: chunk[name] for name in ("doc_id", "text_hash")} | {
                    "n_tokens": tokens.lengths,
                    "n_known": tokens.total(counts > 0),
                    "log_counts": tokens.total(log_counts),
                    "score": tokens.total(scores),
                    "uncommon": tokens.where(is_rare).to_arrow(),
                    "lifts": lifts.where(is_rare).to_arrow(),
                    "contexts": pack_contexts(
                        examples[:, :-1], tokens.offsets, network
                    ),
                }
                yield pa.record_batch(columns)

        return select_texts(docs).mapInArrow(
            score_partition,
            "doc_id bigint, text_hash bigint, n_tokens bigint, n_known bigint, "
            "log_counts double, score double, uncommon array<bigint>, lifts array<double>, "
            "contexts binary",
        )


def _tokens(texts: pa.Array) -> RaggedArray:
    words = hash_words(encode_utf8(texts))
    return RaggedArray(words.values.view(np.int64), words.offsets).padded(
        after=1, fill=EOS_TOKEN
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, CHUNK_BYTES):
            tokens_and_counts = np.unique(
                _tokens(chunk["text"]).values, return_counts=True
            )
            yield pa.record_batch(list(tokens_and_counts), ["token", "count"])

    partial_counts = texts.mapInArrow(count_partition, "token bigint, count bigint")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    counts: DataFrame, histogram: list[tuple], size: ModelSize
) -> tuple[CommonTokens, np.ndarray]:
    """Select EOS, the named tokens, and all tokens above the count cutoff set by `held_tokens`.

    Also returns the weight of each non-empty bucket: the sum of its add-one smoothed token counts.
    """
    descending = sorted(histogram, reverse=True)
    cumulative = zip(descending, accumulate(n for _, n in descending))
    count_cutoff = next(
        (count for (count, _), n in cumulative if n > size.held_tokens), 0
    )
    named = counts.orderBy(col("token") != EOS_TOKEN, desc("count"), "token").limit(
        size.named_tokens
    )
    eos_only = pd.DataFrame({"token": [EOS_TOKEN], "count": 0})
    named = named.toArrow().to_pandas() if descending else eos_only
    frequent = counts.where(col("count") > count_cutoff).toArrow().to_pandas()
    vocab_counts = pd.concat([named, frequent]).drop_duplicates("token")

    bucket_totals = (
        counts.groupBy(pmod("token", size.buckets))
        .agg(F.sum(col("count") + 1))
        .toArrow()
    )
    weights = np.zeros(size.buckets, np.int64)
    weights[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    np.subtract.at(
        weights, named["token"].to_numpy() % size.buckets, named["count"].to_numpy() + 1
    )
    by_bucket = len(named) + np.where(weights > 0, np.cumsum(weights > 0), 0)
    vocab = CommonTokens(
        pd.Index(vocab_counts["token"]),
        vocab_counts["count"].to_numpy(),
        len(named),
        by_bucket,
    )
    return vocab, weights[weights > 0]


def _class_weights(vocab: CommonTokens, smoothed_total: int) -> np.ndarray:
    """Return each named token's add-one smoothed count, then the remainder of `smoothed_total`."""
    named_weights = vocab.counts[: vocab.n_named] + 1
    return np.append(named_weights, max(smoothed_total - named_weights.sum(), 1))


def _train_and_average(
    texts: DataFrame, network: LogBilinear, broadcast_vocab: Broadcast, seed: list[int]
) -> LogBilinear:
    """Train one replica per partition and average the replicas, weighted by tokens processed."""
    n_rows, width = network.table.shape

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = broadcast_vocab.value
        replica = replace(network, table=network.table.copy())
        squared_gradients = np.full_like(replica.table, MIN_SQUARED_GRADIENTS)
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        n_seen = 0
        for chunk in split_batches(batches, CHUNK_BYTES):
            tokens = _tokens(chunk["text"])
            examples = vocab.examples(tokens, vocab.places(tokens), replica.context)
            replica.learn(examples, squared_gradients, rng)
            n_seen += len(examples)
        if n_seen:
            deltas = replica.table - network.table
            # Every replica emits row 0, so its summed `n_seen` is the total token count.
            rows = np.union1d(0, np.flatnonzero(deltas.any(1)))
            blocks, lengths = np.unique(rows // ROWS_PER_BLOCK, return_counts=True)
            columns = {
                "block": blocks,
                "n_seen": np.full_like(blocks, n_seen),
                "rows": RaggedArray.of_lengths(rows, lengths).to_arrow(),
                "changes": RaggedArray.of_lengths(
                    deltas[rows].ravel(), lengths * width
                ).to_arrow(),
            }
            yield pa.record_batch(columns)

    def sum_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_seen = np.zeros(n_rows, np.int64)
        delta_sums = np.zeros((n_rows, width), np.int64)
        for batch in batches:
            columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            for _, n_seen, rows, deltas in zip(*columns):
                weighted_deltas = deltas.reshape(-1, width) * np.float64(
                    n_seen * STEPS_PER_UNIT
                )
                total_seen[rows] += n_seen
                delta_sums[rows] += weighted_deltas.astype(np.int64)
        rows = np.flatnonzero(total_seen)
        yield pa.record_batch(
            {
                "row": rows,
                "n_seen": total_seen[rows],
                "steps": matrix_to_arrow_lists(delta_sums[rows]),
            }
        )

    schema = "block bigint, n_seen bigint, rows array<bigint>, changes array<float>"
    deltas_by_block = texts.mapInArrow(train_partition, schema).repartition("block")
    totals = deltas_by_block.mapInArrow(
        sum_deltas, "row bigint, n_seen bigint, steps array<bigint>"
    )
    totals_arrow = store(totals, small_batches=False).toArrow()
    if not len(totals_arrow):
        return network
    rows = totals_arrow["row"].to_numpy()
    n_seen = totals_arrow["n_seen"].to_numpy()
    table = network.table.copy()
    table[rows] += (
        arrow_lists_to_matrix(totals_arrow["steps"], width)
        / n_seen.max()
        / STEPS_PER_UNIT
    )
    return replace(network, table=table)


def _exact_sum(column: Column) -> Column:
    """Sum in fixed point, to twelve decimal places, so the result does not depend on row order.

    The scaled integer and fractional parts are summed separately to avoid overflow on long texts.
    """
    scaled = column * 2.0**20
    fractional = rint((scaled - floor(scaled)) * 2.0**20).cast("bigint")
    return (F.sum(floor(scaled)) + F.sum(fractional) / 2.0**20) / 2.0**20
