"""Text shingling and exact candidate filters for set similarity joins.

A set's slack is the maximum number of its shingles that can be missing from a similar set. A set
whose unshared shingles outnumber its slack therefore has no matches. Prefix filtering uses the same
bound: under a global shingle order, the prefixes (first slack + 1 shingles) of similar sets overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    size,
    sort_array,
    struct,
)

from varve.llm.arrays import RaggedArray, mix64, release_memory
from varve.llm.sharing import store
from varve.llm.text import split_batches, hash_words, encode_utf8
from varve.operators.joins import lookup_join

FINGERPRINT_COLUMNS = ("high", "low")
# Screening samples a fraction of all shingles equal to this factor times the slack-to-size ratio.
SCREENING_SLACK_FACTOR = 1.5
SHINGLES_PER_BUCKET = 1 << 20
SCREENING_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for matching texts.

    A shingle is a 64-bit hash of `words` consecutive words, with A-Z lowercased. A shorter text
    produces a single shingle, and a text without words produces none.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"a shingle needs a word, and the percent must be 1 to 100: {self}"
            )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        words = hash_words(encode_utf8(texts))
        n_windows = np.maximum(
            words.lengths - self.words + 1, np.minimum(words.lengths, 1)
        )
        windows = words.padded(after=self.words - 1).window_hashes(range(self.words))
        return windows.first(n_windows).distinct()

    def slack(self) -> Column:
        return expr(f"n_shingles * {100 - self.percent} DIV 100")


def fingerprint_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replace `text` with `n_shingles` and a 128-bit set fingerprint in `FINGERPRINT_COLUMNS`."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = similarity.shingles(chunk["text"])
            sums = (
                sets.total(hashes).view(np.int64)
                for hashes in (sets.values, mix64(sets.values))
            )
            yield pa.record_batch(
                [chunk["doc_id"], chunk["text_hash"], sets.lengths, *sums], columns
            )

    columns = ["doc_id", "text_hash", "n_shingles", *FINGERPRINT_COLUMNS]
    return texts.mapInArrow(
        compute_fingerprints, ", ".join(f"{name} bigint" for name in columns)
    )


def count_unshared_shingles(
    texts: DataFrame, n_shingles: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return `n_unshared` per `doc_id`: a lower bound on its shingles that occur in no other row.

    Shingles are sampled from a fixed hash range and compared by bucket and 32 hash bits only.
    Both can undercount but never overcount. `n_shingles` is the total across all texts.
    """
    sample_fraction = min(
        SCREENING_SLACK_FACTOR * max(100 - similarity.percent, 1) / 100, 1
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        int(sample_fraction * n_shingles / SHINGLES_PER_BUCKET), n_partitions
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, SCREENING_CHUNK_BYTES):
            sets = similarity.shingles(chunk["text"])
            sets = sets.where(sets.values >> 32 < sample_fraction * 2**32)
            sets = sets.where(_is_first_or_second_occurrence(sets.values))
            yield _group_by_bucket(
                (sets.values >> 32).view(np.int64) % n_buckets,
                shingles=sets.values.astype(np.int32),
                holders=sets.spread(chunk["doc_id"].to_numpy()),
            )

    def count_unshared(bucket: pa.Table) -> pa.Table:
        shingles, doc_ids = (
            RaggedArray.of_arrow(bucket[name]).values
            for name in ("shingles", "holders")
        )
        is_unshared = ~pd.Series(shingles).duplicated(keep=False).to_numpy()
        doc_ids, counts = np.unique(doc_ids[is_unshared], return_counts=True)
        doc_buckets = mix64(doc_ids.view(np.uint64)).view(np.int64) % n_buckets
        return pa.table(
            _group_by_bucket(
                doc_buckets, holders=doc_ids, counts=counts.astype(np.int32)
            )
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        doc_ids, counts = (
            RaggedArray.of_arrow(bucket[name]).values for name in ("holders", "counts")
        )
        totals = pd.Series(counts, dtype=np.int64).groupby(doc_ids).sum()
        release_memory()
        return pa.table({"doc_id": totals.index, "n_unshared": totals})

    return (
        texts.where(isnotnull("doc_id"))
        .mapInArrow(
            bucket_shingles, "bucket bigint, shingles array<int>, holders array<bigint>"
        )
        .groupBy("bucket")
        .applyInArrow(
            count_unshared, "bucket bigint, holders array<bigint>, counts array<int>"
        )
        .groupBy("bucket")
        .applyInArrow(sum_counts, "doc_id bigint, n_unshared bigint")
    )


def build_prefix_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shingle sets that pass the prefix filter. `texts` must be unique by `doc_id`.

    doc_id, n_shingles: the set's ID and full size.
    shared: its shingles that also occur in other sets, by ascending document frequency.
    n_prefix: number of shared shingles in its prefix, where unshared shingles come first.
    n_rivals: document frequency of the most frequent shingle in its prefix.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = similarity.shingles(chunk["text"])
            yield pa.record_batch(
                [chunk["doc_id"], sets.lengths, sets.to_arrow()], columns
            )

    columns = ["doc_id", "n_shingles", "shingles"]
    sets = store(
        texts.mapInArrow(
            extract_shingles, "doc_id bigint, n_shingles bigint, shingles array<bigint>"
        )
    )
    postings = sets.select("doc_id", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().where("count > 1")
    ranked = (
        lookup_join(postings, shared_shingles, "shingle", how="inner")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("ranked"))
    )
    n_prefix = similarity.slack() + 1 - (col("n_shingles") - size("ranked"))
    with_sizes = ranked.join(sets.drop("shingles"), "doc_id")
    candidates = with_sizes.withColumn("n_prefix", n_prefix.cast("int")).where(
        "n_prefix > 0"
    )
    return candidates.selectExpr(
        "doc_id",
        "n_shingles",
        "ranked.shingle AS shared",
        "n_prefix",
        "element_at(ranked, n_prefix).count AS n_rivals",
    )


def _group_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row of lists per `bucket`, which is cheaper to shuffle than a row each."""
    order = np.argsort(buckets, kind="stable")
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    lists = {
        name: RaggedArray.of_lengths(values[order], sizes).to_arrow()
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids} | lists)


def _is_first_or_second_occurrence(values: np.ndarray) -> np.ndarray:
    """Return a mask of each value's first two occurrences, which suffice to show it is shared."""
    duplicate_indices = np.flatnonzero(pd.Series(values).duplicated())
    mask = np.ones(len(values), bool)
    mask[duplicate_indices] = ~pd.Series(values[duplicate_indices]).duplicated()
    return mask
