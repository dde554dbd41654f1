"""Detect benchmark contamination in training texts, allowing for word substitutions.

A spaced seed hashes the words at the 1s of a mask and ignores those at its 0s, so it tolerates
substitutions at the ignored positions. Text seeds are joined to benchmark seeds, and each hit is
verified by comparing the surrounding words. A size-capped Bloom filter drops nearly all
non-matching seeds before the shuffle; a benchmark that saturates it only makes the join larger.

A boilerplate phrase may occur in many items and many texts, producing hot seeds that skew the
join. These are widened to full-window masks, which only true overlaps share, so no text is
compared with all of those items. Postings (occurrences of a seed in the benchmark) that match the
same words form a group. Each text is matched once per group, and a membership table maps groups
back to items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from varve.llm.arrays import (
    RaggedArray,
    matrix_to_arrow_lists,
    arrow_lists_to_matrix,
    mix64,
)
from varve.llm.bloom import BloomFilter
from varve.llm.documents import select_texts, sanitise_text
from varve.llm.sharing import broadcast, store
from varve.llm.text import (
    WHITESPACE,
    split_batches,
    hash_words,
    encode_utf8,
    build_translation_table,
)
from varve.operators.dedup import first_per_key
from varve.operators.joins import lookup_join

NORMALISED_WORD_TABLE = build_translation_table(WHITESPACE + punctuation)
NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
MAX_POSTINGS_PER_SEED = 256
MEMBERS_PER_PART = 256
POSTING_COLUMNS = ("item_id", "position")
TEXT_KEY_COLUMNS = ("doc_id", "text_hash")
# `shift` is a word's position in the text minus the position of the aligned word in the item.
SPAN_COLUMNS = ("shift", "first_word", "last_word")


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for matching `window` consecutive words with up to `substitutions` mismatches.

    The masks must be lossless: wherever the substitutions fall, some mask placement avoids them.
    """

    masks: tuple[str, ...] = ("1101111", "111010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if self.tolerated(self.window) < self.substitutions:
            raise ValueError(f"these masks would miss some overlaps: {self}")

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed in a window containing it."""
        return self.window - min(map(len, self.masks))

    def tolerated(self, length: int) -> int:
        """Return how many substitutions in `length` words always leave a seed intact.

        The result is capped at `substitutions`, and is -1 if no mask fits.
        """
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for substituted in combinations(range(length), count):
                if not any(
                    placement.isdisjoint(substituted) for placement in placements
                ):
                    return count - 1
        return self.substitutions

    def widenings(self, mask: str, length: int) -> Iterator[tuple[range, list[int]]]:
        """Yield each `length`-word window around a seed with each set of positions that is a match.

        Position 0 is `lead` words before the seed.
        """
        seed_positions = {self.lead + offset for offset in _mask_offsets(mask)}
        max_substitutions = self.tolerated(length)
        for start in range(self.lead + len(mask) - length, self.lead + 1):
            window = range(start, start + length)
            non_seed_positions = [pos for pos in window if pos not in seed_positions]
            for count in range(max_substitutions + 1):
                for ignored in combinations(non_seed_positions, count):
                    yield window, [pos for pos in window if pos not in ignored]


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


DEFAULT_SEEDS = SpacedSeeds()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    max_places: int = MAX_POSTINGS_PER_SEED,
) -> DataFrame:
    """Return one row per overlap between a text and a `benchmark` item (`item_id`, `text`):

        doc_id, text_hash, item_id: the keys of the text and the item.
        first_word, last_word: the zero-based, inclusive word span of the overlap in the text.
        item_first_word: the position in the item that aligns with `first_word`.
        n_substituted: the minimum number of substitutions in any window of the overlap.

    Words are lowercased runs of letters and digits. An item shorter than the window must match in
    full, with at most as many substitutions as the masks tolerate at its length. Items shorter
    than every mask are too short to indicate contamination and never match; nor do null or empty
    texts. Duplicate rows on either side count once, and null is treated as a regular id. Texts
    are never truncated, other columns are ignored, and the result is empty if either input is.

    Seeds with more than `max_places` postings in the benchmark are matched in groups, which
    changes the query plan but not the result. A passage shared by many texts and many items yields
    one row per pair; `summarise_overlaps` and `find_contaminated_texts` avoid that fan-out.
    """
    overlaps, grouped = _find_matches(docs, benchmark, seeds, max_places)
    if grouped:
        overlaps = overlaps.unionByName(_for_members(grouped.matches, grouped.members))
    item_first_word = (col("first_word") - col("shift")).alias("item_first_word")
    return _merge_matches(overlaps, *TEXT_KEY_COLUMNS, "item_id").select(
        *TEXT_KEY_COLUMNS,
        "item_id",
        "first_word",
        "last_word",
        item_first_word,
        "n_substituted",
    )


def find_contaminated_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    max_places: int = MAX_POSTINGS_PER_SEED,
) -> DataFrame:
    """Return the distinct `doc_id` and `text_hash` pairs that `find_overlaps` would report.

    The result can be passed to `documents.exclude_documents`.
    """
    direct_matches, grouped = _find_matches(docs, benchmark, seeds, max_places)
    text_keys = direct_matches.select(*TEXT_KEY_COLUMNS)
    return (
        text_keys.unionByName(grouped.matches.select(*TEXT_KEY_COLUMNS))
        if grouped
        else text_keys
    ).distinct()


def summarise_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    max_places: int = MAX_POSTINGS_PER_SEED,
) -> DataFrame:
    """Return metrics for each `doc_id` and `text_hash` that `find_overlaps` would report:

    n_overlaps: the number of overlaps.
    longest_overlap: the length of the longest overlap, in words.
    first_item: the lowest overlapping `item_id`.
    """
    direct_matches, grouped = _find_matches(docs, benchmark, seeds, max_places)
    if not grouped:
        return _aggregate_overlap_metrics(
            _merge_matches(direct_matches, *TEXT_KEY_COLUMNS, "item_id").select(
                *TEXT_KEY_COLUMNS, *_overlap_metrics()
            ),
            *TEXT_KEY_COLUMNS,
        )

    # Expand large groups once per distinct match pattern rather than once per text.
    is_large = col("group.size") > max_places
    texts, patterns = _deduplicate_match_patterns(grouped.matches.where(is_large))
    pattern_overlaps = store(
        _merge_matches(_for_members(patterns, grouped.members), "pattern", "item_id")
    )
    pattern_metrics = _aggregate_overlap_metrics(
        pattern_overlaps.select("pattern", *_overlap_metrics()), "pattern"
    )
    text_metrics = lookup_join(texts, pattern_metrics, "pattern").select(
        "text.*", *pattern_metrics.columns[1:]
    )

    # Each remaining overlap is either new or extends one already counted for the text's pattern.
    remaining = direct_matches.unionByName(
        _for_members(grouped.matches.where(~is_large), grouped.members)
    )
    remaining = lookup_join(
        _merge_matches(remaining, *TEXT_KEY_COLUMNS, "item_id").withColumn(
            "text", struct(*TEXT_KEY_COLUMNS)
        ),
        texts,
        "text",
    )
    remaining = remaining.withColumns(
        {name: col(name) - zeroifnull("origin") for name in SPAN_COLUMNS}
    )
    join_key = struct("pattern", "item_id", "shift").alias("key")
    remaining = lookup_join(
        remaining.select("*", join_key),
        pattern_overlaps.select(join_key, struct(*SPAN_COLUMNS).alias("counted")),
        "key",
    )
    first_word = least("first_word", "counted.first_word")
    last_word = greatest("last_word", "counted.last_word")
    remaining = remaining.withColumns(
        {"first_word": first_word, "last_word": last_word}
    )
    return _aggregate_overlap_metrics(
        remaining.select(
            *TEXT_KEY_COLUMNS, *_overlap_metrics(isnull("counted"))
        ).unionByName(text_metrics),
        *TEXT_KEY_COLUMNS,
    )


@dataclass(frozen=True)
class _GroupedMatches:
    """Text-to-group `matches` and the `members` of each `group`.

    A match applies to every member's `item_id`, at the match's `shift` minus the member's `offset`.
    """

    matches: DataFrame
    members: DataFrame


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, max_places: int
) -> tuple[DataFrame, _GroupedMatches | None]:
    """Return direct text-to-item matches, plus grouped matches if there are any hot seeds.

    The join fan-out per text seed is bounded regardless of benchmark size. Postings of a hot seed
    are grouped by their surrounding words. If too many groups remain, the seed is widened on both
    sides of the join and its postings are grouped by widened seed.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitise_text("text").alias("text")
    )
    item_seeds = store(_extract_seeds(items.distinct(), seeds))
    text_seeds = _extract_seeds(
        select_texts(docs), seeds, _broadcast_bloom_filter(item_seeds)
    ).drop("mask", "length")
    cold_postings, hot_postings = _split_hot_seeds(item_seeds, max_places)
    if hot_postings.isEmpty():
        return _verify_hits(_hits(text_seeds, item_seeds), seeds, "item_id"), None

    text_seeds = store(text_seeds)
    low_cardinality, high_cardinality = map(
        store, _split_hot_seeds(hot_postings, max_places, "length", "around")
    )
    context_groups, context_members = _group_postings(low_cardinality)
    widened_groups, widened_members = _group_postings(
        _widen_seeds(high_cardinality, seeds)
    )
    probe_seeds = lookup_join(
        text_seeds,
        high_cardinality.select("seed", "mask", "length").distinct(),
        "seed",
        how="inner",
    )
    probe_seeds = _widen_seeds(
        probe_seeds, seeds, _broadcast_bloom_filter(widened_groups)
    ).drop("length", "n_substituted")
    window_matches = (
        _hits(probe_seeds, widened_groups)
        .where("checksum = item_checksum")
        .selectExpr(
            *TEXT_KEY_COLUMNS,
            "group",
            "position - item_position AS shift",
            "position AS first_word",
            "position + length - 1 AS last_word",
            "n_substituted",
        )
    )
    matches = _verify_hits(
        _hits(text_seeds, context_groups), seeds, "group"
    ).unionByName(window_matches)
    members = context_members.unionByName(widened_members).distinct()
    grouped = _GroupedMatches(
        store(_merge_matches(matches, *TEXT_KEY_COLUMNS, "group")), store(members)
    )
    return _verify_hits(_hits(text_seeds, cold_postings), seeds, "item_id"), grouped


def _group_postings(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group postings that differ only in item and position. Return the groups and their members.

    A `group` is identified by its `size` and a 128-bit hash of its members. Member offsets are
    relative to the minimum position, so all seeds of a passage shared by the same items map to
    the same group.
    """
    key_columns = places.drop(*POSTING_COLUMNS).columns
    places = store(places.distinct())
    starts = places.groupBy(*key_columns).agg(F.min("position").alias("start"))
    offset = col("position") - col("start")
    hashes = (
        bit_xor(xxhash64(lit(n), "item_id", offset)).alias(f"hash_{n}") for n in (0, 1)
    )
    group_id = struct(F.count("*").alias("size"), *hashes).alias("group")
    groups = store(
        lookup_join(places, starts, *key_columns, how="inner")
        .groupBy(*key_columns, "start")
        .agg(group_id)
    )
    members = lookup_join(
        places, first_per_key(groups, ["group"], key_columns), *key_columns, how="inner"
    )
    return (
        groups.withColumnRenamed("start", "position"),
        members.select("group", "item_id", offset.alias("offset")),
    )


def _for_members(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each `group` into its members, salting the join to split large groups across tasks."""
    max_salt = expr(f"group.size DIV {MEMBERS_PER_PART}")
    salted_matches = matches.withColumn("part", explode(sequence(lit(0), max_salt)))
    salted_members = members.withColumn(
        "part", pmod(xxhash64("item_id", "offset"), max_salt + 1)
    )
    joined = lookup_join(
        salted_matches, salted_members, "group", "part", how="inner"
    ).drop("group", "part")
    return joined.withColumn("shift", col("shift") - col("offset")).drop("offset")


def _deduplicate_match_patterns(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `pattern` and `origin` per `text`, and each pattern's origin-relative matches."""
    by_text = matches.groupBy(struct(*TEXT_KEY_COLUMNS).alias("text")).agg(
        F.min("first_word").alias("origin"),
        sort_array(collect_list(struct("group", *SPAN_COLUMNS, "n_substituted"))).alias(
            "matches"
        ),
    )

    def subtract_origin(match: Column) -> Column:
        span = ((match[name] - col("origin")).alias(name) for name in SPAN_COLUMNS)
        return struct(
            *(match[name].alias(name) for name in ("group", "n_substituted")), *span
        )

    by_text = by_text.withColumn("matches", transform("matches", subtract_origin))
    by_text = store(by_text.withColumn("pattern", unhex(sha2(to_json("matches"), 256))))
    patterns = by_text.select("pattern", inline("matches")).distinct()
    return by_text.drop("matches"), patterns


def _merge_matches(matches: DataFrame, *by: str) -> DataFrame:
    return matches.groupBy(*by, "shift").agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.min("n_substituted").alias("n_substituted"),
    )


def _overlap_metrics(counts: Column | bool = True) -> tuple[Column, Column, Column]:
    """Return the per-overlap metric columns consumed by `_aggregate_overlap_metrics`."""
    return (
        lit(counts).cast("bigint").alias("n_overlaps"),
        (col("last_word") - col("first_word") + 1).alias("longest_overlap"),
        col("item_id").alias("first_item"),
    )


def _aggregate_overlap_metrics(metrics: DataFrame, *by: str) -> DataFrame:
    return metrics.groupBy(*by).agg(
        F.sum("n_overlaps").alias("n_overlaps"),
        F.max("longest_overlap").alias("longest_overlap"),
        F.min("first_item").alias("first_item"),
    )


def _split_hot_seeds(
    places: DataFrame, max_places: int, *by: str
) -> tuple[DataFrame, DataFrame]:
    """Split postings into those whose seed has at most `max_places` postings, and the rest.

    If `by` is given, postings with the same values in those columns count once.
    """
    countable_postings = places.select("seed", *by).distinct() if by else places
    hot_seeds = (
        countable_postings.groupBy("seed").count().where(col("count") > max_places)
    )
    return tuple(
        lookup_join(places, hot_seeds, "seed", how=how)
        for how in ("left_anti", "left_semi")
    )


def _hits(found: DataFrame, wanted: DataFrame) -> DataFrame:
    item_aliases = {name: f"item_{name}" for name in ("position", "around", "checksum")}
    return lookup_join(
        found, wanted.drop("mask").withColumnsRenamed(item_aliases), "seed", how="inner"
    )


def _broadcast_bloom_filter(wanted: DataFrame) -> Broadcast:
    return broadcast(wanted.sparkSession, BloomFilter.of(wanted, "seed"))


def _widen_seeds(
    places: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Expand each `seed` into full-window seeds that fit in the text and pass the Bloom filter.

    `position` becomes the window start, and `n_substituted` is the number of words the new seed
    ignores. `around` is replaced by a `checksum` of the compared words, used to verify hits.
    """
    passthrough_schema = places.drop(
        "seed", "position", "mask", "length", "around"
    ).schema

    def widen_subset(
        subset: pa.RecordBatch, mask: str, length: int
    ) -> Iterator[pa.RecordBatch]:
        context = arrow_lists_to_matrix(
            subset["around"], seeds.lead + seeds.window
        ).view(np.uint64)
        positions = subset["position"].to_numpy()
        for window, compared in seeds.widenings(mask, length):
            bitmask = sum(1 << (pos - window.start) for pos in (*compared, window.stop))
            salt = mix64(np.array([bitmask], np.uint64))
            hashes = reduce(
                lambda acc, pos: mix64(acc + context[:, pos]), compared, salt
            )
            indices = (
                bloom_filter.value.find(hashes)
                if bloom_filter
                else np.arange(len(hashes))
            )
            indices = indices[context[indices, window.start : window.stop].all(1)]
            if len(indices):
                columns = {
                    name: subset[name].take(indices)
                    for name in passthrough_schema.names
                } | {
                    "seed": hashes[indices].view(np.int64),
                    "checksum": context[np.ix_(indices, compared)]
                    .sum(1)
                    .view(np.int64),
                    "position": positions[indices] - seeds.lead + window.start,
                    "length": np.full(len(indices), length),
                    "n_substituted": np.full(len(indices), length - len(compared)),
                }
                yield pa.record_batch(columns)

    def widen_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask_indices = batch["mask"].to_numpy()
            lengths = batch["length"].to_numpy()
            for mask_index, length in product(
                np.unique(mask_indices), np.unique(lengths).tolist()
            ):
                if len(
                    subset := batch.filter(
                        (mask_indices == mask_index) & (lengths == length)
                    )
                ):
                    yield from widen_subset(subset, seeds.masks[mask_index], length)

    added_fields = "seed bigint, checksum bigint, position bigint, length bigint, n_substituted bigint"
    return places.mapInArrow(
        widen_partition, f"{passthrough_schema.toDDL()}, {added_fields}"
    )


def _extract_seeds(
    texts: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Explode `text` into one row per `seed` that passes the Bloom filter, with its `position`.

    `around` holds the word hashes from `lead` words before the position to one window after it,
    zero-padded outside the text. `mask` is the index of the seed's mask, and `length` is the
    window size in words, capped at the length of the text.
    """
    passthrough_schema = texts.drop("text").schema

    def extract_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = _hash_normalised_words(chunk["text"])
            for mask_index, mask in enumerate(seeds.masks):
                hashes = words.window_hashes(
                    _mask_offsets(mask), salt=mask_index
                ).values
                indices = (
                    bloom_filter.value.find(hashes)
                    if bloom_filter
                    else np.arange(len(hashes))
                )
                row_indices = np.searchsorted(words.offsets, indices, side="right") - 1
                starts = words.offsets[row_indices]
                stops = words.offsets[row_indices + 1]
                context_indices = indices[:, None] + np.arange(
                    -seeds.lead, seeds.window
                )
                in_bounds = (context_indices >= starts[:, None]) & (
                    context_indices < stops[:, None]
                )
                columns = {
                    name: chunk[name].take(row_indices)
                    for name in passthrough_schema.names
                } | {
                    "seed": hashes[indices].view(np.int64),
                    "position": indices - starts,
                    "mask": np.full(len(indices), mask_index),
                    "length": np.minimum(stops - starts, seeds.window),
                    "around": matrix_to_arrow_lists(
                        words.values.take(context_indices, mode="clip") * in_bounds
                    ),
                }
                yield pa.record_batch(columns).filter(indices + len(mask) <= stops)

    added_fields = (
        "seed bigint, position bigint, mask bigint, length bigint, around array<bigint>"
    )
    return texts.mapInArrow(
        extract_partition_seeds, f"{passthrough_schema.toDDL()}, {added_fields}"
    )


def _hash_normalised_words(texts: pa.Array) -> RaggedArray:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_SEPARATORS, " "
    )
    return hash_words(encode_utf8(normalised), NORMALISED_WORD_TABLE)


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds, target_column: str) -> DataFrame:
    """Filter seed hits to verified matches, keyed by text and `target_column` (item or group)."""
    key_schema = hits.select(*TEXT_KEY_COLUMNS, target_column).schema

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_substitutions = np.array(
            [seeds.tolerated(length) for length in range(seeds.window + 1)]
        )
        return (
            _verify_batch(batch, seeds, max_substitutions, key_schema.names)
            for batch in batches
        )

    added_fields = ", ".join(
        f"{name} bigint" for name in (*SPAN_COLUMNS, "n_substituted")
    )
    return hits.mapInArrow(verify_partition, f"{key_schema.toDDL()}, {added_fields}")


def _verify_batch(
    hits: pa.RecordBatch,
    seeds: SpacedSeeds,
    max_substitutions: np.ndarray,
    key_columns: list[str],
) -> pa.RecordBatch:
    """Return the hits with at least one matching window, and the word span those windows cover."""
    width = seeds.lead + seeds.window
    text_context, item_context = (
        arrow_lists_to_matrix(hits[name], width) for name in ("around", "item_around")
    )
    length = hits["length"].to_numpy()

    def count_by_window(flags: np.ndarray) -> np.ndarray:
        in_window = np.arange(seeds.window) < length[:, None, None]
        return (sliding_window_view(flags, seeds.window, axis=1) & in_window).sum(2)

    n_out_of_bounds = count_by_window((text_context == 0) | (item_context == 0))
    n_substituted = np.where(
        n_out_of_bounds, width, count_by_window(text_context != item_context)
    )
    matches = n_substituted <= max_substitutions[length, None]
    position = hits["position"].to_numpy()
    columns = {name: hits[name] for name in key_columns} | {
        "shift": position - hits["item_position"].to_numpy(),
        "first_word": position - seeds.lead + matches.argmax(1),
        "last_word": position - matches[:, ::-1].argmax(1) + length - 1,
        "n_substituted": n_substituted.min(1),
    }
    return pa.record_batch(columns).filter(matches.any(1))
