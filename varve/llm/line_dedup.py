"""Deduplicate boilerplate lines repeated across many documents, such as menus, footers and licences.

Lines are compared by hash. Occurrences are range-partitioned and sorted by hash, document and
position, so a sequential scan sees the occurrence to keep first. A very frequent line simply spans
multiple partitions. The result for each document is a bitmap with one bit per line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    col,
    collect_set,
    count_distinct,
    desc,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from varve.llm.arrays import run_start_mask
from varve.llm.documents import select_texts, sanitise_text, with_decisions
from varve.llm.sharing import store
from varve.llm.text import WHITESPACE
from varve.operators.joins import lookup_join

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

LINE_HASH_COLUMNS = ("high", "low")
LINE_COLUMNS = ("doc_id", "text_hash", "n_lines", "position")
MIN_DOC_ID = -(2**63)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Mark the lines to keep. Returns one row per `doc_id` and `text_hash` with dropped lines:

        n_dropped: the number of lines dropped.
        keep: one bit per line, set if it is kept, packed most significant bit first and deflated.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; keys are compared by a 128-bit hash. If a key has at least `min_length` code points
    and occurs in at least `min_documents` documents, its lines are dropped from all of them except
    the one with the highest id. Rows that share an id count as one document. Rows with a null id
    also count as one document, which sorts lowest. Texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    sort_keys = [*LINE_HASH_COLUMNS, desc("doc_id")]
    # Materialise first, because range partitioning makes an extra pass to sample the boundaries.
    occurrences = store(_extract_line_occurrences(docs, min_length))
    sorted_occurrences = occurrences.repartitionByRange(
        *sort_keys
    ).sortWithinPartitions(*sort_keys, "position")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_scan_batch(batch, min_documents) for batch in batches if len(batch))

    scanned = store(
        sorted_occurrences.mapInArrow(
            scan_partition, f"{occurrences.schema.toDDL()}, certain boolean"
        )
    )
    boundary_duplicates = _resolve_batch_boundaries(
        scanned.where("NOT certain"), min_documents
    )
    duplicates = (
        scanned.where("certain").select(*LINE_COLUMNS).unionByName(boundary_duplicates)
    )
    positions_by_doc = duplicates.groupBy("doc_id", "text_hash", "n_lines").agg(
        collect_set("position").alias("positions")
    )
    return positions_by_doc.select(
        "doc_id",
        "text_hash",
        size("positions").cast("bigint").alias("n_dropped"),
        arrow_udf(_pack_bitmaps, "binary")("n_lines", "positions").alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row of `docs` as a `row` struct, with `n_lines`, `n_dropped` and `kept_text`.

    A null or empty text counts as one empty line. If every line is dropped, `kept_text` is empty.
    """
    text = sanitise_text("row.text")
    return with_decisions(docs, bitmaps).select(
        "row",
        size(_split_lines(text)).cast("bigint").alias("n_lines"),
        zeroifnull("n_dropped").alias("n_dropped"),
        arrow_udf(_filter_lines, "string")(text, "keep").alias("kept_text"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the duplicate lines found by `build_keep_bitmaps` from `text`.

    All rows and columns are preserved. Texts with no dropped lines, including nulls, are unchanged.
    """
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_length, min_documents)
    )
    text = when(col("n_dropped") > 0, col("kept_text")).otherwise(col("row.text"))
    return deduplicated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _extract_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    with_lines = select_texts(docs).withColumn("lines", _split_lines("text"))
    with_line_counts = with_lines.select(
        "doc_id", "text_hash", "lines", size("lines").alias("n_lines")
    )
    lines = with_line_counts.select(
        "*", posexplode_outer("lines").alias("position", "line")
    )
    stripped = btrim("line", lit(WHITESPACE))
    key = translate(stripped, ascii_uppercase, ascii_lowercase)
    hashes = (xxhash64(lit(name), key).alias(name) for name in LINE_HASH_COLUMNS)
    return lines.where(F.length(stripped) >= min_length).select(*hashes, *LINE_COLUMNS)


def _scan_batch(batch: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    """Return a sorted batch's confirmed duplicates (`certain`) and unresolved boundary occurrences.

    The first and last keys may span other batches. `_resolve_batch_boundaries` only needs their
    first `min_documents` documents in this batch; the line is always dropped from any later ones.
    """
    key_columns = [batch[name].to_numpy() for name in LINE_HASH_COLUMNS]
    key_starts = run_start_mask(*key_columns)
    doc_starts = run_start_mask(
        *key_columns, batch["doc_id"].fill_null(MIN_DOC_ID).to_numpy()
    )
    key_idx = np.cumsum(key_starts) - 1
    doc_idx = np.cumsum(doc_starts)
    doc_rank = doc_idx - doc_idx[key_starts][key_idx]
    is_repeated = np.bincount(key_idx[doc_starts])[key_idx] >= min_documents

    is_boundary_key = (key_idx == 0) | (key_idx == key_idx[-1])
    should_drop = np.where(
        is_boundary_key, doc_rank >= min_documents, is_repeated & (doc_rank > 0)
    )
    return batch.append_column("certain", pa.array(should_drop)).filter(
        should_drop | is_boundary_key
    )


def _resolve_batch_boundaries(unresolved: DataFrame, min_documents: int) -> DataFrame:
    """Return the occurrences at batch boundaries that should be dropped."""
    key_stats = unresolved.groupBy(*LINE_HASH_COLUMNS).agg(
        count_distinct(struct("doc_id")).alias("n_documents"),
        F.max("doc_id").alias("keeper"),
    )
    repeated_keys = key_stats.where(col("n_documents") >= min_documents)
    repeated_lines = lookup_join(
        unresolved, repeated_keys, *LINE_HASH_COLUMNS, how="inner"
    )
    return repeated_lines.where("NOT doc_id <=> keeper").select(*LINE_COLUMNS)


def _pack_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    def pack_bitmap(length: int, positions: list[int]) -> bytes:
        keep_mask = np.ones(length, bool)
        keep_mask[positions] = False
        return zlib.compress(np.packbits(keep_mask).tobytes(), wbits=-zlib.MAX_WBITS)

    return pa.array(
        map(pack_bitmap, n_lines.to_pylist(), dropped.to_pylist()), pa.binary()
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: pa.StringScalar, bitmap: bytes | None) -> str:
        if bitmap is None:
            return text.as_py()
        packed = np.frombuffer(zlib.decompress(bitmap, wbits=-zlib.MAX_WBITS), np.uint8)
        return "\n".join(compress(text.as_py().split("\n"), np.unpackbits(packed)))

    return pa.array(map(apply_bitmap, texts, bitmaps.to_pylist()), pa.string())
