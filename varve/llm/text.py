"""Vectorized UTF-8 encoding and word hashing of full texts, in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64, release_memory

WHITESPACE = " \t\n\v\f\r"
CHUNK_BYTES = 1 << 20


def build_translation_table(
    separators: str = WHITESPACE, fold_case: bool = False
) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    upper, lower = (ascii_uppercase, ascii_lowercase) if fold_case else ("", "")
    return bytes.maketrans(
        (upper + separators).encode(), (lower + " " * len(separators)).encode()
    )


CASE_SENSITIVE_TABLE = build_translation_table()
LOWERCASE_TABLE = build_translation_table(fold_case=True)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of at most `size` bytes of text plus one row.

    Memory freed during processing is released after the last chunk has been consumed.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(lengths, dtype=np.int64) // size
        for start, stop in pairwise(
            np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        ):
            yield batch.slice(start, stop - start)
    release_memory()


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes with a trailing newline. Nulls are treated as empty strings."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    lengths = pc.binary_length(terminated).to_numpy()
    return RaggedArray.of_lengths(
        np.frombuffer(terminated.buffers()[2], np.uint8, lengths.sum()), lengths
    )


def hash_words(texts: RaggedArray, table: bytes = LOWERCASE_TABLE) -> RaggedArray:
    """Compute a 64-bit hash of each word.

    `texts` must come from `encode_utf8`, and `table` from `build_translation_table`.
    """
    data = np.frombuffer(texts.values.tobytes().translate(table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts, stops = boundaries[0::2], boundaries[1::2]
    return RaggedArray(
        hash_spans(data, starts, stops), np.searchsorted(starts, texts.offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    byte_masks = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)

    n_blocks = np.maximum((stops - starts + 7) >> 3, 1)
    first_block = np.cumsum(n_blocks) - n_blocks
    offsets = np.repeat(starts - 8 * first_block, n_blocks) + np.arange(
        0, 8 * n_blocks.sum(), 8
    )
    n_remaining = np.repeat(stops, n_blocks) - offsets
    blocks = uint64_windows[offsets] & byte_masks[np.minimum(n_remaining, 8)]
    return np.add.reduceat(
        mix64(blocks + n_remaining.view(np.uint64) * GOLDEN_GAMMA), first_block
    )
