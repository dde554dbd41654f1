"""Ragged arrays backed by flat NumPy arrays, for vectorised processing inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def release_memory() -> None:
    """Release unused allocator memory to the operating system.

    Executors keep idle Python workers alive, and each would otherwise retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # NumPy uses the same allocator.


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and each element that differs from the previous one in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def arrow_lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix. Every list must have `width` elements."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def matrix_to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    return RaggedArray.of_lengths(
        matrix.ravel(), np.full(len(matrix), matrix.shape[1])
    ).to_arrow()


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row `i` holds `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lengths = pc.list_value_length(lists).to_numpy()
        return cls.of_lengths(pc.list_flatten(lists).to_numpy(), lengths)

    def to_arrow(self) -> pa.Array:
        """Convert to Arrow lists, reinterpreting uint64 as int64 as Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    @property
    def positions(self) -> np.ndarray:
        """The zero-based position of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of `per_row` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def total(self, per_value: np.ndarray) -> np.ndarray:
        """Sum `per_value`, which is aligned with `values`, by row. Booleans count as 0 or 1."""
        sums = np.zeros(
            len(self), np.int64 if per_value.dtype == bool else per_value.dtype
        )
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> RaggedArray:
        return self.of_lengths(self.values[mask], self.total(mask))

    def first(self, counts: np.ndarray) -> RaggedArray:
        """Return the first `counts[i]` values of each row `i`."""
        counts = np.clip(counts, 0, self.lengths)
        run_lengths = np.column_stack([counts, self.lengths - counts]).ravel()
        mask = np.repeat(np.tile([True, False], len(self)), run_lengths)
        return self.of_lengths(self.values[mask], counts)

    def padded(self, before: int = 0, after: int = 0, fill: int = 0) -> RaggedArray:
        """Pad the start and end of every row with `fill`."""
        lengths = self.lengths + before + after
        values = np.full(lengths.sum(), fill, self.values.dtype)
        shift = self.spread(np.arange(len(self)) * (before + after) + before)
        values[np.arange(len(self.values)) + shift] = self.values
        return self.of_lengths(values, lengths)

    def distinct(self) -> RaggedArray:
        """Return the distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        mask = run_start_mask(values)
        mask[self.offsets[:-1][self.lengths > 0]] = True
        return RaggedArray(values, self.offsets).where(mask)

    def window_hashes(self, steps: Iterable[int], salt: int = 0) -> RaggedArray:
        """For each position, combine the hashes at the forward offsets `steps` into one hash.

        Windows near the end of a row extend into the next row; trim them with `first`.
        """
        hashes = np.full(len(self.values), salt, np.uint64)
        for step in steps:
            shifted = self.values[step:]
            hashes *= GOLDEN_GAMMA
            hashes[: len(shifted)] += shifted
        return RaggedArray(mix64(hashes), self.offsets)
