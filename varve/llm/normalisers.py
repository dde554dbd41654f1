"""Compute softmax normalisers for all contexts in a corpus, the dominant cost of scoring it.

A single partition contains nearly every token, but few of the contexts each token appears in.
Contexts are therefore shuffled into the tiles of a grid, keyed by their last token and by the
preceding tokens. Each tile has few distinct tokens, with their contexts from many texts, so
duplicates are computed once and frequent tokens occur in enough pairs to share one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.arrays import RaggedArray, release_memory, run_start_mask
from varve.llm.log_bilinear import LogBilinear
from varve.llm.text import split_batches

CONTEXTS_PER_TILE = 1 << 21
# A very frequent context skews its tile, so tiles are processed in batches of about this size.
BYTES_AT_ONCE = 1 << 24
SHUFFLE_CHUNK_BYTES = 1 << 23
# Each text gets a partial sum per tile, so a large corpus uses more grids rather than a finer one.
LONGEST_SIDE = 8


def pack_contexts(
    contexts: np.ndarray, offsets: np.ndarray, model: LogBilinear
) -> pa.Array:
    """Serialise the contexts between consecutive offsets, as Spark moves binary faster than arrays."""
    token_ids = contexts.astype(_token_id_dtype(model), order="C")
    byte_offsets = pa.array(offsets * token_ids.itemsize * model.context, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sum_log_normalisers(texts: DataFrame, model: LogBilinear) -> DataFrame:
    """Sum the log10 normalisers of each `row`'s contexts into the column `normalisers`.

    `texts` must be materialised, with a unique `row`, its `n_tokens`, and its `contexts` as
    serialised by `pack_contexts`.
    """
    n_contexts = texts.agg(F.sum("n_tokens")).first()[0] or 0
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(n_contexts / CONTEXTS_PER_TILE, n_cores)
    grid_side = min(math.ceil(math.sqrt(n_tiles)), LONGEST_SIDE)
    n_grids = max(round(n_tiles / grid_side**2), 1)

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for i, chunk in enumerate(
            split_batches(batches, SHUFFLE_CHUNK_BYTES, "contexts"), partition_id
        ):
            yield _split_by_tile(
                chunk, model, grid_side, first_tile=i % n_grids * grid_side**2
            )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _coalesce_tile_batches(batches):
            log_norms = model.log_normalisers(_unpack_contexts(tile["contexts"], model))
            lengths = RaggedArray.of_arrow(tile["lengths"])
            sums = RaggedArray.of_lengths(log_norms, lengths.values).total(
                log_norms
            ) / math.log(10)
            keys = tile.select(["chunk", "tile", "rows"])
            yield keys.append_column(
                "sums", RaggedArray(sums, lengths.offsets).to_arrow()
            )
        release_memory()

    def merge_sums(chunk: pa.Table) -> pa.Table:
        ordered = chunk.sort_by("tile")
        row_ids, sums = (
            pc.list_flatten(ordered[name]).to_numpy() for name in ("rows", "sums")
        )
        inverse, row_ids = pd.factorize(row_ids)
        return pa.table({"row": row_ids, "normalisers": np.bincount(inverse, sums)})

    key_schema = "chunk bigint, tile int, rows array<bigint>"
    packed = texts.select("row", "n_tokens", "contexts")
    assigned = packed.mapInArrow(
        assign_tiles, f"{key_schema}, lengths array<int>, contexts binary"
    )
    # Sort so that a retried task has the same batch boundaries and floating-point rounding.
    tiles = assigned.repartitionById(
        n_grids * grid_side**2, "tile"
    ).sortWithinPartitions("chunk")
    partial_sums = tiles.mapInArrow(
        compute_partial_sums, f"{key_schema}, sums array<double>"
    )
    return partial_sums.groupBy("chunk").applyInArrow(
        merge_sums, "row bigint, normalisers double"
    )


def _split_by_tile(
    texts: pa.RecordBatch, model: LogBilinear, grid_side: int, first_tile: int
) -> pa.RecordBatch:
    """Return one record per `tile`, with its `contexts`, their source `rows` and per-row `lengths`.

    The `chunk` ID is the ID of the first row in `texts`.
    """
    contexts = _unpack_contexts(texts["contexts"], model)
    far_keys = sum(contexts[:, :-1].T, np.zeros(len(contexts), contexts.dtype))
    tiles = (far_keys % grid_side * grid_side + contexts[:, -1] % grid_side).astype(
        np.uint8
    )
    order = np.argsort(tiles, kind="stable")
    tiles = tiles[order]
    row_ids = np.repeat(texts["row"].to_numpy(), texts["n_tokens"])[order]
    starts = np.flatnonzero(run_start_mask(tiles, row_ids))
    offsets = np.append(starts, len(contexts))
    unique_tiles, n_rows = np.unique(tiles[starts], return_counts=True)
    lengths = RaggedArray.of_lengths(np.diff(offsets).astype(np.int32), n_rows)
    columns = {
        "chunk": pa.repeat(texts["row"][0], len(unique_tiles)),
        "tile": first_tile + unique_tiles.astype(np.int32),
        "rows": RaggedArray(row_ids[starts], lengths.offsets).to_arrow(),
        "lengths": lengths.to_arrow(),
        "contexts": pack_contexts(
            contexts.take(order, 0), offsets[lengths.offsets], model
        ),
    }
    return pa.record_batch(columns)


def _coalesce_tile_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate a tile's batches, flushing whenever the buffer reaches `BYTES_AT_ONCE`."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BYTES_AT_ONCE:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _unpack_contexts(packed: pa.Array, model: LogBilinear) -> np.ndarray:
    token_ids = np.frombuffer(b"".join(packed.to_pylist()), _token_id_dtype(model))
    return token_ids.reshape(-1, model.context)


def _token_id_dtype(model: LogBilinear) -> np.dtype:
    return np.min_scalar_type(len(model.noise))
