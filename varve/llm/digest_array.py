"""A read-only lookup table with string keys that executors memory-map instead of loading.

Rows are sorted by the 64-bit xxHash of their key, so a batch of keys can be looked up by binary
search. All workers on a machine share the mapped pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, shiftright, xxhash64
from xxhash import xxh64_intdigest

from varve.files import HadoopFileSystem
from varve.llm.arrays import RaggedArray
from varve.llm.sharing import store
from varve.session import create_scratch_folder

SPARK_HASH_SEED = 42
ROWS_PER_SHARD = 500_000
MAX_ROWS = 200_000_000
FILE_END = "\n"


@dataclass(frozen=True)
class DigestArray:
    """A sharded lookup table. Each shard is a path on a shared disk or a `SparkFiles` name."""

    shards: tuple[str, ...]
    digest_bits: int

    def find(self, keys: Sequence[str]) -> pa.Table:
        """Look up `keys` inside a task. Each matching row has its index in `keys` as `asked`."""
        hashes = np.fromiter(
            (xxh64_intdigest(key.encode(), SPARK_HASH_SEED) for key in keys), "u8"
        )
        digests = hashes.view(np.int64) >> (64 - self.digest_bits)
        shard_ids = digests % len(self.shards)
        key_array = pa.array(keys, pa.string())
        results = []
        for shard_id, location in enumerate(self.shards):
            shard = _memory_map_shard(location)
            shard_digests = shard["digest"].to_numpy()
            key_indices = np.flatnonzero(shard_ids == shard_id)
            starts = np.searchsorted(shard_digests, digests[key_indices])
            n_candidates = (
                np.searchsorted(shard_digests, digests[key_indices], side="right")
                - starts
            )
            runs = RaggedArray.of_lengths(
                np.repeat(key_indices, n_candidates), n_candidates
            )
            candidates = shard.take(runs.spread(starts) + runs.positions)
            # Compare the actual keys to rule out hash collisions.
            is_match = pc.equal(candidates["key"], key_array.take(runs.values))
            results.append(
                candidates.append_column("asked", pa.array(runs.values)).filter(
                    is_match
                )
            )
        return pa.concat_tables(results)


def build_digest_array(
    df: DataFrame, rows_per_shard: int = ROWS_PER_SHARD, digest_bits: int = 64
) -> DigestArray:
    """Write rows to shared storage in parallel as sorted Arrow shards. `key` must be unique.

    The shards must fit on every executor's disk, so more than `MAX_ROWS` rows raises `ValueError`.
    """
    spark = df.sparkSession
    df = store(df.withColumn("digest", shiftright(xxhash64("key"), 64 - digest_bits)))
    n_rows = df.count()
    if n_rows > MAX_ROWS:
        raise ValueError(f"{n_rows} rows are too many to copy to every executor")
    n_shards = n_rows // rows_per_shard + 1

    def serialise_shard(group_key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        return pa.table(
            {"number": [group_key[0].as_py()], "content": [_to_arrow_ipc_bytes(shard)]}
        )

    folder = create_scratch_folder(spark)
    fs = HadoopFileSystem(spark, folder)
    by_shard = df.groupBy(pmod("digest", n_shards))
    serialised_shards = by_shard.applyInArrow(
        serialise_shard, "number bigint, content binary"
    )
    # The text writer supports any file system and writes raw bytes followed by the line separator.
    writer = serialised_shards.withColumn(
        "content", col("content").cast("string")
    ).write
    writer.partitionBy("number").text(
        f"{folder}/sorted", compression="none", lineSep=FILE_END
    )

    empty_shard = _to_arrow_ipc_bytes(df.limit(0).toArrow()) + FILE_END.encode()
    paths = [
        fs.absolute(f"{folder}/digests-{uuid4().hex}.arrow") for _ in range(n_shards)
    ]
    for shard_id, path in enumerate(paths):
        partition_dir = f"{folder}/sorted/number={shard_id}"
        if part_files := fs.names(partition_dir):
            fs.move(f"{partition_dir}/{part_files[0]}", path)
        else:
            fs.write(path, empty_shard)
    return DigestArray(
        tuple(_distribute_shard(spark, path) for path in paths), digest_bits
    )


def _distribute_shard(spark: SparkSession, path: str) -> str:
    """Return a shard's path if on a shared disk; otherwise distribute it and return its name."""
    if path.startswith("file:"):
        return path.removeprefix("file:")
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def _memory_map_shard(location: str) -> pa.Table:
    file = pa.memory_map(location if "/" in location else SparkFiles.get(location))
    return pa.ipc.open_file(file.read_buffer(file.size() - len(FILE_END))).read_all()


def _to_arrow_ipc_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table.sort_by("digest").combine_chunks())
    return sink.getvalue().to_pybytes()
