"""Sums keyed by 64-bit hash, aggregated by Spark into sorted arrays that workers memory-map.

Each task pre-aggregates its rows and sends one compressed block to each shard. Shards are hash ranges, so they
stay balanced regardless of key skew, and a hot key costs only one entry per block. The task that merges a shard
writes a file containing the sorted keys, the distinct rows of sums, and a row index for each key. Counts are so
repetitive that this dictionary encoding takes 9 or 10 bytes per key.

With very many shards, each block would hold only a few keys, so the shuffle runs in two stages. A block then
covers a run of adjacent shards and goes to an intermediate reducer (one per shard in the run), which merges its
input and splits the result by shard.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from featureline.llm.hash_arrays import distinct_hashes, find_hashes
from featureline.llm.tasks import to_numpy
from featureline.sources.files import join_path

# Grouping keys and the numeric columns to sum by key.
Terms = tuple[np.ndarray, Sequence[np.ndarray]]

BLOCK_SCHEMA = "shard int, block binary"

_MAX_BLOCKS_PER_CHUNK = 4096
_SHARD_METADATA_SCHEMA = "shard bigint, file string, size bigint, summary array<double>"
_BLOCK_ARROW_SCHEMA = pa.schema({"shard": pa.int32(), "block": pa.binary()})
_HEADER_BYTES = 16
# The last bits of a floating-point sum depend on summation order. Rounding removes those differences.
_DECIMALS = 9


class Sharding(NamedTuple):
    """A table's shard count (`shards`) and the number of adjacent shards covered by each block of a chunk (`run`)."""

    shards: int
    run: int

    @classmethod
    def into(cls, shards: int) -> "Sharding":
        return cls(shards, math.ceil(shards / _MAX_BLOCKS_PER_CHUNK))


class Shard(NamedTuple):
    """A dictionary-encoded shard: sorted `keys`, the distinct `rows` of sums, and a row index for each key."""

    keys: np.ndarray
    rows: np.ndarray
    row_numbers: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        nearest = find_hashes(self.keys, keys)
        sums = self.rows.take(self.row_numbers.take(nearest), axis=0)
        sums[np.flatnonzero(self.keys.take(nearest) != keys)] = 0
        return sums


@dataclass(frozen=True)
class HashTable:
    """A sharded table of `size` bytes in `folder`/`name`. `files` holds each shard's file name, or None if empty."""

    folder: str
    name: str
    files: Sequence[str | None]
    width: int
    size: int

    def distribute(self, spark: SparkSession) -> None:
        """Prepare for `look_up`. Mounted files are memory-mapped in place; others are copied once to each executor."""
        context = spark.sparkContext
        if (
            self.size
            and not self._is_mounted
            and not any(self.name in path for path in context.listFiles)
        ):
            context.addFile(join_path(self.folder, self.name), recursive=True)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return a row of sums for each key, with zeros for missing keys."""
        unique_keys, inverse = distinct_hashes(keys)
        sums = np.zeros((len(unique_keys), self.width))
        for shard, key_slice in _iter_shard_slices(unique_keys, len(self.files)):
            if self.files[shard]:
                sums[key_slice] = self._shards[shard].look_up(unique_keys[key_slice])
        return sums.take(inverse, axis=0)

    def read_shard(self, number: int) -> Shard:
        """Read a non-empty shard directly from storage."""
        fs, path = FileSystem.from_uri(
            join_path(self.folder, self.name, self.files[number])
        )
        with fs.open_input_file(path) as file:
            return _deserialize(file.read_buffer(), self.width)

    @property
    def _is_mounted(self) -> bool:
        return urlparse(self.folder).scheme == "file"

    @cached_property
    def _shards(self) -> dict[int, Shard]:
        root = (
            unquote(urlparse(self.folder).path)
            if self._is_mounted
            else SparkFiles.getRootDirectory()
        )
        shards = {}
        for shard, file in enumerate(self.files):
            if file:
                with pa.memory_map(join_path(root, self.name, file)) as mapped_file:
                    shards[shard] = _deserialize(mapped_file.read_buffer(), self.width)
        return shards


def partial_sums(terms: Terms, sharding: Sharding) -> pa.RecordBatch:
    """Sum one chunk's terms by key and return `BLOCK_SCHEMA` rows for `merge_into_table`."""
    return _to_blocks(*_sum_by_key(*terms), *sharding)


def merge_into_table(
    blocks: DataFrame,
    summarize: Callable[[np.ndarray], Sequence[float]],
    *,
    width: int,
    sharding: Sharding,
    folder: str,
) -> tuple[HashTable, np.ndarray]:
    """Aggregate the blocks from `partial_sums` into a new table under the URI `folder`.

    Also applies `summarize` to each shard's sums and returns the total across shards. Retries are safe: each task
    attempt writes to a unique file name, and the table references only the files of successful attempts.
    """
    name, (shards, run) = f"table-{uuid.uuid4().hex}", sharding

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(shards, "shard").groupBy("shard")

    def merge_and_reshard(group: pa.Table) -> pa.Table:
        return pa.table(_to_blocks(*_merge(group["block"], width), shards))

    def write_shard(group: pa.Table) -> pa.Table:
        keys, sums = _merge(group["block"], width)
        sums.round(_DECIMALS, out=sums)
        shard = group["shard"][0].as_py()
        file = f"{shard:06}-{uuid.uuid4().hex}.hashes"
        fs, path = FileSystem.from_uri(join_path(folder, name))
        fs.create_dir(path)
        with fs.open_output_stream(join_path(path, file)) as stream:
            size = stream.write(_serialize(keys.tobytes(), sums))
        summary = np.array(summarize(sums), float)
        return pa.table(
            {"shard": [shard], "file": [file], "size": [size], "summary": [summary]}
        )

    if run > 1:
        # Salt by partition ID only, so a retried task sends the same sums to the same reducer regardless of row order.
        salted_blocks = blocks.withColumn(
            "shard", F.col("shard") + F.spark_partition_id() % run
        )
        blocks = group_by_shard(salted_blocks).applyInArrow(
            merge_and_reshard, BLOCK_SCHEMA
        )
    metadata_rdd = (
        group_by_shard(blocks).applyInArrow(write_shard, _SHARD_METADATA_SCHEMA).rdd
    )
    shard_metadata = metadata_rdd.collect()
    # The shuffle files are nearly as large as the table and would otherwise remain until the next garbage collection.
    metadata_rdd.cleanShuffleDependencies(blocking=True)

    files = {row.shard: row.file for row in shard_metadata}
    size = sum(row.size for row in shard_metadata)
    table = HashTable(
        folder, name, [files.get(shard) for shard in range(shards)], width, size
    )
    return table, np.sum(
        [summarize(np.zeros((0, width))), *(row.summary for row in shard_metadata)],
        axis=0,
    )


def shard_numbers(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return each key's shard ID, splitting the hash space into `shards` equal ranges."""
    return ((keys >> 32) * shards >> 32).astype(np.int64)


def _to_blocks(
    sorted_keys: np.ndarray, sums: np.ndarray, shards: int, run: int = 1
) -> pa.RecordBatch:
    blocks = {
        shard: _compress(sorted_keys[key_slice], sums[key_slice])
        for shard, key_slice in _iter_shard_slices(sorted_keys, shards, run)
    }
    return pa.record_batch([list(blocks), list(blocks.values())], _BLOCK_ARROW_SCHEMA)


def _merge(blocks: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    keys, sums = map(
        np.concatenate,
        zip(*[_decompress(block.as_buffer(), width) for block in blocks]),
    )
    return _sum_by_key(keys, sums.T)


def _sum_by_key(
    keys: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = distinct_hashes(keys)
    sums = np.empty((len(unique_keys), len(columns)))
    for index, column in enumerate(columns):
        sums[:, index] = np.bincount(inverse, column)
    return unique_keys, sums


def _iter_shard_slices(
    sorted_keys: np.ndarray, shards: int, run: int = 1
) -> Iterator[tuple[int, slice]]:
    """Yield the first shard ID and the key slice for each group of `run` adjacent shards."""
    shard_ids = shard_numbers(sorted_keys, shards) // run * run
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist()
    return (
        (int(shard_ids[start]), slice(start, end))
        for start, end in pairwise([*starts, len(shard_ids)])
    )


def _serialize(key_bytes: bytes, sums: np.ndarray) -> bytes:
    binary_rows = pa.Array.from_buffers(
        pa.binary(sums[0].nbytes), len(sums), [None, pa.py_buffer(sums)]
    )
    encoded = binary_rows.dictionary_encode()
    row_count = len(encoded.dictionary)
    row_numbers = to_numpy(encoded.indices).astype(np.min_scalar_type(row_count))
    header = np.array([len(sums), row_count], np.uint64)
    return b"".join(
        [
            header,
            key_bytes,
            encoded.dictionary.buffers()[1][: row_count * sums[0].nbytes],
            row_numbers,
        ]
    )


def _deserialize(content: pa.Buffer | bytes, width: int) -> Shard:
    key_count, row_count = np.frombuffer(content, np.uint64, 2).tolist()
    keys = np.frombuffer(content, np.uint64, key_count, _HEADER_BYTES)
    rows = np.frombuffer(
        content, float, row_count * width, _HEADER_BYTES + keys.nbytes
    ).reshape(-1, width)
    row_numbers_offset = _HEADER_BYTES + keys.nbytes + rows.nbytes
    return Shard(
        keys,
        rows,
        np.frombuffer(
            content, np.min_scalar_type(row_count), key_count, row_numbers_offset
        ),
    )


def _compress(keys: np.ndarray, sums: np.ndarray) -> bytes:
    """Compress a shuffle block. Sorted hashes compress only when delta-encoded and split into byte planes."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    return zstandard.compress(
        _serialize(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), sums)
    )


def _decompress(block: pa.Buffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    byte_planes, rows, row_numbers = _deserialize(zstandard.decompress(block), width)
    deltas = np.ascontiguousarray(byte_planes.view(np.uint8).reshape(8, -1).T).view(
        np.uint64
    )
    return np.cumsum(deltas), rows.take(row_numbers, axis=0)
