"""Repeated aggregation passes over a dataset, each summing one vector per block of rows.

Converting rows to Arrow columns costs as much as computing their gradient, so rows are packed once
into blocks of raw doubles that NumPy reads without conversion on every pass.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from featureline.ml.batches import as_matrix, pack_doubles, unpack_doubles
from featureline.scratch import cached

# Maximum number of partial sums merged by one task or collected to the driver.
FAN_IN = 64
# Task startup overhead is roughly the cost of running this many rows through a network.
_MIN_TASK_ROWS = 8192
_PACKED_SCHEMA = "doubles binary"


@dataclass(frozen=True)
class CachedRowBlocks:
    """Cached row blocks with `width` doubles per row. Create instances with `row_passes`."""

    blocks: DataFrame
    width: int
    partitions: int

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `block_fn` to each matrix of a few thousand rows and sum the resulting vectors by tree aggregation."""
        width = self.width
        sums_df, num_partitions = (
            _sum_per_partition(
                self.blocks, lambda block: block_fn(block.reshape(-1, width))
            ),
            self.partitions,
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            sums_df = _sum_per_partition(
                sums_df.repartition(num_partitions), lambda partial_sum: partial_sum
            )
        return sum(
            (np.frombuffer(row.doubles) for row in sums_df.collect()),
            block_fn(np.empty((0, width))),
        )


def _sum_per_partition(
    df: DataFrame, map_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = map(map_fn, unpack_doubles(batches))
        if (first := next(vectors, None)) is not None:
            yield pack_doubles(sum(vectors, first))

    return df.mapInArrow(sum_batches, _PACKED_SCHEMA)


@contextmanager
def row_passes(
    df: DataFrame, columns: Sequence[Column], work_per_row: float = 1.0
) -> Iterator[CachedRowBlocks]:
    """Cache `columns` of `df` on the executors for the duration of the `with` block.

    `df` should be stored or materialized so that partitions are cheap to recompute after an executor is lost.
    It is repartitioned if the workload justifies more parallelism. `work_per_row` is measured in networks per row.
    """
    doubles_df = df.select(
        *[column.cast("double").alias(f"c{i}") for i, column in enumerate(columns)]
    )
    num_partitions = doubles_df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if num_partitions < num_cores:
        target_partitions = min(
            num_cores, math.ceil(doubles_df.count() * work_per_row / _MIN_TASK_ROWS)
        )
        if target_partitions > num_partitions:
            doubles_df = doubles_df.repartition(target_partitions)
            num_partitions = target_partitions
    blocks_df = doubles_df.mapInArrow(
        lambda batches: (pack_doubles(as_matrix(batch.columns)) for batch in batches),
        _PACKED_SCHEMA,
    )
    with cached(blocks_df):
        yield CachedRowBlocks(blocks_df, len(columns), num_partitions)
