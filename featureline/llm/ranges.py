"""Range partitioning into roughly equal-sized ranges, to distribute ordered processing across tasks."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from featureline.operators.search import with_count_below
from featureline.operators.slicing import shuffle_partitions

MAX_RANGE_ROWS = 2_000_000

_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class RangePartitioning:
    """`count` ranges split at the ascending `cuts`. Each cut is an inclusive upper bound taken from the data."""

    cuts: Column
    count: int

    def number(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column `name` with the zero-based index of the range containing `value`."""
        return with_count_below(df, name, self.cuts, self.count - 1, value)


def compute_balanced_ranges(
    df: DataFrame, value: Column, n_ranges: int | None = None
) -> RangePartitioning:
    """Compute boundaries that split `value` into approximately `n_ranges` balanced ranges.

    Defaults to one range per shuffle partition or per `MAX_RANGE_ROWS` rows, whichever gives more ranges.
    Boundaries come from a sample of fixed size per range, which affects row placement but never results.
    They are literals in the query plan, so partitioning is deterministic across task retries.
    """
    values = df.select(value.alias("value"))
    n_rows = max(values.count(), 1)
    n_ranges = n_ranges or max(
        shuffle_partitions(df.sparkSession), math.ceil(n_rows / MAX_RANGE_ROWS)
    )
    sample = values.sample(min(1.0, n_ranges * _SAMPLES_PER_RANGE / n_rows), seed=0)
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list(F.struct("value"))).alias("sample")
    )
    size = F.size("sample")
    bounds = F.filter(
        "sample",
        lambda _, index: ((index + 1) % F.ceil(size / n_ranges) == 0)
        & (index + 1 < size),
    )
    bounds_json, n_bounds = sorted_sample.select(
        F.to_json(bounds), F.size(bounds)
    ).first()
    return RangePartitioning(
        F.from_json(F.lit(bounds_json), ArrayType(values.schema))["value"], n_bounds + 1
    )
