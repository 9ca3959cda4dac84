"""Tests for balanced range partitioning."""

from itertools import pairwise

from pyspark.sql import functions as F

from featureline.llm import ranges


def test_large_input_is_split_into_bounded_contiguous_ranges(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGE_ROWS", 1000)
    df, sort_key = spark.range(100_000), F.col("id")
    bucketed = ranges.compute_balanced_ranges(df, sort_key).number(
        df, "range", sort_key
    )
    range_stats = sorted(
        bucketed.groupBy("range")
        .agg(F.min(sort_key), F.max(sort_key), F.count("*"))
        .collect()
    )
    assert max(size for *_, size in range_stats) < 2000
    assert all(
        previous[2] + 1 == current[1] for previous, current in pairwise(range_stats)
    )
