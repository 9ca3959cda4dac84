"""Sort-merge range join of strings to their matching prefixes, implemented with window functions.

Strings that share a prefix form an interval in sort order, and any two such intervals are nested or disjoint.
A sweep line over the sorted strings and interval endpoints can therefore track open prefixes on a stack. The running
sum of open and close events gives the stack depth, and each level holds the last prefix opened at that depth.

The key space is range-partitioned and swept in parallel. Each interval is replicated to every partition it overlaps,
and ties between equal strings are broken by a row hash, so even a hot key is spread across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.functions.arrays import named_struct
from featureline.llm.ranges import compute_balanced_ranges

# This byte never occurs in valid UTF-8, so it sorts after any continuation of a prefix.
_MAX_KEY_SENTINEL = b"\xff"


def enclosing_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each `point` with a `stack` of the `entry` values of all prefixes matching its key, shortest first.

    `points` has columns `key` and `point`; `prefixes` has a unique `key` and an `entry`. Keys must be non-null
    strings. Both inputs are scanned several times, so they should be materialized. Neither is broadcast, and the
    per-row cost grows only with the prefix nesting depth.
    """
    key = F.col("key").cast("binary")
    points = points.select(
        _event_sort_key(key, 1, F.xxhash64("point")).alias("place"),
        F.lit(0).alias("step"),
        "point",
    )
    low = _event_sort_key(key, 0)
    high = _event_sort_key(F.concat(key, F.lit(_MAX_KEY_SENTINEL)), 0)
    intervals = prefixes.select(low.alias("low"), high.alias("high"), "entry")
    ranges = compute_balanced_ranges(
        points.select("place").union(intervals.select("low")), F.col("place")
    )

    endpoints = F.array(
        named_struct(place=F.col("low"), step=F.lit(1)),
        named_struct(place=F.col("high"), step=F.lit(-1)),
    )
    events = (
        ranges.number(
            ranges.number(intervals, "first", F.col("low")), "last", F.col("high")
        )
        .withColumn("range", F.explode(F.sequence("first", "last")))
        .select("range", "entry", F.inline(endpoints))
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        events.select(depth.alias("height")).agg(F.max("height")).first()[0] or 1
    )

    push_conditions = [
        (F.col("step") == 1) & (F.col("height") == level + 1)
        for level in range(max_depth)
    ]
    stack_entries = [
        F.last(F.when(is_push, F.col("entry")), ignorenulls=True).over(running_window)
        for is_push in push_conditions
    ]
    return (
        events.unionByName(
            ranges.number(points, "range", F.col("place")), allowMissingColumns=True
        )
        .repartitionById(ranges.count, "range")
        .withColumn("height", depth)
        .withColumn("stack", F.slice(F.array(*stack_entries), 1, F.col("height")))
        .filter(F.col("step") == 0)
        .select("point", "stack")
    )


def _event_sort_key(
    key: Column, priority: int, tiebreaker: Column | None = None
) -> Column:
    """Build an event's sort key. An interval start sorts before points whose key equals its prefix."""
    return named_struct(
        key=key,
        turn=F.lit(priority),
        tie=F.lit(0).cast("bigint") if tiebreaker is None else tiebreaker,
    )
