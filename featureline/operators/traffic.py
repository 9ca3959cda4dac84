"""Traffic metrics from an access log with one row per call: timestamp `ts`, HTTP `status` and `latency_ms`."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.numeric import finite_or_null, is_finite
from featureline.functions.time import (
    ceil_to,
    epoch_micros,
    from_epoch_micros,
    to_micros,
    multiples_between,
)
from featureline.operators.running import running_sums


def has_failed() -> Column:
    """Return true unless the status is 2xx or 3xx. A null status counts as a failure."""
    return ~F.coalesce(F.col("status").between(200, 399), F.lit(False))


def _step_of_call(step: timedelta) -> Column:
    """Round a call's timestamp up to a step boundary: the first scrape that would count it."""
    return from_epoch_micros(ceil_to(epoch_micros(F.col("ts")), to_micros(step))).alias(
        "step_ts"
    )


def cumulative_counters(
    calls: DataFrame, keys: Sequence[str], step: timedelta
) -> DataFrame:
    """Compute `calls` and the cumulative `success_total` and `failure_total` per key and non-empty `step_ts`."""
    step_counts = calls.groupBy(*keys, _step_of_call(step)).agg(
        F.count("*").alias("calls"), F.count_if(has_failed()).alias("failures")
    )
    return running_sums(step_counts, keys, ["step_ts"], ["calls", "failures"]).select(
        *keys,
        "step_ts",
        "calls",
        (F.col("running_calls") - F.col("running_failures")).alias("success_total"),
        F.col("running_failures").alias("failure_total"),
    )


def cumulative_histogram(
    calls: DataFrame, keys: Sequence[str], step: timedelta, bounds: Sequence[float]
) -> DataFrame:
    """Compute the cumulative `calls_total` with latency <= `le`, per key, non-empty `step_ts` and bound `le`.

    A +Inf bucket is added, and calls without a finite latency are excluded. Buckets stay in wide format
    until the final step, so this shuffles no more rows than a single counter would.
    """
    latency = F.col("latency_ms")
    buckets = {
        f"bucket_{i}": float(bound)
        for i, bound in enumerate(sorted({*bounds, math.inf}))
    }
    step_counts = (
        calls.filter(is_finite(latency))
        .groupBy(*keys, _step_of_call(step))
        .agg(
            *[
                F.count_if(latency <= bound).alias(name)
                for name, bound in buckets.items()
            ]
        )
    )
    totals = F.map_from_arrays(
        F.lit(list(buckets.values())), F.array(*[f"running_{name}" for name in buckets])
    )
    return running_sums(step_counts, keys, ["step_ts"], list(buckets)).select(
        *keys, "step_ts", F.explode(totals).alias("le", "calls_total")
    )


def trailing_traffic(
    calls: DataFrame, keys: Sequence[str], window: timedelta, step: timedelta
) -> DataFrame:
    """Aggregate calls, failures and finite latencies per key over sliding windows (`step_ts - window`, `step_ts`]."""
    t = F.col("_t")
    latency = finite_or_null(F.col("latency_ms"))
    return (
        calls.withColumn("_t", epoch_micros(F.col("ts")))
        .withColumn(
            "step_ts",
            F.explode(
                multiples_between(t, t + (to_micros(window) - 1), to_micros(step))
            ),
        )
        .groupBy(*keys, "step_ts")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(has_failed()).alias("failures"),
            F.avg(latency).alias("mean_latency_ms"),
            F.max(latency).alias("max_latency_ms"),
        )
        .withColumn("step_ts", from_epoch_micros(F.col("step_ts")))
    )
