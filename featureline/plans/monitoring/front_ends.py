"""Reports on the scoring service's access log. Rows that share a `call_id` are duplicates and are counted once."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.numeric import is_finite
from featureline.operators.drift import approximate_quantiles
from featureline.operators.traffic import (
    cumulative_counters,
    cumulative_histogram,
    trailing_traffic,
)
from featureline.plans.catalog import job
from featureline.plans.inputs import load, stream
from featureline.plans.monitoring.servers import STEP
from featureline.scratch import scratch_folder
from featureline.streaming.windows import IncrementalWindowAggregator

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
LATENCY_BOUNDS_MS = (5.0, 10.0, 25.0, 100.0, 500.0, 1000.0)


@job
def request_counters(
    spark: SparkSession, data_dir: str, *, step: timedelta = STEP
) -> DataFrame:
    """Compute cumulative success and failure counters per instance and route from the access log."""
    requests = load(spark, data_dir, "request_timings").drop("latency_ms").distinct()
    return cumulative_counters(requests, ["instance", "route"], step)


@job
def request_latency_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    step: timedelta = STEP,
    bounds_ms: Sequence[float] = LATENCY_BOUNDS_MS,
) -> DataFrame:
    """Compute the front ends' cumulative latency histograms per instance and route from the access log."""
    requests = load(spark, data_dir, "request_timings").drop("status").distinct()
    return cumulative_histogram(requests, ["instance", "route"], step, bounds_ms)


@job
def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per route, with a rank error of at most 0.1%."""
    requests = (
        load(spark, data_dir, "request_timings")
        .filter(is_finite(F.col("latency_ms")))
        .selectExpr("call_id", "date(ts) AS call_date", "route", "latency_ms")
        .distinct()
    )
    latencies = approximate_quantiles(
        requests, ["call_date", "route"], "latency_ms", PERCENTILES, rank_error=0.001
    )
    return latencies.selectExpr(
        "call_date", "route", "rows AS calls", *PERCENTILES, "max_value AS max_ms"
    )


@job
def stream_request_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: timedelta = timedelta(seconds=60),
    step: timedelta = STEP,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Aggregate traffic, failures and latency per instance over a sliding window, updating results for late data."""

    def aggregate_traffic(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
        return trailing_traffic(requests.distinct(), keys, window, step)

    aggregator = IncrementalWindowAggregator(
        spark,
        out_dir or scratch_folder(spark, "traffic"),
        ["instance"],
        window,
        aggregate_traffic,
    )
    requests = stream(spark, data_dir, "request_timings", files_per_batch).drop("route")
    aggregator.start(requests, interval).awaitTermination()
    return aggregator.results()
