"""Reports on the counters scraped from the model servers."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.operators import counters
from featureline.operators.reshape import union_by_name
from featureline.operators.views import between
from featureline.plans.catalog import job
from featureline.plans.inputs import load, stream
from featureline.scratch import scratch_folder
from featureline.streaming.windows import IncrementalWindowAggregator

# Metric names exported by the model servers.
SUCCESSES = "nv_inference_request_success"
FAILURES = "nv_inference_request_failure"
QUEUE_TIME = "nv_inference_queue_duration_us"
COMPUTE_TIME = "nv_inference_compute_duration_us"
LOAD_RATIO = "nv_inference_load_ratio_bucket"

SERIES = ("metric", "instance", "le")
STEP = timedelta(seconds=15)

# Dashboard panel names by metric, and the lookback window for each panel type.
_COUNT_PANELS = {SUCCESSES: "success", FAILURES: "failure"}
_TIME_PANELS = {QUEUE_TIME: "queue_ms", COMPUTE_TIME: "compute_ms"}
_COUNT_LOOKBACK = timedelta(minutes=5)
_LOAD_WINDOW = timedelta(seconds=60)
_TIME_WINDOW = timedelta(seconds=30)


def _filter_metrics(samples: DataFrame, *metrics: str) -> DataFrame:
    return samples.filter(F.col("metric").isin(*metrics))


def _load_ratio_buckets(samples: DataFrame) -> DataFrame:
    return counters.histogram_increase(
        _filter_metrics(samples, LOAD_RATIO), SERIES, _LOAD_WINDOW, STEP
    )


def _milliseconds_per_second(samples: DataFrame, series: Sequence[str]) -> DataFrame:
    rates = counters.increase_at_steps(samples, series, _TIME_WINDOW, STEP)
    return rates.select(
        *series, "step_ts", (F.col("rate") / 1000).alias("ms_per_second")
    )


@job
def serving_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute the five dashboard panels at 15-second steps, over all history or from `start` to `end`.

    The panels show success and failure counts, fleet-wide load ratio buckets, and queue and compute time
    in milliseconds per second. Gaps are omitted rather than zero-filled.
    """

    def get_panel_name(panel_names: Mapping[str, str]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("metric") == metric, name)
                for metric, name in panel_names.items()
            ]
        )

    samples = between(
        load(spark, data_dir, "metric_samples"),
        "ts",
        start and start - _COUNT_LOOKBACK,
        end,
    )
    counts = counters.value_at_steps(
        _filter_metrics(samples, *_COUNT_PANELS), SERIES, _COUNT_LOOKBACK, STEP
    )
    rates = _milliseconds_per_second(_filter_metrics(samples, *_TIME_PANELS), SERIES)
    panels = union_by_name(
        counts.withColumn("panel", get_panel_name(_COUNT_PANELS)),
        _load_ratio_buckets(samples).withColumn("panel", F.lit("load_ratio")),
        rates.withColumn("panel", get_panel_name(_TIME_PANELS)).withColumnRenamed(
            "ms_per_second", "value"
        ),
    )
    return between(panels, "step_ts", start, end).select(
        "panel", "instance", "le", "step_ts", "value"
    )


@job
def counter_increase(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = timedelta(seconds=60),
    step: timedelta = STEP,
) -> DataFrame:
    """Compute each counter's increase and per-second rate over a sliding window, adjusted for counter resets."""
    return counters.increase_at_steps(
        load(spark, data_dir, "metric_samples"), SERIES, window, step
    )


@job
def load_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide median and 95th percentile load ratio over time from the histogram buckets."""
    buckets = _load_ratio_buckets(load(spark, data_dir, "metric_samples"))
    return counters.histogram_quantiles(buckets, ["step_ts"], {"p50": 0.5, "p95": 0.95})


@job
def server_health_ratios(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = timedelta(minutes=5),
    step: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Compute each server's failure ratio and its queue and compute time per successful request."""
    aliases = {
        SUCCESSES: "successes",
        FAILURES: "failures",
        QUEUE_TIME: "queue_us",
        COMPUTE_TIME: "compute_us",
    }
    samples = _filter_metrics(load(spark, data_dir, "metric_samples"), *aliases).filter(
        "le IS NULL"
    )
    return (
        counters.increase_at_steps(samples, ["metric", "instance"], window, step)
        .groupBy("instance", "step_ts")
        .agg(
            *[
                F.max(F.when(F.col("metric") == m, F.col("increase"))).alias(name)
                for m, name in aliases.items()
            ]
        )
        .filter("successes IS NOT NULL")
        .selectExpr(
            "instance",
            "step_ts",
            "successes",
            "failures",
            "try_divide(failures, successes + failures) AS failure_share",
            "try_divide(queue_us, successes) / 1000 AS queue_ms_per_request",
            "try_divide(compute_us, successes) / 1000 AS compute_ms_per_request",
        )
    )


@job
def scrape_gaps_and_resets(
    spark: SparkSession, data_dir: str, *, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """List the scrape gaps (outages) and counter resets (restarts) in each time series."""
    return counters.find_gaps_and_resets(
        load(spark, data_dir, "metric_samples"), SERIES, max_gap
    )


@job
def metric_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the metric history to hourly rows for long-term reporting, preserving total counter increases."""
    return counters.hourly_rollup(load(spark, data_dir, "metric_samples"), SERIES)


@job
def stream_counter_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Maintain the dashboard's queue and compute time rates from streaming samples, updating results for late data."""
    out_dir = out_dir or scratch_folder(spark, "rates")
    aggregator = IncrementalWindowAggregator(
        spark, out_dir, SERIES, _TIME_WINDOW, _milliseconds_per_second
    )
    samples = stream(spark, data_dir, "metric_samples", files_per_batch)
    aggregator.start(
        _filter_metrics(samples, *_TIME_PANELS), interval
    ).awaitTermination()
    return aggregator.results()
