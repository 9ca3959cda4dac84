"""Load test reports for selecting a model server configuration."""

from pyspark.sql import DataFrame, SparkSession

from featureline.operators.load_tests import (
    pareto_frontier,
    summarize_load_tests,
    rank_configurations,
)
from featureline.plans.catalog import job
from featureline.plans.inputs import load
from featureline.scratch import scratch_folder
from featureline.sources.files import join_path
from featureline.sources.versioned import VersionedTable

# Server configuration parameters and their default values.
DEFAULT_CONFIGURATION = {"max_batch_size": 16, "queue_delay_us": 0, "instance_count": 1}
LOAD = "concurrency"


@job
def sweep_throughput_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and exact p99 latency for every tested configuration and concurrency level."""
    return summarize_load_tests(
        load(spark, data_dir, "sweep_timings"), [*DEFAULT_CONFIGURATION, LOAD]
    )


@job
def sweep_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tested settings on the Pareto frontier of throughput and p99 latency."""
    metrics = sweep_throughput_latency(spark, data_dir).select(
        *DEFAULT_CONFIGURATION, LOAD, "throughput", "p99_us"
    )
    return pareto_frontier(metrics, gain="throughput", cost="p99_us")


@job
def server_config_report(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    *,
    max_p99_us: float = 1500
) -> DataFrame:
    """Rank configurations by their best throughput within a latency bound, with their gain over the default.

    All measurements and the ranking are stored in `results_dir`.
    """
    results_dir = results_dir or scratch_folder(spark, "load-tests")
    measurements, ranking = (
        VersionedTable(spark, join_path(results_dir, name))
        for name in ("measurements", "ranking")
    )
    metrics = measurements.read(
        measurements.replace(sweep_throughput_latency(spark, data_dir))
    )
    return ranking.read(
        ranking.replace(
            rank_configurations(metrics, DEFAULT_CONFIGURATION, LOAD, max_p99_us)
        )
    )
