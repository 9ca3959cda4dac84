"""Throughput and latency metrics from recorded load tests, and ranking of the tested configurations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.time import MICROS_PER_SECOND, epoch_micros
from featureline.operators.asof import History, aggregate_as_of
from featureline.operators.joins import null_safe_join
from featureline.operators.reshape import drop_null_rows
from featureline.operators.running import (
    interpolated_quantile,
    value_distribution,
    with_rank,
)
from featureline.scratch import materialize


def summarize_load_tests(timings: DataFrame, settings: Sequence[str]) -> DataFrame:
    """Compute `inferences`, `failures`, `busy_seconds`, `throughput`, `mean_us` and the exact `p99_us` per setting.

    Timings have a `run_id`, `sent_at` and `latency_us`, which is null or negative for a failure. Only the
    time within runs is busy time, so that pauses between repeated runs do not lower the throughput.
    """
    latency = F.when(F.col("latency_us") >= 0, F.col("latency_us"))
    sent_us = F.when(latency.isNotNull(), epoch_micros(F.col("sent_at")))
    busy_seconds = F.coalesce(F.sum("duration"), F.lit(0)) / MICROS_PER_SECOND
    totals = (
        timings.groupBy(*settings, "run_id")
        .agg(
            F.count(latency).alias("inferences"),
            F.count_if(latency.isNull()).alias("failures"),
            (F.max(sent_us + latency) - F.min(sent_us)).alias("duration"),
            F.sum(latency.cast("double")).alias("waited"),
        )
        .groupBy(*settings)
        .agg(
            F.sum("inferences").alias("inferences"),
            F.sum("failures").alias("failures"),
            busy_seconds.alias("busy_seconds"),
            F.try_divide(F.sum("inferences"), busy_seconds).alias("throughput"),
            F.try_divide(F.sum("waited"), F.sum("inferences")).alias("mean_us"),
        )
    )
    tail_latencies = (
        value_distribution(timings.filter("latency_us >= 0"), settings, "latency_us")
        .groupBy(*settings)
        .agg(interpolated_quantile("latency_us", 0.99).alias("p99_us"))
    )
    return null_safe_join(totals, tail_latencies, settings, "left")


def rank_configurations(
    results: DataFrame, default_config: Mapping[str, int], load: str, max_p99_us: float
) -> DataFrame:
    """Return each configuration's best load within the latency limit, its `config_rank` and its gain over the default.

    `default_config` maps the configuration columns, in tie-break order, to their default values.
    """
    best = F.min(F.struct(-F.col("throughput"), load, "throughput", "p99_us"))
    best_per_config = (
        results.filter(
            F.col("throughput").isNotNull() & (F.col("p99_us") <= max_p99_us)
        )
        .groupBy(*default_config)
        .agg(best.alias("best"))
        .select(*default_config, f"best.{load}", "best.throughput", "best.p99_us")
    )
    ranked = with_rank(
        best_per_config, [-F.col("throughput"), *map(F.col, default_config)]
    )
    baseline = ranked.filter(
        F.array(*default_config) == F.lit(list(default_config.values()))
    ).first()

    def relative_change(metric: str) -> Column:
        return (
            F.try_divide(metric, F.lit(baseline and baseline[metric]).cast("double"))
            - 1
        )

    return ranked.select(
        *default_config,
        F.col("rank").cast("int").alias("config_rank"),
        load,
        "throughput",
        "p99_us",
        relative_change("throughput").alias("throughput_gain"),
        relative_change("p99_us").alias("p99_change"),
    )


def pareto_frontier(results: DataFrame, gain: str, cost: str) -> DataFrame:
    """Return the non-dominated rows when maximizing `gain` and minimizing `cost`.

    A row is non-dominated if it has the highest gain among rows of equal or lower cost, and the lowest cost
    for that gain. This is computed as an as-of join on cost, which avoids pairwise comparisons.
    """
    candidates = materialize(drop_null_rows(results, gain, cost))
    sort_key = F.struct(F.col(gain).alias("gain"), (-F.col(cost)).alias("saving"))
    with_best = aggregate_as_of(
        candidates,
        [],
        cost,
        [History(candidates, F.col(cost), maxima={"_best": sort_key})],
    )
    return with_best.filter(F.col("_best") == sort_key).drop("_best")
