"""Operators for scraped counters, which increase monotonically until a server restart resets them.

Samples have the `series` key columns, a timestamp `ts` and a `value`. Windows are partitioned by series
and time block, so long or skewed series are still distributed across the cluster.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.functions.numeric import is_finite
from featureline.functions.time import (
    ceil_to,
    epoch_micros,
    from_epoch_micros,
    hour_start,
    to_micros,
    multiples_between,
)

# Block length in lookback periods. With N periods, only about 1 in N samples is replicated to a second block.
_LOOKBACKS_PER_BLOCK = 30
# Relative tolerance for rounding error when checking whether a histogram bucket reaches a rank.
_RANK_TOLERANCE = 1e-9


def clean_samples(samples: DataFrame, series: Sequence[str]) -> DataFrame:
    """Drop non-finite samples and deduplicate by series and timestamp, keeping the maximum value."""
    return (
        samples.filter(is_finite(F.col("value")))
        .groupBy(*series, "ts")
        .agg(F.max("value").alias("value"))
    )


def growth(value: Column, previous: Column) -> Column:
    """Return the counter increase between two samples. A decrease is a reset, so the increase is the new value."""
    return F.when(value < previous, value).otherwise(value - previous)


def _explode_to_blocks(
    samples: DataFrame, series: Sequence[str], lookback_us: int, step_us: int
) -> DataFrame:
    """Replicate each cleaned sample to every block that needs it, with its timestamp `t` in microseconds.

    A block covers the steps from `_start` to `_end`, and a sample affects steps up to `lookback_us` after it.
    The output is partitioned by `_block`, so operations whose keys include it need no further shuffle.
    """
    block_us = -(-_LOOKBACKS_PER_BLOCK * max(lookback_us, step_us) // step_us) * step_us
    t = F.col("t")
    block_ends = F.sequence(
        ceil_to(t, block_us),
        ceil_to(t + lookback_us, block_us),
        F.lit(block_us).cast("long"),
    )
    return (
        clean_samples(samples, series)
        .select(*series, epoch_micros(F.col("ts")).alias("t"), "value")
        .withColumn("_end", F.explode(block_ends))
        .withColumn("_block", F.xxhash64(*series, "_end"))
        .repartition("_block")
        .withColumn("_start", F.col("_end") - (block_us - step_us))
    )


def _explode_steps_until(end_us: Column, step_us: int) -> Column:
    return F.explode(
        multiples_between(F.greatest("t", "_start"), F.least(end_us, "_end"), step_us)
    )


def value_at_steps(
    samples: DataFrame, series: Sequence[str], lookback: timedelta, step: timedelta
) -> DataFrame:
    """Return the latest `value` of each series as of each `step_ts`, ignoring samples older than `lookback`."""
    block_window = Window.partitionBy("_block", *series, "_end").orderBy("t")
    return (
        _explode_to_blocks(samples, series, to_micros(lookback), to_micros(step))
        .withColumn(
            "_until",
            F.least(
                F.lead("t").over(block_window) - 1, F.col("t") + to_micros(lookback)
            ),
        )
        .withColumn("_step", _explode_steps_until(F.col("_until"), to_micros(step)))
        .select(*series, from_epoch_micros(F.col("_step")).alias("step_ts"), "value")
    )


def increase_at_steps(
    samples: DataFrame, series: Sequence[str], window: timedelta, step: timedelta
) -> DataFrame:
    """Compute the increase of each series over every (`step_ts` - `window`, `step_ts`] with at least two samples.

    `sample_count` is the number of samples, `delta` their observed increase, `increase` the delta
    extrapolated to the window, and `rate` the increase per second.
    """
    window_us = to_micros(window)
    block_window = Window.partitionBy("_block", *series, "_end").orderBy("t")
    previous_in_window = F.col("_previous_t") > F.col("_step") - window_us
    return (
        _explode_to_blocks(samples, series, window_us - 1, to_micros(step))
        .withColumn("_previous_t", F.lag("t").over(block_window))
        .withColumn(
            "_growth", growth(F.col("value"), F.lag("value").over(block_window))
        )
        .withColumn(
            "_step", _explode_steps_until(F.col("t") + (window_us - 1), to_micros(step))
        )
        .groupBy("_block", *series, "_step")
        .agg(
            F.count("*").cast("int").alias("sample_count"),
            F.sum(F.when(previous_in_window, F.col("_growth"))).alias("delta"),
            F.min("t").alias("_first_t"),
            F.max("t").alias("_last_t"),
            F.min_by("value", "t").alias("_first_value"),
        )
        .filter("sample_count >= 2")
        .withColumns(
            {
                "step_ts": from_epoch_micros(F.col("_step")),
                "increase": _extrapolate_delta(window_us),
            }
        )
        .select(*series, "step_ts", "sample_count", "delta", "increase")
        .withColumn("rate", F.col("increase") / window.total_seconds())
    )


def _extrapolate_delta(window_us: int) -> Column:
    """Extrapolate `delta` from the span between the first and last sample to the window boundaries.

    If a boundary is at least 1.1 sample intervals away, extrapolate by only half an interval on that side.
    Backward extrapolation stops at the point where the counter would become negative.
    """
    delta = F.col("delta")
    first_value = F.col("_first_value")
    span = F.col("_last_t") - F.col("_first_t")
    intervals = F.col("sample_count") - 1

    def extrapolation_us(gap_us: Column) -> Column:
        return F.when(
            10 * gap_us * intervals >= 11 * span, span / intervals / 2
        ).otherwise(gap_us)

    time_to_zero = F.when((delta > 0) & (first_value >= 0), span * first_value / delta)
    start_extension = F.least(
        extrapolation_us(F.col("_first_t") - F.col("_step") + window_us), time_to_zero
    )
    return delta * (
        (span + start_extension + extrapolation_us(F.col("_step") - F.col("_last_t")))
        / span
    )


def histogram_increase(
    buckets: DataFrame, series: Sequence[str], window: timedelta, step: timedelta
) -> DataFrame:
    """Sum the increases of all series into `value` for each bucket bound `le` and `step_ts`.

    Increases are computed first, because summing the raw counters would hide a single server's reset.
    """
    increases = increase_at_steps(buckets, series, window, step)
    return increases.groupBy("le", "step_ts").agg(F.sum("increase").alias("value"))


def histogram_quantiles(
    buckets: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `total` and the named quantiles from cumulative buckets with a positive bound `le` and a `value`.

    Quantiles are interpolated within their bucket; the infinite bucket yields the largest finite bound.
    Groups are dropped unless they have a finite bucket, the infinite bucket and a positive total.
    """
    le = F.col("le")
    count = F.col("_count")
    total = F.col("total")
    bucket_window = Window.partitionBy(*by).orderBy("le")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def interpolate_quantile(q: float) -> Column:
        lower_bound = F.col("_floor")
        count_below = F.col("_below")
        interpolated = lower_bound + (le - lower_bound) * F.try_divide(
            q * total - count_below, count - count_below
        )
        reaches_rank = count >= q * total * (1 - _RANK_TOLERANCE)
        return F.min_by(
            F.when(is_finite(le), interpolated).otherwise(lower_bound),
            F.when(reaches_rank, le),
        )

    return (
        buckets.filter((le > 0) & ~F.isnan(le))
        .withColumns(
            {
                "_count": F.max("value").over(bucket_window),
                "total": F.max("value").over(full_window),
            }
        )
        .withColumns(
            {
                "_floor": F.lag(le, 1, 0.0).over(bucket_window),
                "_below": F.lag(count, 1, 0.0).over(bucket_window),
            }
        )
        .groupBy(*by, "total")
        .agg(
            (F.bool_or(is_finite(le)) & F.bool_or(~is_finite(le))).alias("_complete"),
            *[interpolate_quantile(q).alias(name) for name, q in quantiles.items()],
        )
        .filter("_complete AND total > 0")
        .drop("_complete")
    )


def _with_hourly_neighbours(samples: DataFrame, series: Sequence[str]) -> DataFrame:
    """Clean the samples and add `hour_start`, plus the `_previous` sample and `_next_ts` within that hour."""
    hour_window = Window.partitionBy(*series, "hour_start").orderBy("ts")
    return (
        clean_samples(samples, series)
        .withColumn("hour_start", hour_start(F.col("ts")))
        .withColumn("_previous", F.lag(F.struct("ts", "value")).over(hour_window))
        .withColumn("_next_ts", F.lead("ts").over(hour_window))
    )


def find_gaps_and_resets(
    samples: DataFrame, series: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Return samples that follow the previous sample by more than `max_gap` or have a lower value.

    Samples are first compared within each hour. Only the first and last sample of each hour enter the
    series-wide window partition; other gaps and resets stay partitioned by hour.
    """
    previous = F.col("_previous")
    is_gap = F.col("ts") - previous["ts"] > F.lit(max_gap)
    is_reset = F.col("value") < previous["value"]
    is_boundary = previous.isNull() | F.col("_next_ts").isNull()
    cross_hour_window = Window.partitionBy(
        *series, F.when(~is_boundary, F.col("hour_start"))
    ).orderBy("ts")
    return (
        _with_hourly_neighbours(samples, series)
        .filter(is_boundary | is_gap | is_reset)
        .withColumn(
            "_previous",
            F.coalesce(
                previous, F.lag(F.struct("ts", "value")).over(cross_hour_window)
            ),
        )
        .filter(is_gap | is_reset)
        .select(
            *series,
            "ts",
            previous["ts"].alias("previous_ts"),
            "value",
            previous["value"].alias("previous_value"),
            is_gap.alias("is_gap"),
            is_reset.alias("is_reset"),
        )
    )


def hourly_rollup(samples: DataFrame, series: Sequence[str]) -> DataFrame:
    """Compute `sample_count`, `closing_value`, `growth` and `resets` per series and clock hour.

    Changes across an hour boundary are attributed to the later hour, so hourly growth sums to the total.
    """
    value = F.col("value")
    previous = F.col("_previous.value")
    opening_value = F.col("_opening_value")
    previous_close = F.lag("closing_value").over(
        Window.partitionBy(*series).orderBy("hour_start")
    )
    return (
        _with_hourly_neighbours(samples, series)
        .groupBy(*series, "hour_start")
        .agg(
            F.count("*").alias("sample_count"),
            F.max_by("value", "ts").alias("closing_value"),
            F.coalesce(F.sum(growth(value, previous)), F.lit(0.0)).alias("growth"),
            F.count_if(value < previous).alias("resets"),
            F.min_by("value", "ts").alias("_opening_value"),
        )
        .withColumn(
            "growth",
            F.col("growth")
            + F.coalesce(growth(opening_value, previous_close), F.lit(0.0)),
        )
        .withColumn(
            "resets",
            F.col("resets") + F.when(opening_value < previous_close, 1).otherwise(0),
        )
        .drop("_opening_value")
    )
