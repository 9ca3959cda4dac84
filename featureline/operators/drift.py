"""Drift metrics that compare served values with a baseline, and compact profiles of those values.

Both inputs are long-format tables with a `feature` name and a finite `value`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.functions.numeric import probability_band
from featureline.operators.running import running_sums, value_distribution
from featureline.scratch import materialize

# Lower bound on bin proportions, so that an empty bin does not make the stability index infinite.
MIN_SHARE = 0.0001
# Sketches of 2^16 registers have a standard error of 0.4%.
_SKETCH_BITS = 16


def population_stability_index(baseline: Column, observed: Column) -> Column:
    """Compute the population stability index (PSI) of two arrays of bin counts; null if either sums to zero."""

    def to_proportions(counts: Column) -> Column:
        total = _array_sum(counts)
        return F.when(
            total > 0,
            F.transform(
                counts, lambda count: F.greatest(count / total, F.lit(MIN_SHARE))
            ),
        )

    return _array_sum(
        F.zip_with(
            to_proportions(baseline),
            to_proportions(observed),
            lambda p, q: (q - p) * F.ln(q / p),
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _bin_counts(num_bins: int) -> Column:
    return F.expr(
        f"array({', '.join(f'count_if(_bin = {i})' for i in range(num_bins))})"
    )


def _quantile_bins(baseline: DataFrame, num_bins: int) -> DataFrame:
    """Compute each feature's distinct exact-quantile bin edges (`_cuts`) and baseline bin counts (`_expected`).

    Duplicate quantiles leave unused trailing bins, which are empty on both sides and do not affect the PSI.
    """

    def count_quantiles_within(row_count: Column) -> Column:
        return F.least(
            F.call_function("div", num_bins * row_count, F.col("total_rows")),
            F.lit(num_bins - 1),
        )

    def cumulative_count(index: Column) -> Column:
        return F.when(index < 0, 0).otherwise(
            F.coalesce(F.get("points.running_rows", index), "total_rows")
        )

    running_rows = F.col("running_rows")
    expected = F.transform(
        F.lit(list(range(num_bins))),
        lambda i: cumulative_count(i) - cumulative_count(i - 1),
    )
    return (
        value_distribution(baseline, ["feature"], "value")
        .filter(
            count_quantiles_within(running_rows)
            > count_quantiles_within(running_rows - F.col("rows"))
        )
        .groupBy("feature", "total_rows")
        .agg(
            F.sort_array(F.collect_list(F.struct("value", "running_rows"))).alias(
                "points"
            )
        )
        .select(
            "feature", F.col("points.value").alias("_cuts"), expected.alias("_expected")
        )
    )


def quantile_drift(
    baseline: DataFrame, observed: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the `observed` count and `psi` per group and feature, binning at the baseline's exact quantiles.

    Duplicate quantiles collapse into one bin edge, and a value equal to an edge falls in the lower bin.
    """
    feature_bins = materialize(_quantile_bins(baseline, num_bins))
    bin_index_sql = " + ".join(
        f"IF(get(_cuts, {i}) < value, 1, 0)" for i in range(num_bins - 1)
    )
    # Each broadcast is small: one row of at most `num_bins` numbers per feature.
    return (
        observed.join(F.broadcast(feature_bins.drop("_expected")), "feature", "left")
        .withColumn("_bin", F.expr(bin_index_sql))
        .groupBy(*by, "feature")
        .agg(F.count("*").alias("observed"), _bin_counts(num_bins).alias("_counts"))
        .join(F.broadcast(feature_bins.drop("_cuts")), "feature", "left")
        .select(
            *by,
            "feature",
            "observed",
            population_stability_index(F.col("_expected"), F.col("_counts")).alias(
                "psi"
            ),
        )
    )


def trailing_score_drift(
    scores: DataFrame,
    keys: Sequence[str],
    date: str,
    probability: str,
    days: int = 7,
    num_bins: int = 10,
) -> DataFrame:
    """Compute `observed`, `baseline_count` and `psi` per date and key against the preceding `days` calendar days.

    Probabilities outside [0, 1] are excluded. The window runs over one row of bin counts per day.
    """
    trailing_window = (
        Window.partitionBy(*keys).orderBy(F.unix_date(date)).rangeBetween(-days, -1)
    )
    baseline = F.array(
        *[F.sum(F.col("_counts")[i]).over(trailing_window) for i in range(num_bins)]
    )
    return (
        scores.filter(F.col(probability).between(0, 1))
        .withColumn("_bin", probability_band(F.col(probability), num_bins))
        .groupBy(date, *keys)
        .agg(F.count("*").alias("observed"), _bin_counts(num_bins).alias("_counts"))
        .withColumns(
            {
                "baseline_count": F.coalesce(
                    F.sum("observed").over(trailing_window), F.lit(0)
                ),
                "_baseline": baseline,
            }
        )
        .withColumn(
            "psi", population_stability_index(F.col("_baseline"), F.col("_counts"))
        )
        .drop("_counts", "_baseline")
    )


def distribution_distance(baseline: DataFrame, observed: DataFrame) -> DataFrame:
    """Compute each side's count and mean, and the exact Kolmogorov-Smirnov `distance`, per feature."""
    sides = ("baseline", "observed")
    combined = baseline.select(
        "feature", "value", F.lit(sides[0]).alias("_side")
    ).unionByName(observed.select("feature", "value", F.lit(sides[1]).alias("_side")))
    counts = combined.groupBy("feature", "value").agg(
        *[F.count_if(F.col("_side") == side).alias(side) for side in sides]
    )
    baseline_cdf, observed_cdf = [
        F.try_divide(f"running_{side}", f"total_{side}") for side in sides
    ]
    return (
        running_sums(counts, ["feature"], ["value"], sides)
        .groupBy("feature")
        .agg(
            *[F.sum(side).alias(f"{side}_count") for side in sides],
            *[
                F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(
                    f"{side}_mean"
                )
                for side in sides
            ],
            F.max(F.abs(baseline_cdf - observed_cdf)).alias("distance"),
        )
    )


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute exact `rows`, `min_value` and `max_value` per group, plus the named quantiles from a mergeable sketch.

    Each quantile is one of the group's values, with a relative rank error below `rank_error`.
    """
    sketch = F.percentile_approx(value, list(quantiles.values()), round(2 / rank_error))
    return (
        df.groupBy(*by)
        .agg(
            F.count(value).alias("rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            sketch.alias("_q"),
        )
        .withColumns({name: F.col("_q")[i] for i, name in enumerate(quantiles)})
        .drop("_q")
    )


def distinct_rows_to_date(
    df: DataFrame, date: str, columns: Sequence[str]
) -> DataFrame:
    """Count `rows` per date and estimate the `distinct` and `distinct_to_date` combinations of numeric `columns`.

    One HyperLogLog sketch is built per date, and only those sketches are merged for the cumulative count.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column too. Adding zero normalizes -0.0 to 0.0.
    row_hash = F.expr(
        f"xxhash64({', '.join(f'`{name}` + 0D, `{name}` IS NULL' for name in columns)})"
    )
    daily = df.groupBy(date).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(row_hash, _SKETCH_BITS).alias("_sketch"),
    )

    def estimate(sketch: str) -> Column:
        # An unmerged sketch's estimate depends on update order; a self-union makes it order-independent.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return daily.withColumn(
        "_so_far", F.hll_union_agg("_sketch").over(Window.orderBy(date))
    ).select(
        date,
        "rows",
        estimate("_sketch").alias("distinct"),
        estimate("_so_far").alias("distinct_to_date"),
    )
