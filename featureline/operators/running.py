"""Skew-tolerant running sums, ranks and exact quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.operators.joins import null_safe_join
from featureline.operators.slicing import SLICE, plan_slices
from featureline.scratch import materialize


def running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<c>` and the group total `total_<c>` for each of `sum_cols`.

    `order_by` must be unique within a group, and `sum_cols` must not contain nulls. Skewed groups are
    summed per slice, and each slice is offset by the total of the preceding slices.
    """
    df = materialize(df)
    plan = plan_slices(df, keys, order_by)
    if plan is None:
        return _window_sums(df, keys, order_by, sum_cols)

    sliced_df = plan.place(df)
    slice_sums = (
        sliced_df.filter(plan.is_cut())
        .groupBy(*keys, SLICE)
        .agg(*[F.sum(c).alias(c) for c in sum_cols])
    )
    offsets = _window_sums(slice_sums, keys, [SLICE], sum_cols).select(
        *keys,
        SLICE,
        *[(F.col(f"running_{c}") - F.col(c)).alias(f"_before_{c}") for c in sum_cols],
        *[F.col(f"total_{c}").alias(f"_total_{c}") for c in sum_cols],
    )
    local_sums = _window_sums(
        plan.shuffle(sliced_df), [*keys, SLICE], order_by, sum_cols
    )
    # Safe to broadcast: offsets has one row per slice of a skewed group, at most twice the number of cut points.
    return null_safe_join(
        local_sums, F.broadcast(offsets), [*keys, SLICE], "left"
    ).select(
        *df.columns,
        *[
            (F.col(f"running_{c}") + F.coalesce(f"_before_{c}", F.lit(0))).alias(
                f"running_{c}"
            )
            for c in sum_cols
        ],
        *[
            F.coalesce(f"_total_{c}", f"total_{c}").alias(f"total_{c}")
            for c in sum_cols
        ],
    )


def _window_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[F.sum(c).over(running_window).alias(f"running_{c}") for c in sum_cols],
        *[F.sum(c).over(total_window).alias(f"total_{c}") for c in sum_cols],
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ascending `rank` and the group size as `ranked`. Negate a sort value for descending order."""
    sort_keys = {f"_order_{i}": expr for i, expr in enumerate(order_by)}
    ranked_df = running_sums(
        df.withColumns({**sort_keys, "_row": F.lit(1)}), keys, list(sort_keys), ["_row"]
    )
    return ranked_df.select(
        *df.columns,
        F.col("running__row").alias("rank"),
        F.col("total__row").alias("ranked"),
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count `rows` per group and distinct value, with cumulative `running_rows` and the group's `total_rows`."""
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    return running_sums(counts_df, keys, [value_col], ["rows"])


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Build an aggregate over `value_distribution` that returns the value at a 1-based ascending rank."""
    return F.min(F.when(F.col("running_rows") >= rank, F.col(value_col)))


def interpolated_quantile(value_col: str, q: float) -> Column:
    """Build an aggregate over `value_distribution` that returns the exact quantile with linear interpolation."""
    position = q * (F.col("total_rows") - 1)
    lower = value_at_rank(value_col, F.floor(position) + 1).cast("double")
    upper = value_at_rank(value_col, F.ceil(position) + 1).cast("double")
    return lower + (upper - lower) * F.max(position - F.floor(position))
