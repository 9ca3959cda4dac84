"""Per-entity aggregates, declared once and computed in one pass, incrementally or as of any point in time.

Each measure is a sum, or the ratio of two sums. Partial sums can be stored, merged with later ones and
accumulated over time, then finalized into the measure.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.functions.time import moment
from featureline.operators.reshape import drop_null_rows
from featureline.operators.search import with_count_below


@dataclass(frozen=True)
class Measure:
    """SQL expressions for a source row's contribution to the sum and, for a ratio, to the denominator."""

    summand: str
    weight: str | None = None


Measures = Mapping[str, Measure]


def count_where(condition: str) -> Measure:
    """Define a measure that counts the rows for which `condition` is true."""
    return Measure(f"IF({condition}, 1L, 0L)")


def count_of(column: str) -> Measure:
    """Define a measure that counts non-null values, including duplicates."""
    return count_where(f"`{column}` IS NOT NULL")


def sum_of(column: str) -> Measure:
    """Define a measure that sums non-null values; null if there are none."""
    return Measure(f"`{column}`")


def mean_of(column: str) -> Measure:
    """Define a measure that averages non-null values; null if there are none."""
    return Measure(f"double(`{column}`)", weight=count_of(column).summand)


def sum_input_columns(measures: Measures) -> dict[str, Column]:
    """Return the per-row input expression for each partial sum, keyed by the sum's column name."""
    summands = {
        f"{name}_sum": F.expr(measure.summand) for name, measure in measures.items()
    }
    return summands | {
        f"{name}_weight": F.expr(m.weight) for name, m in measures.items() if m.weight
    }


def partial_sums(measures: Measures) -> list[Column]:
    """Return aggregate expressions that compute partial sums from source rows."""
    return [
        F.sum(summand).alias(name)
        for name, summand in sum_input_columns(measures).items()
    ]


def merged_sums(measures: Measures) -> list[Column]:
    """Return aggregate expressions that merge an entity's partial sums."""
    return [F.sum(name).alias(name) for name in sum_input_columns(measures)]


def final_measure_columns(measures: Measures) -> dict[str, Column]:
    """Return expressions that compute each measure from its sums."""
    return {
        name: (
            F.try_divide(f"{name}_sum", f"{name}_weight")
            if measure.weight
            else F.col(f"{name}_sum")
        )
        for name, measure in measures.items()
    }


def finalize_measures(sums: DataFrame, measures: Measures) -> DataFrame:
    """Replace the partial sum columns with the final measures."""
    return sums.withColumns(final_measure_columns(measures)).drop(
        *sum_input_columns(measures)
    )


def aggregate_entities(
    df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Compute the measures over all rows of each key, including null keys."""
    return finalize_measures(df.groupBy(*keys).agg(*partial_sums(measures)), measures)


def aggregate_at_times(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Measures,
    as_of_times: Sequence[datetime],
) -> DataFrame:
    """Compute the measures over the rows at or before each as-of time, which is returned in the `time` column.

    The source is scanned once: each row is summed into the earliest as-of time that includes it. Each key's sums,
    at most one row per as-of time, are then accumulated and forward-filled. Null keys and times are excluded.
    """
    sorted_times = sorted(set(as_of_times))
    if not sorted_times:
        raise ValueError("at least one moment is needed")
    time_grid = F.array(*[moment(value) for value in sorted_times])
    eligible_rows = drop_null_rows(df, *keys).filter(
        F.col(time) <= moment(sorted_times[-1])
    )
    running_window = Window.partitionBy(*keys).orderBy("_first")
    cumulative_sums = (
        with_count_below(
            eligible_rows, "_first", time_grid, len(sorted_times), F.col(time)
        )
        .groupBy(*keys, "_first")
        .agg(*partial_sums(measures))
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in sum_input_columns(measures)
            }
        )
        .withColumn(
            "_next", F.lead("_first", 1, len(sorted_times)).over(running_window)
        )
    )
    fill_times = F.slice(
        time_grid, F.col("_first") + 1, F.col("_next") - F.col("_first")
    )
    return finalize_measures(cumulative_sums, measures).select(
        *keys, F.explode(fill_times).alias(time), *measures
    )
