"""Standardize features using their mean and population standard deviation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from operator import mul
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_OVERFLOW_SCALE_FACTOR = 2.0**600


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler, with statistics in the order of `features`."""

    features: Sequence[str]
    mean: Sequence[float]
    scale: Sequence[float]
    row_count: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardize each feature by subtracting its mean and dividing by its scale."""
        statistics = zip(self.features, self.mean, self.scale)
        return df.withColumns(
            {
                name: (F.col(name) - F.lit(mean)) / F.lit(scale)
                for name, mean, scale in statistics
            }
        )


def scaler_statistics(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `pos`, `row_count`, `mean_value` and `scale` per group and feature in a single aggregation.

    A constant feature is detected by min = max, since rounding error could give it a tiny standard deviation.
    Its mean is set to its value and its scale to 1, so it standardizes to exactly 0.
    """
    feature_stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.expr(f"{pos} AS pos"),
            F.expr("count(*) AS row_count"),
            F.expr(
                f"double(IF(min(`{name}`) = max(`{name}`), min(`{name}`), avg(`{name}`))) AS mean_value"
            ),
            F.expr(
                f"IF(min(`{name}`) = max(`{name}`), 1D, stddev_pop(`{name}`)) AS scale"
            ),
        )
        for pos, name in enumerate(features)
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*feature_stats).alias("described"))
        .select(*keys, F.inline_outer("described"))
    )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler for `features` on all rows of `df`.

    If a feature's squared values overflow, its statistics are recomputed on scaled-down values and scaled back.
    """
    scaler = _scaler_from_statistics(scaler_statistics(df, features).collect())
    factors = [
        1.0 if scale is None or math.isfinite(scale) else _OVERFLOW_SCALE_FACTOR
        for scale in scaler.scale
    ]
    if _OVERFLOW_SCALE_FACTOR not in factors:
        return scaler
    rescaled_df = df.withColumns(
        {name: F.col(name) / factor for name, factor in zip(features, factors)}
    )
    scaler = _scaler_from_statistics(scaler_statistics(rescaled_df, features).collect())
    return replace(
        scaler,
        mean=list(map(mul, scaler.mean, factors)),
        scale=list(map(mul, scaler.scale, factors)),
    )


def fit_scalers(df: DataFrame, features: Sequence[str], key: str) -> dict[Any, Scaler]:
    """Fit one scaler per value of a low-cardinality column, such as a fold number, in a single pass."""
    rows = scaler_statistics(df, features, [key]).collect()
    return {
        value: _scaler_from_statistics([row for row in rows if row[key] == value])
        for value in {row[key] for row in rows}
    }


def _scaler_from_statistics(statistics: Sequence[Row]) -> Scaler:
    rows = sorted(statistics, key=lambda row: row.pos)
    return Scaler(
        [r.feature for r in rows],
        [r.mean_value for r in rows],
        [r.scale for r in rows],
        rows[0].row_count,
    )
