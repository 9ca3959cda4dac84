"""Numeric expressions that safely handle nulls, NaN and extreme values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether a value is finite, returning null for null. NaN gives false as Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def is_missing(value: Column) -> Column:
    """Check whether a value is null or NaN."""
    return value.isNull() | F.isnan(value)


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability. Extreme logits saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(-logit))


def log_loss(logit: Column, label: Column) -> Column:
    """Compute numerically stable binary cross-entropy per row. Return null if the label is null."""
    return F.greatest(logit, F.lit(0.0)) - logit * label + F.log1p(F.exp(-F.abs(logit)))


def probability_band(probability: Column, num_bins: int) -> Column:
    """Return the probability's zero-based index among `num_bins` equal-width bins on [0, 1]. 1 falls in the last."""
    return F.floor(F.least(probability * num_bins, F.lit(num_bins - 1))).cast("int")
