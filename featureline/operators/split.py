"""Exact-size stratified splits, based only on a seeded hash of the key.

Within each class, a split is a contiguous range of hash values. Only the range boundaries are computed,
so the dataset itself is never sorted or shuffled, and the result is independent of row order.
Keys must be unique, and the label must be low-cardinality and non-null.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, VALIDATION = "train", "validation"
MAX_CLASSES = 100

# Each pass counts rows by hash prefix (hash >> shift), narrowing a boundary's range by up to a factor of 4096.
_SHIFTS = (52, 40, 28, 16, 4, 0)


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    fraction: float = 0.2,
    seed: int = 42,
) -> Column:
    """Assign `fraction` of the rows of `df`, rounded up, to 'validation' and the rest to 'train'.

    Validation rows are allocated in proportion to class size. The result is an expression over the key
    and label columns, so it can be applied to any other DataFrame that has them.
    """
    split_id = _assign_splits(
        df,
        keys,
        label,
        seed,
        lambda sizes: {c: [n] for c, n in class_quotas(sizes, fraction).items()},
    )
    return F.when(split_id == 0, VALIDATION).otherwise(TRAIN)


def split_train_validation(
    df: DataFrame, split_col: str = "split"
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation subsets of a dataset."""
    return df.filter(F.col(split_col) == TRAIN), df.filter(
        F.col(split_col) == VALIDATION
    )


def stratified_folds(
    df: DataFrame, keys: Sequence[str], label: str, num_folds: int, seed: int = 42
) -> Column:
    """Assign a 0-based fold number, such that fold sizes within a class differ by at most one row."""

    def get_fold_offsets(class_sizes: Mapping[Any, int]) -> dict[Any, list[int]]:
        # Continue the round-robin across classes, so that even tiny classes end up in different folds.
        rows_assigned, offsets = 0, {}
        for value, size in sorted(class_sizes.items()):
            fold_sizes = [
                len(range((fold - rows_assigned) % num_folds, size, num_folds))
                for fold in range(num_folds)
            ]
            offsets[value] = [sum(fold_sizes[:fold]) for fold in range(1, num_folds)]
            rows_assigned += size
        return offsets

    return _assign_splits(df, keys, label, seed, get_fold_offsets)


def class_quotas(class_sizes: Mapping[Any, int], fraction: float) -> dict[Any, int]:
    """Allocate `fraction` of all rows, rounded up, to classes by largest remainder; ties go to the lower label."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    total = sum(class_sizes.values())
    sample_size = math.ceil(Fraction(str(fraction)) * total)
    quotas = {value: sample_size * size // total for value, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda value: (-(sample_size * class_sizes[value] % total), value),
    )
    for value in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[value] += 1
    return quotas


@dataclass
class _BoundarySearch:
    """Search state for a split's starting hash, which is `skip` rows of the class past the lower bound `low`."""

    label: Any
    skip: int
    low: int = -(2**63)

    def narrow(self, buckets: Sequence[tuple[Any, int, int]], shift: int) -> None:
        for label, prefix, num_rows in buckets:
            if label == self.label and prefix << shift >= self.low:
                if self.skip < num_rows:
                    self.low = prefix << shift
                    return
                self.skip -= num_rows


def _assign_splits(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    seed: int,
    get_offsets: Callable[[Mapping[Any, int]], Mapping[Any, Sequence[int]]],
) -> Column:
    """Assign a 0-based split ID. `get_offsets` maps class sizes to the row offsets of all splits after the first."""
    key_hash = F.xxhash64(F.lit(seed), *keys)

    def build_histogram(input_df: DataFrame, shift: int) -> DataFrame:
        return input_df.groupBy(label, F.shiftright(key_hash, shift)).count()

    max_buckets = MAX_CLASSES << (64 - _SHIFTS[0])
    buckets = sorted(map(tuple, build_histogram(df, _SHIFTS[0]).take(max_buckets + 1)))
    sizes = Counter()
    for value, _, num_rows in buckets:
        sizes[value] += num_rows
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")

    boundaries = [
        _BoundarySearch(c, n)
        for c, offsets in get_offsets(sizes).items()
        for n in offsets
        if n < sizes[c]
    ]
    unresolved = boundaries
    for shift, next_shift in zip(_SHIFTS, [*_SHIFTS[1:], None]):
        for boundary in unresolved:
            boundary.narrow(buckets, shift)
        unresolved = [boundary for boundary in unresolved if boundary.skip]
        if not unresolved or next_shift is None:
            break
        in_boundary_bucket = F.shiftright(key_hash, shift).isin(
            [boundary.low >> shift for boundary in unresolved]
        )
        buckets = sorted(
            map(
                tuple,
                build_histogram(df.filter(in_boundary_bucket), next_shift).collect(),
            )
        )

    boundary_flags = [
        ((F.col(label) == b.label) & (key_hash >= b.low)).cast("int")
        for b in boundaries
    ]
    return sum(boundary_flags, F.lit(0))
