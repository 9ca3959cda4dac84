"""Helpers for processing large arrays within a row, where quadratic algorithms would be too slow."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_POWERS_OF_TWO = f"array({', '.join(str(2**bit) for bit in range(31))})"


def named_struct(**fields: Column) -> Column:
    """Build a struct from the named fields. Field order determines how the structs sort."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def count_leading(size: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the indexes below `size` that satisfy `predicate` using binary search. Matches must form a prefix."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            (count + step <= size) & predicate(count + step - 1), count + step
        ).otherwise(count)

    return F.aggregate(F.reverse(_powers_of_two(size)), F.lit(0), advance)


def prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums. Doubling the stride takes log n passes, whereas appending would take n."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, index: x + F.coalesce(F.get(sums, index - stride), F.lit(0))
        )

    return let(
        values,
        lambda array: F.aggregate(_powers_of_two(F.size(array)), array, add_shifted),
    )


def _powers_of_two(limit: Column) -> Column:
    return F.slice(F.expr(_POWERS_OF_TWO), 1, F.length(F.bin(limit)))
