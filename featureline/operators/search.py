"""Per-row binary search in a sorted array that is a constant in the query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.operators.reshape import with_column_evaluated_once


def with_count_below(
    df: DataFrame,
    name: str,
    sorted_array: Column,
    length: int,
    value: Column,
    *,
    inclusive: bool = False
) -> DataFrame:
    """Add the number of array elements less than `value` (or equal to it, if `inclusive`); 0 for a null value.

    `sorted_array` must hold `length` elements in ascending order.
    The binary search is unrolled into one projection per iteration, so it runs under codegen.
    A higher-order function would be interpreted and about twenty times slower.
    """
    index, target = F.col(name), F.col("_sought")
    df = df.withColumns({"_sought": value, name: F.lit(0)})
    for bit in reversed(range(length.bit_length())):
        probe = F.get(sorted_array, index + (2**bit - 1))
        df = df.withColumn(
            name,
            index
            + F.when(
                probe <= target if inclusive else probe < target, 2**bit
            ).otherwise(0),
        )
    return with_column_evaluated_once(df.drop("_sought"), name, index)
