"""Mitigate data skew by splitting oversized groups into slices that run in separate tasks.

Windows and joins send all rows of a key to one task. This module samples the data to find skewed keys and
cut points that split their rows into evenly sized ranges. Sampling only affects partitioning: results are
exact for any choice of cut points. Unless the slice size is capped, the number of cut points scales with
the number of shuffle partitions, not the size of the data.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from featureline.operators.search import with_count_below

MIN_SLICE_ROWS_SETTING = "spark.featureline.minSliceRows"
SLICE = "_slice"

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_DEFAULT_MIN_SLICE_ROWS = 50_000
# Slices vary in size, so balancing the partitions requires considerably more slices than partitions.
_SLICES_PER_PARTITION, _MIN_SLICES = 2, 64
_SAMPLES_PER_SLICE = 32
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


@dataclass(frozen=True)
class SlicePlan:
    """The cut points of all skewed groups, stored as one sorted array.

    Each cut point has a `position` (its key and sort columns), its `key`, the number of cut points sharing
    that position (`repeats`), and the number `remaining` in its group, including itself.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Column
    cut_count: int
    key_hashes: Sequence[int]
    partitions: int

    def is_cut(self) -> Column:
        """Return whether the row's group is split into slices."""
        return _key_hash(self.keys).isin(list(self.key_hashes))

    def place(self, df: DataFrame) -> DataFrame:
        """Assign each row a `SLICE` ID: the number of cut points below it, or 0 in an unsplit group."""
        position = F.when(self.is_cut(), _sort_key(self.keys, self.order))
        return with_count_below(
            df, SLICE, self.cuts["position"], self.cut_count, position
        )

    def shuffle(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition the output of `place` so that a window over the keys and `SLICE` needs no extra shuffle.

        Slices are assigned to partitions round-robin, since hash collisions would unbalance the partitions.
        The single slice of an unsplit group gets a new ID from the hash of its key.
        """
        hash_partition = F.pmod(_key_hash(self.keys), F.lit(self.partitions)).cast(
            "int"
        )
        assigned_df = sliced_df.withColumn(
            SLICE, F.when(self.is_cut(), F.col(SLICE)).otherwise(hash_partition)
        )
        return assigned_df.repartitionById(self.partitions, F.col(SLICE))

    def tied_cuts(self) -> Column:
        """Count the cut points equal to the row's sort key; a hot sort key can have several. Requires `place`."""
        is_on_cut = self.is_cut() & (
            self._of_next_cut("position") == _sort_key(self.keys, self.order)
        )
        return F.when(is_on_cut, self._of_next_cut("repeats")).otherwise(0)

    def last_slice(self) -> Column:
        """Return the highest slice ID in the row's group. Requires `place`."""
        in_group = self._of_next_cut("key") == _sort_key(self.keys)
        return F.col(SLICE) + F.when(
            in_group, self._of_next_cut("remaining")
        ).otherwise(0)

    def _of_next_cut(self, field: str) -> Column:
        return F.get(self.cuts[field], SLICE)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows that justifies a separate task."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    max_rows: int | None = None,
) -> SlicePlan | None:
    """Choose cut points along `order_by` for the skewed groups of `df`.

    Return None if those groups together would not fill an average partition, since slicing would not help.
    If a slice must fit in memory, `max_rows` caps its expected size, producing more slices instead.
    This scans the given columns up to twice, so materialize `df` first if it is expensive to compute.
    """
    num_rows = df.count()
    num_partitions = shuffle_partitions(df.sparkSession)
    num_slices = max(_SLICES_PER_PARTITION * num_partitions, _MIN_SLICES)
    slice_rows = math.ceil(
        min(
            max(num_rows / num_slices, min_slice_rows(df.sparkSession), 1),
            max_rows or math.inf,
        )
    )
    if num_rows < 2 * slice_rows:
        return None

    cuts_df = _sample_cut_points(df, keys, order_by, slice_rows)
    json_agg = F.to_json(
        F.sort_array(F.collect_list(F.struct("*"))), _MICROSECOND_TIMESTAMP_FORMATS
    )
    cuts_json, num_cuts, key_hashes = cuts_df.agg(
        json_agg, F.count("*"), F.collect_set("key_hash")
    ).first()
    if num_cuts == 0 or (
        slice_rows != max_rows and num_cuts * slice_rows * num_partitions <= num_rows
    ):
        return None
    # A JSON round trip turns cut points of any column type into a single constant in the query plan.
    cuts = F.from_json(
        F.lit(cuts_json), ArrayType(cuts_df.schema), _MICROSECOND_TIMESTAMP_FORMATS
    )
    return SlicePlan(
        keys,
        order_by,
        cuts,
        num_cuts,
        key_hashes,
        min(num_partitions, math.ceil(num_rows / slice_rows)),
    )


def deterministic_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt in [0, `num_buckets`) that distributes the rows of `df` evenly.

    Unlike a random salt, it is stable across task retries. Hashing the partition ID spreads out duplicate rows.
    """
    return F.pmod(
        F.hash(F.spark_partition_id(), *_hashable_fields(df.schema, F.col)), num_buckets
    )


def _hashable_fields(
    schema: StructType, get_column: Callable[[str], Column]
) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _hashable_fields(field.dataType, get_column(field.name).getField)
        elif not isinstance(field.dataType, ArrayType | MapType | VariantType):
            yield get_column(field.name)


def _sample_cut_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_rows: int
) -> DataFrame:
    """Sample cut points about `slice_rows` rows apart within each group. Smaller groups yield none."""
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    columns = {
        "position": _sort_key(keys, order_by),
        "key": _sort_key(keys),
        "key_hash": _key_hash(keys),
    }
    key_window = Window.partitionBy("key")
    return (
        df.sample(stride / slice_rows, seed=0)
        .select(*[expr.alias(name) for name, expr in columns.items()])
        .withColumn("place", F.row_number().over(key_window.orderBy("position")))
        .filter(F.pmod("place", F.lit(stride)) == 0)
        .withColumn(
            "repeats",
            F.count("*")
            .over(key_window.orderBy("position").rangeBetween(0, 0))
            .cast("int"),
        )
        .withColumn(
            "remaining", F.row_number().over(key_window.orderBy(F.desc("place")))
        )
    )


def _sort_key(keys: Sequence[str], order_by: Sequence[str] = ()) -> Column:
    return F.struct(*keys, *order_by) if keys or order_by else F.lit(0)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)
