"""Equi-joins that stay balanced when join keys are skewed."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.operators.reshape import union_by_name, drop_null_rows
from featureline.operators.slicing import (
    SLICE,
    min_slice_rows,
    plan_slices,
    deterministic_salt,
    shuffle_partitions,
)
from featureline.scratch import materialize

# Maximum number of keys to broadcast when prefiltering a table for a join.
MAX_BROADCAST_KEYS = 500_000

_SALT, _RIGHT_SALT = "_salt", "_right_salt"
# Parts are hash-partitioned, so an even distribution needs many more parts than partitions.
_PARTS_PER_PARTITION, _MIN_PARTS = 4, 256


def salted_join(
    left: DataFrame,
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `left` to each table on the same keys, salting skewed keys across several tasks.

    After an initial scan of its keys, `left` is shuffled once for all `tables`. Only right-side rows with skewed
    keys are replicated, once per salt. If a left row may have very many matches, see `balanced_many_to_many_join`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    # Skewed keys are identified by hash, which depends on the data type, so cast all sides to common key types.
    key_schema = union_by_name(*[side.select(*keys) for side in (left, *tables)]).schema
    key_casts = {key.name: F.col(key.name).cast(key.dataType) for key in key_schema}
    left, *tables = (side.withColumns(key_casts) for side in (left, *tables))

    join_keys = list(keys)
    if slice_plan := plan_slices(left, keys):
        max_salt = slice_plan.tied_cuts()
        row_salt = deterministic_salt(left, max_salt + 1)
        all_salts = F.explode(F.sequence(F.lit(0), max_salt))
        left = slice_plan.place(left).withColumn(_SALT, row_salt).drop(SLICE)
        tables = [
            slice_plan.place(table).withColumn(_SALT, all_salts).drop(SLICE)
            for table in tables
        ]
        join_keys.append(_SALT)
    return reduce(
        lambda joined, table: joined.join(table, join_keys, how), tables, left
    ).drop(_SALT)


def balanced_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join with tasks balanced by output size: m * k rows for a key with m left and k right rows.

    Rows are counted exactly per key on both sides. A key whose output exceeds a set share of all pairs is split
    into parts of that size by salting its left rows and, if there are too few of those, its right rows as well.
    """
    spark = left.sparkSession
    num_partitions = shuffle_partitions(spark)
    tagged_keys = union_by_name(
        left.select(*keys, F.lit(1).alias("_m")),
        right.select(*keys, F.lit(1).alias("_k")),
    )
    num_pairs = F.col("_m").cast("double") * F.col("_k")
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.count("_m").alias("_m"), F.count("_k").alias("_k")
    )
    hot_keys = materialize(
        drop_null_rows(key_counts, *keys).filter(num_pairs > min_slice_rows(spark))
    )
    if not (total := hot_keys.agg(F.sum(num_pairs)).first()[0]):
        return left.join(right, list(keys))

    num_parts = F.ceil(
        num_pairs
        / max(
            total / max(_PARTS_PER_PARTITION * num_partitions, _MIN_PARTS),
            min_slice_rows(spark),
        )
    )
    num_left_salts = F.least(num_parts, "_m")
    salt_counts = {
        _SALT: num_left_salts,
        _RIGHT_SALT: F.ceil(num_parts / num_left_salts),
    }
    # Safe to broadcast: the number of keys larger than one part is bounded by the target number of parts.
    salt_plan = F.broadcast(
        hot_keys.filter(num_parts > 1).withColumns(salt_counts).drop("_m", "_k")
    )

    def add_salts(side: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        with_salt_counts = side.join(salt_plan, list(keys), "left").fillna(
            1, subset=list(salt_counts)
        )
        with_own_salt = with_salt_counts.withColumn(
            own_salt, deterministic_salt(side, F.col(own_salt))
        )
        return with_own_salt.withColumn(
            other_salt, F.explode(F.sequence(F.lit(0), F.col(other_salt) - 1))
        )

    join_keys = [*keys, *salt_counts]
    # Repartition explicitly: Spark sizes tasks by input and would put a few rows with a huge output in one task.
    salted = [
        add_salts(*args).repartition(num_partitions, *join_keys)
        for args in ((left, *salt_counts), (right, *reversed(salt_counts)))
    ]
    return salted[0].join(salted[1].hint("merge"), join_keys).drop(*salt_counts)


def prefilter_lookup_tables(
    tables: Mapping[str, DataFrame], lookups: DataFrame, keys: Sequence[str]
) -> Mapping[str, DataFrame]:
    """Filter each table to the rows needed for a join with `lookups`.

    A broadcast semi-join filters rows during the scan, which avoids shuffling the full table.
    If `lookups` is too large to broadcast, the tables are returned unchanged.
    """
    if lookups.count() > MAX_BROADCAST_KEYS:
        return tables
    lookup_keys = F.broadcast(lookups.select(*keys))
    return {
        name: table.join(lookup_keys, list(keys), "left_semi")
        for name, table in tables.items()
    }


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null keys treated as equal, as in `groupBy`. The left side's key columns are kept."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        [
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ],
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
