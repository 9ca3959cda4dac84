"""Test that skewed groups are split into slices and that skew-aware operators return exact results."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureline.operators.asof import point_in_time_join
from featureline.operators.joins import balanced_many_to_many_join, salted_join
from featureline.operators.running import (
    interpolated_quantile,
    running_sums,
    value_distribution,
    with_rank,
)
from featureline.operators.search import with_count_below
from featureline.operators.slicing import MIN_SLICE_ROWS_SETTING, SLICE, plan_slices
from featureline.plans.credit import APPLICATION_FEATURES
from featureline.plans.retrieval.decisions import label_join
from tests.support import assert_same_rows, make_df, settings


def test_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(90_000).selectExpr("IF(id < 30000, -1, id) AS key", "id * id AS t")
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1000"}):
        slice_plan = plan_slices(df, ["key"], ["t"])
    sliced_df = slice_plan.place(df)
    assert sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 3000
    assert sliced_df.filter((F.col("key") != -1) & (F.col(SLICE) != 0)).isEmpty()
    partition_sizes_df = (
        slice_plan.shuffle(sliced_df).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes_df.selectExpr("max(count) / avg(count)").first()[0] < 1.3


def test_uniform_keys_are_not_sliced(spark):
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1000"}):
        assert (
            plan_slices(spark.range(90_000).selectExpr("id DIV 10 AS key"), ["key"])
            is None
        )


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 9])
@pytest.mark.parametrize("inclusive", [False, True])
def test_count_below_matches_linear_scan(spark, length, inclusive):
    items = [2 * (i // 2) for i in range(length)]
    values = [None, *range(-1, 10)]
    df = make_df(spark, "v int", [[v] for v in values])
    result_df = with_count_below(
        df,
        "n",
        F.lit(items).cast("array<int>"),
        length,
        F.col("v"),
        inclusive=inclusive,
    )
    assert_same_rows(
        result_df,
        [
            (v, 0 if v is None else sum(item < v + inclusive for item in items))
            for v in values
        ],
    )


def test_running_sums_match_brute_force(spark, slicing):
    rng, rows, expected = random.Random(1), [], []
    for key, size in ((None, 300), ("hot", 400), ("small", 3)):
        sort_keys = [
            None,
            -math.inf,
            *sorted(rng.gauss(0, 1e-9) for _ in range(size)),
            math.inf,
            math.nan,
        ]
        counts = [rng.randrange(5) for _ in sort_keys]
        rows += [
            (key, sort_key, n, i)
            for i, (sort_key, n) in enumerate(zip(sort_keys, counts))
        ]
        expected += [
            (key, i, running_sum, sum(counts))
            for i, running_sum in enumerate(accumulate(counts))
        ]
    rng.shuffle(rows)
    sums_df = running_sums(
        make_df(spark, "key string, place double, n int, i int", rows),
        ["key"],
        ["place"],
        ["n"],
    )
    assert_same_rows(sums_df.drop("place", "n"), expected)


@pytest.mark.parametrize(
    "typed",
    [
        "timestamp_micros(id - 200)",
        "date_from_unix_date(int(id))",
        "cast(id / 1000 AS decimal(30, 20))",
        "float(id / 7)",
        "binary(lpad(string(id), 3, '0'))",
        "concat('\"ü', lpad(string(id), 3, '0'))",
    ],
)
def test_slicing_supports_orderable_types(spark, slicing, typed):
    ranked_df = with_rank(
        spark.range(400).selectExpr("id", f"{typed} AS value"), [F.col("value")]
    )
    assert_same_rows(ranked_df.select("id", "rank"), [(i, i + 1) for i in range(400)])


def test_skew_joins_support_unhashable_columns(spark, slicing):
    left_df = spark.range(300).selectExpr(
        "1 AS key", "5 AS t", "map(id, id) AS m", "struct(parse_json('1')) AS s"
    )
    right_df = make_df(spark, "key int, t int, x int", [(1, 5, 7)])
    for joined_df in (
        salted_join(left_df, [right_df], ["key"]),
        point_in_time_join(left_df, right_df, ["key"], "t"),
    ):
        assert_same_rows(
            joined_df.selectExpr("map_keys(m)[0]", "x"), [(i, 7) for i in range(300)]
        )


def test_rank_breaks_ties_on_skewed_value(spark, slicing):
    rows = [(i, 0.5 if i % 3 == 0 else (i * 37 % 101) / 101) for i in range(600)]
    ranked_df = with_rank(
        make_df(spark, "id int, score double", rows), [-F.col("score"), F.col("id")]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert_same_rows(
        ranked_df, [(*row, rank, 600) for rank, row in enumerate(sorted_rows, 1)]
    )


def test_quantiles_are_exact(spark, slicing):
    rng = random.Random(2)
    groups = {
        "one": [7],
        "two": [1, 4],
        "many": [5] * 200 + [rng.randrange(900) for _ in range(501)],
    }
    df = make_df(
        spark,
        "key string, v int",
        [(key, v) for key, values in groups.items() for v in values],
    )
    quantiles = (0, 0.5, 0.99, 1)
    result_df = (
        value_distribution(df, ["key"], "v")
        .groupBy("key")
        .agg(*[interpolated_quantile("v", q) for q in quantiles])
    )
    assert_same_rows(
        result_df.collect(),
        [(key, *np.quantile(values, quantiles)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_builtin_join(spark, slicing, how):
    duplicate_rows = [(1, 0)] * 200
    null_key_rows = [(None, i) for i in range(200)]
    uniform_rows = [(i, i) for i in range(99)]
    left_df = make_df(
        spark, "key int, a int", duplicate_rows + null_key_rows + uniform_rows
    )
    right_df = make_df(
        spark, "key int, b int", [(1, 1), (1, 1), (1, 2), (None, 3), (5, 4), (500, 5)]
    )
    assert_same_rows(
        salted_join(left_df, [right_df], ["key"], how),
        left_df.join(right_df, "key", how),
    )


def test_salted_join_matches_int_and_bigint_keys(spark, slicing):
    left_df = make_df(spark, "key bigint", [[1]] * 200)
    right_df = make_df(spark, "key int, b int", [(1, 7)])
    assert_same_rows(salted_join(left_df, [right_df], ["key"]), [(1, 7)] * 200)


def test_many_to_many_join_matches_builtin_join(spark, slicing):
    left_df = make_df(
        spark,
        "key int, a int",
        [(1, 0)] * 40 + [(2, 1), (2, 2), (None, 3), (3, 4), (4, 5)],
    )
    right_df = make_df(
        spark,
        "key bigint, b int",
        [(1, 1), (1, 1), (None, 3), (3, 4), *((2, i) for i in range(90))],
    )
    assert_same_rows(
        balanced_many_to_many_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key"),
    )


@pytest.mark.parametrize(("rows", "frequent"), [(9000, 3000), (1_000_000, 8000)])
def test_join_key_skewed_on_both_sides_is_spread_across_partitions(
    spark, tmp_path, rows, frequent
):
    key_expr = f"IF(id < {frequent}, -1, id) AS sk_id_curr"
    feature_exprs = [f"id AS {name}" for name in APPLICATION_FEATURES]
    applications_df = spark.range(0, rows, 1, 1).selectExpr(
        key_expr, "0 AS target", *feature_exprs
    )
    applications_df.write.parquet(str(tmp_path / "application_train.parquet"))
    applications_df.limit(0).write.parquet(str(tmp_path / "application_test.parquet"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = [
            row[1]
            for row in label_join(spark, str(tmp_path))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        sum(partition_sizes) == frequent**2 + rows - frequent
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_max_rows_limits_slice_size(spark):
    df = spark.range(200_000).selectExpr("IF(id < 20000, -1, id) AS key", "id AS t")
    sliced_df = plan_slices(df, ["key"], ["t"], max_rows=500).place(df)
    assert sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 1000
