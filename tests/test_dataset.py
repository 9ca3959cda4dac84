"""Tests for dataset aggregation, imputation, splitting and standardization."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featureline.errors import NotFoundError
from featureline.operators.measures import (
    aggregate_at_times,
    aggregate_entities,
    count_of,
    count_where,
    mean_of,
    sum_of,
)
from featureline.operators.reshape import (
    assemble_features,
    feature_order,
    union_by_name,
)
from featureline.operators.scaling import fit_scaler
from featureline.operators.split import class_quotas, stratified_folds, stratified_split
from featureline.plans.features.online import feature_store_refresh
from featureline.plans.training.dataset import build_training_set
from tests.support import as_rows, assert_same_rows, at, make_df

MEASURES = {
    "ids": count_of("id"),
    "active": count_where("status = 'Active'"),
    "mean": mean_of("x"),
    "sum": sum_of("x"),
}


def test_measures_ignore_nulls_and_propagate_nan(spark):
    rows = [
        (1, 1, "Active", -1.0),
        (1, 2, "active", None),
        (1, None, None, 3.0),
        (2, None, None, None),
    ]
    df = make_df(
        spark,
        "key int, id int, status string, x double",
        [*rows, (None, 1, "Active", math.nan)],
    )
    expected = [
        (1, 2, 1, 1.0, 2.0),
        (2, 0, 0, None, None),
        (None, 1, 1, math.nan, math.nan),
    ]
    assert_same_rows(aggregate_entities(df, ["key"], MEASURES), expected)


def test_aggregate_at_times_is_cumulative(spark):
    rows = [
        (1, at(10), 1),
        (1, at(25), 2),
        (1, at(31), 4),
        (2, at(30), 8),
        (1, None, 16),
        (None, at(0), 32),
    ]
    df = make_df(spark, "key int, ts timestamp_ntz, x bigint", rows)
    snapshots_df = aggregate_at_times(
        df, ["key"], "ts", {"sum": sum_of("x")}, [at(30), at(0), at(10), at(20), at(10)]
    )
    assert_same_rows(
        snapshots_df, [(1, at(10), 1), (1, at(20), 1), (1, at(30), 3), (2, at(30), 8)]
    )


def test_union_keeps_duplicates_and_fills_missing_columns(spark):
    union_df = union_by_name(
        make_df(spark, "a int, b int", [(1, 2)]), make_df(spark, "a int", [[1], [1]])
    )
    assert_same_rows(union_df, [(1, 2), (1, None), (1, None)])


def test_feature_order_is_preserved_after_reordering_and_parquet_round_trip(
    spark, tmp_path
):
    assembled_df = assemble_features(
        make_df(spark, "a int, id int, b double", [(None, None, math.nan)]), ["b", "a"]
    )
    assembled_df.select("id", "a", "b").write.parquet(str(tmp_path / "set"))
    stored_df = spark.read.parquet(str(tmp_path / "set"))
    assert feature_order(stored_df) == ["b", "a"]
    assert_same_rows(stored_df, [(None, 0.0, 0.0)])


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=5), st.integers(0, 100))
def test_quotas_sum_to_total_and_are_within_one_of_proportional_share(sizes, percent):
    quotas = class_quotas(dict(enumerate(sizes)), percent / 100)
    expected_total = -(-sum(sizes) * percent // 100)
    assert sum(quotas.values()) == expected_total
    assert all(
        abs(quotas[c] * sum(sizes) - expected_total * size) < sum(sizes)
        for c, size in enumerate(sizes)
    )


def test_quotas_break_remainder_ties_by_lowest_class_label():
    assert class_quotas({1: 2, 0: 2}, 0.2) == {0: 1, 1: 0}


@pytest.mark.parametrize(
    ("negatives", "positives"), [(0, 0), (1, 0), (1, 1), (90, 10), (250_003, 20_001)]
)
def test_split_has_exact_sizes(spark, negatives, positives):
    df = spark.range(negatives + positives).withColumn(
        "y", (F.col("id") >= negatives).cast("int")
    )
    validation_counts_df = (
        df.filter(stratified_split(df, ["id"], "y") == "validation")
        .groupBy("y")
        .count()
    )
    sizes = {label: size for label, size in enumerate([negatives, positives]) if size}
    assert_same_rows(
        validation_counts_df,
        [item for item in class_quotas(sizes, 0.2).items() if item[1]],
    )


def test_split_depends_on_seed_but_not_on_row_or_id_order(spark):
    def get_validation_ids(df, seed):
        return {
            row.id
            for row in df.filter(
                stratified_split(df, ["id"], "y", seed=seed) == "validation"
            ).collect()
        }

    df = spark.range(5000).selectExpr("id", "int(id < 500) AS y")
    validation_ids = get_validation_ids(df, 42)
    assert validation_ids == get_validation_ids(
        df.repartition(5).sortWithinPartitions(F.desc("id")), 42
    )
    assert len(validation_ids & get_validation_ids(df, 43)) < 300
    assert np.mean(list(validation_ids)) == pytest.approx(2500, abs=150)


@pytest.mark.parametrize("rows", [3, 1003])
def test_fold_sizes_differ_by_at_most_one_per_class(spark, rows):
    df = spark.range(rows).selectExpr("id", "int(id * 9 < 1000 AND id > 0) AS y")
    sizes = Counter(as_rows(df.select("y", stratified_folds(df, ["id"], "y", 5))))
    assert sum(sizes[label, fold] for label in (0, 1) for fold in range(5)) == rows
    assert all(
        np.ptp([sizes[label, fold] for fold in range(5)]) <= 1 for label in (0, 1)
    )


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_columns(spark):
    df = make_df(
        spark,
        "a double, constant double, shifted double",
        [(x, 0.1, x + 1e12) for x in (1.0, 2.0, 3.0)],
    )
    scaler = fit_scaler(df, df.columns)
    assert scaler.scale == pytest.approx([math.sqrt(2 / 3), 1, math.sqrt(2 / 3)])
    assert_same_rows(
        scaler.transform(df),
        [(z, 0.0, z) for z in (-math.sqrt(1.5), 0.0, math.sqrt(1.5))],
    )


def test_published_feature_tables_produce_same_training_set(spark, odd_dir, tmp_path):
    feature_store_refresh(spark, odd_dir, str(tmp_path), as_of=at(1))
    assert_same_rows(
        build_training_set(spark, odd_dir, str(tmp_path)),
        build_training_set(spark, odd_dir),
    )
    with pytest.raises(NotFoundError, match="not yet"):
        build_training_set(spark, odd_dir, str(tmp_path), as_of=at(0))
