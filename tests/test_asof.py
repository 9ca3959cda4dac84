"""Tests for as-of joins and feature retrieval by name."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from featureline.errors import SchemaError
from featureline.operators.asof import History, aggregate_as_of, point_in_time_join
from featureline.operators.measures import count_of, mean_of
from featureline.operators.retrieval import (
    AggregatedFeatures,
    DatedFeatures,
    features_as_of,
    features_at,
)
from tests.support import assert_same_rows, at, make_df


@pytest.fixture
def history(spark):
    rows = [
        (1, at(10), 1.0),
        (1, at(20), None),
        (1, at(30), 3.0),
        (None, at(0), 9.0),
        (1, None, 9.0),
    ]
    return make_df(spark, "key int, ts timestamp_ntz, x double", rows)


def make_spine(spark, *seconds, key=1):
    return make_df(
        spark,
        "id int, key int, ts timestamp_ntz",
        [(i, key, at(s)) for i, s in enumerate(seconds)],
    )


def test_joins_latest_row_at_or_before_timestamp_and_preserves_nulls(spark, history):
    joined_df = point_in_time_join(
        make_spine(spark, 5, 10, 25, 30, None), history, ["key"], "ts"
    )
    assert_same_rows(
        joined_df.select("id", "x"),
        [(0, None), (1, 1.0), (2, None), (3, 3.0), (4, None)],
    )


def test_ttl_boundary_is_inclusive(spark, history):
    joined_df = point_in_time_join(
        make_spine(spark, 5, 15, 15.000001),
        history,
        ["key"],
        "ts",
        ttl=timedelta(seconds=5),
    )
    expected = [(0, "absent", None), (1, "fresh", 1.0), (2, "expired", None)]
    assert_same_rows(joined_df.select("id", "match_status", "x"), expected)


def test_null_join_keys_do_not_match(spark, history):
    assert (
        point_in_time_join(make_spine(spark, 40, key=None), history, ["key"], "ts")
        .first()
        .match_status
        == "absent"
    )


@pytest.mark.parametrize("seed", range(4))
def test_aggregate_as_of_matches_brute_force_with_skewed_keys_and_timestamps(
    spark, slicing, seed
):
    rng = random.Random(seed)

    def random_key_and_time():
        key = rng.choice(
            [
                ("hot", 1),
                ("hot", 1),
                ("hot", None),
                (None, None),
                ("cold", rng.randrange(40)),
            ]
        )
        return (
            *key,
            rng.choice([None, 50, 50, rng.randrange(100), rng.randrange(100)]),
        )

    events = [
        (*random_key_and_time(), rng.choice([None, rng.randrange(1000)]))
        for _ in range(rng.choice([30, 700]))
    ]
    spine_rows = [random_key_and_time() for _ in range(500)]
    events_df = make_df(spark, "a string, b int, t int, x bigint", events)
    aggregated_df = aggregate_as_of(
        make_df(spark, "a string, b int, t int", spine_rows),
        ["a", "b"],
        "t",
        [
            History(
                events_df,
                F.col("t"),
                maxima={"top": F.col("x")},
                sums={"total": F.col("x")},
            )
        ],
    )

    def expected_aggregates(row):
        values = [
            e[3]
            for e in events
            if None not in (*row, *e) and e[:2] == row[:2] and e[2] <= row[2]
        ]
        return (max(values), sum(values)) if values else (None, None)

    assert_same_rows(
        aggregated_df, [(*row, *expected_aggregates(row)) for row in spine_rows]
    )


def test_history_key_and_time_types_can_be_narrower_than_spine(spark, slicing):
    spine_df = make_df(spark, "key bigint, t bigint", [(1, t) for t in range(300)])
    events_df = make_df(spark, "key int, t int", [(1, t) for t in range(300)])
    aggregated_df = aggregate_as_of(
        spine_df,
        ["key"],
        "t",
        [History(events_df, F.col("t"), sums={"seen": F.lit(1)})],
    )
    assert_same_rows(aggregated_df, [(1, t, t + 1) for t in range(300)])


@pytest.fixture
def sources(spark):
    dated_df = make_df(
        spark,
        "key int, ts timestamp_ntz, a int, b int",
        [(1, at(0), 1, 9), (1, at(0), 2, 3)],
    )
    events_df = make_df(
        spark,
        "key int, seen timestamp_ntz, x int",
        [(1, at(0), 2), (1, at(10), None), (1, at(20), 6)],
    )
    return {
        "dated": DatedFeatures(dated_df, "ts", ["a", "b"], ttl=timedelta(seconds=15)),
        "again": DatedFeatures(dated_df, "ts", ["a"]),
        "summed": AggregatedFeatures(
            events_df, "seen", {"n": count_of("x"), "mean": mean_of("x")}
        ),
    }


def test_features_follow_requested_order_and_views_join_independently(spark, sources):
    feature_refs = ["summed:mean", "dated:b", "summed:n"]
    features_df = features_as_of(
        make_spine(spark, -1, 10, 20), ["key"], "ts", sources, feature_refs
    )
    assert features_df.columns == ["id", "key", "ts", "mean", "b", "n"]
    assert_same_rows(
        features_df.drop("key", "ts"),
        [(0, None, None, None), (1, 2.0, 3, 1), (2, 4.0, None, 2)],
    )


@pytest.mark.parametrize("seconds", [-1, 0, 15, 20])
def test_features_at_matches_features_as_of(spark, sources, seconds):
    spine_df = make_spine(spark, seconds)
    feature_refs = ["dated:b", "summed:mean"]
    assert_same_rows(
        features_at(spine_df, ["key"], at(seconds), sources, feature_refs),
        features_as_of(spine_df, ["key"], "ts", sources, feature_refs),
    )


@pytest.mark.parametrize(
    ("wanted", "offending"),
    [
        (["dated:c"], "dated:c"),
        (["other:a"], "other:a"),
        (["a"], "a"),
        (["dated:a", "again:a"], "a"),
    ],
)
def test_rejects_unknown_and_conflicting_features(spark, sources, wanted, offending):
    with pytest.raises(SchemaError) as exc_info:
        features_as_of(make_spine(spark, 0), ["key"], "ts", sources, wanted)
    assert exc_info.value.columns == [offending]
