"""Tests for counter metric functions against a pure-Python reference evaluated at each step."""

import math
import random
from datetime import timedelta
from itertools import pairwise

import pytest

from featureline.operators import counters
from featureline.plans.monitoring.servers import serving_dashboard
from tests.support import as_rows, assert_same_rows, at, make_df

SCHEMA = "series string, ts timestamp_ntz, value double"


def seconds(count):
    return timedelta(seconds=count)


@pytest.fixture(scope="module")
def points():
    """Generate (second, value) points for one multi-hour series with counter resets, gaps and boundary samples."""
    rng = random.Random(4)
    second = -100
    value = 50.0
    series = []
    for _ in range(600):
        second += rng.choice([1, 5, 15, 15, 15, 15, 16, 30, 60, 61] * 8 + [300, 9000])
        value = rng.choice([value + rng.randrange(20)] * 12 + [0.0, 3.0, -2.0])
        series.append((second, value))
    return series


@pytest.fixture(scope="module")
def samples(spark, points):
    noise = [(second, value - 1) for second, value in points[::7]] + points[::5]
    noise += [
        (second + 0.5, invalid)
        for second, _ in points[::9]
        for invalid in (None, math.nan, math.inf)
    ]
    return make_df(
        spark,
        SCHEMA,
        [(None, at(second), value) for second, value in noise + points[::-1]],
    )


def steps(points, step):
    return range(-600 // step * step, points[-1][0] + 600, step)


def test_increase_adds_post_reset_value(spark):
    df = make_df(
        spark,
        SCHEMA,
        [
            ("s", at(t), v)
            for t, v in [(15, 100.0), (30, 130.0), (45, 10.0), (60, 30.0)]
        ],
    )
    result_df = counters.increase_at_steps(df, ["series"], seconds(60), seconds(60))
    assert_same_rows(result_df, [("s", at(60), 4, 60.0, 80.0, 80 / 60)])


@pytest.mark.parametrize(("window", "step"), [(60, 15), (300, 60), (20, 45), (50, 15)])
def test_increase(samples, points, window, step):
    expected = []
    for end in steps(points, step):
        in_window = [point for point in points if end - window < point[0] <= end]
        if len(in_window) >= 2:
            delta = sum(b if b < a else b - a for (_, a), (_, b) in pairwise(in_window))
            (first_ts, first_value), span, num_intervals = (
                in_window[0],
                in_window[-1][0] - in_window[0][0],
                len(in_window) - 1,
            )
            boundary_gaps = (first_ts - (end - window), end - in_window[-1][0])
            to_start, to_end = (
                (
                    span / num_intervals / 2
                    if 10 * gap * num_intervals >= 11 * span
                    else gap
                )
                for gap in boundary_gaps
            )
            if delta > 0 and first_value >= 0:
                to_start = min(to_start, span * first_value / delta)
            expected.append(
                (
                    at(end),
                    len(in_window),
                    delta,
                    delta * (span + to_start + to_end) / span,
                )
            )
    result_df = counters.increase_at_steps(
        samples, ["series"], seconds(window), seconds(step)
    )
    assert_same_rows(result_df.drop("series", "rate"), expected)


@pytest.mark.parametrize("lookback", [0, 20, 300])
def test_value_at_steps(samples, points, lookback):
    values_by_step = {
        end: [value for second, value in points if end - lookback <= second <= end]
        for end in steps(points, 15)
    }
    result_df = counters.value_at_steps(
        samples, ["series"], seconds(lookback), seconds(15)
    )
    assert_same_rows(
        result_df,
        [
            (None, at(end), values[-1])
            for end, values in values_by_step.items()
            if values
        ],
    )


def test_detects_gaps_and_resets_across_hour_boundaries(samples, points):
    transitions = [
        (at(t), at(s), b, a, t - s > 60, b < a) for (s, a), (t, b) in pairwise(points)
    ]
    result_df = counters.find_gaps_and_resets(samples, ["series"], seconds(60))
    assert_same_rows(
        result_df.drop("series"), [row for row in transitions if row[-1] or row[-2]]
    )


def test_hourly_rollup_sums_to_series_totals(samples, points):
    pairs = list(pairwise(value for _, value in points))
    totals_df = counters.hourly_rollup(samples, ["series"]).selectExpr(
        "sum(sample_count)", "sum(growth)", "sum(resets)"
    )
    total_increase = sum(b if b < a else b - a for a, b in pairs)
    num_resets = sum(b < a for a, b in pairs)
    assert as_rows(totals_df) == [(len(points), total_increase, num_resets)]


def test_histogram_quantiles(spark):
    histograms = {
        "plain": [
            (1.0, 20.0),
            (2.0, 80.0),
            (4.0, 100.0),
            (math.inf, 100.0),
            (math.nan, 500.0),
            (0.0, 500.0),
        ],
        "dips and overflows": [(1.0, 60.0), (2.0, 50.0), (math.inf, 100.0)],
        "no infinite bucket": [(1.0, 5.0)],
        "only the infinite bucket": [(math.inf, 5.0)],
        "empty": [(1.0, 0.0), (math.inf, 0.0)],
    }
    df = make_df(
        spark,
        "name string, le double, value double",
        [(n, *b) for n, h in histograms.items() for b in h],
    )
    result_df = counters.histogram_quantiles(df, ["name"], {"p50": 0.5, "p95": 0.95})
    assert_same_rows(
        result_df,
        [("plain", 100.0, 1.5, 3.5), ("dips and overflows", 100.0, 50 / 60, 2.0)],
    )


def test_dashboard_time_range_matches_filtered_full_result(spark, small_dir):
    all_rows = as_rows(serving_dashboard(spark, small_dir))
    start = sorted(row[3] for row in all_rows)[len(all_rows) // 2]
    end = start + seconds(120)
    filtered_df = serving_dashboard(spark, small_dir, start=start, end=end)
    assert_same_rows(filtered_df, [row for row in all_rows if start <= row[3] <= end])
