"""Test reports on small synthetic inputs against hand-computed results, covering ties, nulls and boundaries."""

import json
import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from featureline.plans.catalog import all_jobs
from featureline.plans.credit import FEATURES
from featureline.plans.inputs import TABLES
from tests.odd_tables import REGISTRY_TABLES
from tests.support import START, assert_same_rows, at

JOBS, NAN, INF = all_jobs(), math.nan, math.inf
DAY = 86_400
MID_YEAR = datetime(2017, 7, 1)
NEW_YEAR = datetime(2018, 1, 1)
JAN_22 = date(2018, 1, 22)
JAN_23 = date(2018, 1, 23)
LOG_3 = math.log(3)


def rows(columns: str, *values) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def model(
    version: int, bias: float = 0.0, mean: float = 0.0, scale: float = 1.0
) -> dict:
    """Build a model version record for a network whose logit is the standardized `amt_credit` plus `bias`."""
    input_weights = [float(name == "amt_credit") for name in FEATURES]
    scaler = {
        "feature_names": FEATURES,
        "scaler_mean": [mean] * 10,
        "scaler_scale": [scale] * 10,
    }
    layers = {
        "w1": [*input_weights, *(-w for w in input_weights)],
        "b1": [0, 0],
        "w2": [1, 0, 0, 1],
        "b2": [0, 0],
        "w3": [1, -1],
    }
    return {"model_version": version, "model_name": "m", **scaler, **layers, "b3": bias}


def entry(
    offset_seconds: float = 0, probability: float = 0.5, name: str = "m", **inputs
) -> dict:
    return {
        "timestamp": at(offset_seconds).isoformat(),
        "inputs": inputs,
        "prediction_prob": probability,
        "model_name": name,
    }


def delivery(
    delivery_id: int, *entries: dict, message: int | None = None, arrived: float = 0
) -> dict:
    ids = {
        "delivery_id": delivery_id,
        "message_id": message or delivery_id,
        "worker": "w",
    }
    return {**ids, "arrived_at": at(arrived), "body": json.dumps(entries)}


def applications(*values) -> list[dict]:
    return rows("sk_id_curr target amt_credit", *values)


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a function that runs a job on the given tables.

    Omitted tables are empty, apart from a default model and its `prod` alias. Omitted columns are null.
    """

    def run_job(job_name: str, options: dict | None = None, **tables):
        default_aliases = rows(
            "change_id alias_name model_version set_at", (1, "prod", 1, START)
        )
        tables = {
            "model_versions": [model(1)],
            "model_aliases": default_aliases,
            **tables,
        }
        for name in (*TABLES, *REGISTRY_TABLES):
            schema = pq.read_schema(f"{small_dir}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema),
                tmp_path / f"{name}.parquet",
            )
        return JOBS[job_name](spark, str(tmp_path), **options or {})

    return run_job


def test_feature_drift_daily(run):
    # Bin edges are 1 and 2, so the training proportions are 1/2, 1/2 and 0. Bins include their upper edge.
    first_day_entries = [entry(AMT_CREDIT=value) for value in (1, 1, 0, 2, NAN, None)]
    result = run(
        "feature_drift_daily",
        application_train=applications((1, 0, 1), (2, 0, 2)),
        log_messages=[delivery(1, *first_day_entries, entry(DAY, AMT_CREDIT=2.5))],
    )
    second_day_psi = 2 * 0.4999 * math.log(5000) + 0.9999 * math.log(10_000)
    assert_same_rows(
        result,
        [
            (JAN_22, "amt_credit", 4, LOG_3 / 4),
            (JAN_23, "amt_credit", 1, second_day_psi),
        ],
    )


def test_feature_distribution_distance(run):
    # Training values are 0, 2, 2, 4 and serving values are 2, 6. Their CDFs are 3/4 and 1/2 at 2, and 1 and 1/2 at 4.
    result = run(
        "feature_distribution_distance",
        application_train=applications((1, 0, None), (2, 0, 2), (3, 1, 2), (4, 1, 4)),
        log_messages=[delivery(1, *[entry(AMT_CREDIT=value) for value in (2, 6, INF)])],
    )
    other_feature_rows = [
        (name, 4, 0, 0.0, None, None) for name in FEATURES if name != "amt_credit"
    ]
    assert_same_rows(result, [("amt_credit", 4, 2, 2.0, 4.0, 0.5), *other_feature_rows])


def test_score_drift_daily(run):
    # Day 0 is in the baseline window for day 7 but not for day 8. A score of 1 falls in the last bin.
    scores = [
        (0, 0.0),
        (0, 1.0),
        (0, 1.5),
        (7, 0.05),
        (7, 0.9),
        (7, 0.95),
        (7, 1.0),
        (8, 0.0),
        (8, 0.9),
    ]
    message = delivery(
        1,
        *[entry(day * DAY, score) for day, score in scores],
        entry(DAY, 0.5, "M"),
        entry(DAY, NAN),
    )
    expected = [
        (JAN_22, "m", 2, 0, None),
        (JAN_23, "M", 1, 0, None),
        (date(2018, 1, 29), "m", 4, 2, LOG_3 / 4),
        (date(2018, 1, 30), "m", 2, 4, LOG_3 / 4),
    ]
    assert_same_rows(run("score_drift_daily", log_messages=[message]), expected)


def test_stream_drift_monitor(run):
    values = [(0, 1), (3599.5, 3), (3600, -2), (3601, 0), (3602, NAN), (7200, 9)]
    result = run(
        "stream_drift_monitor",
        {"min_observed": 2},
        model_versions=[model(1, mean=1, scale=2)],
        log_messages=[
            delivery(1, *[entry(second, AMT_CREDIT=value) for second, value in values])
        ],
    )
    expected = [
        (at(0), 2, 2.0, 0.5, False),
        (at(3600), 2, -1.0, -1.0, True),
        (at(7200), 1, 9.0, 4.0, False),
    ]
    assert_same_rows(result.drop("feature"), expected)


def test_raw_key_audit(run):
    result = run(
        "raw_key_audit",
        application_train=applications(
            (1, 0, NAN), (1, 0, NAN), (1, 0, 5), (2, 1, 5), (None, 0, 5), (None, 0, 5)
        ),
        bureau=rows(
            "sk_id_curr credit_active",
            (1, "Active"),
            (1, "active"),
            (9, None),
            (None, None),
        ),
    )
    expected = [
        ("application_train", 6, 2, 2, 2, 3, 1),
        ("application_test", *[0] * 6),
        ("bureau", 4, 1, 2, 0, 2, 1),
    ]
    assert_same_rows(result, expected)


def test_feature_profile(run):
    result = run(
        "feature_profile",
        application_train=applications(
            (1, 0, 0), (2, None, 6), (3, 0, NAN), (4, 0, None), (4, 1, None)
        ),
        bureau=rows("sk_id_curr sk_id_bureau", (1, None)),
    )
    expected = [
        ("amt_credit", 0, 3, 1, 1, 0.0, 6.0, 3.0),
        ("amt_credit", 1, 1, 1, 0, None, None, None),
        ("bureau_credit_count", 0, 3, 2, 1, 0.0, 0.0, 0.0),
        ("bureau_credit_count", 1, 1, 1, 0, None, None, None),
    ]
    assert_same_rows(
        result.filter("feature IN ('amt_credit', 'bureau_credit_count')"), expected
    )


def test_feature_freshness(run):
    decisions = [
        (1, 1, at(0)),
        (2, 1, at(1.5 * DAY)),
        (3, 1, at(-1)),
        (4, None, at(0)),
        (5, 1, None),
    ]
    result = run(
        "feature_freshness",
        loan_decisions=rows("decision_id sk_id_curr event_timestamp", *decisions),
        application_updates=rows(
            "sk_id_curr event_timestamp", (1, at(0)), (1, at(0)), (None, at(0))
        ),
        bureau=rows("sk_id_curr reported_at", (1, None)),
    )
    january = date(2018, 1, 1)
    assert_same_rows(
        result,
        [
            (january, "application", 4, 2, 0.75, 1.5),
            (january, "bureau", 4, 0, None, None),
        ],
    )


def test_training_serving_skew(run):
    updates = [
        (1, 1, at(0), at(10), NAN),
        (2, 1, at(20), at(20), 5),
        (3, 1, at(20), at(30), 7),
    ]
    decisions = [(second, 1, at(second)) for second in (-1, 9, 10, 20, 30)]
    result = run(
        "training_serving_skew",
        application_updates=rows(
            "update_id sk_id_curr event_timestamp loaded_at amt_credit", *updates
        ),
        loan_decisions=rows(
            "decision_id sk_id_curr event_timestamp", *decisions, (99, None, at(9))
        ),
    )
    assert_same_rows(result, [(9, 1, 1, None, 0), (20, 1, 3, 2, 1)])


def test_snapshot_changes(run):
    updates = [
        (1, 1, MID_YEAR, 1, NAN),
        (2, 1, MID_YEAR, None, NAN),
        (3, 1, NEW_YEAR, NAN, NAN),
        (4, 1, START, 9, 9),
        (5, 2, NEW_YEAR, 4, None),
        (6, 3, None, 4, 4),
    ]
    columns = "update_id sk_id_curr event_timestamp amt_credit amt_annuity"
    added_rows = [
        (2, name, "added", None, 4.0 if name == "amt_credit" else None)
        for name in FEATURES[:5]
    ]
    result = run("snapshot_changes", application_updates=rows(columns, *updates))
    assert_same_rows(result, [(1, "amt_credit", "changed", None, NAN), *added_rows])


def test_decision_backtest(run):
    alias_changes = [
        (1, "prod", 1, at(0)),
        (2, "prod", 2, at(0)),
        (3, "staging", 1, at(5)),
        (4, "prod", 1, at(20)),
    ]
    decisions = [
        (1, 1, at(-1)),
        (2, 1, at(0)),
        (3, 1, at(10)),
        (4, 1, at(20)),
        (5, None, at(20)),
        (6, 1, None),
    ]
    result = run(
        "decision_backtest",
        model_versions=[model(1), model(2, bias=-LOG_3)],
        model_aliases=rows("change_id alias_name model_version set_at", *alias_changes),
        application_updates=rows(
            "update_id sk_id_curr event_timestamp amt_credit", (1, 1, at(10), LOG_3)
        ),
        loan_decisions=rows("decision_id sk_id_curr event_timestamp", *decisions),
    )
    scored_rows = [
        (2, 2, -LOG_3, 0.25),
        (3, 2, 0.0, 0.5),
        (4, 1, LOG_3, 0.75),
        (5, 1, 0.0, 0.5),
    ]
    assert_same_rows(
        result, [(1, None, None, None), *scored_rows, (6, None, None, None)]
    )


def test_score_deciles(run):
    # With four rows, ranks 1 to 4 fall in deciles 1, 3, 6 and 8. Applicants 2 and 3 tie, and 2 is ranked first.
    result = run(
        "score_deciles",
        application_train=applications(
            (1, 0, -LOG_3), (2, 0, 0), (3, 1, NAN), (4, 1, LOG_3)
        ),
    )
    high_risk_deciles = [(1, 1, 1, 0.75, 1.0, 0.5), (3, 1, 0, 0.5, 0.0, 0.5)]
    assert_same_rows(
        result,
        [*high_risk_deciles, (6, 1, 1, 0.5, 1.0, 1.0), (8, 1, 0, 0.25, 0.0, 1.0)],
    )


def test_version_comparison(run):
    # The latest version triples the odds: 1/2 becomes 3/4, 1/19 becomes 1/7, and 1/25 becomes 1/9.
    result = run(
        "version_comparison",
        model_versions=[model(1), model(2, bias=LOG_3)],
        application_train=applications(
            (1, 0, 0), (2, 0, -math.log(18)), (3, 0, -math.log(24))
        ),
        application_test=applications((1, None, 0), (4, None, 1000)),
    )
    low_score_row = (0, 1, 2, (12 / 133 + 16 / 225) / 2, 12 / 133)
    assert_same_rows(
        result, [low_score_row, (5, 7, 1, 0.25, 0.25), (9, 9, 1, 0.0, 0.0)]
    )


def test_feature_importance(run):
    result = run(
        "feature_importance",
        application_train=applications((1, 1, LOG_3), (2, 0, -LOG_3)),
    )
    baseline_loss = math.log(4 / 3)
    unused_features = sorted(set(FEATURES) - {"amt_credit"})
    tied_rows = [
        (name, 0.0, baseline_loss, baseline_loss, rank)
        for rank, name in enumerate(unused_features, 2)
    ]
    assert_same_rows(
        result, [("amt_credit", 0.25, math.log(2), baseline_loss, 1), *tied_rows]
    )


def test_log_input_fields(run):
    message = delivery(
        1, entry(a=1, A=None), entry(a="1"), entry(a=INF), entry(), entry(DAY, a=None)
    )
    expected = [
        (JAN_22, "m", "a", 3, 1, 0, 1),
        (JAN_22, "m", "A", 1, 0, 1, 3),
        (JAN_23, "m", "a", 1, 0, 1, 0),
    ]
    assert_same_rows(
        run("log_input_fields", log_messages=[message, delivery(2, entry(b=1), {})]),
        expected,
    )


def test_log_daily_summary(run):
    redelivered_entries = [entry(0, 0.0), entry(0.5, 1.0)]
    deliveries = [
        delivery(1, *redelivered_entries, arrived=DAY - 1),
        delivery(2, *redelivered_entries, message=1, arrived=DAY + 0.25),
        delivery(3, entry(9, 1.01), entry(DAY, NAN), arrived=10),
    ]
    expected = [
        (JAN_22, "m", 5, 3, 2, 1, 0.5, 1.0, DAY + 0.25, 2),
        (JAN_23, "m", 1, 1, 1, 1, None, None, 10.0 - DAY, 0),
    ]
    assert_same_rows(run("log_daily_summary", log_messages=deliveries), expected)


def test_label_prediction_logs(run):
    deliveries = [
        delivery(2, entry(), entry(), message=1),
        delivery(1, entry(), entry(), entry(), arrived=5),
    ]
    reports = [
        (1, 1, 0, 1, at(9)),
        (2, 1, 0, 0, at(8)),
        (3, 1, 0, -1, at(10)),
        (4, 1, 1, 1, at(9)),
        (5, 1, 1, 0, at(9)),
        (6, 1, None, 1, at(9)),
        (7, 8, 0, 1, at(9)),
    ]
    outcomes = rows("outcome_id message_id pos target reported_at", *reports)
    result = run(
        "label_prediction_logs", log_messages=deliveries, prediction_outcomes=outcomes
    )
    expected = [(0, 2, 1, 1), (1, 2, 5, 0), (2, 1, None, None)]
    assert_same_rows(
        result.select("pos", "delivery_id", "outcome_id", "target"), expected
    )


CALLS = rows(
    "call_id instance ts route status latency_ms",
    (1, "a", at(15), "/x", 200, 5.0),
    (1, "a", at(15), "/x", 200, 5.0),
    (2, "a", at(0.5), "/x", 400, 7.0),
    (3, "a", at(31), "/x", 399, NAN),
    (4, "a", at(45), None, None, 3.0),
)


def test_request_counters(run):
    expected = [
        ("a", "/x", at(15), 2, 1, 1),
        ("a", "/x", at(45), 1, 2, 1),
        ("a", None, at(45), 1, 0, 1),
    ]
    assert_same_rows(run("request_counters", request_timings=CALLS), expected)


def test_request_latency_histogram(run):
    result = run("request_latency_histogram", {"bounds_ms": [5]}, request_timings=CALLS)
    expected = [
        ("/x", at(15), 5.0, 1),
        ("/x", at(15), INF, 2),
        (None, at(45), 5.0, 1),
        (None, at(45), INF, 1),
    ]
    assert_same_rows(result.drop("instance"), expected)


def test_stream_request_windows(run):
    early_stats = (2, 1, 6.0, 7.0)
    combined_stats = (4, 2, 5.0, 7.0)
    late_stats = (2, 1, 3.0, 3.0)
    windows = {
        15: early_stats,
        30: early_stats,
        45: combined_stats,
        60: combined_stats,
        75: late_stats,
        90: late_stats,
    }
    expected = [("a", at(end), *stats) for end, stats in windows.items()]
    assert_same_rows(run("stream_request_windows", request_timings=CALLS), expected)


def test_server_health_ratios(run):
    # Only the window ending at 300 contains both samples (60 and 300). Their increase is extrapolated by 5/4 to cover it.
    counter_increases = {
        ("a", "request_success"): 12,
        ("a", "request_failure"): 4,
        ("a", "queue_duration_us"): 24_000,
        ("idle", "request_success"): 0,
        ("idle", "request_failure"): 0,
        ("idle", "compute_duration_us"): 8,
        ("unseen", "request_failure"): 4,
    }
    samples = [
        (f"nv_inference_{metric}", instance, at(second), value)
        for (instance, metric), increase in counter_increases.items()
        for second, value in ((60, 10**6), (300, 10**6 + increase))
    ]
    result = run(
        "server_health_ratios",
        metric_samples=rows("metric instance ts value", *samples),
    )
    assert_same_rows(
        result,
        [
            ("a", at(300), 15.0, 5.0, 0.25, 2.0, None),
            ("idle", at(300), 0.0, 0.0, *[None] * 3),
        ],
    )


def test_server_config_report(run):
    # The throughput of a single-inference run is 1 / latency. The latency limit is inclusive.
    sweep_runs = [
        (16, 1, 1500),
        (8, 8, 500),
        (8, 1, 500),
        (32, 1, 500),
        (64, 1, 1501),
        (4, 1, None),
    ]
    timings = [
        (run_id, batch_size, 0, 1, concurrency, at(0), latency)
        for run_id, (batch_size, concurrency, latency) in enumerate(sweep_runs)
    ]
    columns = "run_id max_batch_size queue_delay_us instance_count concurrency sent_at latency_us"
    expected = [
        (8, 0, 1, 1, 1, 2000.0, 500.0, 2.0, -2 / 3),
        (32, 0, 1, 2, 1, 2000.0, 500.0, 2.0, -2 / 3),
        (16, 0, 1, 3, 1, 2000 / 3, 1500.0, 0.0, 0.0),
    ]
    assert_same_rows(
        run("server_config_report", sweep_timings=rows(columns, *timings)), expected
    )
