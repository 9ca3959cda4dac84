"""Test the query plan properties that determine performance at scale."""

import re

import pytest

from featureline.plans.catalog import all_jobs
from tests.support import settings

JOBS = all_jobs()
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job_name: str) -> str:
        with settings(spark, LARGE_TABLE_SETTINGS):
            JOBS[job_name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("historical_features", 1),
        ("training_serving_skew", 1),
        ("decision_backtest", 1),
        ("snapshot_changes", 1),
        ("build_training_set", 3),
        ("online_lookup", 3),
        ("counter_increase", 2),
        ("log_envelopes", 0),
        ("log_replay", 0),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name",
    ["score_applicants", "log_envelopes", "version_comparison", "feature_importance"],
)
def test_plan_has_single_arrow_udf_node(plan_of, name):
    assert plan_of(name).count("ArrowEvalPython") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("feature_view_scan")
    assert "GreaterThanOrEqual(event_timestamp" in plan and "loaded_at" not in plan
    assert "EqualTo(metric,nv_inference_load_ratio_bucket)" in plan_of(
        "load_ratio_quantiles"
    )
    assert "remarks" not in plan_of("score_applicants")


def test_day_filter_prunes_log_partitions(spark, small_dir, tmp_path, capsys):
    JOBS["land_prediction_logs"](spark, small_dir, str(tmp_path))
    summary_df = JOBS["log_daily_summary"](spark, small_dir, str(tmp_path)).filter(
        "log_date = DATE '2018-01-25'"
    )
    for filtered_df in (
        summary_df,
        JOBS["compact_prediction_log"](spark, str(tmp_path)).filter("day = 25"),
    ):
        with settings(spark, LARGE_TABLE_SETTINGS):
            filtered_df.explain()
        assert re.search(
            r"PartitionFilters: \[[^]]*day#[^]]*25\)", capsys.readouterr().out
        )
