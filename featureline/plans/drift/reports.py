"""Feature and score drift reports. With `log_dir`, a report reads the ingested log instead of the raw messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from featureline.ml.registry import ModelRegistry
from featureline.operators.drift import (
    approximate_quantiles,
    distinct_rows_to_date,
    distribution_distance,
    quantile_drift,
    trailing_score_drift,
)
from featureline.operators.messages import validate_messages, flatten_log_entries
from featureline.operators.reshape import unpivot_features, unpivot_finite_features
from featureline.plans.catalog import job
from featureline.plans.credit import FEATURES, JSON_FIELD_NAMES, PRODUCTION
from featureline.plans.inputs import stream
from featureline.plans.logs.landing import logged_predictions
from featureline.plans.training.dataset import labelled_inputs
from featureline.scratch import scratch_folder
from featureline.sources.tables import create_small_dataframe
from featureline.streaming.drift import DriftMonitor

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _training_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_features(labelled_inputs(spark, data_dir), FEATURES)


def _served_values(
    spark: SparkSession, data_dir: str, log_dir: str | None
) -> DataFrame:
    return unpivot_finite_features(
        logged_predictions(spark, data_dir, log_dir), FEATURES, ["log_date"]
    )


@job
def feature_drift_daily(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Measure each feature's daily drift as the population stability index (PSI) over training deciles."""
    return quantile_drift(
        _training_values(spark, data_dir),
        _served_values(spark, data_dir, log_dir),
        ["log_date"],
    )


@job
def feature_distribution_distance(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Compare each feature's served and training distributions by their exact Kolmogorov-Smirnov distance."""
    distances_df = distribution_distance(
        _training_values(spark, data_dir), _served_values(spark, data_dir, log_dir)
    )
    feature_names_df = create_small_dataframe(
        spark, [[name] for name in FEATURES], {"feature": "string"}
    )
    return feature_names_df.join(distances_df, "feature", "left").selectExpr(
        "feature",
        "coalesce(baseline_count, 0) AS training_count",
        "coalesce(observed_count, 0) AS served_count",
        "baseline_mean AS training_mean",
        "observed_mean AS served_mean",
        "distance",
    )


@job
def score_drift_daily(
    spark: SparkSession, data_dir: str, log_dir: str | None = None, *, days: int = 7
) -> DataFrame:
    """Detect drift in each model's served scores by comparing each day with a trailing window of previous days."""
    predictions_df = logged_predictions(spark, data_dir, log_dir)
    return trailing_score_drift(
        predictions_df, ["model_name"], "log_date", "prediction_prob", days
    )


@job
def logged_feature_quantiles(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Estimate daily quantiles of every logged feature, with a relative rank error of at most 0.005."""
    values_df = _served_values(spark, data_dir, log_dir)
    quantiles_df = approximate_quantiles(
        values_df, ["log_date", "feature"], "value", QUANTILES, rank_error=0.005
    )
    return quantiles_df.selectExpr(
        "log_date", "feature", "rows AS observed", "min_value", *QUANTILES, "max_value"
    )


@job
def distinct_inputs_approx(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct counts of scored feature vectors, as the log has no applicant key."""
    counts_df = distinct_rows_to_date(
        logged_predictions(spark, data_dir, log_dir), "log_date", FEATURES
    )
    return counts_df.toDF(
        "log_date", "predictions", "distinct_inputs", "distinct_inputs_to_date"
    )


@job
def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
    *,
    min_observed: int = 30,
    max_shift: float = 0.5,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Monitor the log stream for hourly feature means that drift from the production model's training means."""
    prod_version = ModelRegistry(spark, registry_dir or data_dir).load_alias(PRODUCTION)
    monitor = DriftMonitor(
        spark,
        out_dir or scratch_folder(spark, "drift"),
        prod_version.model,
        min_observed,
        max_shift,
    )
    messages_df = stream(spark, data_dir, "log_messages", files_per_batch)
    monitor.start(
        flatten_log_entries(validate_messages(messages_df), JSON_FIELD_NAMES), interval
    ).awaitTermination()
    return monitor.results()
