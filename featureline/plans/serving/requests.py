"""Batch jobs over recorded scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.ml.registry import ModelRegistry
from featureline.operators.messages import timestamp_text
from featureline.operators.requests import (
    split_accepted_rejected,
    check_requests,
    count_field_errors,
    explode_records,
)
from featureline.plans.catalog import job
from featureline.plans.credit import FEATURES, JSON_FIELD_NAMES, PRODUCTION
from featureline.plans.inputs import load_json_bodies
from featureline.scratch import scratch_folder
from featureline.sources.versioned import VersionedTable
from featureline.streaming.serving import answer_requests


def _validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_requests(
        load_json_bodies(spark, data_dir, "predict_requests"), JSON_FIELD_NAMES
    )


@job
def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every request against the ten-field input schema and report rejection reasons.

    Writes two partitions to the table in `out_dir`: accepted requests with their records, and rejected
    requests with their reason and body.
    """
    is_accepted = F.col("accepted")
    validated = _validated_requests(spark, data_dir).select(
        "request_id",
        "accepted",
        "reason",
        F.array_size("records").alias("record_count"),
        F.when(is_accepted, F.col("records")).alias("records"),
        F.when(~is_accepted, F.col("body")).alias("body"),
    )
    table = VersionedTable(spark, out_dir or scratch_folder(spark, "requests"))
    outcome = F.when(is_accepted, "accepted").otherwise("rejected")
    table.replace_partitions(
        validated,
        {"outcome": outcome},
        emptied=["outcome=accepted", "outcome=rejected"],
    )
    return table.read().drop("records", "body")


@job
def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode accepted request bodies into one typed row per record, preserving each record's position."""
    accepted, _ = split_accepted_rejected(_validated_requests(spark, data_dir))
    return explode_records(accepted, JSON_FIELD_NAMES).select(
        "request_id", "pos", "received_at", "caller", *FEATURES
    )


@job
def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate validation errors by caller, field and error type, so rejected requests can be fixed upstream."""
    return (
        count_field_errors(
            _validated_requests(spark, data_dir),
            JSON_FIELD_NAMES,
            ["caller", "received_at"],
        )
        .groupBy("caller", "feature", "problem")
        .agg(
            F.sum("errors").alias("errors"),
            F.count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _scored_requests(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> DataFrame:
    production = ModelRegistry(spark, registry_dir or data_dir).load_alias(PRODUCTION)
    return answer_requests(
        _validated_requests(spark, data_dir).filter("accepted"),
        JSON_FIELD_NAMES,
        production,
    )


@job
def score_requests(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Batch-score the accepted requests and return the JSON response the service would send for each."""
    return _scored_requests(spark, data_dir, registry_dir).select(
        "request_id", "model_version", "response"
    )


@job
def log_envelopes(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Serialize each accepted request and its scores into the JSON message that the log worker consumes."""
    return _scored_requests(spark, data_dir, registry_dir).select(
        "request_id",
        F.size("probabilities").alias("entry_count"),
        timestamp_text(F.col("received_at")).alias("timestamp_text"),
        "message",
    )
