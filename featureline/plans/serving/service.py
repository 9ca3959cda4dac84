"""Streaming scoring jobs. Each loads the production model at startup from `registry_dir` (default: `data_dir`).

With an `interval`, a job runs indefinitely. Without one, it processes the available input and returns all
output written so far. Rerunning with the same directories processes only new input.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from featureline.ml.registry import ModelRegistry
from featureline.plans.catalog import job
from featureline.plans.credit import (
    APPLICANT,
    EXPORT_TIME,
    FEATURES,
    JSON_FIELD_NAMES,
    PRODUCTION,
)
from featureline.plans.features.online import feature_store_refresh, refreshed_views
from featureline.plans.inputs import stream
from featureline.plans.retrieval.decisions import current_features
from featureline.scratch import scratch_folder
from featureline.sources.files import join_path
from featureline.sources.log_table import DATE_PARTITION_WIDTHS
from featureline.sources.tables import stream_table
from featureline.streaming.log_worker import LogWorker
from featureline.streaming.serving import ScoringService, start_key_scoring
from featureline.streaming.sinks import MicroBatchTable, run_producer_consumer

_LOOKUP_TYPES = {"decision_id": "bigint", APPLICANT: "bigint"}
_SCORE_TYPES = {"model_version": "bigint", "probability": "double"}


@job
def serve_prediction_requests(
    spark: SparkSession,
    data_dir: str,
    service_dir: str | None = None,
    registry_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Validate, score, respond to and log a stream of requests.

    Returns one row per scored record, plus one unscored row for each rejected request or empty record list.
    """
    production = ModelRegistry(spark, registry_dir or data_dir).load_alias(PRODUCTION)
    service = ScoringService(
        spark, service_dir or scratch_folder(spark, "service"), JSON_FIELD_NAMES
    )
    requests = stream(spark, data_dir, "predict_requests", files_per_batch)
    service.start(requests, production, interval).awaitTermination()
    return service.scored_records()


@job
def requests_to_log_table(
    spark: SparkSession,
    data_dir: str,
    service_dir: str | None = None,
    log_dir: str | None = None,
    registry_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Run the scoring service and a log worker, and return the date-partitioned prediction log.

    The two streaming queries have separate checkpoints and share only the service's journal, so they can
    stop and resume independently.
    """
    production = ModelRegistry(spark, registry_dir or data_dir).load_alias(PRODUCTION)
    service = ScoringService(
        spark, service_dir or scratch_folder(spark, "service"), JSON_FIELD_NAMES
    )
    worker = LogWorker(spark, log_dir or scratch_folder(spark, "log"), JSON_FIELD_NAMES)
    serving_query = service.start(
        stream(spark, data_dir, "predict_requests", files_per_batch),
        production,
        interval,
    )
    run_producer_consumer(
        serving_query,
        lambda: worker.start(service.log_deliveries(), interval),
        interval,
    )
    return worker.log().select(
        "request_id",
        "pos",
        "logged_at",
        "model_name",
        "model_version",
        "prediction_prob",
        *FEATURES,
        *DATE_PARTITION_WIDTHS,
    )


@job
def stream_decision_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    online_dir: str | None = None,
    registry_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Score a stream of loan decisions using a snapshot of the applicants' current features taken at startup."""
    views = current_features(spark, data_dir, online_dir)
    lookups = _stream_lookup_keys(spark, data_dir, files_per_batch)
    return _score_lookups(
        lookups,
        views,
        {"filled_features": "int"},
        registry_dir or data_dir,
        out_dir,
        interval,
    )


@job
def serve_from_online_store(
    spark: SparkSession,
    keys_dir: str,
    online_dir: str,
    registry_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Score a stream of loan decisions using the online tables populated by `feature_store_refresh`.

    Each output row has the applicant's features exactly as stored, and a score that treats missing values as 0.
    Does not read the raw exports. Fails if the online store has never been populated.
    """
    views = refreshed_views(spark, online_dir)
    lookups = _stream_lookup_keys(spark, keys_dir, files_per_batch)
    feature_types = {
        name: dtype
        for df in views.values()
        for name, dtype in df.drop(APPLICANT).dtypes
    }
    return _score_lookups(
        lookups, views, feature_types, registry_dir, out_dir, interval
    )


@job
def refresh_and_serve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
    online_dir: str | None = None,
    registry_dir: str | None = None,
    keys_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Run `feature_store_refresh` on the raw exports, then score lookups with `serve_from_online_store`."""
    online_dir = online_dir or scratch_folder(spark, "online")
    feature_store_refresh(spark, data_dir, features_dir, online_dir, as_of=as_of)
    serving_dirs = (keys_dir or data_dir, online_dir, registry_dir or data_dir, out_dir)
    return serve_from_online_store(
        spark, *serving_dirs, files_per_batch=files_per_batch, interval=interval
    )


def _stream_lookup_keys(
    spark: SparkSession, keys_dir: str, files_per_batch: int | None
) -> DataFrame:
    return stream_table(
        spark, keys_dir, "loan_decisions", _LOOKUP_TYPES, files_per_batch
    )


def _score_lookups(
    lookups: DataFrame,
    views: Mapping[str, DataFrame],
    extra_column_types: Mapping[str, str],
    registry_dir: str,
    out_dir: str | None,
    interval: timedelta | None,
) -> DataFrame:
    spark = lookups.sparkSession
    out_dir = out_dir or scratch_folder(spark, "decisions")
    production = ModelRegistry(spark, registry_dir).load_alias(PRODUCTION)
    sink = MicroBatchTable(
        spark,
        join_path(out_dir, "scores"),
        {**_LOOKUP_TYPES, **extra_column_types, **_SCORE_TYPES},
    )
    checkpoint_dir = join_path(out_dir, "checkpoint")
    start_key_scoring(
        lookups, [APPLICANT], views, production, sink, checkpoint_dir, interval
    ).awaitTermination()
    return sink.read()
