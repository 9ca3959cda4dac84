"""Streaming scoring service that turns requests into responses, rejections and log messages.

All three outputs are columns of one journal table, committed atomically by a single query. Each request is
parsed and scored once, and a crash or model change cannot leave a response with a missing or inconsistent
log message.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureline.functions.numeric import finite_or_null, is_missing, sigmoid
from featureline.ml.registry import StoredModel
from featureline.ml.scoring import predict_record_logits, score_table
from featureline.operators.joins import prefilter_lookup_tables
from featureline.operators.messages import build_log_message, timestamp_text
from featureline.operators.requests import SINGLE_ROUTE, check_requests
from featureline.operators.reshape import fill_missing
from featureline.operators.retrieval import look_up
from featureline.sources.buckets import KeyBuckets
from featureline.sources.files import join_path
from featureline.sources.tables import to_ddl, file_stream
from featureline.streaming.sinks import (
    MicroBatchTable,
    start_foreach_batch,
    start_file_sink,
)

JOURNAL_TYPES = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "reason": "string",
    "body": "string",
    "model_version": "bigint",
    "probabilities": "array<double>",
    "response": "string",
    "message": "string",
    "accepted": "boolean",
}


def answer_requests(
    validated_df: DataFrame, fields: Mapping[str, str], stored_model: StoredModel
) -> DataFrame:
    """Build a journal row for each validated request, without a shuffle. Supports batch and streaming input.

    Accepted requests get their `probabilities` in input order, the JSON `response` and the log `message`.
    Rejected requests keep their `reason` and `body`.
    """
    accepted = F.col("accepted")
    probabilities = F.col("probabilities")
    records = F.when(accepted, F.col("records"))
    version = F.lit(stored_model.version).cast("long")
    envelope = {
        "timestamp": timestamp_text(F.col("received_at")),
        "model_name": F.lit(stored_model.name),
        "model_version": version,
        "request_id": F.col("request_id"),
    }
    single_payload = F.struct(probabilities[0].alias("probability"))
    batch_payload = F.struct("probabilities")
    response = F.when(
        F.col("route") == SINGLE_ROUTE, F.to_json(single_payload)
    ).otherwise(F.to_json(batch_payload))
    logits = predict_record_logits(stored_model.model, records, list(fields))
    scored_df = validated_df.withColumn("probabilities", F.transform(logits, sigmoid))
    output_cols = {
        "body": F.when(~accepted, F.col("body")),
        "model_version": F.when(accepted, version),
        "response": F.when(accepted, response),
        "message": build_log_message(records, probabilities, fields, envelope),
    }
    return scored_df.withColumns(output_cols).select(*JOURNAL_TYPES)


class ScoringService:
    """Scores streaming requests, storing the journal and the checkpoint under `path`."""

    def __init__(self, spark: SparkSession, path: str, fields: Mapping[str, str]):
        self.spark = spark
        self.fields = fields
        self._journal = join_path(path, "journal")
        self._checkpoint = join_path(path, "checkpoint")

    def start(
        self,
        requests: DataFrame,
        stored_model: StoredModel,
        interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start scoring a stream of requests. The model is fixed until the query is restarted."""
        journal_df = answer_requests(
            check_requests(requests, self.fields), self.fields, stored_model
        )
        return start_file_sink(
            journal_df, self._journal, self._checkpoint, interval, ["accepted"]
        )

    def journal(self) -> DataFrame:
        """Return one row per processed request."""
        return self.spark.read.schema(to_ddl(JOURNAL_TYPES)).parquet(self._journal)

    def scored_records(self) -> DataFrame:
        """Return one row per scored record with its `pos`, plus a null-score row for each request without scores."""
        scores = F.posexplode_outer("probabilities").alias("pos", "probability")
        version = F.when(F.col("pos").isNotNull(), F.col("model_version")).alias(
            "model_version"
        )
        return (
            self.journal()
            .select("*", scores)
            .select("request_id", "pos", "accepted", "probability", version)
        )

    def responses(self) -> DataFrame:
        """Return the response to each accepted request."""
        return (
            self.journal()
            .filter("accepted")
            .select("request_id", "model_version", "probabilities", "response")
        )

    def rejections(self) -> DataFrame:
        """Return each rejected request with the rejection reason and the original body."""
        return (
            self.journal()
            .filter("NOT accepted")
            .select("request_id", "received_at", "reason", "body")
        )

    def log_deliveries(self) -> DataFrame:
        """Return the log messages as a stream of deliveries that each consumer reads independently."""
        journal_df = file_stream(self.spark, JOURNAL_TYPES).parquet(self._journal)
        return journal_df.filter("accepted").selectExpr(
            "request_id AS delivery_id",
            "request_id AS message_id",
            "received_at AS arrived_at",
            "message AS body",
        )


def score_keys(
    lookups: DataFrame,
    keys: Sequence[str],
    views: Mapping[str, DataFrame],
    stored_model: StoredModel,
) -> DataFrame:
    """Join each lookup to its key's current features and add the model score.

    Missing values are imputed as 0 for scoring only and counted in `filled_features`; the output keeps the
    original feature values. An infinite feature produces a null score.
    """
    features = stored_model.model.features
    missing_count = sum(
        (is_missing(F.col(name)).cast("int") for name in features), F.lit(0)
    )
    features_df = look_up(
        lookups, keys, prefilter_lookup_tables(views, lookups, keys)
    ).withColumn("filled_features", missing_count)
    imputed_df = fill_missing(
        features_df.withColumn("_stored", F.struct(*features)), features
    )
    original_cols = {name: F.col("_stored")[name] for name in features}
    scored_df = score_table(imputed_df, stored_model.model, stored_model.version)
    return scored_df.withColumns(
        original_cols | {"probability": finite_or_null(F.col("probability"))}
    ).drop("_stored")


def start_key_scoring(
    lookups: DataFrame,
    keys: Sequence[str],
    views: Mapping[str, DataFrame],
    stored_model: StoredModel,
    scores_table: MicroBatchTable,
    checkpoint: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Apply `score_keys` to a stream and append to `scores_table`, using a snapshot of the views taken now.

    The views are written once, bucketed by key. Each micro-batch reads only the buckets it needs and salts
    its own skewed keys.
    """
    buckets = {view: KeyBuckets(view_df, keys) for view, view_df in views.items()}

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        pruned_views = {
            view: view_buckets.near(batch_df) for view, view_buckets in buckets.items()
        }
        scores_table.append_once(
            score_keys(batch_df, keys, pruned_views, stored_model), batch_id
        )

    return start_foreach_batch(lookups, score_batch, checkpoint, interval)
