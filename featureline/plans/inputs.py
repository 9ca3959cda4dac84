"""Schemas and readers for the jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession

from featureline.plans.credit import (
    APPLICANT,
    APPLICATION_FEATURES,
    EVENT_TIME,
    LABEL,
    UPDATES_VIEW,
)
from featureline.sources.tables import (
    open_table,
    read_table,
    repartition_if_few_files,
    stream_table,
)

TABLES = {
    "application_train": {APPLICANT: "bigint", LABEL: "int", **APPLICATION_FEATURES},
    "application_test": {APPLICANT: "bigint", **APPLICATION_FEATURES},
    "bureau": {
        APPLICANT: "bigint",
        "sk_id_bureau": "bigint",
        "credit_active": "string",
        "days_credit_enddate": "double",
        "amt_credit_sum": "double",
        "amt_credit_sum_overdue": "double",
        "reported_at": "timestamp_ntz",
    },
    "application_updates": {**UPDATES_VIEW.types, "loaded_at": "timestamp_ntz"},
    "loan_decisions": {
        "decision_id": "bigint",
        APPLICANT: "bigint",
        EVENT_TIME: "timestamp_ntz",
        "channel": "string",
        LABEL: "int",
    },
    "predict_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "caller": "string",
        "route": "string",
        "body": "string",
    },
    "log_messages": {
        "delivery_id": "bigint",
        "message_id": "bigint",
        "worker": "string",
        "arrived_at": "timestamp_ntz",
        "body": "string",
    },
    "prediction_outcomes": {
        "outcome_id": "bigint",
        "message_id": "bigint",
        "pos": "int",
        LABEL: "int",
        "reported_at": "timestamp_ntz",
    },
    "metric_samples": {
        "metric": "string",
        "instance": "string",
        "le": "double",
        "ts": "timestamp_ntz",
        "value": "double",
    },
    "request_timings": {
        "call_id": "bigint",
        "ts": "timestamp_ntz",
        "instance": "string",
        "route": "string",
        "status": "int",
        "latency_ms": "double",
    },
    "sweep_timings": {
        "run_id": "bigint",
        "max_batch_size": "int",
        "queue_delay_us": "int",
        "instance_count": "int",
        "concurrency": "int",
        "sent_at": "timestamp_ntz",
        "latency_us": "bigint",
    },
}
# CSV exports with no free-text columns. Their values contain no line breaks, so files can be split across tasks.
SINGLE_LINE_TABLES = frozenset(TABLES) - {
    "application_train",
    "application_test",
    "predict_requests",
    "log_messages",
}


def load(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Load the given columns of an input table, defaulting to all declared columns."""
    schema = {name: TABLES[table][name] for name in columns or TABLES[table]}
    return read_table(
        spark, data_dir, table, schema, line_breaks=table not in SINGLE_LINE_TABLES
    )


def load_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load an input table with all columns present in the source."""
    return open_table(
        spark,
        data_dir,
        table,
        TABLES[table],
        line_breaks=table not in SINGLE_LINE_TABLES,
    )


def load_json_bodies(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table of JSON bodies, repartitioning if it has few files, as parsing costs far more than a shuffle."""
    return repartition_if_few_files(load(spark, data_dir, table), data_dir, table)


def stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    return stream_table(spark, data_dir, table, TABLES[table], files_per_batch)
