"""Jobs that process deliveries from the prediction log queue.

Streaming jobs run continuously when `interval` is set. Otherwise they process all available input and return
all output stored so far. Rerunning with the same directories processes only new input.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from featureline.operators.messages import validate_messages, flatten_log_entries
from featureline.plans.catalog import job
from featureline.plans.credit import FEATURES, JSON_FIELD_NAMES
from featureline.plans.inputs import load_json_bodies, stream
from featureline.scratch import scratch_folder
from featureline.sources.files import join_path
from featureline.sources.log_table import (
    DATE_PARTITION_WIDTHS,
    ROWS_PER_FILE,
    compact_changed_days,
    partition_date,
    filter_date_range,
)
from featureline.sources.tables import to_ddl
from featureline.sources.versioned import VersionedTable
from featureline.streaming.flush import FlushBatcher
from featureline.streaming.log_worker import LogWorker
from featureline.streaming.relay import MESSAGE_TYPES, MessageRelay
from featureline.streaming.sinks import run_producer_consumer, start_file_sink

LOG_COLUMNS = (
    "logged_at",
    "model_name",
    "prediction_prob",
    *FEATURES,
    *DATE_PARTITION_WIDTHS,
)


def validated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivery with its parsed entries or its rejection reason."""
    return validate_messages(load_json_bodies(spark, data_dir, "log_messages"))


def logged_predictions(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return the log rows with their `log_date`, read from `log_dir` if set, otherwise parsed from the deliveries.

    `log_dir` is a log worker's directory, or its `compacted` subdirectory for the compacted, deduplicated log.
    """
    if log_dir:
        compacted = VersionedTable(spark, log_dir)
        log_df = (
            compacted.read()
            if compacted.current_version()
            else LogWorker(spark, log_dir, JSON_FIELD_NAMES).log()
        )
        return log_df.withColumn("log_date", partition_date())
    return flatten_log_entries(
        validated_deliveries(spark, data_dir), JSON_FIELD_NAMES
    ).selectExpr("*", "date(logged_at) AS log_date")


@job
def land_prediction_logs(
    spark: SparkSession,
    data_dir: str,
    log_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Consume log messages, quarantine invalid ones, and append the remaining entries to the date-partitioned log."""
    worker = LogWorker(spark, log_dir or scratch_folder(spark, "log"), JSON_FIELD_NAMES)
    worker.start(
        stream(spark, data_dir, "log_messages", files_per_batch), interval
    ).awaitTermination()
    return worker.log().select("delivery_id", "pos", *LOG_COLUMNS)


@job
def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deliveries that fail validation, with their rejection reason and original body."""
    rejected = validated_deliveries(spark, data_dir).filter("reason IS NOT NULL")
    return rejected.select("delivery_id", "message_id", "reason", "body")


@job
def compact_prediction_log(
    spark: SparkSession,
    log_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Deduplicate and compact the daily log partitions, and return the full compacted log.

    Only partitions with new rows since the last run are rewritten. Output goes to the `compacted` subdirectory,
    alongside the table the worker keeps appending to. Pass that subdirectory as a report's `log_dir` to read it.
    """
    table = VersionedTable(spark, join_path(log_dir, "compacted"))
    log_df = filter_date_range(
        LogWorker(spark, log_dir, JSON_FIELD_NAMES).log(), first_day, last_day
    )
    compact_changed_days(log_df, table, rows_per_file)
    return table.read()


@job
def log_flush_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 50,
    batch_age: timedelta = timedelta(seconds=10),
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Group each log worker's messages into batches that flush at `batch_size` or after `batch_age`."""
    batcher = FlushBatcher(
        spark, out_dir or scratch_folder(spark, "batches"), batch_size, batch_age
    )
    batcher.start(
        stream(spark, data_dir, "log_messages", files_per_batch), interval
    ).awaitTermination()
    return batcher.labels()


@job
def log_relay_once(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    accept_disorder: bool = False,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Relay each log message exactly once through a durable stream, and return a separate consumer's output.

    Fails if a message's first delivery is read after a later one was relayed, unless `accept_disorder` is set.
    """
    out_dir = out_dir or scratch_folder(spark, "relay")
    relay = MessageRelay(spark, join_path(out_dir, "relay"), accept_disorder)
    sink_dir = join_path(out_dir, "consumer", "received")
    checkpoint_dir = join_path(out_dir, "consumer", "checkpoint")
    relay_query = relay.start(
        stream(spark, data_dir, "log_messages", files_per_batch), interval
    )
    run_producer_consumer(
        relay_query,
        lambda: start_file_sink(relay.subscribe(), sink_dir, checkpoint_dir, interval),
        interval,
    )
    return spark.read.schema(to_ddl(MESSAGE_TYPES)).parquet(sink_dir)
