"""The labelled prediction log: deduplicated predictions with their latest reported loan outcome."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from featureline.operators.messages import validate_messages, flatten_log_entries
from featureline.operators.outcomes import (
    labelled_entries,
    merge_facts,
    build_prediction_facts,
)
from featureline.plans.catalog import job
from featureline.plans.credit import FEATURES, JSON_FIELD_NAMES, LABEL
from featureline.plans.inputs import load, stream
from featureline.plans.logs.landing import logged_predictions
from featureline.scratch import scratch_folder
from featureline.sources.files import join_path
from featureline.sources.versioned import KeyedTable
from featureline.streaming.upserts import start_upserts

_ENTRY_COLUMNS = ("logged_at", "model_name", "prediction_prob", *FEATURES)


def fact_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table written by `label_prediction_logs`: log entries, labelled or not, and unmatched outcomes."""
    return KeyedTable(spark, join_path(out_dir, "predictions"), merge_facts)


def labelled_log(
    spark: SparkSession, data_dir: str, log_dir: str | None, outcomes_dir: str | None
) -> DataFrame:
    """Compute the output of `label_prediction_logs` as a batch query."""
    outcomes = load(spark, outcomes_dir or data_dir, "prediction_outcomes")
    facts = build_prediction_facts(
        logged_predictions(spark, data_dir, log_dir), outcomes, _ENTRY_COLUMNS, LABEL
    )
    return labelled_entries(merge_facts(facts), LABEL)


@job
def label_prediction_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    outcomes_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Maintain a labelled prediction log from the log message and outcome streams.

    An outcome may arrive before its log entry or arbitrarily late. Deduplication keeps each entry's first
    delivery and latest outcome. Outcomes without an entry key or a valid label are ignored.
    """
    out_dir = out_dir or scratch_folder(spark, "labelled")
    table = fact_table(spark, out_dir)
    entries = flatten_log_entries(
        validate_messages(stream(spark, data_dir, "log_messages", files_per_batch)),
        JSON_FIELD_NAMES,
    )
    outcomes = stream(
        spark, outcomes_dir or data_dir, "prediction_outcomes", files_per_batch
    )
    facts = build_prediction_facts(entries, outcomes, _ENTRY_COLUMNS, LABEL)
    start_upserts(
        facts, merge_facts, table, join_path(out_dir, "checkpoint"), interval
    ).awaitTermination()
    return labelled_entries(table.read(), LABEL)
