"""Join logged predictions to loan outcomes, which arrive much later and may be corrected.

Log entries and outcome reports are both facts keyed by prediction. Merging keeps the first delivered entry and
the latest report, which is commutative and associative. The join can therefore run as an aggregation: it is
partially aggregated before the shuffle, and a stream can store the result without waiting for either side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.operators.reshape import union_by_name, drop_null_rows

PREDICTION_KEYS = ("message_id", "pos")


def build_prediction_facts(
    log_rows: DataFrame, reports: DataFrame, entry_fields: Sequence[str], label: str
) -> DataFrame:
    """Union an `entry` row per log row with an `outcome` row per report that has non-null keys and a 0/1 label."""
    entries = log_rows.select(
        *PREDICTION_KEYS,
        F.struct("arrived_at", "delivery_id", *entry_fields).alias("entry"),
    )
    valid_reports = drop_null_rows(reports, *PREDICTION_KEYS).filter(
        F.col(label).isin(0, 1)
    )
    outcomes = valid_reports.select(
        *PREDICTION_KEYS, F.struct("reported_at", "outcome_id", label).alias("outcome")
    )
    return union_by_name(entries, outcomes)


def merge_facts(facts: DataFrame) -> DataFrame:
    """Keep the earliest entry and latest outcome per prediction, including outcomes whose entry has not arrived."""
    return facts.groupBy(*PREDICTION_KEYS).agg(
        F.min("entry").alias("entry"), F.max("outcome").alias("outcome")
    )


def labelled_entries(merged_facts: DataFrame, label: str) -> DataFrame:
    """Return one flat row per entry, with null outcome columns if it has no outcome yet."""
    outcome_columns = [
        f"outcome.{name}" for name in ("outcome_id", label, "reported_at")
    ]
    return (
        merged_facts.filter("entry IS NOT NULL")
        .select(*PREDICTION_KEYS, "entry.*", *outcome_columns)
        .drop("arrived_at")
    )
