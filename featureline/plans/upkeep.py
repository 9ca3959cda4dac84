"""Compaction for tables that accumulate small data directories from streaming and incremental jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from featureline.errors import NotFoundError
from featureline.plans.catalog import job
from featureline.plans.features.incremental import (
    delivered_bureau_sums,
    online_bureau_sums,
)
from featureline.plans.features.online import ONLINE_VIEWS
from featureline.plans.logs.labels import fact_table
from featureline.plans.monitoring.servers import SERIES
from featureline.sources.files import join_path
from featureline.sources.online import OnlineTable
from featureline.sources.tables import create_small_dataframe
from featureline.sources.versioned import VersionedTable
from featureline.streaming.drift import DriftMonitor
from featureline.streaming.flush import FlushBatcher
from featureline.streaming.relay import MessageRelay
from featureline.streaming.windows import IncrementalWindowAggregator

MAINTAINED_TABLES: dict[
    str, Callable[[SparkSession, str], Sequence[VersionedTable]]
] = {
    "online": lambda spark, path: [
        OnlineTable(spark, path, view) for view in ONLINE_VIEWS
    ],
    "stream_bureau_features": lambda spark, path: [online_bureau_sums(spark, path)],
    "merge_bureau_delivery": lambda spark, path: [delivered_bureau_sums(spark, path)],
    "label_prediction_logs": lambda spark, path: [fact_table(spark, path)],
    "log_flush_batches": FlushBatcher.tables,
    "log_relay_once": lambda spark, path: MessageRelay.tables(
        spark, join_path(path, "relay")
    ),
    "stream_drift_monitor": DriftMonitor.tables,
    "stream_request_windows": lambda spark, path: IncrementalWindowAggregator.tables(
        spark, path, ["instance"]
    ),
    "stream_counter_rates": lambda spark, path: IncrementalWindowAggregator.tables(
        spark, path, SERIES
    ),
}


@job
def merge_stored_changes(
    spark: SparkSession, folder: str, *, kept_by: str = "online"
) -> DataFrame:
    """Compact each table under `folder` into one data directory, and report its previous directory count.

    `kept_by` is `online` for the feature views' online tables, otherwise the name of the job that writes to
    `folder`. Stop that job first: with two concurrent writers, the later commit fails and changes nothing.
    """
    if kept_by not in MAINTAINED_TABLES:
        raise NotFoundError(
            f"tables are kept by {', '.join(MAINTAINED_TABLES)}, not by {kept_by}"
        )
    dir_counts = [
        (table.path, table.merge_folders())
        for table in MAINTAINED_TABLES[kept_by](spark, folder)
    ]
    return create_small_dataframe(
        spark, dir_counts, {"table": "string", "folders": "int"}
    )
