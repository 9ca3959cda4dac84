"""Incremental bureau features, updated from new credit reports without rescanning history.

The tables store additive partial aggregates, from which the final features are derived on read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.operators.measures import finalize_measures, merged_sums, partial_sums
from featureline.operators.reshape import drop_null_rows
from featureline.plans.catalog import job
from featureline.plans.credit import APPLICANT, BUREAU_FEATURES
from featureline.plans.features.offline import load_undated_credits
from featureline.plans.inputs import stream
from featureline.scratch import scratch_folder
from featureline.sources.files import join_path
from featureline.sources.versioned import KeyedTable
from featureline.streaming.upserts import start_upserts


class BureauSums(KeyedTable):
    """Per-applicant partial aggregates of the credit history, plus the maximum value of `marker_col`."""

    def __init__(self, spark: SparkSession, path: str, marker_col: str = "delivery"):
        super().__init__(spark, path, self._add_up)
        self._marker = marker_col
        self._last = f"last_{marker_col}"

    def sums_of(self, credits: DataFrame) -> DataFrame:
        """Aggregate credit reports into partial sums per applicant, dropping rows with a null applicant key."""
        valid_credits = drop_null_rows(credits, APPLICANT)
        return valid_credits.groupBy(APPLICANT).agg(
            *partial_sums(BUREAU_FEATURES), F.max(self._marker).alias(self._last)
        )

    def merge_delivery(self, credits: DataFrame, delivery: int) -> bool:
        """Merge a numbered delivery idempotently. Return True if it was new, False if already merged.

        The rows and the delivery number are committed atomically, so a failed merge is safe to retry.
        """
        base_snapshot = self.snapshot()
        merged_deliveries = base_snapshot.notes.get("deliveries", [])
        if delivery in merged_deliveries:
            return False
        sums = self.sums_of(credits.withColumn("delivery", F.lit(delivery)))
        self.upsert(sums, {"deliveries": [*merged_deliveries, delivery]}, base_snapshot)
        return True

    def features(self) -> DataFrame:
        """Return each applicant's five bureau features and the maximum marker value as `last_<marker_col>`."""
        return finalize_measures(self.read(), BUREAU_FEATURES).select(
            APPLICANT, *BUREAU_FEATURES, self._last
        )

    def _add_up(self, sums: DataFrame) -> DataFrame:
        return sums.groupBy(APPLICANT).agg(
            *merged_sums(BUREAU_FEATURES), F.max(self._last).alias(self._last)
        )


def online_bureau_sums(spark: SparkSession, online_dir: str) -> BureauSums:
    """Return the aggregate table maintained by `stream_bureau_features`."""
    return BureauSums(spark, join_path(online_dir, "bureau_sums"), "reported_at")


def delivered_bureau_sums(spark: SparkSession, features_dir: str) -> BureauSums:
    """Return the aggregate table maintained by `merge_bureau_delivery`."""
    return BureauSums(spark, join_path(features_dir, "delivered_bureau_sums"))


@job
def merge_bureau_delivery(
    spark: SparkSession, data_dir: str, features_dir: str, *, delivery: int
) -> DataFrame:
    """Merge the bureau export in `data_dir` as one numbered delivery and return the updated features."""
    table = delivered_bureau_sums(spark, features_dir)
    table.merge_delivery(load_undated_credits(spark, data_dir), delivery)
    return table.features()


@job
def stream_bureau_features(
    spark: SparkSession,
    data_dir: str,
    online_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Update each applicant's bureau features from the credit report stream. Applicant state has no TTL."""
    table = online_bureau_sums(spark, online_dir or scratch_folder(spark, "online"))
    credits = stream(spark, data_dir, "bureau", files_per_batch)
    start_upserts(
        credits, table.sums_of, table, join_path(table.path, "checkpoint"), interval
    ).awaitTermination()
    return table.features()
