"""Offline feature tables built from the raw exports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.errors import NotFoundError
from featureline.functions.time import moment
from featureline.operators.audit import audit_keys
from featureline.operators.measures import aggregate_at_times, aggregate_entities
from featureline.operators.reshape import union_by_name
from featureline.plans.catalog import job
from featureline.plans.credit import (
    APPLICANT,
    APPLICATION_FEATURES,
    BUREAU_FEATURES,
    EVENT_TIME,
    EXPORT_TIME,
    UPDATES_VIEW,
)
from featureline.plans.inputs import TABLES, load, load_raw
from featureline.scratch import scratch_folder
from featureline.sources.files import join_path
from featureline.sources.versioned import VersionedTable

APPLICATION_EXPORTS = ("application_train", "application_test")
MONTH_STARTS = (*(datetime(2017, month, 1) for month in range(1, 13)), EXPORT_TIME)


def application_features(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Union the train and test application exports, excluding the label, with `as_of` as the event time."""
    exports = [
        load(spark, data_dir, name, APPLICANT, *APPLICATION_FEATURES)
        for name in APPLICATION_EXPORTS
    ]
    return union_by_name(*exports).withColumn(EVENT_TIME, moment(as_of))


def load_undated_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bureau export without `reported_at`, which is missing from some exports."""
    return load(
        spark,
        data_dir,
        "bureau",
        *[name for name in TABLES["bureau"] if name != "reported_at"],
    )


def bureau_features(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Aggregate each applicant's full credit history into five features, with `as_of` as the event time."""
    credits = load_undated_credits(spark, data_dir)
    return aggregate_entities(credits, [APPLICANT], BUREAU_FEATURES).withColumn(
        EVENT_TIME, moment(as_of)
    )


def feature_table(spark: SparkSession, features_dir: str, view: str) -> VersionedTable:
    """Return the versioned table that backs a feature view."""
    return VersionedTable(spark, join_path(features_dir, f"{view}_features"))


def published_as_of(table: VersionedTable, version: int | None = None) -> datetime:
    """Return the `as_of` timestamp of a feature table version, defaulting to the current version."""
    metadata = table.snapshot(version).notes
    if "as_of" not in metadata:
        raise NotFoundError(f"no feature table has been published at {table.path}")
    return datetime.fromisoformat(metadata["as_of"])


def _publish(
    features: DataFrame, features_dir: str | None, view: str, as_of: datetime
) -> DataFrame:
    spark = features.sparkSession
    table = feature_table(
        spark, features_dir or scratch_folder(spark, "features"), view
    )
    return table.read(table.replace(features, {"as_of": as_of.isoformat()}))


@job
def build_application_features(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Publish the application feature table from the train and test exports, and return it.

    Duplicate rows and null keys are preserved. If the write fails, the previous version remains current.
    """
    return _publish(
        application_features(spark, data_dir, as_of), features_dir, "application", as_of
    )


@job
def build_bureau_features(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Publish and return the bureau feature table, which aggregates each applicant's credits with other lenders.

    Rows are not deduplicated, and null keys form one group. If the write fails, the previous version remains current.
    """
    return _publish(
        bureau_features(spark, data_dir, as_of), features_dir, "bureau", as_of
    )


@job
def read_feature_table(
    spark: SparkSession, features_dir: str, view: str, *, version: int | None = None
) -> DataFrame:
    """Read a view's feature table at `version`, defaulting to the current version."""
    return feature_table(spark, features_dir, view).read(version)


@job
def restore_feature_table(
    spark: SparkSession, features_dir: str, view: str, *, version: int
) -> DataFrame:
    """Roll back a view's feature table by republishing an earlier version, and return it."""
    table = feature_table(spark, features_dir, view)
    return table.read(table.restore(version))


@job
def bureau_features_backfill(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    *,
    as_of: Sequence[datetime] = MONTH_STARTS,
) -> DataFrame:
    """Backfill the bureau features at each `as_of` timestamp for point-in-time training sets.

    The table has one partition per timestamp, and a run overwrites only the requested partitions.
    Returns the full table.
    """
    snapshots = aggregate_at_times(
        load(spark, data_dir, "bureau"),
        [APPLICANT],
        "reported_at",
        BUREAU_FEATURES,
        as_of,
    )
    table = feature_table(
        spark, features_dir or scratch_folder(spark, "features"), "dated_bureau"
    )
    partition_values = {ts: ts.isoformat().replace(":", "") for ts in as_of}
    partition_map = F.map_from_arrays(
        F.array(*map(moment, partition_values)), F.lit(list(partition_values.values()))
    )
    table.replace_partitions(
        snapshots.withColumnRenamed("reported_at", EVENT_TIME),
        {"as_of": partition_map[F.col(EVENT_TIME)]},
        emptied=[f"as_of={value}" for value in partition_values.values()],
    )
    return table.read()


@job
def publish_application_updates(
    spark: SparkSession, data_dir: str, features_dir: str
) -> DataFrame:
    """Publish the application updates as a point-in-time feature table alongside the bureau backfill table."""
    table = feature_table(spark, features_dir, "dated_application")
    return table.read(
        table.replace(load(spark, data_dir, "application_updates", *UPDATES_VIEW.types))
    )


@job
def raw_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the applicant keys of the three raw exports for nulls, duplicates, skew and unmatched keys."""
    reference_tables = {
        **dict.fromkeys(APPLICATION_EXPORTS, ("bureau",)),
        "bureau": APPLICATION_EXPORTS,
    }
    exports = {name: load_raw(spark, data_dir, name) for name in reference_tables}
    return audit_keys(exports, APPLICANT, reference_tables)
