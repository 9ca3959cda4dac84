"""Per-applicant model inputs and the training set built from them.

Features come from the published feature tables if `features_dir` is set, and are otherwise computed from the raw
exports with the same logic. Labels always come from the raw export and are never written to the feature store.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.errors import NotFoundError
from featureline.operators.audit import profile_features
from featureline.operators.reshape import (
    assemble_features,
    union_by_name,
    drop_null_rows,
)
from featureline.operators.retrieval import DatedFeatures, features_at
from featureline.operators.scaling import fit_scaler, scaler_statistics
from featureline.operators.split import stratified_split
from featureline.plans.catalog import job
from featureline.plans.credit import (
    APPLICANT,
    APPLICATION_VIEW,
    BUREAU_VIEW,
    EXPORT_TIME,
    FEATURES,
    LABEL,
    QUALIFIED_FEATURES,
)
from featureline.plans.features.offline import (
    APPLICATION_EXPORTS,
    application_features,
    bureau_features,
    feature_table,
    published_as_of,
)
from featureline.plans.inputs import load
from featureline.scratch import materialize


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one label per applicant in the train export: 1 if any of their rows is labelled 1, otherwise 0."""
    df = drop_null_rows(
        load(spark, data_dir, "application_train", APPLICANT, LABEL), APPLICANT
    )
    return df.groupBy(APPLICANT).agg(
        F.max(F.col(LABEL).eqNullSafe(1)).cast("int").alias(LABEL)
    )


def applicants(spark: SparkSession, data_dir: str, *exports: str) -> DataFrame:
    """Return the distinct applicants in `exports` (default: both). `in_fit` flags those in the train export."""
    key_dfs = [
        load(spark, data_dir, export, APPLICANT).withColumn(
            "in_fit", F.lit(export == "application_train")
        )
        for export in exports or APPLICATION_EXPORTS
    ]
    return (
        drop_null_rows(union_by_name(*key_dfs), APPLICANT)
        .groupBy(APPLICANT)
        .agg(F.max("in_fit").alias("in_fit"))
    )


def with_features(
    entities: DataFrame,
    data_dir: str | None,
    features_dir: str | None = None,
    as_of: datetime | None = None,
    versions: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add the ten features to `entities` (one row per applicant) without filling missing values.

    `as_of` defaults to the feature tables' snapshot time. An earlier time raises `NotFoundError`, since it would
    match no rows and zero-filling would hide the problem. `versions` pins each view's table version.
    """
    spark = entities.sparkSession
    views = (APPLICATION_VIEW, BUREAU_VIEW)
    if features_dir:
        table_versions = [
            (
                feature_table(spark, features_dir, view.name),
                (versions or {}).get(view.name),
            )
            for view in views
        ]
        snapshot_time = max(
            published_as_of(table, version) for table, version in table_versions
        )
        feature_dfs = [table.read(version) for table, version in table_versions]
    else:
        snapshot_time = as_of or EXPORT_TIME
        feature_dfs = [
            application_features(spark, data_dir, snapshot_time),
            bureau_features(spark, data_dir, snapshot_time),
        ]
    if as_of and as_of < snapshot_time:
        raise NotFoundError(
            f"the features in {features_dir} hold from {snapshot_time}, not yet at {as_of}"
        )
    sources = {
        view.name: DatedFeatures(df, view.time, list(view.fields))
        for view, df in zip(views, feature_dfs)
    }
    return features_at(
        entities, [APPLICANT], as_of or snapshot_time, sources, QUALIFIED_FEATURES
    )


def with_model_inputs(
    entities: DataFrame,
    data_dir: str,
    features_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Add the ten model inputs to `entities` (one row per applicant) as doubles, filling missing values with 0."""
    return assemble_features(
        with_features(entities, data_dir, features_dir, as_of), FEATURES
    )


def labelled_inputs(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Return the training set without the `split` column."""
    return with_model_inputs(labels(spark, data_dir), data_dir, features_dir)


@job
def build_training_set(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    validation_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Build the training set: each labelled applicant's inputs, label and stratified split assignment.

    The feature order is stored in the column metadata; see `feature_order`.
    """
    labels_df = materialize(labels(spark, data_dir))
    return split_inputs(
        labels_df,
        with_features(labels_df, data_dir, features_dir, as_of),
        validation_share,
        seed,
    )


def split_inputs(
    labels_df: DataFrame, enriched: DataFrame, validation_share: float, seed: int
) -> DataFrame:
    """Build a training set with a stratified split from materialized labels and the same rows joined to features."""
    split = stratified_split(labels_df, [APPLICANT], LABEL, validation_share, seed)
    return assemble_features(enriched, FEATURES).select(
        APPLICANT, *FEATURES, LABEL, split.alias("split")
    )


@job
def feature_profile(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Profile the training features by class before zero-filling hides the missing values."""
    unfilled = with_features(labels(spark, data_dir), data_dir, features_dir)
    return profile_features(unfilled, FEATURES, [LABEL]).withColumnRenamed(
        "rows", "applicants"
    )


@job
def scaler_fit(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Compute the mean and population standard deviation of each feature over all labelled applicants."""
    return scaler_statistics(labelled_inputs(spark, data_dir, features_dir), FEATURES)


@job
def standardize_features(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Standardize the inputs of all applicants with a scaler fitted on labelled applicants only."""
    inputs = materialize(
        with_model_inputs(applicants(spark, data_dir), data_dir, features_dir)
    )
    return fit_scaler(inputs.filter("in_fit"), FEATURES).transform(inputs)
