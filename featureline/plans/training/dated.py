"""Point-in-time training sets of loan decisions, built from the published dated feature tables."""

from pyspark.sql import DataFrame, SparkSession

from featureline.operators.reshape import assemble_features
from featureline.operators.split import stratified_split
from featureline.plans.catalog import job
from featureline.plans.credit import APPLICANT, FEATURES, LABEL, QUALIFIED_FEATURES
from featureline.plans.features.offline import (
    bureau_features_backfill,
    publish_application_updates,
)
from featureline.plans.retrieval.decisions import (
    labelled_decisions,
    with_published_features,
)
from featureline.scratch import scratch_folder
from featureline.sources.versioned import VersionedTable

_FEATURE_TIMESTAMP_COLUMNS = {
    "application:application_ts": "application_ts",
    "bureau:bureau_ts": "bureau_ts",
}


@job
def draw_dated_training_set(
    spark: SparkSession,
    labels_dir: str,
    features_dir: str,
    out_dir: str | None = None,
    *,
    validation_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Write a training set of labelled decisions with point-in-time features and a stratified split.

    Labels come from the decisions in `labels_dir`, and features only from the two dated tables. Fails if either
    table is unpublished. Missing features are filled with 0, and the feature order is stored in the column metadata.
    """
    decisions = labelled_decisions(spark, labels_dir)
    enriched = with_published_features(
        decisions, features_dir, [*_FEATURE_TIMESTAMP_COLUMNS, *QUALIFIED_FEATURES]
    )
    split = stratified_split(
        decisions, ["decision_id"], LABEL, validation_share, seed
    ).alias("split")
    columns = [
        "decision_id",
        APPLICANT,
        *_FEATURE_TIMESTAMP_COLUMNS.values(),
        *FEATURES,
        LABEL,
        split,
    ]
    table = VersionedTable(spark, out_dir or scratch_folder(spark, "training-set"))
    return table.read(
        table.replace(
            assemble_features(enriched, FEATURES).select(*columns), new_schema=True
        )
    )


@job
def dated_training_set(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish both dated feature tables from the raw data, then run `draw_dated_training_set` on them."""
    features_dir = features_dir or scratch_folder(spark, "features")
    publish_application_updates(spark, data_dir, features_dir)
    bureau_features_backfill(spark, data_dir, features_dir)
    return draw_dated_training_set(spark, data_dir, features_dir, out_dir)
