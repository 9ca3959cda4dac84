"""Scoring of historical loan decisions with point-in-time features.

The registry is read from `registry_dir`, which defaults to `data_dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.numeric import sigmoid
from featureline.functions.time import month_start
from featureline.ml.registry import ModelRegistry
from featureline.ml.scoring import (
    predict_logits,
    explode_logits_by_version,
    score_by_version,
)
from featureline.operators.evaluation import bounded_auc, classifier_quality
from featureline.operators.reshape import union_by_name, drop_null_rows
from featureline.plans.catalog import job
from featureline.plans.credit import EVENT_TIME, LABEL, PRODUCTION
from featureline.plans.retrieval.decisions import (
    decision_inputs,
    labelled_decision_inputs,
)
from featureline.scratch import materialize


def _score_point_in_time(inputs: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Add the `model_version` in production at decision time and its `logit`, or nulls if there was none."""
    versioned = registry.with_version_at(inputs, PRODUCTION, EVENT_TIME)
    groups = registry.load_in_groups(registry.versions_of(PRODUCTION))
    return score_by_version(
        versioned,
        [
            {registered.version: registered.model for registered in group}
            for group in groups
        ],
    )


@job
def decision_backtest(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Rescore every historical loan decision with the features and production model as of the decision time."""
    scored = _score_point_in_time(
        decision_inputs(spark, data_dir), ModelRegistry(spark, registry_dir or data_dir)
    )
    return scored.select(
        "decision_id",
        "model_version",
        "logit",
        sigmoid(F.col("logit")).alias("probability"),
    )


@job
def monthly_model_quality(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Report production model quality by month and sales channel, using the labels available so far."""
    inputs = decision_inputs(spark, data_dir, "channel", LABEL)
    scored = _score_point_in_time(
        inputs, ModelRegistry(spark, registry_dir or data_dir)
    )
    with_month = drop_null_rows(scored, "model_version").withColumn(
        "month_start", month_start(F.col(EVENT_TIME))
    )
    metrics = classifier_quality(with_month, ["month_start", "channel"], "logit", LABEL)
    return metrics.withColumnsRenamed({"rows": "decisions", "positives": "defaults"})


@job
def model_auc_approx(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Bound each registered version's AUC on all labelled decisions to within 0.008, without sorting the rows."""
    inputs = labelled_decision_inputs(spark, data_dir)
    estimates = []
    registry = ModelRegistry(spark, registry_dir or data_dir)
    for group in registry.load_in_groups():
        scored = materialize(
            inputs.select(
                LABEL,
                predict_logits([registered.model for registered in group]).alias(
                    "logits"
                ),
            )
        )
        exploded = explode_logits_by_version(
            scored, [registered.version for registered in group]
        )
        estimates.append(bounded_auc(exploded, ["model_version"], "logit", LABEL))
    report = union_by_name(*estimates).withColumnsRenamed(
        {"labelled": "decisions", "positives": "defaults"}
    )
    all_versions = registry.versions().select("model_version")
    return all_versions.join(report, "model_version", "left").fillna(
        0, ["decisions", "defaults"]
    )
