"""Applicant scoring and model evaluation jobs.

The registry is read from `registry_dir`, which defaults to `data_dir`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.ml.registry import ModelRegistry
from featureline.ml.scoring import (
    band_migration,
    predict_logits,
    mean_ablation_effects,
    explode_logits_by_version,
    score_table,
)
from featureline.operators.evaluation import (
    classifier_quality,
    confusion_matrix_by_threshold,
    gains_table,
)
from featureline.operators.reshape import union_by_name
from featureline.plans.catalog import job
from featureline.plans.credit import APPLICANT, LABEL, PRODUCTION
from featureline.plans.training.dataset import (
    applicants,
    labelled_inputs,
    with_model_inputs,
)


@job
def score_applicants(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    registry_dir: str | None = None,
    *,
    alias: str = PRODUCTION,
) -> DataFrame:
    """Score every applicant in both exports with the model version that `alias` points to."""
    registered = ModelRegistry(spark, registry_dir or data_dir).load_alias(alias)
    scored = score_table(
        with_model_inputs(applicants(spark, data_dir), data_dir, features_dir),
        registered.model,
        registered.version,
    )
    return scored.select(APPLICANT, "model_version", "logit", "probability")


def _score_with_production_model(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> DataFrame:
    production = ModelRegistry(spark, registry_dir or data_dir).load_alias(PRODUCTION)
    return score_table(
        labelled_inputs(spark, data_dir), production.model, production.version
    )


@job
def model_evaluation(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute exact AUC and log loss for every registered model version on all labelled applicants."""
    inputs = labelled_inputs(spark, data_dir)
    scored_dfs = []
    registry = ModelRegistry(spark, registry_dir or data_dir)
    for group in registry.load_in_groups():
        logits = inputs.select(
            LABEL,
            predict_logits([registered.model for registered in group]).alias("logits"),
        )
        scored_dfs.append(
            explode_logits_by_version(
                logits, [registered.version for registered in group]
            )
        )
    metrics = classifier_quality(
        union_by_name(*scored_dfs), ["model_version"], "logit", LABEL
    )
    report = metrics.selectExpr(
        "model_version",
        "rows AS applicants",
        "positives AS defaults",
        "log_loss",
        "auc",
    )
    all_versions = registry.versions().select("model_version")
    return all_versions.join(report, "model_version", "left").fillna(
        0, ["applicants", "defaults"]
    )


@job
def score_deciles(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compare predicted and observed defaults of labelled applicants by score decile, highest risk first."""
    deciles = gains_table(
        _score_with_production_model(spark, data_dir, registry_dir),
        "logit",
        LABEL,
        tiebreak=APPLICANT,
    )
    renames = {
        "group": "decile",
        "rows": "applicants",
        "positives": "defaults",
        "positive_rate": "default_rate",
    }
    return deciles.withColumnsRenamed(renames)


@job
def roc_curve(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute the production model's ROC curve and precision in 1% steps, for choosing a loan rejection threshold."""
    curve = confusion_matrix_by_threshold(
        _score_with_production_model(spark, data_dir, registry_dir),
        "probability",
        LABEL,
    )
    return curve.withColumnsRenamed(
        {"cutoff": "cutoff_percent", "precision": "flagged_default_rate"}
    )


@job
def version_comparison(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Report how applicants would move between risk bands if the latest version replaced the production model."""
    registry = ModelRegistry(spark, registry_dir or data_dir)
    production = registry.load_alias(PRODUCTION)
    latest = registry.load(registry.version_numbers()[-1])
    migration = band_migration(
        with_model_inputs(applicants(spark, data_dir), data_dir),
        production.model,
        latest.model,
    )
    return migration.withColumnsRenamed(
        {"old_band": "prod_band", "new_band": "newest_band", "rows": "applicants"}
    )


@job
def feature_importance(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Rank the production model's features by importance, ablating one feature at a time."""
    production = ModelRegistry(spark, registry_dir or data_dir).load_alias(PRODUCTION)
    effects = mean_ablation_effects(
        labelled_inputs(spark, data_dir), production.model, LABEL
    )
    return effects.withColumn(
        "importance_rank",
        F.row_number().over(Window.orderBy(F.desc("log_loss"), "feature")),
    )
