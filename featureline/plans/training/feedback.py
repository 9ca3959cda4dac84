"""Feedback loop that retrains the model on logged serving inputs and their observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.numeric import finite_or_null
from featureline.ml.experiments import train_and_validate
from featureline.ml.scoring import score_table
from featureline.ml.training import Settings
from featureline.operators.outcomes import PREDICTION_KEYS
from featureline.operators.reshape import assemble_features, drop_null_rows
from featureline.operators.split import split_train_validation, stratified_split
from featureline.plans.catalog import job
from featureline.plans.credit import FEATURES, LABEL, PRODUCTION
from featureline.plans.logs.labels import labelled_log
from featureline.plans.training.promotion import promote, resolve_target_registry
from featureline.scratch import materialize


@job
def retrain_from_prediction_logs(
    spark: SparkSession,
    data_dir: str,
    log_dir: str | None = None,
    outcomes_dir: str | None = None,
    registry_dir: str | None = None,
    *,
    epochs: int = 40,
    learning_rate: float = 0.01,
) -> DataFrame:
    """Train on logged inputs with known outcomes, publish and promote the model, and rescore those inputs.

    Redelivered entries are deduplicated. Missing or non-finite inputs become 0, without dropping rows or clipping
    values. If `registry_dir` is not set, the model is published to a scratch copy of the registry in `data_dir`.
    """
    labelled = drop_null_rows(
        labelled_log(spark, data_dir, log_dir, outcomes_dir), LABEL
    )
    cleaned = labelled.select(
        *PREDICTION_KEYS,
        *[finite_or_null(F.col(name)).alias(name) for name in FEATURES],
        LABEL,
    )
    dataset = materialize(assemble_features(cleaned, FEATURES))
    dataset = dataset.withColumn(
        "split", stratified_split(dataset, PREDICTION_KEYS, LABEL)
    )
    result = train_and_validate(
        *split_train_validation(dataset),
        LABEL,
        Settings(learning_rate=learning_rate, epochs=epochs),
    )

    registry = resolve_target_registry(spark, data_dir, registry_dir)
    promote(registry, result.model, result.as_run("retrain_from_prediction_logs"))
    production = registry.load_alias(PRODUCTION)
    return score_table(dataset, production.model, production.version).drop("logit")
