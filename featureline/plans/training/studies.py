"""Training experiments for model evaluation and tuning. None of these jobs publishes a model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.numeric import sigmoid
from featureline.functions.time import moment
from featureline.ml.experiments import (
    Outcome,
    compare_settings,
    cross_validate,
    train_and_validate,
    train_with_early_stopping,
)
from featureline.ml.logistic import fit_logistic
from featureline.ml.registry import ModelRegistry
from featureline.ml.scoring import predict_logit
from featureline.ml.training import Settings
from featureline.operators.scaling import fit_scaler
from featureline.operators.split import TRAIN, VALIDATION, split_train_validation
from featureline.plans.catalog import job
from featureline.plans.credit import APPLICANT, EVENT_TIME, FEATURES, LABEL
from featureline.plans.retrieval.decisions import labelled_decision_inputs
from featureline.plans.training.dataset import build_training_set, labelled_inputs
from featureline.scratch import materialize, scratch_folder
from featureline.sources.tables import create_small_dataframe

# For runs with early stopping: a high learning rate and an epoch limit that is rarely reached.
CONVERGENCE_SETTINGS = Settings(learning_rate=0.01, epochs=200)
LOGIT_LIMIT = 15.0
VALIDATION_START = datetime(2017, 10, 1)


@job
def training_history(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Train with the default settings and return the loss before each step and the validation AUC after it."""
    dataset_df = materialize(build_training_set(spark, data_dir, features_dir))
    result = train_and_validate(*split_train_validation(dataset_df), LABEL, Settings())
    metrics = [
        (epoch.number, result.train_rows, validation.rows, epoch.loss, validation.auc)
        for epoch, validation in zip(result.epochs, result.validations)
    ]
    schema = {
        "epoch": "int",
        "train_rows": "bigint",
        "validation_rows": "bigint",
        "train_loss": "double",
        "val_auc": "double",
    }
    return create_small_dataframe(spark, metrics, schema)


@job
def train_until_converged(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    *,
    logit_limit: float = LOGIT_LIMIT,
) -> DataFrame:
    """Train with early stopping on a holdout from the train split, and score every labelled applicant.

    For the early stopping check, logits are clipped to +/- `logit_limit`; pass `inf` to disable clipping.
    """
    dataset_df = materialize(build_training_set(spark, data_dir, features_dir))
    train_df, _ = split_train_validation(dataset_df)
    model, epochs_run = train_with_early_stopping(
        train_df, [APPLICANT], LABEL, CONVERGENCE_SETTINGS, logit_limit=logit_limit
    )
    probability = sigmoid(predict_logit(model)).alias("probability")
    return dataset_df.select(
        APPLICANT, LABEL, "split", probability, F.lit(epochs_run).alias("epochs_run")
    )


@job
def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    registry_dir: str | None = None,
    *,
    learning_rates: Sequence[float] = (0.001, 0.01, 0.03),
    widths: Sequence[Sequence[int]] = ((128, 64), (32, 16)),
) -> DataFrame:
    """Grid search over learning rates and hidden layer widths, record the runs, and flag the best by AUC."""
    candidates = [
        Settings(tuple(hidden), rate) for rate in learning_rates for hidden in widths
    ]
    dataset_df = materialize(build_training_set(spark, data_dir, features_dir))
    results = compare_settings(*split_train_validation(dataset_df), LABEL, candidates)
    registry = ModelRegistry(spark, registry_dir or scratch_folder(spark, "registry"))
    registry.record_runs([result.as_run("hyperparameter_search") for result in results])

    def sort_key(result: Outcome) -> tuple:
        auc = result.final.auc
        return (
            auc is None,
            -(auc or 0),
            result.settings.learning_rate,
            len(result.model.network.parameters),
        )

    best = min(results, key=sort_key)
    metrics = [
        (
            r.settings.learning_rate,
            *r.settings.hidden,
            r.final.rows,
            r.final.auc,
            r.final.loss,
            r is best,
        )
        for r in results
    ]
    schema = {
        "learning_rate": "double",
        "hidden_1": "int",
        "hidden_2": "int",
        "validation_rows": "bigint",
        "val_auc": "double",
        "val_loss": "double",
        "is_best": "boolean",
    }
    return create_small_dataframe(spark, metrics, schema)


@job
def cross_validated_scores(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    *,
    folds: int = 5,
) -> DataFrame:
    """Return out-of-fold scores for every labelled applicant. All folds train in the same passes over the data."""
    labelled_df = materialize(labelled_inputs(spark, data_dir, features_dir))
    scored_df = cross_validate(
        labelled_df, [APPLICANT], LABEL, folds, Settings(learning_rate=0.01, epochs=20)
    )
    return scored_df.select(
        APPLICANT, LABEL, "fold", sigmoid(F.col("logit")).alias("probability")
    )


@job
def logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    *,
    penalty: float = 0.0005,
) -> DataFrame:
    """Fit a logistic regression on the standardized features as a baseline for the neural network."""
    labelled_df = materialize(labelled_inputs(spark, data_dir, features_dir))
    fit = fit_logistic(labelled_df, fit_scaler(labelled_df, FEATURES), LABEL, penalty)
    terms = (
        [(term, value, fit.log_loss) for term, value in fit.coefficients.items()]
        if fit
        else []
    )
    return create_small_dataframe(
        spark, terms, {"term": "string", "coefficient": "double", "log_loss": "double"}
    )


def _decisions_split_by_time(
    spark: SparkSession, data_dir: str, validation_start: datetime
) -> DataFrame:
    split = F.when(F.col(EVENT_TIME) < moment(validation_start), TRAIN).otherwise(
        VALIDATION
    )
    return materialize(
        labelled_decision_inputs(spark, data_dir).withColumn("split", split)
    )


@job
def retrain_out_of_time(
    spark: SparkSession,
    data_dir: str,
    *,
    validation_start: datetime = VALIDATION_START,
    logit_limit: float = LOGIT_LIMIT,
) -> DataFrame:
    """Train on loan decisions before `validation_start` using point-in-time features, and score all decisions.

    Early stopping and `logit_limit` work as in `train_until_converged`.
    """
    decisions_df = _decisions_split_by_time(spark, data_dir, validation_start)
    train_df, _ = split_train_validation(decisions_df)
    model, _ = train_with_early_stopping(
        train_df, ["decision_id"], LABEL, CONVERGENCE_SETTINGS, logit_limit=logit_limit
    )
    return decisions_df.select(
        "decision_id",
        LABEL,
        "split",
        sigmoid(predict_logit(model)).alias("probability"),
    )
