"""Training workflows for an assembled dataset: validation, model comparison, cross-validation and early stopping.

Input datasets are scanned several times, so they should be stored or materialized.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.ml.network import Model
from featureline.ml.registry import MODELS_PER_PASS, Run
from featureline.ml.scoring import logit_by_version, predict_logits
from featureline.ml.training import EpochResult, Settings, Trainee, trainer_for
from featureline.operators.evaluation import classifier_quality
from featureline.operators.reshape import feature_order
from featureline.operators.scaling import fit_scaler, fit_scalers
from featureline.operators.split import VALIDATION, stratified_folds, stratified_split

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationMetrics:
    """A model's metrics on the validation set."""

    rows: int = 0
    auc: float | None = None
    loss: float | None = None


@dataclass(frozen=True)
class Outcome:
    """A completed training run. `validations` holds metrics for either every epoch or only the final one."""

    settings: Settings
    train_rows: int
    epochs: Sequence[EpochResult]
    validations: Sequence[ValidationMetrics]

    @property
    def model(self) -> Model:
        return self.epochs[-1].model

    @property
    def final(self) -> ValidationMetrics:
        return self.validations[-1]

    def as_run(self, experiment: str) -> Run:
        """Convert this result to a run record for the registry."""
        metrics = {"val_auc": self.final.auc, "val_loss": self.final.loss}
        curves = {
            "train_loss": [e.loss for e in self.epochs],
            "val_auc": [v.auc for v in self.validations],
        }
        return Run(experiment, asdict(self.settings), metrics, curves)


def validate(
    df: DataFrame, label: str, models: Sequence[Model]
) -> list[ValidationMetrics]:
    """Compute each model's exact AUC and log loss, scoring multiple models per pass over the data."""
    results = []
    for start in range(0, len(models), MODELS_PER_PASS):
        model_batch = models[start : start + MODELS_PER_PASS]
        scored_df = df.select(
            label, F.posexplode(predict_logits(model_batch)).alias("model", "logit")
        )
        metric_rows = classifier_quality(scored_df, ["model"], "logit", label).collect()
        metrics_by_model = {
            row.model: ValidationMetrics(row.labelled, row.auc, row.log_loss)
            for row in metric_rows
        }
        results += [
            metrics_by_model.get(i, ValidationMetrics())
            for i in range(len(model_batch))
        ]
    return results


def train_model(train_df: DataFrame, label: str, settings: Settings) -> Model:
    """Fit the scaler and network on `train_df`."""
    _, (epochs,) = _train_candidates(train_df, label, [settings])
    return epochs[-1].model


def train_and_validate(
    train_df: DataFrame, val_df: DataFrame, label: str, settings: Settings
) -> Outcome:
    """Fit the scaler and network on `train_df`, and evaluate each epoch's model on `val_df`."""
    train_rows, (epochs,) = _train_candidates(train_df, label, [settings])
    val_metrics = validate(val_df, label, [epoch.model for epoch in epochs])
    for epoch, metrics in zip(epochs, val_metrics):
        log.info(
            "epoch %d: loss before the step %.5f, validation AUC after it %s",
            epoch.number,
            epoch.loss,
            metrics.auc,
        )
    return Outcome(settings, train_rows, epochs, val_metrics)


def compare_settings(
    train_df: DataFrame, val_df: DataFrame, label: str, candidates: Sequence[Settings]
) -> list[Outcome]:
    """Train the candidates independently using shared passes over the data, and evaluate their final models."""
    train_rows, histories = _train_candidates(train_df, label, candidates)
    final_metrics = validate(val_df, label, [epochs[-1].model for epochs in histories])
    return [
        Outcome(s, train_rows, epochs, [metrics])
        for s, epochs, metrics in zip(candidates, histories, final_metrics)
    ]


def _train_candidates(
    train_df: DataFrame, label: str, candidates: Sequence[Settings]
) -> tuple[int, list[list[EpochResult]]]:
    features = feature_order(train_df)
    scaler = fit_scaler(train_df, features)
    trainees = [Trainee.fresh(scaler, settings) for settings in candidates]
    with trainer_for(train_df, features, label, networks=len(trainees)) as trainer:
        histories = trainer.run(
            trainees, max(settings.epochs for settings in candidates)
        )
    return scaler.row_count, [
        epochs[: settings.epochs] for epochs, settings in zip(histories, candidates)
    ]


def cross_validate(
    df: DataFrame, keys: Sequence[str], label: str, num_folds: int, settings: Settings
) -> DataFrame:
    """Add each row's `fold` and out-of-fold `logit`. Both the scaler and network are fitted without that fold."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    features = feature_order(df)
    df = df.withColumn(
        "fold", stratified_folds(df, keys, label, num_folds, settings.seed)
    )
    fold_train_df = df.withColumn(
        "_fit", F.explode(F.array_remove(F.lit(list(range(num_folds))), F.col("fold")))
    )
    scalers = fit_scalers(fold_train_df, features, "_fit")
    if len(scalers) < num_folds:
        raise ValueError("cross-validation needs at least two rows")
    trainees = [
        Trainee.fresh(scalers[fold], settings, held_out=fold)
        for fold in range(num_folds)
    ]
    with trainer_for(
        df, features, label, part=F.col("fold"), networks=num_folds
    ) as trainer:
        models = {
            fold: epochs[-1].model
            for fold, epochs in enumerate(trainer.run(trainees, settings.epochs))
        }
    return df.withColumn("logit", logit_by_version(models, F.col("fold")))


def train_with_early_stopping(
    train_df: DataFrame,
    keys: Sequence[str],
    label: str,
    settings: Settings,
    *,
    holdout_fraction: float = 0.2,
    logit_limit: float = math.inf,
) -> tuple[Model, int]:
    """Train until the loss on a holdout split of `train_df` stops improving, for at most `settings.epochs`.

    Returns the best model and the number of epochs run. Holdout logits are clipped to +/- `logit_limit` so that a
    single extreme outlier cannot determine when training stops. Clipping does not affect gradients.
    """
    features = feature_order(train_df)
    scaler = fit_scaler(train_df, features)
    # Use a different seed from the split that produced `train_df`, so the two splits are independent.
    is_holdout = (
        stratified_split(train_df, keys, label, holdout_fraction, settings.seed + 1)
        == VALIDATION
    )
    base_rate = (train_df.filter(F.col(label) == 1).count() + 1) / (
        scaler.row_count + 2
    )
    trainee = Trainee.fresh(
        scaler, settings, held_out=1 if scaler.row_count > 1 else None
    ).starting_at(base_rate)
    with trainer_for(train_df, features, label, part=is_holdout.cast("int")) as trainer:
        return trainer.run_until_converged(
            replace(trainee, held_out_limit=logit_limit), settings.epochs
        )
