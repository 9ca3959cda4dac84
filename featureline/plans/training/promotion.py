"""Jobs that publish or promote a model version."""

import uuid
from dataclasses import astuple, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.ml.experiments import Outcome, train_and_validate
from featureline.ml.network import Model
from featureline.ml.registry import ModelRegistry, Run
from featureline.ml.resumable import train_with_checkpoints
from featureline.ml.scoring import score_table
from featureline.ml.training import Settings, Trainee, trainer_for
from featureline.operators.split import split_train_validation
from featureline.plans.catalog import job
from featureline.plans.credit import APPLICANT, FEATURES, LABEL, MODEL_NAME, PRODUCTION
from featureline.plans.features.offline import APPLICATION_EXPORTS
from featureline.plans.features.online import feature_store_refresh
from featureline.plans.inputs import load_raw
from featureline.plans.training.dataset import (
    applicants,
    build_training_set,
    labelled_inputs,
    with_model_inputs,
)
from featureline.plans.training.lineage import TrainingData
from featureline.scratch import materialize, scratch_folder
from featureline.sources.files import Folder, join_path
from featureline.sources.tables import create_small_dataframe
from featureline.sources.versioned import VersionedTable


def resolve_target_registry(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> ModelRegistry:
    """Return the registry in `registry_dir` if given, otherwise a scratch copy of the one in `data_dir`."""
    if registry_dir:
        return ModelRegistry(spark, registry_dir)
    return ModelRegistry(spark, data_dir).copy_to(scratch_folder(spark, "registry"))


def promote(registry: ModelRegistry, model: Model, run: Run) -> int:
    """Record a run, publish its model and point the production alias at it, with no quality check.

    The alias is updated last, so a failure leaves production unchanged. Publishing is idempotent: a retry with
    the same `run_id` creates no new version.
    """
    if not registry.has_run(run.run_id):
        registry.record_runs([run])
    version = registry.publish(model, MODEL_NAME, run.run_id)
    registry.set_alias(PRODUCTION, version)
    return version


def _train_and_promote(
    registry: ModelRegistry,
    data_dir: str,
    features_dir: str | None,
    settings: Settings,
    as_of: datetime | None = None,
    run_id: str | None = None,
) -> tuple[DataFrame, Outcome]:
    """Train on the labelled applicants and `promote` the model. Runs on published tables record data lineage."""
    if features_dir:
        lineage = TrainingData.pin(registry, data_dir, features_dir, as_of)
        dataset_df = materialize(lineage.rows(registry, features_dir))
    else:
        lineage = None
        dataset_df = materialize(
            build_training_set(registry.spark, data_dir, as_of=as_of)
        )
    result = train_and_validate(*split_train_validation(dataset_df), LABEL, settings)
    run = result.as_run("train_and_promote")
    run = replace(run, run_id=run_id or run.run_id)
    promote(registry, result.model, lineage.recorded_in(run) if lineage else run)
    return dataset_df, result


@job
def train_and_promote(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    registry_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    epochs: int = Settings.epochs,
    learning_rate: float = Settings.learning_rate,
) -> DataFrame:
    """Train, validate, publish and promote a model, then reload it and score the training set.

    Without `registry_dir`, the model is published to a scratch copy of the registry in `data_dir`.
    With `features_dir`, the run can later be reproduced with `reproduce_model`.
    """
    registry = resolve_target_registry(spark, data_dir, registry_dir)
    settings = Settings(learning_rate=learning_rate, epochs=epochs)
    dataset_df, result = _train_and_promote(
        registry, data_dir, features_dir, settings, as_of
    )
    promoted = registry.load_alias(PRODUCTION)
    val_auc = F.lit(result.final.auc).cast("double").alias("val_auc")
    scored_df = score_table(dataset_df, promoted.model, promoted.version)
    return scored_df.select(
        APPLICANT, LABEL, "split", "model_version", "probability", val_auc
    )


@job
def set_model_alias(
    spark: SparkSession,
    registry_dir: str,
    *,
    version: int,
    alias: str = PRODUCTION,
    model: str | None = None,
) -> DataFrame:
    """Promote or roll back to a registered model version, and return the alias history, latest first.

    Batch jobs pick up the version on their next run, and streaming jobs on their next restart.
    """
    registry = ModelRegistry(spark, registry_dir, model)
    registry.set_alias(alias, version)
    return registry.alias_history().orderBy(F.desc("change_id"))


@job
def continue_training(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    registry_dir: str | None = None,
    *,
    epochs: int = Settings.epochs,
    learning_rate: float = Settings.learning_rate,
) -> DataFrame:
    """Continue training the production model on all labelled applicants, and return per-epoch metrics.

    The scaler and feature order are preserved. State is checkpointed to `run_dir` after every epoch, so an
    interrupted run can resume. The new model is published but not promoted. If `registry_dir` is given, that
    registry is both source and target; otherwise the base model is loaded from the registry in `data_dir` and
    the new one is published to a separate registry under `run_dir`.
    """
    run_folder = Folder(spark, run_dir or scratch_folder(spark, "training"))
    promoted = ModelRegistry(spark, registry_dir or data_dir).load_alias(PRODUCTION)
    with trainer_for(
        materialize(labelled_inputs(spark, data_dir)), FEATURES, LABEL
    ) as trainer:
        model, history = train_with_checkpoints(
            trainer, Trainee(promoted.model, learning_rate), epochs, run_folder
        )
    target_registry = ModelRegistry(
        spark, registry_dir or join_path(run_folder.path, "registry")
    )
    target_registry.publish(model, promoted.name, f"{_run_id(run_folder)}-{epochs}")
    schema = {
        "epoch": "int",
        "loss_before": "double",
        "gradient_norm": "double",
        "loss_after": "double",
    }
    return create_small_dataframe(spark, map(astuple, history), schema)


@job
def raw_files_to_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: ingest raw exports, build features, train, promote and score the test export.

    Each stage reads upstream outputs from `work_dir` and writes a completion marker there, so an interrupted
    run resumes at the first incomplete stage and still publishes only one model version. CSV exports are
    first landed as Parquet so that each is parsed only once.
    """
    work_folder = Folder(spark, work_dir or scratch_folder(spark, "installation"))
    features_dir = join_path(work_folder.path, "features")
    registry = ModelRegistry(spark, join_path(work_folder.path, "registry"))
    scores_table = VersionedTable(spark, join_path(work_folder.path, "scores"))
    exports = (*APPLICATION_EXPORTS, "bureau")
    source = Folder(spark, data_dir)
    raw_dir = (
        data_dir
        if all(source.exists(f"{name}.parquet") for name in exports)
        else join_path(work_folder.path, "raw")
    )

    def land() -> None:
        for name in exports:
            if raw_dir != data_dir and not work_folder.exists(f"raw/{name}.parquet"):
                staging_name = work_folder.draft_name()
                load_raw(spark, data_dir, name).write.parquet(
                    join_path(work_folder.path, staging_name)
                )
                work_folder.publish(staging_name, f"raw/{name}.parquet")

    def refresh_features() -> None:
        feature_store_refresh(
            spark, raw_dir, features_dir, join_path(work_folder.path, "online")
        )

    def train() -> None:
        _train_and_promote(
            registry, raw_dir, features_dir, Settings(), run_id=_run_id(work_folder)
        )

    def score() -> None:
        promoted = registry.load_alias(PRODUCTION)
        inputs_df = with_model_inputs(
            applicants(spark, raw_dir, "application_test"), raw_dir, features_dir
        )
        scored_df = score_table(inputs_df, promoted.model, promoted.version)
        scores_table.replace(
            scored_df.select(APPLICANT, *FEATURES, "model_version", "probability")
        )

    for stage in (land, refresh_features, train, score):
        if not work_folder.exists(f"finished/{stage.__name__}"):
            stage()
            work_folder.publish_text(f"finished/{stage.__name__}", "")
    return scores_table.read()


def _run_id(folder: Folder) -> str:
    """Get or create the run ID, persisted in `folder` so that it is stable across restarts."""
    if not folder.exists("run_id"):
        folder.publish_text("run_id", uuid.uuid4().hex)
    return folder.read_text("run_id")
