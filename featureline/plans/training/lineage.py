"""Training data lineage, recorded per model version so that a run can be reproduced after the tables change.

Feature tables are already versioned. Labels are never written to the feature store, so each run saves a snapshot
as a new version of the `labels` table in the registry directory.
"""

import ast
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.errors import NotFoundError
from featureline.functions.numeric import sigmoid
from featureline.ml.experiments import train_model
from featureline.ml.registry import ModelRegistry, Run
from featureline.ml.scoring import predict_logits
from featureline.ml.training import Settings
from featureline.operators.split import split_train_validation
from featureline.plans.catalog import job
from featureline.plans.credit import APPLICATION_VIEW, BUREAU_VIEW, LABEL
from featureline.plans.features.offline import feature_table, published_as_of
from featureline.plans.training.dataset import labels, split_inputs, with_features
from featureline.scratch import materialize
from featureline.sources.files import join_path
from featureline.sources.versioned import VersionedTable

_TRAINING_DATA_SETTING = "training_data"


@dataclass(frozen=True)
class TrainingData:
    """The table versions, as-of time and split parameters that fully determine a training set."""

    feature_versions: Mapping[str, int]
    labels_version: int
    as_of: str
    validation_share: float = 0.2
    split_seed: int = 42

    @classmethod
    def pin(
        cls,
        registry: ModelRegistry,
        data_dir: str,
        features_dir: str,
        as_of: datetime | None,
    ) -> "TrainingData":
        """Pin the current feature table versions and save a snapshot of the labels from `data_dir`."""
        tables = {
            v.name: feature_table(registry.spark, features_dir, v.name)
            for v in (APPLICATION_VIEW, BUREAU_VIEW)
        }
        versions = {view: table.current_version() for view, table in tables.items()}
        snapshot_time = max(map(published_as_of, tables.values()))
        labels_version = _label_table(registry).replace(
            labels(registry.spark, data_dir)
        )
        return cls(versions, labels_version, (as_of or snapshot_time).isoformat())

    def rows(self, registry: ModelRegistry, features_dir: str) -> DataFrame:
        """Build the training set from the pinned table versions. Fails if any of them no longer exists."""
        labels_df = _label_table(registry).read(self.labels_version)
        enriched = with_features(
            labels_df,
            None,
            features_dir,
            datetime.fromisoformat(self.as_of),
            self.feature_versions,
        )
        return split_inputs(labels_df, enriched, self.validation_share, self.split_seed)

    def recorded_in(self, run: Run) -> Run:
        return replace(
            run,
            settings={**run.settings, _TRAINING_DATA_SETTING: json.dumps(asdict(self))},
        )


@job
def reproduce_model(
    spark: SparkSession, features_dir: str, registry_dir: str, *, version: int
) -> DataFrame:
    """Rebuild a model version's training set from its lineage, retrain, and score the set with both models.

    Does not publish or modify anything, or read the raw exports. Lineage is recorded only for versions trained on
    published feature tables.
    """
    registry = ModelRegistry(spark, registry_dir)
    registered = registry.load(version)
    run = (
        registry.runs()
        .join(
            registry.versions().filter(F.col("model_version") == version),
            "run_id",
            "semi",
        )
        .first()
    )
    if run is None or _TRAINING_DATA_SETTING not in run.settings:
        raise NotFoundError(
            f"{registry} does not record the training data of version {version}"
        )
    dataset = materialize(
        TrainingData(**json.loads(run.settings[_TRAINING_DATA_SETTING])).rows(
            registry, features_dir
        )
    )
    settings = Settings(
        **{
            field.name: ast.literal_eval(run.settings[field.name])
            for field in fields(Settings)
        }
    )
    logits = predict_logits(
        [
            registered.model,
            train_model(split_train_validation(dataset)[0], LABEL, settings),
        ]
    )
    return dataset.withColumn("_logits", logits).select(
        F.lit(version).cast("bigint").alias("model_version"),
        *dataset.columns,
        sigmoid(F.col("_logits")[0]).alias("probability"),
        sigmoid(F.col("_logits")[1]).alias("reproduced_probability"),
    )


def _label_table(registry: ModelRegistry) -> VersionedTable:
    return VersionedTable(registry.spark, join_path(registry.path, "labels"))
