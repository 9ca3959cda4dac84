"""Model registry backed by three Parquet tables: model versions, alias history and training runs.

Version numbers and aliases are scoped to a model name. The first model published is the default model, used
whenever no name is given. Rows for all other models store their name in the `other_model` column.

The tables are append-only. Each change adds a single file, which Spark commits atomically.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featureline.errors import NotFoundError
from featureline.functions.time import moment
from featureline.ml.network import Model, Network
from featureline.operators.asof import History, aggregate_as_of
from featureline.operators.search import with_count_below
from featureline.scratch import materialize
from featureline.sources.files import Folder, join_path
from featureline.sources.tables import to_ddl, create_small_dataframe

# Maximum number of models loaded and sent to tasks at once (about 5 MB at the typical model size).
MODELS_PER_PASS = 64
# Maximum number of alias changes inlined as literals in a query plan; longer histories use a join.
MAX_INLINE_MOVES = 1000

_VERSIONS = "model_versions.parquet"
_ALIASES = "model_aliases.parquet"
_RUNS = "runs.parquet"
_LAYERS = (("w1", "b1"), ("w2", "b2"), ("w3", "b3"))
_TYPES = {
    _VERSIONS: {
        "model_version": "bigint",
        "model_name": "string",
        "created_at": "timestamp_ntz",
        "feature_names": "array<string>",
        **dict.fromkeys(
            ["scaler_mean", "scaler_scale", "w1", "b1", "w2", "b2", "w3"],
            "array<double>",
        ),
        "b3": "double",
        "run_id": "string",
        "other_model": "string",
    },
    _ALIASES: {
        "change_id": "bigint",
        "alias_name": "string",
        "model_version": "bigint",
        "set_at": "timestamp_ntz",
        "other_model": "string",
    },
    _RUNS: {
        "run_id": "string",
        "experiment": "string",
        "recorded_at": "timestamp_ntz",
        "settings": "map<string, string>",
        "metrics": "map<string, double>",
        "curves": "map<string, array<double>>",
    },
}


@dataclass(frozen=True, eq=False)
class StoredModel:
    """A model with its registered name and version."""

    version: int
    name: str
    model: Model


@dataclass(frozen=True)
class Run:
    """Settings and metrics of a training run. Each entry in `curves` has one value per epoch."""

    experiment: str
    settings: Mapping[str, object]
    metrics: Mapping[str, float | None]
    curves: Mapping[str, Sequence[float | None]] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)


class ModelRegistry:
    """Registry client scoped to one model (the default model if unnamed). Empty until a version is published."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = str(path)
        self.name = name
        self._folder = Folder(spark, path)

    def __str__(self) -> str:
        return self.path if self.name is None else f"model {self.name!r} in {self.path}"

    def named(self, name: str) -> "ModelRegistry":
        """Return a client for another model in the same registry. Names must match exactly."""
        return ModelRegistry(self.spark, self.path, name)

    def load_all_aliased(self, alias: str) -> list[StoredModel]:
        """Load the version that `alias` currently points to for every model that has the alias."""
        model_key = F.struct("other_model").alias("owner")
        current_version = F.max_by(
            "model_version", F.struct("set_at", "change_id")
        ).alias("model_version")
        aliased_df = (
            self._read(_ALIASES)
            .filter(F.col("alias_name") == alias)
            .groupBy(model_key)
            .agg(current_version)
        )
        versions_df = (
            self._read(_VERSIONS)
            .select("*", model_key)
            .join(aliased_df, ["owner", "model_version"])
        )
        return [
            _row_to_stored_model(row)
            for row in versions_df.orderBy("model_name").collect()
        ]

    def versions(self) -> DataFrame:
        """Return one row per version, with its feature order, scaler and weights."""
        return self._own(_VERSIONS)

    def alias_history(self) -> DataFrame:
        """Return one row per alias change."""
        return self._own(_ALIASES)

    def runs(self) -> DataFrame:
        """Return one row per recorded training run. Versions reference their run by `run_id`."""
        return self._read(_RUNS)

    def version_numbers(self) -> list[int]:
        return sorted(
            row.model_version
            for row in self.versions().select("model_version").collect()
        )

    def resolve(self, alias: str) -> int:
        """Return the version set by the latest change to `alias`."""
        latest_change = (
            self._moves(alias).orderBy(F.desc("set_at"), F.desc("change_id")).first()
        )
        if latest_change is None:
            raise NotFoundError(f"{self} has no alias {alias!r}")
        return latest_change.model_version

    def load(self, version: int) -> StoredModel:
        """Load a version by number, raising `NotFoundError` if it does not exist."""
        return self._load([version])[0]

    def load_alias(self, alias: str) -> StoredModel:
        """Load the version that `alias` currently points to."""
        return self.load(self.resolve(alias))

    def load_in_groups(
        self, versions: Sequence[int] | None = None
    ) -> Iterator[list[StoredModel]]:
        """Load the given versions (all by default) in groups small enough to score in one pass."""
        if versions is None and not (versions := self.version_numbers()):
            raise NotFoundError(f"{self} has no model versions")
        return map(self._load, batched(versions, MODELS_PER_PASS))

    def versions_of(self, alias: str) -> list[int]:
        """Return every version that `alias` has ever pointed to."""
        return sorted(self._moves(alias).agg(F.collect_set("model_version")).first()[0])

    def with_version_at(self, df: DataFrame, alias: str, time: str) -> DataFrame:
        """Add the alias's `model_version` as of each row's timestamp, or null if the alias was not yet set."""
        changes = (
            self._moves(alias).orderBy("set_at", "change_id").take(MAX_INLINE_MOVES + 1)
        )
        if not 0 < len(changes) <= MAX_INLINE_MOVES:
            maxima = {"model_version": F.struct("set_at", "change_id", "model_version")}
            history = History(self._moves(alias), F.col("set_at"), maxima=maxima)
            joined_df = aggregate_as_of(materialize(df), [], time, [history])
            return joined_df.withColumn(
                "model_version", F.col("model_version.model_version")
            )
        change_times = F.array(*[moment(change.set_at) for change in changes])
        versions = F.lit([change.model_version for change in changes]).cast(
            "array<bigint>"
        )
        indexed_df = with_count_below(
            df, "_moves", change_times, len(changes), F.col(time), inclusive=True
        )
        return indexed_df.withColumn(
            "model_version", F.get(versions, F.col("_moves") - 1)
        ).drop("_moves")

    def publish(
        self, model: Model, name: str | None = None, run_id: str | None = None
    ) -> int:
        """Store the feature order, scaler and weights as a new version and return its number.

        `name` sets the default model's name and is only used if the registry was opened without one.
        Publishing is idempotent per `run_id`, so a restarted job gets its existing version instead of a duplicate.
        """
        layers = list(model.network.layers())
        if len(layers) != len(_LAYERS):
            raise ValueError(
                f"the registry stores networks of {len(_LAYERS)} layers, not {len(layers)}"
            )
        run_version = F.when(F.col("run_id") == run_id, F.col("model_version"))
        max_version, existing_version = (
            self.versions().agg(F.max("model_version"), F.max(run_version)).first()
        )
        if existing_version is not None:
            return existing_version
        version = (max_version or 0) + 1
        *arrays, (output_bias,) = [
            values.ravel().tolist() for layer in layers for values in layer
        ]
        scaler = [list(model.features), model.mean.tolist(), model.scale.tolist()]
        name = name if self.name is None else self.name
        self._append(
            _VERSIONS,
            [
                (
                    version,
                    name,
                    _utc_now(),
                    *scaler,
                    *arrays,
                    output_bias,
                    run_id,
                    self._other_model(),
                )
            ],
        )
        return version

    def set_alias(self, alias: str, version: int) -> None:
        """Point an alias at an existing version by appending to its history. Rollbacks work the same way."""
        if self.versions().filter(F.col("model_version") == version).isEmpty():
            raise NotFoundError(f"{self} has no model version {version}")
        last_change_id, last_set_at = (
            self._read(_ALIASES).agg(F.max("change_id"), F.max("set_at")).first()
        )
        # Guard against clock skew: the new change must sort last even if the local clock is behind.
        set_at = max(_utc_now(), last_set_at or datetime.min)
        self._append(
            _ALIASES,
            [((last_change_id or 0) + 1, alias, version, set_at, self._other_model())],
        )

    def has_run(self, run_id: str) -> bool:
        return not self.runs().filter(F.col("run_id") == run_id).isEmpty()

    def record_runs(self, runs: Sequence[Run]) -> None:
        """Append training runs to the runs table atomically."""
        rows = [
            (
                run.run_id,
                run.experiment,
                _utc_now(),
                {k: str(v) for k, v in run.settings.items()},
                run.metrics,
                run.curves,
            )
            for run in runs
        ]
        self._append(_RUNS, rows)

    def copy_to(self, path: str) -> "ModelRegistry":
        """Copy the registry to `path`, which must not already contain one, and return the copy."""
        for table in filter(self._folder.exists, _TYPES):
            self._read(table).write.parquet(join_path(path, table))
        return ModelRegistry(self.spark, path, self.name)

    def _other_model(self) -> str | None:
        """Return this model's name, or None if it is (or would become) the default model."""
        if self.name is None:
            return None
        default_name = (
            ModelRegistry(self.spark, self.path)
            .versions()
            .agg(F.max_by("model_name", "model_version"))
            .first()[0]
        )
        return None if default_name in (None, self.name) else self.name

    def _own(self, table: str) -> DataFrame:
        return (
            self._read(table)
            .filter(F.col("other_model").eqNullSafe(self._other_model()))
            .drop("other_model")
        )

    def _moves(self, alias: str) -> DataFrame:
        return self.alias_history().filter(F.col("alias_name") == alias)

    def _load(self, versions: Sequence[int]) -> list[StoredModel]:
        rows = {
            r.model_version: r
            for r in self.versions()
            .filter(F.col("model_version").isin(*versions))
            .collect()
        }
        if missing := [version for version in versions if version not in rows]:
            raise NotFoundError(f"{self} has no model version {missing[0]}")
        return [_row_to_stored_model(rows[version]) for version in versions]

    def _read(self, table: str) -> DataFrame:
        if not self._folder.exists(table):
            return create_small_dataframe(self.spark, [], _TYPES[table])
        return self.spark.read.schema(to_ddl(_TYPES[table])).parquet(
            join_path(self.path, table)
        )

    def _append(self, table: str, rows: Sequence[Sequence]) -> None:
        create_small_dataframe(self.spark, rows, _TYPES[table]).coalesce(1).write.mode(
            "append"
        ).parquet(join_path(self.path, table))


def _row_to_stored_model(row: Row) -> StoredModel:
    sizes = (len(row.feature_names), len(row.b1), len(row.b2), 1)
    parameters = np.hstack([row[name] for layer in _LAYERS for name in layer])
    model = Model(
        row.feature_names,
        np.array(row.scaler_mean),
        np.array(row.scaler_scale),
        Network(sizes, parameters),
    )
    return StoredModel(row.model_version, row.model_name, model)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
