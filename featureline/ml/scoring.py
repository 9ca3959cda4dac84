"""Batch and streaming model inference. Only feature columns are sent to Python workers, as Arrow batches.

Rows with a null, NaN or infinite feature get a NaN logit, so aggregations do not silently skip them.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.numeric import log_loss, probability_band, sigmoid
from featureline.ml.batches import as_lists, as_matrix
from featureline.ml.network import Model
from featureline.ml.registry import MODELS_PER_PASS, StoredModel
from featureline.operators.reshape import union_by_name


def predict_logit(model: Model) -> Column:
    """Compute the model's logit from its feature columns."""

    @F.arrow_udf("double")
    def logit(*columns: pa.Array) -> pa.Array:
        return pa.array(model.logits(as_matrix(columns), model.features))

    return logit(*_input_columns(model.features))


def predict_logits(models: Sequence[Model]) -> Column:
    """Compute an array with one logit per model, using each model's own feature order and scaler."""
    features = _all_features(models)

    @F.arrow_udf("array<double>")
    def logits(*columns: pa.Array) -> pa.Array:
        inputs = as_matrix(columns)
        return as_lists(
            np.column_stack([model.logits(inputs, features) for model in models])
        )

    return logits(*_input_columns(features))


def explode_logits_by_version(df: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Explode the `logits` array (one element per version) into rows of `model_version` and `logit`."""
    exploded_df = df.select(
        *df.drop("logits").columns,
        F.posexplode_outer("logits").alias("_index", "logit"),
    )
    return exploded_df.withColumn(
        "model_version", F.get(F.lit(list(versions)), "_index").cast("long")
    ).drop("_index")


def logit_by_version(models: Mapping[int, Model], version_col: Column) -> Column:
    """Compute each row's logit with the model selected by `version_col`, or null if no model matches."""
    if not models:
        return F.lit(None).cast("double")
    features = _all_features(list(models.values()))

    @F.arrow_udf("double")
    def logit(*columns: pa.Array) -> pa.Array:
        inputs = as_matrix(columns[1:])
        versions = columns[0].to_numpy(zero_copy_only=False)
        result = np.zeros(len(inputs))
        for version, model in models.items():
            if (version_mask := versions == version).any():
                result[version_mask] = model.logits(inputs[version_mask], features)
        return pa.array(result, mask=~np.isin(versions, list(models)))

    return logit(version_col, *_input_columns(features))


def predict_record_logits(
    model: Model, records: Column, features: Sequence[str]
) -> Column:
    """Compute logits for an array of records, preserving order. Each record is an array of `features` values.

    All records in an Arrow batch are scored together, with no explode or shuffle.
    """
    features = list(features)

    @F.arrow_udf("array<double>")
    def logits(batch: pa.Array) -> pa.Array:
        inputs = (
            batch.flatten()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(features))
        )
        end_offsets = np.cumsum(batch.value_lengths().fill_null(0))
        offsets = pa.array(np.append(0, end_offsets), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(model.logits(inputs, features)), mask=batch.is_null()
        )

    return logits(records)


def score_table(df: DataFrame, model: Model, version: int) -> DataFrame:
    """Add `model_version`, `logit` and `probability` to a DataFrame of raw features."""
    scored_df = df.withColumns(
        {"model_version": F.lit(version).cast("long"), "logit": predict_logit(model)}
    )
    return scored_df.withColumn("probability", sigmoid(F.col("logit")))


def score_by_version(
    df: DataFrame, model_groups: Sequence[Mapping[int, Model]]
) -> DataFrame:
    """Add `logit` using the model for each row's `model_version`. A null version yields a null logit.

    Models are grouped so that each task receives only the group needed for its rows.
    """
    version_col = F.col("model_version")
    first_group, *other_groups = model_groups or [{}]
    first_df = (
        df.filter(version_col.isNull() | version_col.isin(list(first_group)))
        if other_groups
        else df
    )
    subsets = [
        (first_df, first_group),
        *(
            (df.filter(version_col.isin(list(models))), models)
            for models in other_groups
        ),
    ]
    return union_by_name(
        *[
            subset_df.withColumn("logit", logit_by_version(models, version_col))
            for subset_df, models in subsets
        ]
    )


def score_by_name(df: DataFrame, models: Sequence[StoredModel]) -> DataFrame:
    """Add `model_version` and `logit` for each row's `model_name`. Both are null if no model matches."""
    # Version numbers are not unique across names, so use the list position as a surrogate version while scoring.
    position = F.array_position(
        F.lit([stored.name for stored in models]).cast("array<string>"),
        F.col("model_name"),
    )
    groups = [
        dict(group)
        for group in batched(
            enumerate((stored.model for stored in models), 1), MODELS_PER_PASS
        )
    ]
    scored_df = score_by_version(
        df.withColumn("model_version", F.nullif(position, F.lit(0))), groups
    )
    versions = F.lit([stored.version for stored in models]).cast("array<bigint>")
    return scored_df.withColumn(
        "model_version", F.get(versions, F.col("model_version").cast("int") - 1)
    )


def band_migration(
    df: DataFrame, old_model: Model, new_model: Model, num_bands: int = 10
) -> DataFrame:
    """Return the row count and the mean and max absolute probability change per (`old_band`, `new_band`)."""
    scored_df = df.select(predict_logits([old_model, new_model]).alias("logits"))
    old_prob = sigmoid(F.col("logits")[0])
    new_prob = sigmoid(F.col("logits")[1])
    return scored_df.groupBy(
        probability_band(old_prob, num_bands).alias("old_band"),
        probability_band(new_prob, num_bands).alias("new_band"),
    ).agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(new_prob - old_prob)).alias("mean_abs_change"),
        F.max(F.abs(new_prob - old_prob)).alias("max_abs_change"),
    )


def mean_ablation_effects(df: DataFrame, model: Model, label: str) -> DataFrame:
    """Measure how scores and log loss change when each feature is replaced by its mean from the model's scaler.

    The baseline and all per-feature ablations are scored in a single pass, without exploding rows.
    """

    @F.arrow_udf("array<double>")
    def ablation_logits(*columns: pa.Array) -> pa.Array:
        inputs = as_matrix(columns)
        # One mask per ablated feature, plus a final all-false mask for the baseline.
        masks = np.eye(len(model.features) + 1, len(model.features), dtype=bool)
        logits = [
            model.logits(np.where(mask, model.mean, inputs), model.features)
            for mask in masks
        ]
        return as_lists(np.column_stack(logits))

    base_logit = F.col("logits")[len(model.features)]
    target = F.col(label)

    def aggregate_effect(name: str, logit: Column) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.avg(F.abs(sigmoid(logit) - sigmoid(base_logit))).alias("mean_abs_change"),
            F.avg(log_loss(logit, target)).alias("log_loss"),
            F.avg(log_loss(base_logit, target)).alias("base_log_loss"),
        )

    effects = F.array(
        *[
            aggregate_effect(name, F.col("logits")[i])
            for i, name in enumerate(model.features)
        ]
    )
    scored_df = df.select(
        label, ablation_logits(*_input_columns(model.features)).alias("logits")
    )
    return scored_df.agg(effects.alias("effects")).select(F.inline_outer("effects"))


def _input_columns(features: Sequence[str]) -> list[Column]:
    return [F.expr(f"double(`{name}`)") for name in features]


def _all_features(models: Sequence[Model]) -> list[str]:
    return sorted({name for model in models for name in model.features})
