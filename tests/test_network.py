"""Test neural network computations, scoring and distributed training."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from featureline.ml import passes
from featureline.ml.estimator import NetworkClassifier
from featureline.ml.experiments import (
    compare_settings,
    cross_validate,
    train_and_validate,
)
from featureline.ml.logistic import fit_logistic
from featureline.ml.network import Model, Network
from featureline.ml.resumable import train_with_checkpoints
from featureline.ml.scoring import predict_logit, predict_record_logits, score_table
from featureline.ml.training import Settings, Trainee, trainer_for
from featureline.operators.reshape import assemble_features
from featureline.operators.scaling import fit_scaler
from featureline.scratch import materialize
from featureline.sources.files import Folder
from tests.plain_network import reference_adam, reference_logits, reference_loss
from tests.support import assert_same_rows, make_df

FEATURE_NAMES = ["a", "b", "c"]
SMALL_NETWORK_SETTINGS = Settings(hidden=(6, 4), learning_rate=0.01, epochs=3)


def sample(num_rows, seed=0):
    """Generate features with an outlier and a constant column, and labels correlated with the first feature."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [
            rng.normal(5, 2, num_rows),
            rng.normal(0, 100, num_rows),
            np.full(num_rows, 7.0),
        ]
    )
    x[0, 1] = 1e5
    return x, (x[:, 0] + rng.normal(0, 2, num_rows) > 7).astype(float)


def make_training_df(spark, x, y):
    rows = [
        (i, *values, int(label)) for i, (values, label) in enumerate(zip(x.tolist(), y))
    ]
    return assemble_features(
        make_df(spark, "id int, a double, b double, c double, y int", rows),
        FEATURE_NAMES,
    )


@pytest.fixture
def model():
    return Model(
        ["c", "a", "b"],
        np.array([1.0, 2.0, 3.0]),
        np.array([2.0, 0.5, 4.0]),
        Network.random(3, (128, 64), 1),
    )


def test_initial_weights_and_biases_are_within_bounds():
    network = Network.random(10, (128, 64), 42)
    assert len(network.parameters) == 9729
    for weights, biases in network.layers():
        bound = 1 / math.sqrt(weights.shape[1])
        assert (
            0.9 * bound < np.abs(weights).max() <= bound
            and np.abs(biases).max() <= bound
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 3))
    y = rng.integers(0, 2, 500)
    network = Network.random(3, (5, 4), 0)
    loss, gradient = network.loss_and_gradient(x, y, np.full(500, 1 / 500))

    def loss_at(step):
        return reference_loss(network.sizes, network.parameters + step, x, y)

    numerical_gradient = [
        (loss_at(step) - loss_at(-step)) / 2e-7 for step in np.eye(len(gradient)) * 1e-7
    ]
    assert loss == pytest.approx(loss_at(0))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_logit_is_identical_across_batch_sizes_and_positions():
    network = Network.random(10, (128, 64), 0)
    rng = np.random.default_rng(0)
    for row in rng.normal(size=(20, 10)):
        logits = [
            network.logits(np.tile(row, (batch_size, 1)))
            for batch_size in (1, 2, 7, 383, 385, 1001)
        ]
        assert len(set(np.concatenate(logits))) == 1


def test_scoring_uses_model_feature_order(spark, model):
    x, y = sample(50)
    expected = reference_logits(
        model.network.sizes,
        model.network.parameters,
        (x[:, [2, 0, 1]] - model.mean) / model.scale,
    )
    assert_same_rows(
        make_training_df(spark, x, y).select("id", predict_logit(model)),
        enumerate(expected.tolist()),
    )


def test_extreme_inputs_saturate_and_invalid_inputs_score_nan(spark, model):
    values = [1e30, 1.7e308, -1.7e308, None, math.nan, math.inf]
    scored_df = score_table(
        make_df(spark, "a double, b double, c double", [(v, v, 0.0) for v in values]),
        model,
        1,
    )
    probabilities = [row.probability for row in scored_df.collect()]
    assert set(probabilities[:3]) <= {0, 1} and all(map(math.isnan, probabilities[3:]))


def test_batch_scoring_matches_single_record_scoring(spark, model):
    record = [1.0, 2.0, 3.0]
    other_record = [4.0, 5.0, 6.0]
    batches_df = make_df(
        spark,
        "records array<array<double>>",
        [[[record]], [None], [[]], [[other_record, record, other_record]]],
    ).coalesce(1)
    scored_df = batches_df.select(
        predict_record_logits(model, F.col("records"), FEATURE_NAMES)
    )
    (single_logit,), null_logits, empty_logits, batch_logits = [
        row[0] for row in scored_df.collect()
    ]
    assert (null_logits, empty_logits, batch_logits[1]) == (None, [], single_logit)
    assert batch_logits[0] == batch_logits[2] != single_logit


@pytest.mark.parametrize("partitions", [1, 11])
def test_training_matches_reference_adam_regardless_of_partitioning(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    x, y = sample(900)
    df = make_training_df(spark, x, y).repartition(partitions, F.col("id") % 7)
    result = train_and_validate(df, df.limit(0), "y", SMALL_NETWORK_SETTINGS)

    initial_network = Network.random(
        3, SMALL_NETWORK_SETTINGS.hidden, SMALL_NETWORK_SETTINGS.seed
    )
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    parameters, losses, _ = reference_adam(
        initial_network.sizes,
        initial_network.parameters,
        z,
        y,
        SMALL_NETWORK_SETTINGS.learning_rate,
        SMALL_NETWORK_SETTINGS.epochs,
    )
    assert result.model.network.parameters == pytest.approx(parameters, abs=1e-9)
    assert [epoch.loss for epoch in result.epochs] == pytest.approx(losses[:-1])
    assert (result.train_rows, result.final.rows, result.final.auc) == (900, 0, None)


def test_gradient_is_unchanged_after_clearing_cache(spark, model):
    with trainer_for(
        materialize(make_training_df(spark, *sample(300))), FEATURE_NAMES, "y"
    ) as trainer:
        (before,) = trainer.measure([Trainee(model, 0.01)])
        spark.catalog.clearCache()
        (after,) = trainer.measure([Trainee(model, 0.01)])
    assert after.gradient == pytest.approx(before.gradient)


def test_hyperparameter_candidates_train_independently(spark):
    train_df = make_training_df(spark, *sample(300))
    validation_df = make_training_df(spark, *sample(100, seed=1))
    joint_result = compare_settings(
        train_df, validation_df, "y", [Settings((3, 2), 0.1, 4), SMALL_NETWORK_SETTINGS]
    )[1]
    standalone_result = train_and_validate(
        train_df, validation_df, "y", SMALL_NETWORK_SETTINGS
    )
    assert joint_result.model.network.parameters == pytest.approx(
        standalone_result.model.network.parameters, abs=1e-12
    )
    assert joint_result.final.auc == pytest.approx(standalone_result.final.auc)


def test_cross_validation_does_not_leak_held_out_fold(spark):
    x, y = sample(200)
    before = {
        row.id: row
        for row in cross_validate(
            make_training_df(spark, x, y), ["id"], "y", 3, SMALL_NETWORK_SETTINGS
        ).collect()
    }
    x[5] += 1000
    after = (
        cross_validate(
            make_training_df(spark, x, y), ["id"], "y", 3, SMALL_NETWORK_SETTINGS
        )
        .filter("id <> 5")
        .collect()
    )
    for row in after:
        assert (row.logit == pytest.approx(before[row.id].logit, abs=1e-10)) == (
            row.fold == before[5].fold
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, math.inf, 0.0, 0.0, 1), (2, 0.0, 0.0, 0.0, 0)]]
)
def test_rejects_empty_or_infinite_training_data(spark, rows):
    df = assemble_features(
        make_df(spark, "id int, a double, b double, c double, y int", rows),
        FEATURE_NAMES,
    )
    with pytest.raises(ValueError, match="to train on"):
        train_and_validate(df, df, "y", SMALL_NETWORK_SETTINGS)


def test_training_handles_values_whose_squares_overflow(spark):
    x, y = sample(101)
    x[0, 0] = 1.01e300
    df = make_training_df(spark, x, y)
    model = train_and_validate(df, df, "y", SMALL_NETWORK_SETTINGS).model
    assert (model.mean[0], model.scale[0], model.scale[2]) == pytest.approx(
        (1e298, 1e299, 1)
    )


def test_training_resumes_from_checkpoint(spark, model, tmp_path):
    other_initial_state = Trainee(
        Model(FEATURE_NAMES, np.zeros(3), np.ones(3), Network.random(3, (2, 2), 9)),
        0.01,
    )
    with trainer_for(
        make_training_df(spark, *sample(100)), FEATURE_NAMES, "y"
    ) as trainer:
        uninterrupted = train_with_checkpoints(
            trainer, Trainee(model, 0.01), 4, Folder(spark, tmp_path / "whole")
        )
        train_with_checkpoints(
            trainer, Trainee(model, 0.01), 2, Folder(spark, tmp_path / "cut")
        )
        resumed = train_with_checkpoints(
            trainer, other_initial_state, 4, Folder(spark, tmp_path / "cut")
        )
    assert (resumed[0].as_plain(), resumed[1]) == (
        uninterrupted[0].as_plain(),
        uninterrupted[1],
    )


@pytest.mark.parametrize("separable", [False, True])
def test_logistic_fit_is_a_stationary_point(spark, separable):
    x, y = sample(400)
    y = (x[:, 0] > 5).astype(float) if separable else y
    df = make_training_df(spark, x, y)
    fit = fit_logistic(df, fit_scaler(df, FEATURE_NAMES), "y", 0.0005)
    design_matrix = np.column_stack(
        [fit.model.standardized(x, FEATURE_NAMES), np.ones(400)]
    )
    parameters = fit.model.network.parameters
    gradient = (
        1 / (1 + np.exp(-design_matrix @ parameters)) - y
    ) @ design_matrix / 400 + 0.001 * parameters * [1, 1, 1, 0]
    assert np.abs(gradient).max() < 1e-10
    assert fit.coefficients["c"] == 0
    assert fit.log_loss == pytest.approx(
        reference_loss((3, 1), parameters, design_matrix[:, :3], y), abs=1e-11
    )
    assert (
        fit_logistic(df.filter("y = 0"), fit_scaler(df, FEATURE_NAMES), "y", 0.0005)
        is None
    )


def test_estimator_works_in_a_saved_pipeline(spark, tmp_path):
    df = make_training_df(spark, *sample(300))
    classifier = NetworkClassifier(
        inputCols=FEATURE_NAMES, labelCol="y", hidden=[6, 4], maxIter=3, stepSize=0.01
    )
    Pipeline(stages=[classifier]).fit(df).save(str(tmp_path / "model"))
    expected_df = score_table(
        df, train_and_validate(df, df, "y", SMALL_NETWORK_SETTINGS).model, 1
    )
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert_same_rows(
        scored_df.select("id", "probability"), expected_df.select("id", "probability")
    )
