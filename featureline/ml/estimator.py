"""Spark ML estimator for the network, for use in pipelines and with Spark's tuning tools.

Spark's built-in multilayer perceptron is not equivalent: it uses sigmoid hidden layers and does not support Adam.
"""

from pyspark import ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasProbabilityCol,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from featureline.functions.numeric import sigmoid
from featureline.ml.network import Model
from featureline.ml.scoring import predict_logit
from featureline.ml.training import Settings, Trainee, trainer_for
from featureline.operators.scaling import fit_scaler
from featureline.scratch import materialize


class NetworkModel(
    ml.Model, HasProbabilityCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Scores raw features and adds the probability of label 1. Can be saved and loaded like any pipeline stage."""

    fitted = Param(Params._dummy(), "fitted", "the feature order, scaler and weights")

    @property
    def model(self) -> Model:
        """The fitted model in the format used by the registry."""
        return Model.from_plain(self.getOrDefault(self.fitted))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getProbabilityCol(), sigmoid(predict_logit(self.model))
        )


class NetworkClassifier(
    ml.Estimator,
    HasInputCols,
    HasLabelCol,
    HasProbabilityCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Standardizes the numeric `inputCols` and trains a ReLU network with `maxIter` full-batch Adam steps."""

    hidden = Param(
        Params._dummy(),
        "hidden",
        "the widths of the hidden layers",
        TypeConverters.toListInt,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            hidden=list(Settings.hidden),
            maxIter=Settings.epochs,
            stepSize=Settings.learning_rate,
            seed=Settings.seed,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        features = self.getInputCols()
        label = self.getLabelCol()
        settings = Settings(
            self.getOrDefault(self.hidden),
            self.getStepSize(),
            self.getMaxIter(),
            self.getSeed(),
        )
        train_df = materialize(dataset.select(*features, label))
        with trainer_for(train_df, features, label) as trainer:
            (epochs,) = trainer.run(
                [Trainee.fresh(fit_scaler(train_df, features), settings)],
                settings.epochs,
            )
        return NetworkModel()._set(
            fitted=epochs[-1].model.as_plain(), probabilityCol=self.getProbabilityCol()
        )
