"""Data-parallel training of dense networks with full-batch Adam (Kingma and Ba, 2015).

Each epoch is one pass over the cached rows, in which every task sums the gradient for its partition. The
total, and therefore the model, is independent of partitioning up to floating-point rounding. Multiple networks
can be trained in the same passes, so candidate models and cross-validation folds share each scan.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.ml.network import Model, Network, summed_log_loss
from featureline.ml.passes import CachedRowBlocks, row_passes
from featureline.operators.scaling import Scaler

log = logging.getLogger(__name__)

# Adam decay rates for the first and second moments, and the epsilon that prevents division by zero.
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8


@dataclass(frozen=True)
class Settings:
    """Network architecture and training hyperparameters."""

    hidden: Sequence[int] = (128, 64)
    learning_rate: float = 0.001
    epochs: int = 10
    seed: int = 42


def build_model_with_scaler(network: Network, scaler: Scaler) -> Model:
    """Combine a network and scaler into a model. Raise `ValueError` if the scaler's data was empty or non-finite."""
    if not scaler.row_count:
        raise ValueError("there are no rows to train on")
    mean, scale = np.array([scaler.mean, scaler.scale], dtype=float)
    if non_finite := [
        name
        for name, total in zip(scaler.features, mean + scale)
        if not math.isfinite(total)
    ]:
        raise ValueError(
            f"the features to train on must be finite: {', '.join(non_finite)}"
        )
    return Model(list(scaler.features), mean, scale, network)


@dataclass(frozen=True, eq=False)
class Trainee:
    """Training state of a model and its optimizer. The validation fold `held_out` is excluded from the gradient.

    Logits are clipped to +/- `held_out_limit` when computing the validation loss.
    """

    model: Model
    learning_rate: float
    held_out: int | None = None
    epoch: int = 0
    first_moment: np.ndarray | float = 0.0
    second_moment: np.ndarray | float = 0.0
    held_out_limit: float = math.inf

    @classmethod
    def fresh(
        cls, scaler: Scaler, settings: Settings, held_out: int | None = None
    ) -> "Trainee":
        """Create the initial state from a fitted scaler and a randomly initialized network."""
        network = Network.random(len(scaler.features), settings.hidden, settings.seed)
        return cls(
            build_model_with_scaler(network, scaler), settings.learning_rate, held_out
        )

    def starting_at(self, base_rate: float) -> "Trainee":
        """Return a copy whose output bias is the log-odds of `base_rate`, so no epochs are spent learning it."""
        parameters = np.append(
            self.model.network.parameters[:-1], math.log(base_rate / (1 - base_rate))
        )
        return replace(self, model=self._model_with(parameters))

    def stepped(self, gradient: np.ndarray) -> "Trainee":
        """Return the state after one Adam step with bias correction."""
        epoch = self.epoch + 1
        first_moment = BETA_1 * self.first_moment + (1 - BETA_1) * gradient
        second_moment = BETA_2 * self.second_moment + (1 - BETA_2) * gradient**2
        direction = (
            first_moment
            / (1 - BETA_1**epoch)
            / (np.sqrt(second_moment / (1 - BETA_2**epoch)) + EPSILON)
        )
        model = self._model_with(
            self.model.network.parameters - self.learning_rate * direction
        )
        return replace(
            self,
            model=model,
            epoch=epoch,
            first_moment=first_moment,
            second_moment=second_moment,
        )

    def _model_with(self, parameters: np.ndarray) -> Model:
        return replace(
            self.model, network=replace(self.model.network, parameters=parameters)
        )


@dataclass(frozen=True, eq=False)
class LossAndGradient:
    """Mean training loss and its gradient, plus the mean validation loss if there are validation rows."""

    loss: float
    gradient: np.ndarray
    held_out_loss: float | None


@dataclass(frozen=True, eq=False)
class EpochResult:
    """Result of one epoch for one model: the loss before the optimizer step and the model after it."""

    number: int
    loss: float
    model: Model


@dataclass(frozen=True)
class Trainer:
    """Runs training passes over a cached dataset. Create it with `trainer_for`."""

    passes: CachedRowBlocks
    features: Sequence[str]

    def measure(self, states: Sequence[Trainee]) -> list[LossAndGradient]:
        """Compute losses and gradients for all models in a single pass."""
        features = list(self.features)
        model_specs = [
            (state.model, state.held_out, state.held_out_limit) for state in states
        ]

        def compute_sums(rows: np.ndarray) -> np.ndarray:
            labels, fold_ids = rows[:, len(features) :].T
            weights, partial_sums = np.ones(len(rows)), []
            for model, held_out, logit_limit in model_specs:
                inputs = model.standardized(rows, features)
                val_mask = fold_ids == held_out
                loss, gradient = model.network.loss_and_gradient(
                    inputs[~val_mask], labels[~val_mask], weights[~val_mask]
                )
                val_logits = model.network.logits(inputs[val_mask]).clip(
                    -logit_limit, logit_limit
                )
                val_loss = summed_log_loss(
                    val_logits, labels[val_mask], weights[val_mask]
                )
                partial_sums += [
                    [weights[~val_mask].sum(), loss, weights[val_mask].sum(), val_loss],
                    gradient,
                ]
            return np.concatenate(partial_sums)

        end_offsets = np.cumsum(
            [4 + len(model.network.parameters) for model, *_ in model_specs]
        )
        return [
            _average_totals(totals)
            for totals in np.split(self.passes.total(compute_sums), end_offsets[:-1])
        ]

    def run(self, states: Sequence[Trainee], epochs: int) -> list[list[EpochResult]]:
        """Train all models together for a fixed number of epochs and return each model's history."""
        if epochs < 1:
            raise ValueError("training needs at least one epoch")
        histories = [[] for _ in states]
        for _ in range(epochs):
            results = self.measure(states)
            states = [
                state.stepped(result.gradient) for state, result in zip(states, results)
            ]
            for history, state, result in zip(histories, states, results):
                history.append(EpochResult(state.epoch, result.loss, state.model))
        return histories

    def run_until_converged(
        self,
        state: Trainee,
        max_epochs: int,
        patience: int = 5,
        min_improvement: float = 0.002,
    ) -> tuple[Model, int]:
        """Train with early stopping after `patience` epochs without an improvement in validation loss.

        An improvement is a relative decrease of more than `min_improvement`. Returns the model from the last
        improvement and the number of epochs run. Falls back to training loss if there are no validation rows.
        """
        best_state, best_loss = state, math.inf
        while True:
            (result,) = self.measure([state])
            loss = result.loss if result.held_out_loss is None else result.held_out_loss
            log.info(
                "after %d epochs: loss %.5f, deciding loss %.5f",
                state.epoch,
                result.loss,
                loss,
            )
            if state.epoch and loss < best_loss * (1 - min_improvement):
                best_state, best_loss = state, loss
            if state.epoch >= min(max_epochs, best_state.epoch + patience):
                return best_state.model, state.epoch
            state = state.stepped(result.gradient)


def _average_totals(totals: np.ndarray) -> LossAndGradient:
    weight, loss, val_weight, val_loss = totals[:4].tolist()
    if not weight:
        raise ValueError("there are no rows to train on")
    if not math.isfinite(loss):
        raise FloatingPointError(
            "the loss is not finite: check the features and the learning rate"
        )
    return LossAndGradient(
        loss / weight,
        totals[4:] / weight,
        val_loss / val_weight if val_weight else None,
    )


@contextmanager
def trainer_for(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    part: Column | None = None,
    networks: int = 1,
) -> Iterator[Trainer]:
    """Cache `df` and yield a `Trainer` sized to train `networks` networks at a time.

    `part` gives each row's fold ID, which `Trainee.held_out` uses to select validation rows.
    """
    extra_cols = [F.col(label), F.lit(0) if part is None else part]
    with row_passes(
        df, [*map(F.col, features), *extra_cols], networks
    ) as cached_blocks:
        yield Trainer(cached_blocks, features)
