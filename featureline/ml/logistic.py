"""L2-regularized logistic regression using Newton's method.

With few features the Hessian is small enough to aggregate alongside the gradient. This converges to the exact
minimum in a few passes over the data, whereas a quasi-Newton solver needs several dozen.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.ml.network import Model, Network, probabilities, summed_log_loss
from featureline.ml.passes import CachedRowBlocks, row_passes
from featureline.ml.training import build_model_with_scaler
from featureline.operators.scaling import Scaler

_MAX_PASSES = 100
# Newton's method converges quadratically, so any steps after one this small are negligible.
_STEP_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class LogisticFit:
    """A fitted model (a network with no hidden layers) and its mean log loss, excluding the penalty."""

    model: Model
    log_loss: float

    @property
    def coefficients(self) -> dict[str, float]:
        """Coefficients on the standardized scale, keyed by feature name and followed by the intercept."""
        return dict(
            zip(
                [*self.model.features, "intercept"],
                self.model.network.parameters.tolist(),
            )
        )


def fit_logistic(
    df: DataFrame, scaler: Scaler, label: str, penalty: float
) -> LogisticFit | None:
    """Minimize the mean log loss plus `penalty` times the sum of squared coefficients.

    The intercept is not penalized. Returns None if either class is missing.
    """
    base_rate = df.agg(F.avg(label)).first()[0]
    if base_rate in (None, 0, 1):
        return None
    num_features = len(scaler.features)
    ridge = np.append(np.full(num_features, penalty), 0.0)

    def build_model(params: np.ndarray) -> Model:
        return build_model_with_scaler(Network((num_features, 1), params), scaler)

    params, step, best_objective = (
        np.append(np.zeros(num_features), np.log(base_rate / (1 - base_rate))),
        0.0,
        np.inf,
    )
    with row_passes(
        df, [*map(F.col, scaler.features), F.col(label)], work_per_row=0.1
    ) as blocks:
        for _ in range(_MAX_PASSES):
            loss, gradient, hessian = _loss_and_derivatives(
                blocks, build_model(params + step)
            )
            objective = loss + ridge @ (params + step) ** 2
            if not objective <= best_objective * (1 + 1e-12):
                step = step / 2
                continue
            params, best_objective = params + step, objective
            step = -np.linalg.solve(
                hessian + np.diag(2 * ridge), gradient + 2 * ridge * params
            )
            if np.abs(step).max() < _STEP_TOLERANCE:
                return LogisticFit(
                    build_model(params + step), float(loss + gradient @ step)
                )
    raise FloatingPointError(
        "logistic regression did not converge: check that the features are finite"
    )


def _loss_and_derivatives(
    blocks: CachedRowBlocks, model: Model
) -> tuple[float, np.ndarray, np.ndarray]:
    def compute_partial_sums(rows: np.ndarray) -> np.ndarray:
        labels, ones = rows[:, -1], np.ones(len(rows))
        design = np.column_stack([model.standardized(rows, model.features), ones])
        logits = design @ model.network.parameters
        probs = probabilities(logits)
        hessian = (design.T * (probs * (1 - probs))) @ design
        count_and_loss = [len(rows), summed_log_loss(logits, labels, ones)]
        return np.concatenate(
            [count_and_loss, (probs - labels) @ design, hessian.ravel()]
        )

    totals = blocks.total(compute_partial_sums)
    means = totals[1:] / totals[0]
    num_params = len(model.network.parameters)
    return (
        means[0],
        means[1 : 1 + num_params],
        means[1 + num_params :].reshape(num_params, num_params),
    )
