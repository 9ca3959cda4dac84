"""Forward and backward passes of a dense ReLU network, applied to one batch of rows inside a task."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# BLAS libraries process matrices in tiles and round the remainder rows differently. Scoring always uses
# this block size, a multiple of all common tile sizes, so identical rows get bitwise-identical logits.
# Exact ties matter for ranking and AUC. A block's activations also fit in the CPU cache.
BLOCK_ROWS = 384


def summed_log_loss(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the weighted binary cross-entropy summed over all rows. It is finite for any finite logit."""
    return float(weights @ (np.logaddexp(0.0, logits) - labels * logits))


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Apply a numerically stable sigmoid that cannot overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


@dataclass(frozen=True, eq=False)
class Network:
    """A dense network with the given layer sizes, from the inputs to a single output logit.

    `parameters` is a flat array of each layer's weights (one row per unit) followed by its biases.
    """

    sizes: Sequence[int]
    parameters: np.ndarray

    @classmethod
    def random(
        cls, num_inputs: int, hidden_sizes: Sequence[int], seed: int
    ) -> "Network":
        """Create a network with each layer initialized uniformly within +/- 1 / sqrt(fan_in)."""
        sizes = (num_inputs, *hidden_sizes, 1)
        rng = np.random.default_rng(seed)
        params = [
            rng.uniform(-1, 1, fan_out * (fan_in + 1)) / np.sqrt(fan_in)
            for fan_in, fan_out in pairwise(sizes)
        ]
        return cls(sizes, np.concatenate(params))

    def layers(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each layer's weights and biases as views of `parameters`."""
        start = 0
        for fan_in, fan_out in pairwise(self.sizes):
            end = start + fan_out * fan_in
            yield self.parameters[start:end].reshape(fan_out, fan_in), self.parameters[
                end : end + fan_out
            ]
            start = end + fan_out

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return one logit per row of standardized inputs."""
        *hidden_layers, (output_weights, output_bias) = self.layers()
        padded = np.zeros((len(inputs) + -len(inputs) % BLOCK_ROWS, self.sizes[0]))
        padded[: len(inputs)] = inputs
        result = np.empty(len(padded))
        for start in range(0, len(padded), BLOCK_ROWS):
            block = slice(start, start + BLOCK_ROWS)
            result[block] = (
                _activations(hidden_layers, padded[block])[-1] @ output_weights[0]
            )
        return result[: len(inputs)] + output_bias

    def loss_and_gradient(
        self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the summed weighted log loss and its gradient. The ReLU derivative at 0 is taken to be 0."""
        layers = list(self.layers())
        gradient = Network(self.sizes, np.zeros_like(self.parameters))
        layer_grads = list(gradient.layers())
        loss = 0.0
        for start in range(0, len(inputs), BLOCK_ROWS):
            block = slice(start, start + BLOCK_ROWS)
            activations = _activations(layers[:-1], inputs[block])
            logits = activations[-1] @ layers[-1][0][0] + layers[-1][1]
            loss += summed_log_loss(logits, labels[block], weights[block])
            delta = (weights[block] * (probabilities(logits) - labels[block]))[:, None]
            for depth in reversed(range(len(layers))):
                weight_grad, bias_grad = layer_grads[depth]
                weight_grad += delta.T @ activations[depth]
                bias_grad += delta.sum(axis=0)
                if depth:
                    delta = delta @ layers[depth][0]
                    delta *= activations[depth] > 0
        return loss, gradient.parameters


def _activations(
    hidden_layers: Sequence[tuple[np.ndarray, np.ndarray]], inputs: np.ndarray
) -> list[np.ndarray]:
    activations = [inputs]
    for weights, biases in hidden_layers:
        pre_activation = activations[-1] @ weights.T
        pre_activation += biases
        activations.append(np.maximum(pre_activation, 0.0, out=pre_activation))
    return activations


@dataclass(frozen=True, eq=False)
class Model:
    """A network bundled with the feature order and scaling statistics needed to score raw features."""

    features: Sequence[str]
    mean: np.ndarray
    scale: np.ndarray
    network: Network

    def as_plain(self) -> dict[str, list]:
        """Serialize the model to a dict of lists that round-trips losslessly through JSON."""
        arrays = {
            "mean": self.mean,
            "scale": self.scale,
            "parameters": self.network.parameters,
        }
        metadata = {"features": list(self.features), "sizes": list(self.network.sizes)}
        return metadata | {name: values.tolist() for name, values in arrays.items()}

    @classmethod
    def from_plain(cls, data: dict[str, list]) -> "Model":
        network = Network(tuple(data["sizes"]), np.array(data["parameters"]))
        return cls(
            data["features"], np.array(data["mean"]), np.array(data["scale"]), network
        )

    def standardized(self, rows: np.ndarray, columns: Sequence[str]) -> np.ndarray:
        """Select and standardize the model's features from `rows`, whose column names are given by `columns`."""
        return (
            rows.take([columns.index(name) for name in self.features], axis=1)
            - self.mean
        ) / self.scale

    def logits(self, rows: np.ndarray, columns: Sequence[str]) -> np.ndarray:
        """Return one logit per row, which is NaN if and only if the row has a non-finite feature."""
        is_finite = np.isfinite(
            rows[:, [columns.index(name) for name in self.features]]
        ).all(axis=1)
        with np.errstate(over="ignore", invalid="ignore"):
            result = self.network.logits(self.standardized(rows, columns))
            # At magnitudes that overflow a layer, the network is linear along a ray from the origin, so rescale.
            if (overflowed := is_finite & ~np.isfinite(result)).any():
                downscaled = self.standardized(
                    np.ldexp(rows[overflowed], -512), columns
                )
                result[overflowed] = np.ldexp(self.network.logits(downscaled), 512)
        return np.where(is_finite, result, np.nan)
