"""Minimal NumPy reference implementations of the neural network, full-batch training and AUC."""

from itertools import pairwise

import numpy as np


def _forward(layer_sizes, parameters, x):
    weight_matrices = []
    activations = [x]
    remaining = parameters
    for fan_in, fan_out in pairwise(layer_sizes):
        weights, biases, remaining = np.split(
            remaining, [fan_out * fan_in, fan_out * (fan_in + 1)]
        )
        weight_matrices.append(weights.reshape(fan_out, fan_in))
        pre_activation = activations[-1] @ weight_matrices[-1].T + biases
        activations.append(
            np.maximum(pre_activation, 0) if len(remaining) else pre_activation
        )
    return weight_matrices, activations


def reference_logits(layer_sizes, parameters, x):
    return _forward(layer_sizes, parameters, x)[1][-1][:, 0]


def reference_loss(layer_sizes, parameters, x, y):
    logits = reference_logits(layer_sizes, parameters, x)
    return np.mean(np.logaddexp(0, logits) - y * logits)


def reference_adam(layer_sizes, parameters, x, y, learning_rate, epochs):
    """Train with Adam and return the final parameters, the initial and per-step losses, and the gradient norms."""
    first_moment = 0
    second_moment = 0
    losses = [reference_loss(layer_sizes, parameters, x, y)]
    grad_norms = []
    for step in range(1, epochs + 1):
        weight_matrices, activations = _forward(layer_sizes, parameters, x)
        delta = ((1 + np.tanh(activations.pop() / 2)) / 2 - y[:, None]) / len(y)
        layer_grads = []
        for weights, activation in zip(weight_matrices[::-1], activations[::-1]):
            layer_grads = [
                (delta.T @ activation).ravel(),
                delta.sum(axis=0),
                *layer_grads,
            ]
            delta = (delta @ weights) * (activation > 0)
        gradient = np.concatenate(layer_grads)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        parameters = parameters - learning_rate * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        )
        losses.append(reference_loss(layer_sizes, parameters, x, y))
        grad_norms.append(np.linalg.norm(gradient))
    return parameters, losses, grad_norms


def reference_auc(pairs):
    """Compute the AUC of (score, label) pairs by comparing every positive with every negative."""
    positives, negatives = (
        np.array([score for score, y in pairs if y == label]) for label in (1, 0)
    )
    return float(
        np.mean(
            (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
        )
    )
