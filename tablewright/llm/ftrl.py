"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: One example: the features that occur and their values.
Example = tuple[np.ndarray, np.ndarray]


@dataclass
class LinearModel:
    """Classes, one row of weights per feature, and the temperature that calibrates the scores."""

    classes: list
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scores = scores / self.temperature
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)


def fit(examples: list[Example], labels: list, features: int, passes: int = 4, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.02, seed: int = 7) -> LinearModel:
    """Fit on four fifths of the examples with elastic-net penalties; calibrate on the rest.

    A step updates only the weights of the features that the example has; weights whose
    evidence stays below ``l1`` are exactly 0. Without examples the model has no classes.
    """
    classes = sorted(set(labels))
    z, n = np.zeros((features, len(classes))), np.zeros((features, len(classes)))

    def current(at: np.ndarray) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    rng = np.random.default_rng(seed)
    order = rng.permutation(len(examples))
    held, order = order[: len(order) // 5], order[len(order) // 5:]
    goal = np.array([classes.index(x) for x in labels], int)
    model = LinearModel(classes, z)
    for _ in range(passes):
        for i in rng.permutation(order):
            at, x = examples[i]
            w = current(at)
            error = model.probabilities(x @ w)
            error[goal[i]] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    model.weights = current(np.arange(features)).astype(np.float32)
    if len(held):
        scores = np.array([examples[i][1] @ model.weights[examples[i][0]] for i in held])

        def loss(t: float) -> float:
            model.temperature = t
            return -np.log(np.maximum(model.probabilities(scores)[np.arange(len(held)), goal[held]], 1e-12)).mean()

        model.temperature = min(np.geomspace(0.2, 5, 41), key=loss)
    return model
