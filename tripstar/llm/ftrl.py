"""Sparse multinomial logistic regression with online training and temperature scaling."""

from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 50, 241)


@dataclass(frozen=True)
class FtrlParams:
    """Hyperparameters for FTRL-Proximal (McMahan et al., KDD 2013) with an elastic-net penalty.

    ``alpha`` and ``beta`` control the per-coordinate learning rate. ``l1`` keeps a weight at exactly
    zero until its accumulated gradient is large enough, and ``l2`` shrinks the nonzero weights.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01


class OnlineSoftmax:
    """A softmax classifier trained with FTRL-Proximal, one sparse example at a time."""

    def __init__(self, features: int, n_classes: int, settings: FtrlParams):
        self._settings = settings
        self._gradients = np.zeros((features, n_classes), np.float32)
        self._squares = np.zeros((features, n_classes), np.float32)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one example, given as unique feature indices and their values."""
        grad_sums = self._gradients[features]
        squared_sums = self._squares[features]
        weights = self._leader(grad_sums, squared_sums)
        errors = np.exp(log_softmax(values @ weights))
        errors[label] -= 1
        grad = np.outer(values, errors)
        new_squared_sums = squared_sums + grad * grad
        sigma = (
            np.sqrt(new_squared_sums) - np.sqrt(squared_sums)
        ) / self._settings.alpha
        self._gradients[features] = grad_sums + grad - sigma * weights
        self._squares[features] = new_squared_sums

    def weights(self) -> np.ndarray:
        """Return the feature-by-class weight matrix. Most entries are zero."""
        return self._leader(self._gradients, self._squares)

    def _leader(self, grad_sums: np.ndarray, squared_sums: np.ndarray) -> np.ndarray:
        settings = self._settings
        thresholded = grad_sums - np.clip(grad_sums, -settings.l1, settings.l1)
        return -thresholded / (
            (settings.beta + np.sqrt(squared_sums)) / settings.alpha + settings.l2
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    Labels are smoothed as in Platt scaling, to avoid overconfidence when the sample has no errors.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)

    def log_loss(temperature: float) -> float:
        log_probs = log_softmax(logits / temperature)
        return (
            -(1 - smoothing) * log_probs[np.arange(len(labels)), labels].mean()
            - smoothing * log_probs.mean()
        )

    return float(min(_TEMPERATURES, key=log_loss))
