"""A two-layer neural network for binary classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from touchcredit.llm.calibration import sigmoid

_BATCH_ROWS = 128
_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class MultilayerPerceptron:
    """An MLP with standardised inputs, one hidden ReLU layer and one output margin (logit)."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        steps: int = 1500,
        learning_rate: float = 0.01,
        weight_decay: float = 0.002,
    ) -> MultilayerPerceptron:
        """Minimise the log loss with Adam, using a fixed seed.

        ``weight_decay`` applies a group lasso penalty to each feature's weights, so uninformative
        features shrink towards zero even with few training examples.
        """
        rng = np.random.default_rng(0)
        w1 = rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], hidden_size))
        w2 = rng.normal(0, hidden_size**-0.5, hidden_size)
        mean = features.mean(0, dtype=float)
        std = features.std(0, dtype=float) + 1e-6
        model = cls(mean, std, (w1, np.zeros(hidden_size), w2, np.zeros(1)))
        first_moments = [np.zeros_like(weight) for weight in model.weights]
        second_moments = [np.zeros_like(weight) for weight in model.weights]

        for step in range(1, steps + 1):
            batch = rng.integers(len(features), size=_BATCH_ROWS)
            inputs, activations, margins = model._forward(features[batch])
            output_grad = (sigmoid(margins) - labels[batch]) / _BATCH_ROWS
            hidden_grad = np.outer(output_grad, w2) * (activations > 0)
            penalty_grad = w1 / (np.linalg.norm(w1, axis=1, keepdims=True) + 1e-3)
            gradients = (
                inputs.T @ hidden_grad + weight_decay * penalty_grad,
                hidden_grad.sum(0),
                output_grad @ activations + weight_decay * w2,
                output_grad.sum(),
            )
            step_size = (
                learning_rate
                * (1 - step / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weight, gradient, m, v in zip(
                model.weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Compute margins row by row so that floating-point rounding is independent of the batch."""
        return self._forward(features[:, None])[2][:, 0]

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        inputs = ((features - self.centre) / self.spread).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        activations = np.maximum(inputs @ w1 + b1, 0)
        return inputs, activations, activations @ w2 + b2
