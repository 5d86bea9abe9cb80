"""Probability calibration from a model's margins on held-out examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return Platt's targets, smoothing labels by ``1 / (n + 2)`` for a class of ``n`` examples."""
    num_positives = labels.sum()
    return np.where(
        labels > 0,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )


def fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """Find the scaling temperature between 1/20 and 20 that minimises log loss."""
    targets = smooth_labels(labels)
    low = 0.05
    high = 20.0
    for _ in range(30):
        temperature = (low * high) ** 0.5
        is_overconfident = (sigmoid(margins / temperature) - targets) @ margins > 0
        low, high = (temperature, high) if is_overconfident else (low, temperature)
    return temperature


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, targets: np.ndarray) -> IsotonicCalibrator:
        """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA)."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        blocks: list[tuple[float, float, float, float]] = []
        for margin, total, count in zip(
            unique_margins, np.bincount(inverse, targets), counts
        ):
            start = margin
            while blocks and blocks[-1][2] * count >= total * blocks[-1][3]:
                start, _, prev_total, prev_count = blocks.pop()
                total = total + prev_total
                count = count + prev_count
            blocks.append((start, margin, total, count))
        starts, ends, totals, sizes = np.array(blocks).T
        return cls(np.column_stack([starts, ends]).ravel(), (totals / sizes).repeat(2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)
