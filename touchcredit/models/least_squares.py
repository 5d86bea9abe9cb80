"""Linear least squares from sufficient statistics that Spark computes in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql.functions import array, count, struct

from touchcredit.functions.measures import total

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-10
_STEP_TOLERANCE = 1e-12
_MAX_SWEEPS = 5_000


@dataclass(frozen=True)
class SufficientStatistics:
    """Sums of cross products of the features and label, for a fit without an intercept."""

    examples: int
    products: np.ndarray

    @staticmethod
    def aggregate(features: Sequence[Column], label: Column) -> Column:
        """Build the aggregate expression whose result ``from_row`` parses."""
        columns = [*features, label]
        upper_triangle = [
            total(a * b) for i, a in enumerate(columns) for b in columns[i:]
        ]
        return struct(
            count("*").alias("examples"), array(*upper_triangle).alias("upper")
        )

    @classmethod
    def from_row(cls, row: Row) -> SufficientStatistics:
        size = int((2 * len(row.upper)) ** 0.5)
        upper_triangle = np.zeros((size, size))
        upper_triangle[np.triu_indices(size)] = row.upper
        return cls(row.examples, upper_triangle + np.triu(upper_triangle, 1).T)

    def __add__(self, other: SufficientStatistics) -> SufficientStatistics:
        return SufficientStatistics(
            self.examples + other.examples, self.products + other.products
        )

    def solve(self) -> np.ndarray | None:
        """Return the least-squares weights, or None if the solution is not unique."""
        gram = self.products[:-1, :-1]
        xty = self.products[:-1, -1]
        scale = np.sqrt(np.diag(gram))
        if not scale.all():
            return None
        if np.linalg.eigvalsh(gram / np.outer(scale, scale))[0] < _RANK_TOLERANCE:
            return None
        return np.linalg.solve(gram, xty)

    def solve_non_negative(self) -> np.ndarray:
        """Solve non-negative least squares by coordinate descent."""
        gram = self.products[:-1, :-1]
        xty = self.products[:-1, -1]
        weights = np.zeros(len(xty))
        for _ in range(_MAX_SWEEPS):
            previous_weights = weights.copy()
            for i in np.flatnonzero(np.diag(gram)):
                step = (xty[i] - gram[i] @ weights) / gram[i, i]
                weights[i] = max(0.0, weights[i] + step)
            if (
                np.abs(weights - previous_weights).sum()
                <= _STEP_TOLERANCE * weights.sum()
            ):
                break
        return weights

    def rmse(self, weights: np.ndarray) -> float:
        augmented_weights = np.append(weights, -1.0)
        return float(
            np.sqrt(
                max(augmented_weights @ self.products @ augmented_weights, 0.0)
                / self.examples
            )
        )
