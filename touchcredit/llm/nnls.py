"""Non-negative least squares for wide, sparse matrices whose columns are sums of unit vectors."""

import numpy as np

_LINEAR_DEPENDENCE_TOLERANCE = 1e-7
_STEPS_PER_ROW = 10


def solve(
    columns: np.ndarray, target: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimise ``|A x - target|`` subject to ``x >= 0`` with the Lawson-Hanson active set method.

    ``columns[j]`` lists the 1-based row indices of the ones in column ``j`` of ``A``. Repeated
    indices are summed, and 0 is padding. The solution has no more positive entries than ``A`` has
    rows. The solver converges when no gradient exceeds ``tolerance`` times the largest target.
    """
    target = np.append(0.0, target)
    row_indices = np.ascontiguousarray(columns.T)
    basis = _Basis(len(target), columns)
    x = np.zeros(0)
    for _ in range(_STEPS_PER_ROW * len(target) if len(columns) else 0):
        residual = target - basis.combine(x)
        gradient = sum(residual.take(rows) for rows in row_indices)
        best_column = int(gradient.argmax())
        if gradient[best_column] <= tolerance * target.max() or not basis.add(
            best_column
        ):
            break
        x = np.append(x, 0.0)
        while ((unconstrained := basis.fit(target)) <= 0).any():
            # Step towards the unconstrained solution until an entry hits zero, then drop its column.
            nonpositive = np.flatnonzero(unconstrained <= 0)
            step_sizes = x[nonpositive] / np.maximum(
                x[nonpositive] - unconstrained[nonpositive], np.finfo(float).tiny
            )
            x += step_sizes.min() * (unconstrained - x)
            x = basis.remove(nonpositive[step_sizes.argmin()], x)
        x = unconstrained
    solution = np.zeros(len(columns))
    solution[basis.chosen] = x
    return solution


class _Basis:
    """The basis columns ``B`` and a square factor ``W`` such that ``W W' = inverse(B' B)``."""

    def __init__(self, rows: int, columns: np.ndarray):
        self.rows, self.columns = rows, columns
        self.chosen = np.zeros(0, int)
        self._factor = np.zeros((rows, rows))

    def combine(self, x: np.ndarray) -> np.ndarray:
        row_indices = self.columns[self.chosen]
        total = np.bincount(
            row_indices.ravel(), x.repeat(row_indices.shape[1]), self.rows
        )
        total[0] = 0
        return total

    def fit(self, target: np.ndarray) -> np.ndarray:
        factor = self._factor[: len(self.chosen), : len(self.chosen)]
        return factor @ (target[self.columns[self.chosen]].sum(1) @ factor)

    def add(self, column_idx: int) -> bool:
        """Add a column to the basis, or return False if it is linearly dependent."""
        column = np.bincount(self.columns[column_idx], minlength=self.rows).astype(
            float
        )
        column[0] = 0
        coefficients = self.fit(column)
        residual_norm = np.linalg.norm(column - self.combine(coefficients))
        if residual_norm < _LINEAR_DEPENDENCE_TOLERANCE:
            return False
        size = len(self.chosen)
        self._factor[size, :size] = 0
        self._factor[: size + 1, size] = np.append(-coefficients, 1) / residual_norm
        self.chosen = np.append(self.chosen, column_idx)
        return True

    def remove(self, position: int, x: np.ndarray) -> np.ndarray:
        """Remove a column by swapping in the last one, in both the basis and the returned ``x``."""
        factor = self._factor[: len(self.chosen), : len(self.chosen)]
        # A Householder reflection zeroes this row of W except in the last column, so that the row
        # and the last column can both be dropped.
        reflector = factor[position].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        factor -= np.outer(
            factor @ reflector, reflector * (2 / (reflector @ reflector))
        )
        factor[position], self.chosen[position], x[position] = (
            factor[-1],
            self.chosen[-1],
            x[-1],
        )
        self.chosen = self.chosen[:-1]
        return x[:-1]
