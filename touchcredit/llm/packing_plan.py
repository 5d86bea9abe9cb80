"""Plan which piece lengths to pack together in a window, using only the length histogram.

Based on Krell et al., "Efficient sequence packing without cross-contamination", 2021. The size of
both the problem and the plan depends on the window length, not on the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

from touchcredit.llm import nnls
from touchcredit.llm.arrays import group_indices, positions_in_group

Recipe = tuple[int, ...]


def plan_recipes(histogram: np.ndarray, max_depth: int = 3) -> Counter[Recipe]:
    """Return the sequence count for each combination of lengths, using every piece exactly once.

    ``histogram[n]`` counts the pieces of length ``n``, from 0 to the window length. Repeat counts
    for combinations of up to ``max_depth`` lengths that exactly fill the window are fitted by
    non-negative least squares and rounded. Remaining pieces are packed by best-fit decreasing.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    recipes = Counter({(window,): int(remaining[window])})
    remaining[window] = 0
    combinations = enumerate_exact_fits(window, max_depth)
    combinations = combinations[
        ((remaining[combinations] > 0) | (combinations == 0)).all(1)
    ]
    repeats = nnls.solve(combinations, remaining[1:])
    for idx in sorted(np.flatnonzero(repeats), key=repeats.item, reverse=True):
        recipe = tuple(filter(None, combinations[idx].tolist()))
        lengths, counts = np.unique(recipe, return_counts=True)
        recipes[recipe] = min(
            round(repeats[idx]), int((remaining[lengths] // counts).min())
        )
        remaining[lengths] -= recipes[recipe] * counts
    return recipes + best_fit_decreasing(remaining)


def find_wasteful_recipes(
    recipes: Counter[Recipe], window: int, max_padding: float
) -> Counter[Recipe]:
    """Return the least full recipes to remove to keep padding per token within ``max_padding``."""
    total_tokens = sum(sum(recipe) * count for recipe, count in recipes.items())
    excess = recipes.total() * window - total_tokens * (1 + max_padding)
    wasteful = Counter()
    for recipe in sorted(recipes, key=sum):
        if excess > 0 and (padding := window - sum(recipe)):
            wasteful[recipe] = min(recipes[recipe], math.ceil(excess / padding))
            excess -= wasteful[recipe] * padding
    return wasteful


def enumerate_exact_fits(window: int, max_depth: int) -> np.ndarray:
    """Return all descending, zero-padded rows of ``max_depth`` lengths that sum to ``window``."""
    rows = np.zeros((1, 0), np.int64)
    for free_slots in range(max_depth, 0, -1):
        capacity = window - rows.sum(1)
        max_length = np.minimum(capacity, rows.min(1, initial=window))
        min_length = -(-capacity // free_slots)
        num_choices = max_length - min_length + 1
        parent_idx = group_indices(num_choices)
        rows = np.column_stack(
            [rows[parent_idx], max_length[parent_idx] - positions_in_group(num_choices)]
        )
    return rows


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Recipe]:
    """Pack pieces, longest first, into the fullest bin that fits. Identical bins fill in bulk."""
    window = len(histogram) - 1
    bins: list[tuple[int, Recipe, int]] = [(window, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            capacity, recipe, count = bins.pop(bisect_left(bins, (length,)))
            pieces_per_bin = min(capacity // length, remaining)
            num_filled = min(count, remaining // pieces_per_bin)
            insort(
                bins,
                (
                    capacity - pieces_per_bin * length,
                    recipe + (length,) * pieces_per_bin,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(bins, (capacity, recipe, count - num_filled))
            remaining -= num_filled * pieces_per_bin
    recipes = Counter()
    for _, recipe, count in bins:
        recipes[recipe] += count if recipe else 0
    return +recipes
