"""Fit revenue response curves to channel spend across any number of markets and days.

A market's daily revenue is modeled as its own baseline (level, trend and day of week) plus one term
per channel. Each channel's spend is transformed by geometric *adstock* (carryover) and *saturation*
(Jin et al., "Bayesian methods for media mix modeling with carryover and shape effects", 2017).
Response curves are shared across markets.

The data is grouped into one row per market and year, including the preceding weeks of spend to warm
up the adstock. Each iteration of the fit makes one pass over these rows, regressing out each year's
baseline and aggregating the normal equations, whose size depends only on the number of channels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    sequence,
    sort_array,
    struct,
)

from touchcredit.sources.workspace import materialize

_LEAD_DAYS = 56
_YEAR_DAYS = 364
# Number of training days in the year in which the holdout period starts.
_DAYS_BEFORE_HOLDOUT = 273

_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 0.05
_INITIAL_DAMPING = 1e-3
# Bounds, prior means and prior standard deviations for (effect, log half-saturation, carryover).
# The weakly informative prior regularizes parameters that the data cannot identify.
_LOWEST = (0.0, -3.0, 0.0)
_HIGHEST = (np.inf, 3.0, 0.9)
_PRIOR_MEAN = (0.0, 0.0, 0.3)
_PRIOR_DEVIATION = (0.5, 1.0, 0.3)


@dataclass(frozen=True)
class ResponseCurves:
    """Per-channel parameters: revenue at mean spend, half-saturation point and daily carryover."""

    effect: np.ndarray
    half_saturation: np.ndarray
    carry_over: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> ResponseCurves:
        effect, log_half_saturation, carry_over = parameters.reshape(3, -1)
        return cls(effect, np.exp(log_half_saturation), carry_over)

    def response(self, spend: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return incremental revenue and its Jacobian for a (days, channels) spend matrix."""
        adstocks = np.empty_like(spend)
        adstock_grads = np.empty_like(spend)
        adstock, grad = spend[:7].mean(axis=0), 0.0
        for day, daily_spend in enumerate(spend):
            grad = adstock_grads[day] = self.carry_over * grad + adstock - daily_spend
            adstock = adstocks[day] = daily_spend + self.carry_over * (
                adstock - daily_spend
            )
        half_sat = self.half_saturation
        adstocks = adstocks.clip(0)
        saturated = adstocks * (1 + half_sat) / (adstocks + half_sat)
        scale = self.effect * half_sat / (adstocks + half_sat) ** 2
        jac = [
            saturated,
            scale * adstocks * (adstocks - 1),
            scale * (1 + half_sat) * adstock_grads,
        ]
        return saturated @ self.effect, np.hstack(jac)


@dataclass(frozen=True)
class HoldoutErrors:
    """Holdout weighted absolute percentage error (WAPE) of the full and baseline-only models."""

    model: float | None = None
    baseline: float | None = None
    beats_baseline: bool = False


class Panel:
    """Panel of ``cost`` by ``market``, ``day`` and zero-based ``channel``, with daily ``revenue``.

    Both should be scaled to a mean near 1. Missing revenue is treated as unobserved and missing
    spend as zero. Days on or after ``holdout_day`` are excluded from the fit.
    """

    def __init__(
        self, spend: DataFrame, revenue: DataFrame, num_channels: int, holdout_day: int
    ):
        def year_index(offset_days: int = 0) -> Column:
            shifted_day = col("day") + (
                offset_days + _DAYS_BEFORE_HOLDOUT - holdout_day
            )
            return floor(shifted_day / _YEAR_DAYS)

        relative_day = (col("day") - holdout_day).alias("day")
        yearly_spend_df = (
            spend.withColumn(
                "year", explode(sequence(year_index(), year_index(_LEAD_DAYS)))
            )
            .groupBy("market", "year")
            .agg(collect_list(struct(relative_day, "channel", "cost")).alias("spend"))
        )
        yearly_revenue_df = revenue.groupBy("market", year_index().alias("year")).agg(
            sort_array(collect_list(struct(relative_day, "revenue"))).alias("revenue")
        )
        panel_df = yearly_revenue_df.join(yearly_spend_df, ["market", "year"], "left")
        panel_df = panel_df.select("revenue", coalesce("spend", array()).alias("spend"))
        self._years = materialize(panel_df)
        self._channels = num_channels

    def fit(self) -> ResponseCurves:
        """Estimate the maximum a posteriori (MAP) curves using bounded Levenberg-Marquardt."""
        lower_bounds, upper_bounds, prior_mean, prior_std = (
            np.repeat(values, self._channels)
            for values in (_LOWEST, _HIGHEST, _PRIOR_MEAN, _PRIOR_DEVIATION)
        )

        def evaluate(parameters: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            """Return the loss (-2 * log posterior), descent direction and approximate Hessian."""
            dof, *sums = self._sum(_normal_equations, ResponseCurves.of(parameters))
            gram = np.reshape(sums, (len(parameters) + 1, -1))
            rss = max(gram[-1, -1], 1e-18)
            prior_grad = (prior_mean - parameters) / prior_std**2
            gram *= dof / rss
            loss = dof * np.log(rss) + prior_grad @ (prior_mean - parameters)
            return (
                loss,
                gram[-1, :-1] + prior_grad,
                gram[:-1, :-1] + np.diag(prior_std**-2),
            )

        best_params = prior_mean
        damping = _INITIAL_DAMPING
        loss, descent, hessian = evaluate(best_params)
        for _ in range(_MAX_ITERATIONS):
            is_free = np.where(
                descent > 0, best_params < upper_bounds, best_params > lower_bounds
            )
            damped_hessian = (hessian + damping * np.diag(np.diag(hessian)))[is_free][
                :, is_free
            ]
            step = np.zeros_like(best_params)
            step[is_free] = np.linalg.solve(damped_hessian, descent[is_free])
            if step @ descent < _CONVERGENCE_TOLERANCE * len(best_params):
                break
            trial_params = np.clip(best_params + step, lower_bounds, upper_bounds)
            if (result := evaluate(trial_params))[0] < loss:
                best_params, (loss, descent, hessian), damping = (
                    trial_params,
                    result,
                    damping / 10,
                )
            else:
                damping = max(10 * damping, _INITIAL_DAMPING)
        return ResponseCurves.of(best_params)

    def holdout_errors(self, curves: ResponseCurves) -> HoldoutErrors:
        """Compute holdout errors for the model and the baseline.

        The model beats the baseline if its mean daily error reduction exceeds two standard errors.
        """
        n_days, revenue, model_error, baseline_error, gain_sq_sum = self._sum(
            _holdout_sums, curves
        )
        if not revenue:
            return HoldoutErrors()
        gain = baseline_error - model_error
        std_error = np.sqrt(
            max(gain_sq_sum - gain**2 / n_days, 0) * n_days / max(n_days - 1, 1)
        )
        beats_baseline = n_days > 1 and gain > 2 * std_error + 1e-9 * revenue
        return HoldoutErrors(
            model_error / revenue, baseline_error / revenue, bool(beats_baseline)
        )

    def _sum(
        self, stats_fn: Callable[..., np.ndarray], curves: ResponseCurves
    ) -> list[float]:
        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(*batch.columns)
                sums = sum(stats_fn(*_remove_baseline(curves, *row)) for row in rows)
                yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

        partial_sums_df = self._years.mapInArrow(
            aggregate_batches, "place long, part double"
        )
        return [
            value
            for _, value in sorted(
                partial_sums_df.groupBy("place").sum("part").collect()
            )
        ]


def _remove_baseline(
    curves: ResponseCurves, revenue_records: pa.ListScalar, spend_records: pa.ListScalar
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return a market-year's revenue, training mask, residualized terms and degrees of freedom.

    The terms are the Jacobian columns, residual and revenue, each with its baseline regressed out.
    """
    days, revenue = map(np.asarray, revenue_records.values.flatten())
    spend_days, channels, costs = map(np.asarray, spend_records.values.flatten())
    first_day = spend_days.min(initial=days[0])
    last_day = spend_days.max(initial=days[-1])
    spend = np.zeros((last_day - first_day + 1, len(curves.effect)))
    spend[spend_days - first_day, channels] = costs
    predicted, jac = (values[days - first_day] for values in curves.response(spend))
    terms = np.column_stack([jac, revenue - predicted, revenue])

    train_mask = days < 0
    design_matrix = np.column_stack([days / _YEAR_DAYS, np.eye(7)[days % 7]])
    if train_mask.sum() < 3 * design_matrix.shape[1]:
        design_matrix = np.ones((len(days), 1))
    coefficients, _, rank, _ = np.linalg.lstsq(
        design_matrix[train_mask], terms[train_mask]
    )
    return (
        revenue,
        train_mask,
        terms - design_matrix @ coefficients,
        train_mask.sum() - rank,
    )


def _normal_equations(
    revenue: np.ndarray, known: np.ndarray, terms: np.ndarray, freedom: int
) -> np.ndarray:
    return np.append(freedom, terms[known, :-1].T @ terms[known, :-1])


def _holdout_sums(
    revenue: np.ndarray, known: np.ndarray, terms: np.ndarray, freedom: int
) -> np.ndarray:
    """Sum holdout error statistics. Years without training days have no baseline and are skipped."""
    holdout_mask = ~known & known.any()
    model_errors, baseline_errors = np.abs(terms[holdout_mask, -2:]).T
    gain_sq = (baseline_errors - model_errors) ** 2
    stats = [
        holdout_mask,
        np.abs(revenue[holdout_mask]),
        model_errors,
        baseline_errors,
        gain_sq,
    ]
    return np.array([values.sum() for values in stats], float)
