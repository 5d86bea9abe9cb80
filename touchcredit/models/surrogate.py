"""Surrogate models of an external attribution service, trained on the credits it has returned."""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, least, lit, when

from touchcredit.functions.measures import sum_columns
from touchcredit.functions.phases import PHASES, phase_shares
from touchcredit.models.least_squares import SufficientStatistics
from touchcredit.operators.credits import phase_totals
from touchcredit.operators.history import EventHistory
from touchcredit.operators.timeline import running_count
from touchcredit.sources.workspace import materialize, create_small_dataframe

# Journey types with fewer training examples than this fall back to the pooled weights.
_EXAMPLES_PER_JOURNEY_TYPE = 200
_NUM_JOURNEY_TYPES = 4


def labelled_touchpoints(
    history: EventHistory, journeys: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return the journeys' touchpoints that have stored credits, with their mean as ``label``."""
    labels = (
        credits.filter(col("ihc").isNotNull())
        .groupBy("conv_id", "session_id")
        .agg(avg("ihc").alias("label"))
    )
    return history.match(labels, journeys, credits)


def fit_phase_weights(history: EventHistory, credits: DataFrame) -> DataFrame:
    """Fit the built-in model's three phase weights to the stored credits by least squares."""
    training_df = labelled_touchpoints(history, phase_totals(history), credits)
    stats_agg = SufficientStatistics.aggregate(
        [col(f"{phase}_share") for phase in PHASES], col("label")
    )
    shares = {f"{phase}_share": share for phase, share in phase_shares().items()}
    stats = SufficientStatistics.from_row(
        training_df.withColumns(shares).agg(stats_agg).first()[0]
    )
    weights = stats.solve()
    rmse = None if weights is None else stats.rmse(weights)
    weights = [None] * len(PHASES) if weights is None else weights.tolist()
    return create_small_dataframe(
        credits.sparkSession,
        [
            (phase, weight, stats.examples, rmse)
            for phase, weight in zip(PHASES, weights)
        ],
        "phase string, weight double, examples long, rmse double",
    )


def predict_credits(
    history: EventHistory, credits: DataFrame, split_date: str
) -> DataFrame:
    """Train on conversions before ``split_date`` and predict credits for those on or after it.

    The model is a weighted average of attribution rules, fitted separately for journeys with and
    without holder and closer sessions. Each rule's shares sum to 1, as do the weights, so
    predictions lie in [0, 1] and sum to 1 for any journey length without a normalization pass.
    """
    journeys = materialize(
        phase_totals(history, visit_total=running_count(_is_visit()))
    )
    is_training = col("conv_date") < split_date
    rules = _rule_shares()
    journey_type = (col("holder_total") > 0).cast("int") * 2 + (
        col("closer_total") > 0
    ).cast("int")

    stats_agg = SufficientStatistics.aggregate(
        [col(name) for name in rules], col("label")
    )
    training_df = labelled_touchpoints(history, journeys.filter(is_training), credits)
    stats_rows = (
        training_df.withColumns(rules).groupBy(journey_type).agg(stats_agg).collect()
    )
    rule_weights = _fit_rule_weights(
        {key: SufficientStatistics.from_row(row) for key, row in stats_rows}, len(rules)
    )

    weighted_sum = sum_columns(
        lit(weights)[journey_type] * share
        for weights, share in zip(rule_weights, rules.values())
    )
    touchpoints = history.pair(journeys.filter(~is_training))
    prediction = least(weighted_sum, lit(1.0)).alias("predicted_ihc")
    return touchpoints.select("conv_id", "session_id", prediction)


def _is_visit() -> Column:
    return col("impression_interaction") != 1


def _rule_shares() -> dict[str, Column]:
    """Return a touchpoint's share under each rule, using a fallback rule if no session matches."""

    def share_or_fallback(weight: Column, total_col: str, fallback: Column) -> Column:
        return when(col(total_col) > 0, weight / col(total_col)).otherwise(fallback)

    linear_share = 1 / col("session_count")
    last_touch_share = (col("position") == col("last_position")).cast("double")
    return {
        "to_first": (col("position") == col("first_position")).cast("double"),
        "to_last": last_touch_share,
        "to_all": linear_share,
        "to_visits": share_or_fallback(
            _is_visit().cast("int"), "visit_total", linear_share
        ),
        "to_holders": share_or_fallback(col("holder"), "holder_total", linear_share),
        "to_closers": share_or_fallback(
            col("closer"), "closer_total", last_touch_share
        ),
    }


def _fit_rule_weights(
    stats_by_type: dict[int, SufficientStatistics], num_rules: int
) -> list[list[float]]:
    """Return weights indexed by rule, then journey type. Weights are uniform without examples."""
    empty_stats = SufficientStatistics(0, np.zeros((num_rules + 1, num_rules + 1)))
    pooled_stats = reduce(
        add,
        [stats_by_type[journey_type] for journey_type in sorted(stats_by_type)],
        empty_stats,
    )
    weights_by_type = []
    for journey_type in range(_NUM_JOURNEY_TYPES):
        stats = stats_by_type.get(journey_type, empty_stats)
        weights = (
            stats if stats.examples >= _EXAMPLES_PER_JOURNEY_TYPE else pooled_stats
        ).solve_non_negative()
        weights_by_type.append(
            weights / weights.sum()
            if weights.any()
            else np.full(num_rules, 1 / num_rules)
        )
    return np.transpose(weights_by_type).tolist()
