"""Removal effects in the Markov chain of channel transitions.

Removing a state drops exactly the converting paths that pass through it. Given the fundamental
matrix ``N``, where ``N[a, b]`` is the expected visits to ``b`` from ``a``, their probability is::

    N[start, state] / N[state, state] * N[state, conversion]

One matrix therefore covers all states. It is the series ``I + P + P^2 + ...``, computed by repeated
squaring. This only adds and multiplies non-negative numbers, so unreachable entries stay exactly 0.

Distributed matrices are sparse DataFrames of ``from_state``, ``to_state`` and ``value``.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from touchcredit.functions.measures import total, totals
from touchcredit.operators.paths import CHANNEL_STATE, CONVERSION, LOST, START
from touchcredit.sources.workspace import materialize

# The series has converged once every entry of the current matrix power is below this.
_CONVERGENCE_TOLERANCE = 1e-18
_MAX_SQUARINGS = 64


def removal_effects(transitions_df: DataFrame, max_hubs: int = 500) -> DataFrame:
    """Compute each channel state's removal effect and attributed conversions.

    Only the ``max_hubs`` most frequent states (hubs) are solved on the driver. Malformed channel
    names can add any number of rare states, which are solved exactly with distributed joins.
    """
    transitions_df = materialize(transitions_df)
    source = col("from_state")
    target = col("to_state")
    value = col("value")
    matrix_df = transitions_df.select(source, target, col("probability").alias("value"))
    state_counts_df = transitions_df.groupBy(source).agg(*totals("transitions"))
    top_states = state_counts_df.orderBy(desc("transitions"), source).take(max_hubs + 1)
    if len(top_states) <= max_hubs:
        visits_df = _power_series_in_memory(matrix_df)
    else:
        visits_df = _fundamental_matrix_by_hubs(
            matrix_df, [row.from_state for row in top_states[:max_hubs]]
        )

    visits_from_start, visits_from_self, conversion_probability = (
        total(when(condition, value))
        for condition in (source == START, source == target, target == CONVERSION)
    )
    removal_loss_df = (
        visits_df.withColumn("state", when(source == START, target).otherwise(source))
        .filter(col("state").startswith(CHANNEL_STATE))
        .groupBy("state")
        .agg(
            (visits_from_start / visits_from_self * conversion_probability).alias(
                "through"
            )
        )
    )
    (num_conversions,) = (
        transitions_df.filter(target == CONVERSION).agg(total("transitions")).first()
    )
    (base_probability,) = (
        visits_df.filter((source == START) & (target == CONVERSION))
        .agg(total(value))
        .first()
    )
    (total_removal_loss,) = removal_loss_df.agg(total("through")).first()
    return removal_loss_df.select(
        "state",
        lit(base_probability).alias("base_probability"),
        (col("through") / (base_probability or 1.0)).alias("removal_effect"),
        (col("through") / (total_removal_loss or 1.0) * num_conversions).alias(
            "credited_conversions"
        ),
    )


def _fundamental_matrix_by_hubs(matrix_df: DataFrame, hubs: list[str]) -> DataFrame:
    """Compute the hub block of ``N``, plus its diagonal, start row and conversion column.

    Paths through rare states are collapsed into single hub-to-hub transitions. Transitions between
    rare states are uncommon, so all intermediate matrices stay sparse.
    """
    source = col("from_state")
    target = col("to_state")
    from_hub, to_hub = (
        state.isin(*hubs, START, CONVERSION, LOST) for state in (source, target)
    )
    rare_visits_df = _power_series_by_joins(
        matrix_df.filter(~from_hub & ~to_hub), matrix_df.filter(~from_hub)
    )
    hub_to_rare_df = _summed(
        _matrix_product_terms(matrix_df.filter(from_hub & ~to_hub), rare_visits_df)
    )
    rare_to_hub_df = _summed(
        _matrix_product_terms(rare_visits_df, matrix_df.filter(~from_hub & to_hub))
    )
    indirect_paths_df = _matrix_product_terms(
        matrix_df.filter(from_hub & ~to_hub), rare_to_hub_df
    )
    hub_visits_df = _power_series_in_memory(
        _summed(matrix_df.filter(from_hub & to_hub), indirect_paths_df)
    )

    round_trips_df = (
        rare_to_hub_df.toDF("state", "from_state", "out")
        .join(hub_to_rare_df.toDF("to_state", "state", "back"), "state")
        .join(hub_visits_df, ["from_state", "to_state"])
        .select("state", "state", col("out") * col("value") * col("back"))
    )
    return _summed(
        hub_visits_df,
        rare_visits_df.filter(source == target),
        round_trips_df,
        _matrix_product_terms(hub_visits_df.filter(source == START), hub_to_rare_df),
        _matrix_product_terms(
            rare_to_hub_df, hub_visits_df.filter(target == CONVERSION)
        ),
    )


def _power_series_in_memory(matrix_df: DataFrame) -> DataFrame:
    entries = matrix_df.collect()
    states = sorted({START, *(state for entry in entries for state in entry[:2])})
    state_index = {state: i for i, state in enumerate(states)}
    series = np.eye(len(states))
    power = np.zeros((len(states), len(states)))
    for source, target, probability in entries:
        power[state_index[source], state_index[target]] = probability
    for _ in range(_MAX_SQUARINGS):
        if power.max() < _CONVERGENCE_TOLERANCE:
            break
        series = series + series @ power
        power = power @ power
    state_names, (rows, columns) = pa.array(states), series.nonzero()
    coordinates = {
        "from_state": state_names.take(rows),
        "to_state": state_names.take(columns),
    }
    return matrix_df.sparkSession.createDataFrame(
        pa.table(coordinates | {"value": series[rows, columns]})
    )


def _power_series_by_joins(matrix_df: DataFrame, states_df: DataFrame) -> DataFrame:
    identity_df = states_df.select(
        "from_state", col("from_state").alias("to_state")
    ).distinct()
    series_df = identity_df.withColumn("value", lit(1.0))
    power_df = matrix_df
    for _ in range(_MAX_SQUARINGS):
        if power_df.filter(col("value") >= _CONVERGENCE_TOLERANCE).isEmpty():
            break
        series_df = _summed(series_df, _matrix_product_terms(series_df, power_df))
        power_df = _summed(_matrix_product_terms(power_df, power_df))
    return series_df


def _matrix_product_terms(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the unaggregated terms of a matrix product."""
    left_df = left_df.toDF("from_state", "via", "a")
    right_df = right_df.toDF("via", "to_state", "b")
    value = (col("a") * col("b")).alias("value")
    return left_df.join(right_df, "via").select("from_state", "to_state", value)


def _summed(*matrix_dfs: DataFrame) -> DataFrame:
    entries_df = reduce(DataFrame.union, matrix_dfs)
    return materialize(
        entries_df.groupBy("from_state", "to_state").agg(*totals("value"))
    )
