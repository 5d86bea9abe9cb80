"""The built-in attribution model, which splits each conversion's credit across three phases.

* *Initializer* credit goes to the first session of the journey.
* *Holder* credit is split by strength across sessions with ``holder_engagement``. If the journey
  has none, it is redistributed to the other two phases.
* *Closer* credit is split by strength across sessions with ``closer_engagement``. If the journey
  has none, it goes to the last session.

A visit has twice the strength of an ad impression.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

PHASES = ("initializer", "holder", "closer")


@dataclass(frozen=True)
class PhaseWeights:
    """Relative weights of the phases. Integer weights keep rounding exact."""

    initializer: int = 1
    holder: int = 1
    closer: int = 1

    def __post_init__(self) -> None:
        if not all(isinstance(weight, int) and weight > 0 for weight in astuple(self)):
            raise ValueError(
                f"phase weights must be positive whole numbers, not {astuple(self)}"
            )

    def worth(self, holder_total: Column) -> dict[str, Column]:
        """Return each phase's normalised weight, given the journey's total holder strength."""
        non_holder_weight = self.initializer + self.closer
        total_weight = when(
            holder_total > 0, non_holder_weight + self.holder
        ).otherwise(non_holder_weight)
        return {
            phase: lit(weight) / total_weight
            for phase, weight in zip(PHASES, astuple(self))
        }


EQUAL_WEIGHTS = PhaseWeights()


def phase_strength(engagement: Column, impression: Column) -> Column:
    """Return a session's phase strength: 2 for a visit, 1 for an impression, 0 if not engaged."""
    return when(engagement == 1, when(impression == 1, 1).otherwise(2)).otherwise(0)


def phase_shares(weights: PhaseWeights = EQUAL_WEIGHTS) -> dict[str, Column]:
    """Compute a touchpoint's unrounded credit for each phase.

    Requires the session's ``position`` and its ``holder`` and ``closer`` strengths, plus the
    journey's ``first_position``, ``last_position``, ``holder_total`` and ``closer_total`` columns.
    """
    holder_total = col("holder_total")
    closer_total = col("closer_total")
    is_first = (col("position") == col("first_position")).cast("double")
    is_last = (col("position") == col("last_position")).cast("double")
    fractions = {
        "initializer": is_first,
        "holder": when(holder_total > 0, col("holder") / holder_total).otherwise(0.0),
        "closer": when(closer_total > 0, col("closer") / closer_total).otherwise(
            is_last
        ),
    }
    return {
        phase: weight * fractions[phase]
        for phase, weight in weights.worth(holder_total).items()
    }
