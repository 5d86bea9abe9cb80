"""Capacity planning: compute a run's scoring and request volumes from journey lengths alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchcredit.operators.batching import (
    DEFAULT_LIMITS,
    LengthHistogram,
    BatchLimits,
    batch_count,
    next_fit,
)
from touchcredit.operators.history import EventHistory
from touchcredit.operators.journeys import journey_sizes
from touchcredit.sources.workspace import create_small_dataframe


def summarize_run(
    history: EventHistory, limits: BatchLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row with a run's expected counts of journeys, batches, credits and report rows."""
    max_length = limits.max_sessions
    histogram = LengthHistogram(journey_sizes(history), max_length)
    packed_counts = histogram.up_to(max_length)
    credit_rows = sum(histogram.up_to(max_length, "sessions").values())
    conversion_count = history.conversions.select("conv_id").distinct().count()
    counts = {
        "conversions": conversion_count,
        "touchpoints": credit_rows + histogram.beyond(max_length, "sessions"),
        "journeys": sum(packed_counts.values()) + histogram.beyond(max_length),
        "dropped_journeys": histogram.beyond(max_length),
        "batches": batch_count(next_fit(packed_counts, limits)),
        "credit_rows": credit_rows,
        "unscored_conversions": conversion_count - sum(packed_counts.values()),
        "report_rows": history.sessions.select("channel_name", "event_date")
        .distinct()
        .count(),
    }
    schema = ", ".join(f"{name} long" for name in counts)
    return create_small_dataframe(
        history.sessions.sparkSession, [list(counts.values())], schema
    )


def compare_limits(history: EventHistory, tiers: Sequence[BatchLimits]) -> DataFrame:
    """Compare batch counts, dropped journeys and dropped revenue across request limit tiers."""
    histogram = LengthHistogram(
        journey_sizes(history), max(tier.max_sessions for tier in tiers)
    )

    def summarize_tier(limits: BatchLimits) -> tuple:
        max_length = limits.max_sessions
        packed_counts = histogram.up_to(max_length)
        return (
            max_length,
            batch_count(next_fit(packed_counts, limits)),
            sum(packed_counts.values()),
            sum(histogram.up_to(max_length, "sessions").values()),
            histogram.beyond(max_length),
            float(histogram.beyond(max_length, "revenue")),
        )

    schema = (
        "max_sessions int, batches long, packed_journeys long, packed_sessions long, "
        "dropped_journeys long, dropped_revenue double"
    )
    return create_small_dataframe(
        history.sessions.sparkSession, map(summarize_tier, tiers), schema
    )
