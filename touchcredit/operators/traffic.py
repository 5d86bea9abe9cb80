"""Traffic analysis: detect session bursts from bots or shared ids, and estimate distinct reach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    stack,
    substring,
    xxhash64,
)

from touchcredit.functions import moments
from touchcredit.functions.measures import totals
from touchcredit.functions.text import strip
from touchcredit.operators.history import EventHistory
from touchcredit.operators.reporting import with_costs
from touchcredit.operators.skew import SkewSlices, lookup
from touchcredit.operators.timeline import Timeline, running_sum
from touchcredit.schemas import BINARY, TEXT, TableSpec
from touchcredit.sources.workspace import materialize, create_small_dataframe

REACH_SKETCHES = TableSpec(
    "reach_sketches",
    {"channel_label": TEXT, "date": TEXT, "sketch": BINARY},
    key=("channel_label", "date"),
)

# 2^14 HyperLogLog buckets: a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14


def find_suspicious_users(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame, min_peak: int = 10
) -> DataFrame:
    """Return users with at least ``min_peak`` sessions in under 24 hours, with their total cost."""
    history = EventHistory(sessions, conversions, everyone=True)
    hot_users = history.session_slices.hot_owners
    candidates = materialize(_burst_candidates(history, min_peak))
    totals_per_second = materialize(
        with_costs(
            lookup(history.visits, candidates, "user_id", "left_semi", hot_users), costs
        )
        .groupBy("user_id", moments.truncate_to_seconds("timestamp").alias("second"))
        .agg(count("*").alias("sessions"), *totals("cost"))
    )
    user_totals = totals_per_second.groupBy("user_id").agg(*totals("sessions", "cost"))
    conversion_counts = conversions.groupBy("user_id").agg(
        count_distinct("conv_id").alias("conversions")
    )
    return (
        _daily_peaks(totals_per_second)
        .filter(col("peak_sessions") >= min_peak)
        .join(user_totals, "user_id")
        .join(conversion_counts, "user_id", "left")
        .fillna(0, "conversions")
    )


def _burst_candidates(history: EventHistory, min_peak: int) -> DataFrame:
    """Return all hot users, plus other users with ``min_peak`` sessions in under 24 hours.

    Detecting a burst is cheaper than computing the exact peak.
    """
    slices = history.session_slices
    sessions = history.visits.filter(~slices.is_hot)
    window = Window.partitionBy("user_id").orderBy("position")
    elapsed_seconds = moments.to_epoch_seconds("position") - moments.to_epoch_seconds(
        "burst_start"
    )
    bursts = (
        Timeline.of(sessions, SkewSlices("user_id"), has_copies=True)
        .distinct()
        .rows.withColumn("burst_start", lag("position", min_peak - 1).over(window))
        .filter(elapsed_seconds < moments.SECONDS_PER_DAY)
    )
    hot_users = create_small_dataframe(
        sessions.sparkSession, zip(slices.hot_owners), "user_id string"
    )
    return bursts.select("user_id").distinct().union(hot_users)


def _daily_peaks(totals_per_second: DataFrame) -> DataFrame:
    """Compute each user's 24-hour ``peak_sessions`` from per-second session counts.

    Each count emits a positive delta one day before its timestamp and a negative delta at the
    timestamp. The peak is the maximum running sum of the deltas. A sliding window would
    re-aggregate a busy day for each of its rows.
    """
    start_position = moments.sort_key_after_sessions(
        moments.subtract_days("second", 1), lit("")
    )
    deltas = stack(
        lit(2), start_position, col("sessions"), col("second"), -col("sessions")
    )
    deltas_df = totals_per_second.select("user_id", deltas.alias("position", "step"))
    running_counts = (
        Timeline.planned(deltas_df, "user_id").forward(level=running_sum("step")).rows
    )
    return running_counts.groupBy("user_id").agg(F.max("level").alias("peak_sessions"))


def build_reach_sketches(sessions: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct users per channel and day."""
    # Hash the id first: sketches ignore empty strings, which are valid user ids.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS)
    return (
        sessions.filter(col("user_id").isNotNull())
        .filter(moments.parse_date("event_date").isNotNull())
        .groupBy(
            col("event_date").alias("date"),
            strip("channel_name").alias("channel_label"),
        )
        .agg(user_sketch.alias("sketch"))
    )


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per channel for each month and for the period 'all'."""
    periods = array(substring("date", 1, len("YYYY-MM")), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("channel_label", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("users"))
    )
