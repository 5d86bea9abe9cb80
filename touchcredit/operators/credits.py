"""Touchpoint-level attribution: distribute a credit of 1 across each conversion's journey."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    percentile_approx,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from touchcredit.functions.measures import sum_columns
from touchcredit.functions.moments import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    parse_session_sort_key,
)
from touchcredit.functions.phases import (
    EQUAL_WEIGHTS,
    PhaseWeights,
    phase_shares,
    phase_strength,
)
from touchcredit.functions.text import normalise_name
from touchcredit.operators.history import EventHistory, when_session
from touchcredit.operators.journeys import nested_journeys
from touchcredit.operators.timeline import (
    RunningAggregate,
    running_first,
    running_last,
    running_sum,
)
from touchcredit.sources.workspace import materialize

# Rounded credits are integer multiples of 0.0001.
UNITS_PER_CREDIT = 10_000

# Time bucket width in half-lives, chosen so that weights within a bucket fit in a double.
_HALF_LIVES_PER_BUCKET = 512


def three_phase_credits(
    journeys: DataFrame, weights: PhaseWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Apply the built-in model to nested journeys, rounding so each journey sums to exactly 1.

    Returns one row per touchpoint, including those with zero credit, with the journey columns plus
    ``session_id``, ``channel_label`` and ``ihc``. Shares are exact fractions with a common
    denominator, rounded to whole units by the largest remainder method with ties broken by the
    smaller session id. Each journey is processed within its row, so no shuffle is needed.
    """
    holder_total = col("holder_total")
    closer_total = col("closer_total")
    holder_divisor = greatest(holder_total, lit(1))
    closer_divisor = greatest(closer_total, lit(1))
    holder_weight = when(holder_total > 0, weights.holder).otherwise(0)
    denominator = (
        (holder_weight + weights.initializer + weights.closer)
        * holder_divisor
        * closer_divisor
    )

    def get_touch_strength(touch: Column, phase: str) -> Column:
        return phase_strength(
            touch[f"{phase}_engagement"], touch["impression_interaction"]
        )

    def sum_strength(phase: str) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            "touches", zero, lambda acc, touch: acc + get_touch_strength(touch, phase)
        )

    def compute_share(touch: Column, index: Column) -> Column:
        is_last = (index == array_size("touches") - 1).cast("int")
        closer_strength = when(
            closer_total > 0, get_touch_strength(touch, "closer")
        ).otherwise(is_last)
        numerator = UNITS_PER_CREDIT * (
            holder_divisor
            * closer_divisor
            * weights.initializer
            * (index == 0).cast("int")
            + closer_divisor * weights.holder * get_touch_strength(touch, "holder")
            + holder_divisor * weights.closer * closer_strength
        )
        return struct(
            (-(numerator % denominator)).alias("priority"),
            touch["session_id"].alias("session_id"),
            touch["channel_label"].alias("channel_label"),
            call_function("div", numerator, denominator).alias("units"),
        )

    allocated_units = aggregate(
        "shares", lit(0).cast("long"), lambda acc, share: acc + share["units"]
    )
    units = col("share.units") + (col("place") < col("left_over")).cast("int")
    journey_cols = [name for name in journeys.columns if name != "touches"]
    return (
        journeys.withColumns(
            {f"{phase}_total": sum_strength(phase) for phase in ("holder", "closer")}
        )
        .select(
            *journey_cols,
            sort_array(transform("touches", compute_share)).alias("shares"),
        )
        .withColumn("left_over", UNITS_PER_CREDIT - allocated_units)
        .select(
            *journey_cols,
            "left_over",
            posexplode_outer("shares").alias("place", "share"),
        )
        .select(
            *journey_cols,
            "share.session_id",
            "share.channel_label",
            (units / UNITS_PER_CREDIT).alias("ihc"),
        )
    )


def built_in_credits(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute ``three_phase_credits`` for all journeys within the default length limit."""
    return three_phase_credits(nested_journeys(EventHistory(sessions, conversions)))


def phase_totals(history: EventHistory, **extra_aggs: RunningAggregate) -> DataFrame:
    """Return non-empty journeys with the totals ``phase_shares`` needs and any extra aggregates."""
    journeys = history.summarize(
        first_position=running_first(when_session("position")),
        last_position=running_last(when_session("position")),
        holder_total=running_sum("holder"),
        closer_total=running_sum("closer"),
        **extra_aggs,
    )
    return journeys.filter(col("session_count") > 0)


def unrounded_credits(
    history: EventHistory, weights: PhaseWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Apply the built-in model to journeys of any length, without rounding."""
    history.require_flags()
    touchpoints = history.pair(phase_totals(history))
    credit = sum_columns(phase_shares(weights).values())
    return touchpoints.select("conv_id", "session_id", credit.alias("ihc"))


def time_decay_credits(history: EventHistory, half_life_days: float = 7) -> DataFrame:
    """Apply exponential time-decay attribution to journeys of any length.

    Weights are relative to the approximate median conversion time, so a journey's total weight is a
    running sum. If a journey is so far from the median that the sum risks overflow or underflow,
    its total is recomputed from its touchpoints relative to a per-journey origin.
    """
    scaled_time = to_epoch_seconds("position") / (half_life_days * SECONDS_PER_DAY)
    median_time = (
        history.orders.agg(percentile_approx(scaled_time, 0.5)).first()[0] or 0.0
    )
    weight = running_sum(when_session(F.pow(2.0, scaled_time - median_time)))
    journeys = materialize(history.summarize(weight=weight).filter("session_count > 0"))
    in_range = col("weight").between(
        0.5**_HALF_LIVES_PER_BUCKET, 2.0**_HALF_LIVES_PER_BUCKET
    )
    weighted_journeys = journeys.filter(in_range).withColumn("origin", lit(median_time))

    outliers = journeys.filter(~in_range).drop("weight")
    if not outliers.isEmpty():
        bucket_start = (
            floor(scaled_time / _HALF_LIVES_PER_BUCKET) * _HALF_LIVES_PER_BUCKET
        )
        rescaled_weights = (
            history.pair(outliers)
            .groupBy("conv_id", bucket_start.alias("era"))
            .agg(F.sum(F.pow(2.0, scaled_time - bucket_start)).alias("weight"))
            .withColumn("origin", F.max("era").over(Window.partitionBy("conv_id")))
            .groupBy("conv_id", "origin")
            .agg(F.sum(expr("weight * pow(2, era - origin)")).alias("weight"))
        )
        weighted_journeys = weighted_journeys.unionByName(
            outliers.join(rescaled_weights, "conv_id")
        )
    credit = F.pow(2.0, scaled_time - col("origin")) / col("weight")
    return history.pair(weighted_journeys).select(
        "conv_id",
        "session_id",
        credit.alias("credit"),
        (credit * col("revenue")).alias("credited_revenue"),
    )


def last_non_direct_touch(history: EventHistory, direct_channel: str) -> DataFrame:
    """Attribute each conversion to its last non-direct session, falling back to its last session.

    Returns one row per conversion, with null session columns if it has no journey.
    """
    is_direct = normalise_name("channel_label").eqNullSafe(
        normalise_name(lit(direct_channel))
    )
    touch = when_session(struct("channel_label", "position"))
    attributed = history.summarize(
        latest=running_last(touch),
        latest_indirect=running_last(when(~is_direct, touch)),
    ).select(
        "conv_id", "position", coalesce("latest_indirect", "latest").alias("touch")
    )
    seconds_before = to_epoch_seconds("position") - to_epoch_seconds("touch.position")
    touches = attributed.select(
        "conv_id",
        parse_session_sort_key("touch.position")["session_id"].alias("session_id"),
        "touch.channel_label",
        seconds_before.alias("seconds_before"),
    )
    return (
        history.conversions.select("conv_id")
        .distinct()
        .join(touches, "conv_id", "left")
    )
