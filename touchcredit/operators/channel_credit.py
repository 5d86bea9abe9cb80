"""Aggregate attribution credit for journeys of any length without expanding them to touchpoints.

A user with a million sessions and a thousand conversions has up to a billion touchpoints, but the
aggregates need only two timeline scans. The forward scan computes each conversion's journey totals,
which determine its *rate*: the credit per session or per unit of phase strength. The backward scan
sums the rates of all later conversions for each session. Credit specific to the last session stays
on the conversion row, which stores that session's channel in ``touch``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    first,
    inline,
    lit,
    rint,
    stack,
    struct,
    substring,
    try_divide,
    when,
)

from touchcredit.functions import moments
from touchcredit.functions.measures import sum_columns, total
from touchcredit.functions.phases import EQUAL_WEIGHTS, PHASES, PhaseWeights
from touchcredit.operators.history import (
    EventHistory,
    union_events,
    when_session,
    place_conversions,
)
from touchcredit.operators.skew import SkewSlices
from touchcredit.operators.timeline import (
    RunningAggregate,
    Timeline,
    running_last,
    running_count,
    running_sum,
)

# Multiples of this value sum exactly in double precision, up to a total of 2^73.
_COARSE_UNIT = 2.0**20


def _last_touch() -> RunningAggregate:
    date = substring("position", 1, len("YYYY-MM-DD")).alias("date")
    return running_last(when_session(struct("channel_label", date)))


def _journey_totals() -> dict[str, RunningAggregate]:
    return {
        "session_count": running_count(col("is_session")),
        "holder_total": running_sum("holder"),
        "closer_total": running_sum("closer"),
    }


def _is_journey() -> Column:
    return ~col("is_session") & (col("session_count") > 0)


def _accumulate_rates(
    history: EventHistory,
    rates: dict[str, Column],
    touch: RunningAggregate | None = None,
) -> DataFrame:
    """Return all journey rows with running totals and the summed rates of later conversions."""
    rate_sums = {
        name: running_sum(when(_is_journey(), rate)) for name, rate in rates.items()
    }
    return (
        history.timeline()
        .keeping("is_session", "channel_label", "holder", "closer", "revenue")
        .forward(
            landmarks=~col("is_session"),
            touch=touch or _last_touch(),
            **_journey_totals(),
        )
        .backward(journeys=running_count(_is_journey()), **rate_sums)
        .rows.filter("journeys > 0 AND session_count > 0")
    )


def _phase_rates(weights: PhaseWeights) -> tuple[dict[str, Column], Column]:
    """Return the credit per unit of each phase and the last session's fallback closer credit."""
    holder_total = col("holder_total")
    closer_total = col("closer_total")
    phase_credit = weights.worth(holder_total)
    rates = {
        "initializer": phase_credit["initializer"],
        "holder": when(holder_total > 0, phase_credit["holder"] / holder_total),
        "closer": when(closer_total > 0, phase_credit["closer"] / closer_total),
    }
    return rates, when(closer_total == 0, phase_credit["closer"])


def _accumulate_phase_credit(
    history: EventHistory,
    amounts: dict[str, Column],
    weights: PhaseWeights,
    touch: RunningAggregate | None = None,
) -> DataFrame:
    """Return ``<phase>_<amount>`` credit columns to be summed by the fields of ``touch``.

    Each amount is a per-conversion value to attribute, such as 1 or the conversion's revenue.
    """
    is_session = col("is_session")
    rates, last_touch_credit = _phase_rates(weights)
    scaled_rates = {
        f"{phase}_{name}": rate * amount
        for phase, rate in rates.items()
        for name, amount in amounts.items()
    }
    is_first = (col("session_count") == 1).cast("int")
    units = {"initializer": is_first, "holder": col("holder"), "closer": col("closer")}

    def build_credit_column(phase: str, name: str) -> Column:
        credit = when(is_session, units[phase] * col(f"{phase}_{name}"))
        credit = (
            credit.otherwise(last_touch_credit * amounts[name])
            if phase == "closer"
            else credit
        )
        return credit.alias(f"{phase}_{name}")

    return _accumulate_rates(history, scaled_rates, touch).select(
        "touch.*",
        when_session("journeys").alias("touchpoints"),
        *[build_credit_column(phase, name) for phase in PHASES for name in amounts],
    )


def credit_by_phase(
    history: EventHistory, weights: PhaseWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Return each channel's touchpoint count and unrounded credit for each of the three phases."""
    measures = ["touchpoints", *[f"{phase}_ihc" for phase in PHASES]]
    contributions = _accumulate_phase_credit(history, {"ihc": lit(1.0)}, weights)
    return contributions.groupBy("channel_label").agg(
        *[total(name).alias(name) for name in measures]
    )


def credit_by_session(
    history: EventHistory, weights: PhaseWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Compute unrounded ``session_earnings`` without generating per-touchpoint credit rows."""
    amounts = {"ihc": lit(1.0), "ihc_revenue": col("revenue")}
    session = struct(
        moments.parse_session_sort_key("position")["session_id"].alias("session_id")
    )
    agg_exprs = [
        sum_columns(total(f"{phase}_{name}") for phase in PHASES).alias(name)
        for name in amounts
    ]
    contributions = _accumulate_phase_credit(
        history, amounts, weights, running_last(when_session(session))
    )
    return contributions.groupBy("session_id").agg(
        total("touchpoints").alias("credit_rows"), *agg_exprs
    )


def credit_by_day(
    history: EventHistory,
    long_journey_threshold: int,
    weights: PhaseWeights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Sum unrounded credit by channel and session date, with subtotals for long journeys."""
    amounts = {"ihc": lit(1.0), "ihc_revenue": col("revenue")}
    is_long = col("session_count") > long_journey_threshold
    amounts |= {
        f"long_{name}": when(is_long, amount) for name, amount in amounts.items()
    }
    agg_exprs = [
        sum_columns(total(f"{phase}_{name}") for phase in PHASES).alias(name)
        for name in amounts
    ]
    return (
        _accumulate_phase_credit(history, amounts, weights)
        .groupBy("channel_label", "date")
        .agg(*agg_exprs)
    )


def credit_by_rule(history: EventHistory, endpoint_share: float = 0.4) -> DataFrame:
    """Compute channel credit under the first-touch, last-touch, linear and position-based models.

    The position-based model assigns ``endpoint_share`` each to the first and last sessions and
    splits the remainder evenly among the middle sessions.
    """
    is_session = col("is_session")
    session_count = col("session_count")
    zero, one = lit(0.0), lit(1.0)
    linear_share = try_divide(one, session_count)
    middle_share = when(
        session_count > 2, (1 - 2 * endpoint_share) / (session_count - 2)
    ).otherwise(linear_share)
    endpoint_bonus = when(session_count > 2, endpoint_share - middle_share).otherwise(
        zero
    )
    # Each rule is (base share per session, first-session bonus, last-session bonus).
    rules = {
        "first_touch": (zero, one, zero),
        "last_touch": (zero, zero, one),
        "linear": (linear_share, zero, zero),
        "position": (middle_share, endpoint_bonus, endpoint_bonus),
    }
    rates = {}
    agg_exprs = {model: {} for model in rules}
    for model, (base_share, first_bonus, last_bonus) in rules.items():
        for name, amount in {"credit": one, "credited_revenue": col("revenue")}.items():
            base_col = f"{model}_{name}_each"
            first_col = f"{model}_{name}_first"
            rates |= {base_col: base_share * amount, first_col: first_bonus * amount}
            session_credit = col(base_col) + when(
                session_count == 1, col(first_col)
            ).otherwise(zero)
            agg_exprs[model][name] = total(
                when(is_session, session_credit).otherwise(last_bonus * amount)
            )
    return _aggregate_by_channel_and_variant(
        _accumulate_rates(history, rates), "model", agg_exprs
    )


def credit_by_lookback(
    history: EventHistory,
    lookback_days: Sequence[int],
    weights: PhaseWeights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Compute unrounded channel credit for each lookback period in ``lookback_days``.

    Each truncated journey is a window on the timeline. The backward scan adds its rates at the
    window end and subtracts them at the start. The end row also assigns any last-session credit to
    the preceding session, and the start row assigns the initializer share to the following session.
    """
    if len(set(lookback_days)) < len(lookback_days) or min(lookback_days) < 0:
        raise ValueError(
            f"lookbacks must be distinct and not negative, unlike {lookback_days}"
        )
    slices = history.session_slices | SkewSlices.plan(
        history.conversions,
        "user_id",
        lambda df: _window_boundaries(place_conversions(df), lookback_days),
    )
    windows = _build_lookback_windows(history, slices, lookback_days)
    boundary_expr = stack(lit(2), col("end_position"), lit(1), col("position"), lit(-1))
    window_cols = [
        "user_id",
        "days",
        "revenue",
        "holder_total",
        "closer_total",
        "last_touch",
    ]
    boundaries = windows.select(*window_cols, boundary_expr.alias("position", "sign"))

    amounts = {
        "ihc": (lit(1.0), _unsplit_rate),
        "ihc_revenue": (col("revenue"), _split_rate_by_magnitude),
    }
    running_aggs, agg_exprs = {}, {}
    for days in lookback_days:
        agg_exprs[days] = {"touchpoints": total(when_session(f"ihc_{days}_windows"))}
        for name, (amount, split_rate) in amounts.items():
            window_amount = when(col("days") == days, amount)
            window_aggs, credit = _window_credit_exprs(
                f"{name}_{days}", window_amount, weights, split_rate
            )
            running_aggs |= window_aggs
            agg_exprs[days][name] = total(credit)
    timeline = Timeline.of(
        union_events(history.visits, boundaries), slices, has_copies=True
    )
    touch = when(col("sign") == 1, col("last_touch")).otherwise(col("next_touch"))
    contributions = timeline.backward(
        next_touch=_last_touch(), **running_aggs
    ).rows.withColumn("touch", touch)
    return _aggregate_by_channel_and_variant(
        contributions, "lookback_days", agg_exprs
    ).filter("touchpoints > 0")


def _unsplit_rate(rate: Column) -> list[Column]:
    return [rate]


def _split_rate_by_magnitude(rate: Column) -> list[Column]:
    """Split a rate into coarse and residual parts to be summed separately.

    This preserves the precision of small rates when a very large rate is added and then subtracted.
    """
    coarse = rint(rate / _COARSE_UNIT) * _COARSE_UNIT
    return [coarse, rate - coarse]


def _window_credit_exprs(
    prefix: str,
    amount: Column,
    weights: PhaseWeights,
    split_rate: Callable[[Column], list[Column]],
) -> tuple[dict[str, RunningAggregate], Column]:
    """Build the running sums and per-row credit that attribute an amount over lookback windows."""
    sign = col("sign")
    window_count_col = f"{prefix}_windows"
    rates, last_touch_credit = _phase_rates(weights)
    boundary_credit = (
        when(sign == 1, last_touch_credit).otherwise(rates.pop("initializer")) * amount
    )
    parts = [
        (phase, f"{prefix}_{phase}_{index}", part)
        for phase, rate in rates.items()
        for index, part in enumerate(split_rate(rate * amount))
    ]
    running_aggs = {name: running_sum(sign * part) for _, name, part in parts}
    session_credit = sum_columns(col(phase) * col(name) for phase, name, _ in parts)
    # Adding and subtracting rates leaves floating-point error, so count open windows explicitly.
    running_aggs[window_count_col] = running_sum(when(amount != 0, sign))
    return running_aggs, when(~col("is_session"), boundary_credit).when(
        col(window_count_col) > 0, session_credit
    )


def _window_boundaries(orders: DataFrame, lookback_days: Sequence[int]) -> DataFrame:
    """Explode each conversion into an end row with null ``days`` and a start row per lookback."""
    start = moments.subtract_days("position", col("days"))
    start = moments.sort_key_before_sessions(start, concat_ws(":", "conv_id", "days"))
    boundaries = orders.withColumn("days", explode(lit([None, *lookback_days])))
    return boundaries.withColumn("position", coalesce(start, "position"))


def _build_lookback_windows(
    history: EventHistory, slices: SkewSlices, lookback_days: Sequence[int]
) -> DataFrame:
    """Return non-empty lookback windows with the change in running totals from start to end."""
    boundaries = _window_boundaries(history.orders, lookback_days)
    totals = _journey_totals()
    timeline = Timeline.of(
        union_events(history.visits, boundaries), slices, has_copies=True
    )
    boundary_cols = ["user_id", "conv_id", "days", "revenue", "position"]
    boundary_totals = timeline.read_off(
        ~col("is_session"), boundary_cols, touch=_last_touch(), **totals
    )
    conversion_state = when(col("days").isNull(), struct("position", "touch", *totals))
    end = first(conversion_state, ignorenulls=True).over(
        Window.partitionBy("user_id", "conv_id")
    )
    return (
        boundary_totals.withColumn("end", end)
        .select(
            *boundary_cols,
            concat_ws(":", "end.position", "days").alias("end_position"),
            col("end.touch").alias("last_touch"),
            *[(col("end")[name] - col(name)).alias(name) for name in totals],
        )
        .filter("session_count > 0")
    )


def _aggregate_by_channel_and_variant(
    contributions: DataFrame,
    variant_col: str,
    agg_exprs: dict[object, dict[str, Column]],
) -> DataFrame:
    """Aggregate all variants in one pass, then unpivot to one row per channel and variant."""
    variants = [
        struct(
            lit(variant).alias(variant_col),
            *[expr.alias(name) for name, expr in measures.items()],
        )
        for variant, measures in agg_exprs.items()
    ]
    aggregated = (
        contributions.groupBy("touch.channel_label")
        .agg(array(*variants).alias("variants"))
        .select("channel_label", inline("variants"))
    )
    return aggregated.select(
        variant_col, *[name for name in aggregated.columns if name != variant_col]
    )
