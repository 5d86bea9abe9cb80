"""Conversion path analysis: channel sequences, transitions and co-occurrence."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from touchcredit.functions.measures import safe_divide, total, totals
from touchcredit.functions.moments import to_epoch_seconds, parse_session_sort_key
from touchcredit.operators.history import EventHistory, union_events, when_session
from touchcredit.operators.skew import lookup
from touchcredit.operators.timeline import (
    Timeline,
    running_first,
    running_last,
    running_count,
    running_sum,
)
from touchcredit.sources.workspace import materialize, create_small_dataframe

START = "start"
CONVERSION = "conversion"
LOST = "lost"
CHANNEL_STATE = "channel:"

_BROADCAST_LABELS = 10_000


def top_paths(journeys: DataFrame, count: int = 100) -> DataFrame:
    """Rank the most common channel paths in nested journeys, collapsing consecutive repeats."""
    labels = transform("touches.channel_label", lambda label: coalesce(label, lit("")))

    def is_new_step(label: Column, index: Column) -> Column:
        return ~label.eqNullSafe(get("labels", index - 1))

    path = array_join(F.filter("labels", is_new_step), " > ")
    top_path_stats = (
        journeys.withColumn("labels", labels)
        .groupBy(path.alias("path"))
        .agg(
            F.count("*").alias("conversions"),
            *totals("revenue"),
            avg("session_count").alias("mean_sessions"),
        )
        .orderBy(desc("conversions"), "path")
        .limit(count)
    )
    ranking = sort_array(
        collect_list(struct(-col("conversions"), *top_path_stats.columns))
    )
    return (
        top_path_stats.agg(ranking.alias("ranking"))
        .select(posexplode("ranking").alias("place", "leader"))
        .select("leader.*", (col("place") + 1).alias("path_rank"))
        .select("path", "path_rank", "conversions", "revenue", "mean_sessions")
    )


def transitions(history: EventHistory) -> DataFrame:
    """Compute channel transition counts and probabilities up to a user's first order or drop-off.

    The history must include users who never converted. Drop-offs are not observed directly: they
    are a channel's incoming minus outgoing transitions, which avoids a second, backward scan.
    """
    is_session = col("is_session")
    state = concat(lit(CHANNEL_STATE), coalesce("channel_label", lit("")))
    transition_counts = (
        history.timeline()
        .forward(
            previous=running_last(when_session(state)).before_this_row(),
            earlier_orders=running_count(~is_session).before_this_row(),
        )
        .rows.filter("earlier_orders = 0 AND (is_session OR previous IS NOT NULL)")
        .groupBy(
            coalesce("previous", lit(START)).alias("source"),
            when(is_session, state).otherwise(CONVERSION).alias("target"),
        )
        .count()
    )
    source = col("source")
    target = col("target")
    count = col("count")
    lost = lit(LOST)
    flows = stack(
        lit(3), source, target, count, target, lost, count, source, lost, -count
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_state"))
    return (
        transition_counts.select(flows.alias("from_state", "to_state", "transitions"))
        .filter(col("from_state").startswith(CHANNEL_STATE) | (col("to_state") != LOST))
        .groupBy("from_state", "to_state")
        .agg(*totals("transitions"))
        .filter("transitions > 0")
        .withColumn("probability", col("transitions") / total_outgoing)
    )


def _first_channel_positions(history: EventHistory) -> DataFrame:
    """Return the ``position`` of each user's first session in each channel.

    A journey contains a channel if and only if it includes that position.
    """
    return history.visits.groupBy("user_id", "channel_label").agg(
        F.min("position").alias("position")
    )


def count_assists(history: EventHistory) -> DataFrame:
    """Count the journeys where each channel was the last touch or an earlier, assisting touch."""
    last_touch = running_last(when_session(struct("position", "channel_label")))
    last_touches = (
        history.summarize(last_touch=last_touch)
        .filter("session_count > 0")
        .groupBy("user_id", "last_touch.position", "last_touch.channel_label")
        .agg(F.count("*").alias("closed"), F.sum("revenue").alias("closed_revenue"))
    )
    # A channel's first touch only assists journeys ending later, so sort it just after its session.
    first_touches = _first_channel_positions(history).withColumn(
        "position", concat("position", lit("\0"))
    )
    timeline = Timeline.planned(
        materialize(union_events(first_touches, last_touches)), "user_id"
    )
    return (
        timeline.backward(
            later=running_sum("closed"), later_revenue=running_sum("closed_revenue")
        )
        .rows.groupBy("channel_label")
        .agg(
            total("closed").alias("closed"),
            total(when_session("later")).alias("assisted"),
            total("closed_revenue").alias("closed_revenue"),
            total(when_session("later_revenue")).alias("assisted_revenue"),
        )
        .filter("closed + assisted > 0")
        .withColumn("assist_ratio", safe_divide("assisted", "closed"))
    )


def find_frequent_channel_sets(
    history: EventHistory, min_support: float = 0.02, min_journeys: int = 10
) -> DataFrame:
    """Find sets of channels that frequently co-occur in journeys of any length.

    Infrequent channels are pruned first, which keeps the array small even for a shared user ID
    with millions of junk channel names. Raises ``ValueError`` if the result is clearly too large
    to enumerate.
    """
    events = materialize(
        union_events(
            _first_channel_positions(history),
            history.orders.select("user_id", "position"),
        )
    )
    timeline = Timeline.planned(events, "user_id")
    first_touches = timeline.backward(journeys=running_count(~col("is_session"))).rows
    first_touches = materialize(first_touches.filter("is_session AND journeys > 0"))
    journeys_per_user = first_touches.groupBy("user_id").agg(
        F.max("journeys").alias("journeys")
    )
    (journey_count,) = journeys_per_user.agg(total("journeys")).first()
    min_count = max(
        min_journeys, math.ceil(Fraction(str(min_support)) * journey_count), 1
    )
    if min_count > journey_count:
        schema = "channels array<string>, journeys long, support double"
        return create_small_dataframe(events.sparkSession, [], schema)

    orders = events.filter(~col("is_session"))
    hot_users = timeline.slices.hot_owners
    baskets = lookup(
        orders,
        _frequent_channel_positions(first_touches, min_count),
        "user_id",
        "inner",
        hot_users,
    )
    prior_touches = F.filter(
        "debuts", lambda touchpoint: touchpoint["position"] < col("position")
    )
    itemsets = _mine_frequent_itemsets(
        baskets.select(sort_array(prior_touches["channel_label"]).alias("items")),
        min_count,
    )
    return itemsets.withColumn("support", col("journeys") / journey_count)


def _frequent_channel_positions(first_touches: DataFrame, min_count: int) -> DataFrame:
    """Collect each user's first touches for channels found in at least ``min_count`` journeys."""
    frequent_channels = first_touches.groupBy("channel_label").agg(*totals("journeys"))
    frequent_channels = materialize(
        frequent_channels.filter(col("journeys") >= min_count)
    )
    if frequent_channels.count() <= _BROADCAST_LABELS:
        frequent_channels = broadcast(frequent_channels)
    return (
        first_touches.join(frequent_channels, "channel_label", "left_semi")
        .groupBy("user_id")
        .agg(collect_list(struct("position", "channel_label")).alias("debuts"))
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Run FP-Growth to find the sets of ``items`` that occur in at least ``min_count`` baskets."""
    baskets = materialize(baskets)
    # Subtract 0.5 so the threshold stays exact when Spark rounds the support back up to a count.
    model = FPGrowth(
        minSupport=min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    ).fit(baskets)
    return model.freqItemsets.select(
        sort_array("items").alias("channels"), col("freq").alias("journeys")
    )


def summarize_journeys(history: EventHistory) -> DataFrame:
    """Return each order's journey length, first-touch channel and duration in seconds."""
    first_touch = running_first(when_session(struct("position", "channel_label")))
    duration_seconds = to_epoch_seconds("position") - to_epoch_seconds(
        "first_touch.position"
    )
    return history.summarize(first_touch=first_touch).select(
        "conv_id",
        "user_id",
        "session_count",
        col("first_touch.channel_label").alias("first_label"),
        duration_seconds.alias("seconds"),
    )


def time_to_convert(
    history: EventHistory,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of journey duration and length per first-touch channel.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        summarize_journeys(history)
        .filter("session_count > 0")
        .groupBy("first_label")
        .agg(
            F.count("*").alias("journeys"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("seconds", quantiles, accuracy).alias("seconds"),
            percentile_approx("session_count", quantiles, accuracy).alias("sessions"),
        )
        .select(
            "first_label",
            "journeys",
            inline(arrays_zip("percentile", "seconds", "sessions")),
        )
        .select("first_label", "percentile", "journeys", "seconds", "sessions")
    )


def exclusive_journeys(history: EventHistory) -> DataFrame:
    """Build non-overlapping journeys by assigning each session only to the user's next order."""
    is_order = ~col("is_session")
    session_number = col("number")
    return (
        history.timeline()
        .keeping("is_session", "conv_id")
        .forward(landmarks=is_order, number=running_count(~is_order))
        .forward(used_up=running_last(when(is_order, session_number)))
        .backward(order=running_last(when(is_order, struct("conv_id", "number"))))
        .rows.filter(~is_order & col("order").isNotNull())
        .fillna(0, "used_up")
        .select(
            parse_session_sort_key("position")["session_id"].alias("session_id"),
            "order.conv_id",
            (session_number - col("used_up")).alias("touch_number"),
            (col("order.number") - col("used_up")).alias("session_count"),
        )
    )
