"""Customer journeys: which sessions led up to each conversion.

Journeys have two representations. *Touchpoints* have one row per conversion and session, with no
length limit. *Nested journeys* have one row per conversion with its sessions in a ``touches``
array. They are limited in length, and can be batched and scored without another shuffle.
"""

import datetime
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from touchcredit.functions.moments import parse_session_sort_key
from touchcredit.operators.history import EventHistory
from touchcredit.operators.skew import lookup
from touchcredit.operators.timeline import running_count
from touchcredit.schemas import DOUBLE, FLAGS, LONG, TEXT, TOUCHPOINTS, TableSpec

MAX_SESSIONS = 200

# Struct fields of a nested session. The first two determine the sort order within a journey.
_TOUCHPOINT_FIELDS = ("timestamp", "session_id", "channel_label", *FLAGS)

NESTED_JOURNEYS = TableSpec(
    "nested_journeys",
    {
        "conv_id": TEXT,
        "revenue": DOUBLE,
        "touches": ArrayType(
            StructType([TOUCHPOINTS.schema[name] for name in _TOUCHPOINT_FIELDS])
        ),
        "session_count": LONG,
    },
    key=("conv_id",),
)

DateBound = str | datetime.date | None


def filter_by_date_range(
    conversions: DataFrame, start_date: DateBound = None, end_date: DateBound = None
) -> DataFrame:
    """Filter conversions to an inclusive ``conv_date`` range, ignoring empty bounds.

    Sessions are never filtered, since a journey can start before the date range.
    """
    if start_date:
        conversions = conversions.filter(col("conv_date") >= _iso_date(start_date))
    if end_date:
        conversions = conversions.filter(col("conv_date") <= _iso_date(end_date))
    return conversions


def _iso_date(bound: str | datetime.date) -> str:
    date_str = str(bound)
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_str):
            return datetime.date.fromisoformat(date_str).isoformat()
    except ValueError:
        pass
    raise ValueError(f"{date_str!r} is not a date of the form YYYY-MM-DD")


def touchpoints(history: EventHistory, ordered: bool = False) -> DataFrame:
    """Return journeys of any length as touchpoints. ``conversion`` is 1 on the last session."""
    history.require_flags()
    sessions = history.session_timeline().with_next_position()
    is_last = coalesce(col("next_position") > col("order_position"), lit(True))
    df = (
        history.pair(history.orders, sessions)
        .withColumns(
            {"conversion_id": col("conv_id"), "conversion": is_last.cast("int")}
        )
        .select(*TOUCHPOINTS.columns)
    )
    return df.orderBy("conversion_id", "timestamp", "session_id") if ordered else df


def journey_sizes(history: EventHistory) -> DataFrame:
    """Return ``conv_id``, ``session_count`` and ``revenue`` for each conversion with a journey."""
    sizes = history.summarize().filter(col("session_count") > 0)
    return sizes.select("conv_id", "session_count", "revenue")


def nested_journeys(
    history: EventHistory, max_sessions: int = MAX_SESSIONS, mark_too_long: bool = False
) -> DataFrame:
    """Build nested journeys for conversions with at most ``max_sessions`` sessions.

    Only each user's first ``max_sessions`` sessions are needed, plus one to detect longer journeys,
    so a hot user's remaining sessions are dropped before the shuffle. With ``mark_too_long``,
    longer journeys are kept with null ``touches`` and ``session_count``.
    """
    history.require_flags()
    first_sessions = (
        history.of_buyers(_first_sessions(history, max_sessions + 1))
        .groupBy("user_id")
        .agg(sort_array(collect_set(struct(*_TOUCHPOINT_FIELDS))).alias("opening"))
    )
    orders = lookup(
        history.orders,
        first_sessions,
        "user_id",
        "inner",
        history.order_slices.hot_owners,
    )

    def is_in_journey(touchpoint: Column) -> Column:
        return coalesce(touchpoint["timestamp"] < col("position"), lit(False))

    is_within_limit = ~is_in_journey(get("opening", max_sessions))
    orders = orders.filter(is_in_journey(get("opening", 0)))
    if not mark_too_long:
        orders = orders.filter(is_within_limit)
    touches = when(is_within_limit, F.filter("opening", is_in_journey))
    journeys = orders.select("conv_id", "revenue", touches.alias("touches"))
    return journeys.withColumn("session_count", array_size("touches").cast("long"))


def _first_sessions(history: EventHistory, limit: int) -> DataFrame:
    """Return each likely buyer's first ``limit`` distinct sessions, including duplicate rows."""

    def limit_per_partition(sessions: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("timestamp", "session_id")
        return sessions.withColumn("rank", dense_rank().over(window)).filter(
            col("rank") <= limit
        )

    sessions, slices = history.likely_buyer_visits, history.session_slices
    # Spark pushes a rank limit below the shuffle only up to this threshold.
    threshold = int(
        sessions.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if slices.cuts and limit >= threshold:
        sessions = limit_per_partition(slices.assign(sessions), "user_id", "slice")
    return limit_per_partition(sessions, "user_id")


def truncate_long_journeys(
    history: EventHistory, max_sessions: int = MAX_SESSIONS
) -> DataFrame:
    """Return journeys over the limit, nested and truncated to the first and most recent sessions.

    ``session_count`` is the length before truncation to ``max_sessions``.
    """
    timeline = history.timeline()
    is_session = col("is_session")
    session_count = col("session_count")
    may_exceed_limit = (
        count("*").over(Window.partitionBy(*timeline.partition)) > max_sessions
    )
    events = timeline.read_off(
        timeline.slices.is_hot | may_exceed_limit,
        [
            "user_id",
            "position",
            "is_session",
            "conv_id",
            "revenue",
            "channel_label",
            *FLAGS,
        ],
        number=running_count(is_session),
    )
    sessions = events.filter(is_session).drop("conv_id", "revenue")
    long_journeys = (
        events.filter(~is_session)
        .select("user_id", "conv_id", "revenue", col("number").alias("session_count"))
        .filter(session_count > max_sessions)
    )
    latest_numbers = F.slice(
        sequence(session_count - max_sessions + 1, session_count), 2, max_sessions
    )
    sessions_to_keep = long_journeys.withColumn(
        "number", explode(array_prepend(latest_numbers, 1))
    )
    return (
        sessions_to_keep.join(sessions, ["user_id", "number"])
        .withColumns(parse_session_sort_key("position"))
        .groupBy("conv_id", "revenue", "session_count")
        .agg(sort_array(collect_list(struct(*_TOUCHPOINT_FIELDS))).alias("touches"))
    )


def touchpoint_records() -> Column:
    """Convert a nested journey's sessions to an array of touchpoints, in journey order."""

    def build_record(touchpoint: Column, index: Column) -> Column:
        fields = {name: touchpoint[name] for name in _TOUCHPOINT_FIELDS} | {
            "conversion_id": col("conv_id"),
            "conversion": (index == array_size("touches") - 1).cast("int"),
            "revenue": col("revenue"),
        }
        return struct(*[fields[name].alias(name) for name in TOUCHPOINTS.columns])

    return transform("touches", build_record)
