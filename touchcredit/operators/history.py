"""Combine sessions and conversions into a chronological event history per user.

A conversion's *journey* contains all of the user's sessions at or before the conversion, with no
lookback limit. A session can belong to several journeys. Each journey is a prefix of the user's
timeline, so most metrics can use running aggregates instead of a row per conversion-session pair.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    rand,
    sequence,
    when,
)

from touchcredit.functions import moments
from touchcredit.functions.evaluation import evaluate_once
from touchcredit.functions.phases import phase_strength
from touchcredit.functions.text import strip
from touchcredit.operators.key_filter import BloomFilter
from touchcredit.operators.skew import (
    MAX_SLICES,
    SkewSlices,
    get_sample_fraction,
    can_prefilter,
    join_dimensions,
    get_min_slice_rows,
    prefilter_by_keys,
)
from touchcredit.operators.timeline import RunningAggregate, Timeline, running_count
from touchcredit.schemas import FLAGS
from touchcredit.sources.inputs import Inputs
from touchcredit.sources.workspace import materialize, create_small_dataframe

_HAS_NULL_FLAG = " OR ".join(f"{flag} IS NULL" for flag in FLAGS)

# Target ratio of conversions to sessions in a pair join task, which processes one session slice.
_ORDERS_PER_SESSION = 0.04


def is_valid_session() -> Column:
    """Check that a session has the user id and valid timestamp required to be in a journey."""
    return col("user_id").isNotNull() & moments.is_valid_timestamp(
        "event_date", "event_time"
    )


def is_valid_conversion() -> Column:
    """Check that a conversion has the user id and valid timestamp required to have a journey."""
    return col("user_id").isNotNull() & moments.is_valid_timestamp(
        "conv_date", "conv_time"
    )


def place_sessions(sessions: DataFrame) -> DataFrame:
    """Return valid sessions with ``timestamp``, ``position``, ``channel_label`` and strengths."""
    timestamp = when(
        is_valid_session(), moments.concat_date_time("event_date", "event_time")
    )
    sessions = sessions.withColumn("timestamp", evaluate_once(timestamp))
    impression = col("impression_interaction")
    return sessions.filter(col("timestamp").isNotNull()).withColumns(
        {
            "position": moments.session_sort_key("timestamp", "session_id"),
            "channel_label": strip("channel_name"),
            "holder": phase_strength(col("holder_engagement"), impression),
            "closer": phase_strength(col("closer_engagement"), impression),
        }
    )


def place_conversions(conversions: DataFrame) -> DataFrame:
    """Return valid conversions with a ``position`` that sorts after sessions in the same second."""
    timestamp = moments.concat_date_time("conv_date", "conv_time")
    position = moments.sort_key_after_sessions(timestamp, "conv_id")
    return conversions.filter(is_valid_conversion()).withColumn("position", position)


def when_session(value: Column | str) -> Column:
    """Return ``value`` for session rows and null for all other timeline rows."""
    return when(col("is_session"), col(value) if isinstance(value, str) else value)


def union_events(sessions: DataFrame, other_events: DataFrame) -> DataFrame:
    """Union sessions with other events, adding an ``is_session`` flag."""
    return sessions.withColumn("is_session", lit(True)).unionByName(
        other_events.withColumn("is_session", lit(False)), allowMissingColumns=True
    )


class EventHistory:
    """Sessions and conversions used to build journeys. Duplicate rows are counted once.

    Both inputs are counted and sampled to detect skewed users, so pass stored or materialized
    tables rather than expensive query plans. Set ``everyone`` to include users who never converted.
    """

    def __init__(
        self, sessions: DataFrame, conversions: DataFrame, everyone: bool = False
    ):
        self.sessions = sessions
        self.conversions = conversions
        self.everyone = everyone

    @classmethod
    def of(cls, inputs: Inputs, everyone: bool = False) -> EventHistory:
        return cls(inputs.sessions, inputs.conversions, everyone)

    @cached_property
    def session_slices(self) -> SkewSlices:
        fraction = get_sample_fraction(self.sessions.sparkSession)
        sample = self._glance.filter("picked")
        row_count = round(self._counts.picked_sessions / fraction)
        return SkewSlices.plan(sample, "user_id", place_sessions, row_count, fraction)

    @cached_property
    def order_slices(self) -> SkewSlices:
        return SkewSlices.plan(
            self.conversions, "user_id", place_conversions, self._counts.conversions
        )

    @cached_property
    def order_lanes(self) -> dict[str, int]:
        """Salt bucket counts for the users with the most session-conversion pairs."""
        spark = self.sessions.sparkSession
        estimated_sessions = (F.count("*") / get_sample_fraction(spark)).alias(
            "sessions"
        )
        session_counts = (
            self._glance.filter("picked").groupBy("user_id").agg(estimated_sessions)
        )
        order_counts = self.orders.groupBy("user_id").agg(F.count("*").alias("orders"))
        pairs_per_task = _ORDERS_PER_SESSION * get_min_slice_rows(spark) ** 2
        estimated_tasks = (col("sessions") * col("orders") / pairs_per_task).alias(
            "tasks"
        )
        workloads = order_counts.join(session_counts, "user_id").select(
            "user_id", "orders", estimated_tasks
        )
        skewed_users = workloads.filter("tasks > 1")
        boundaries = self.session_slices.cuts
        salt_counts = {
            user: min(
                order_count, math.ceil(task_count / (len(boundaries.get(user, ())) + 1))
            )
            for user, order_count, task_count in skewed_users.orderBy(
                desc("tasks")
            ).take(MAX_SLICES)
        }
        return {user: count for user, count in salt_counts.items() if count > 1}

    @cached_property
    def visits(self) -> DataFrame:
        """Valid sessions with sort keys. Duplicates may remain, but too few to overload a task."""
        sessions = self.sessions
        if not self.everyone:
            sessions = prefilter_by_keys(
                sessions, self.conversions, "user_id", self._counts.conversions
            )
        if self.session_slices.has_hot_copies:
            sessions = sessions.distinct()
        return place_sessions(sessions)

    @cached_property
    def orders(self) -> DataFrame:
        """Valid, deduplicated conversions with sort keys."""
        return place_conversions(self.conversions.distinct())

    @cached_property
    def likely_buyer_visits(self) -> DataFrame:
        """``visits`` filtered to converting users at any scale, with a few false positives."""
        if self._visits_are_narrowed:
            return self.visits
        return BloomFilter.of(self.conversions, "user_id").candidates(self.visits)

    def of_buyers(self, visits: DataFrame) -> DataFrame:
        """Drop sessions of users who never converted, unless ``visits`` was already prefiltered.

        This is cheap when the input is already sorted by user and no longer skewed.
        """
        if self._visits_are_narrowed:
            return visits
        # Use an inner join because the optimizer would push a semi-join below the skew handling.
        return visits.join(self.conversions.select("user_id").distinct(), "user_id")

    def timeline(self) -> Timeline:
        """Build a per-user timeline of sessions and conversions."""
        has_duplicate_skew = self.order_slices.has_hot_copies
        orders = (
            self.orders if has_duplicate_skew else place_conversions(self.conversions)
        )
        slices = self.session_slices | self.order_slices
        return Timeline.of(union_events(self.visits, orders), slices, has_copies=True)

    def session_timeline(self) -> Timeline:
        """Build a per-user timeline of sessions only."""
        return Timeline.of(self.visits, self.session_slices, has_copies=True)

    def summarize(
        self, timeline: Timeline | None = None, **running_aggs: RunningAggregate
    ) -> DataFrame:
        """Return each conversion with its ``session_count`` (possibly 0) and running aggregates.

        Pass this history's ``timeline`` if the aggregates depend on columns that were added to it.
        """
        is_session = col("is_session")
        return (timeline or self.timeline()).read_off(
            ~is_session,
            self.orders.columns,
            session_count=running_count(is_session),
            **running_aggs,
        )

    def pair(self, orders: DataFrame, sessions: Timeline | None = None) -> DataFrame:
        """Join each conversion to the sessions in its journey, producing one row per touchpoint.

        ``sessions`` may be a ``session_timeline`` with running aggregates. The conversion's
        position is renamed to ``order_position``. For skewed users, the join is partitioned by
        session slice and conversion salt (``lane``).
        """
        sessions = (sessions or self.session_timeline()).distinct()
        visits, join_keys = (
            sessions.rows.withColumns(moments.parse_session_sort_key("position")),
            sessions.partition,
        )
        orders = orders.withColumnRenamed("position", "order_position")
        if self.session_slices.cuts:
            orders = self.session_slices.assign(orders, position="order_position")
            orders = orders.withColumn("slice", explode(sequence(lit(0), "slice")))
        if self.order_lanes:
            schema = "user_id string, lanes int"
            salt_counts = broadcast(
                create_small_dataframe(
                    orders.sparkSession, self.order_lanes.items(), schema
                )
            )
            num_salts = coalesce("lanes", lit(1))
            order_salt = pmod(F.hash("conv_id"), num_salts)
            all_salts = sequence(lit(0), num_salts - 1)
            orders, visits = (
                df.join(salt_counts, "user_id", "left")
                .withColumn("lane", salt)
                .drop("lanes")
                for df, salt in ((orders, order_salt), (visits, explode(all_salts)))
            )
            join_keys = [*join_keys, "lane"]
        return visits.join(orders, join_keys).filter(
            col("position") < col("order_position")
        )

    def match(
        self, pairs: DataFrame, orders: DataFrame, source: DataFrame
    ) -> DataFrame:
        """Join (``conv_id``, ``session_id``) pairs to both tables and keep the valid touchpoints.

        ``source`` is the stored table the pairs derive from. It is sampled to detect hot keys.
        """
        orders = orders.withColumnsRenamed(
            {"user_id": "buyer", "position": "order_position"}
        )
        visits = self.visits.dropDuplicates(["session_id"])
        pairs = join_dimensions(
            pairs, {"conv_id": orders, "session_id": visits}, source
        )
        # A plain equality would become a second join key and force another shuffle of the sessions.
        cutoff_position = when(col("user_id") == col("buyer"), col("order_position"))
        return pairs.filter(col("position") < cutoff_position)

    def require_flags(self) -> None:
        """Raise ``ValueError`` if any session in a journey has a null engagement flag."""
        if self._counts.sessions_lacking_flags and (
            example := self.users_lacking_flags().first()
        ):
            raise ValueError(
                f"a journey of user {example.user_id} has a session with a null flag"
            )

    def users_lacking_flags(self) -> DataFrame:
        """Return each ``user_id`` whose journeys include a session with a null engagement flag."""
        last_order = F.max(when(~col("is_session"), col("position")))
        return (
            union_events(
                place_sessions(self._glance.filter(_HAS_NULL_FLAG)), self.orders
            )
            .filter(lit(self._counts.sessions_lacking_flags > 0))
            .groupBy("user_id")
            .agg((F.min(when_session("position")) < last_order).alias("is_in_journey"))
            .filter("is_in_journey")
            .select("user_id")
        )

    @property
    def _visits_are_narrowed(self) -> bool:
        spark = self.sessions.sparkSession
        return can_prefilter(spark, self._counts.conversions) and not self.everyone

    @cached_property
    def _glance(self) -> DataFrame:
        """A session sample plus all null-flag sessions, materialized in one scan for planning."""
        is_sampled = rand(1) < get_sample_fraction(self.sessions.sparkSession)
        tagged_sessions = self.sessions.withColumn("picked", is_sampled)
        return materialize(tagged_sessions.filter(f"picked OR {_HAS_NULL_FLAG}"))

    @cached_property
    def _counts(self) -> Row:
        sessions = self._glance.select(
            "picked", expr(_HAS_NULL_FLAG).alias("lacks_flag")
        )
        return (
            union_events(sessions, self.conversions.select())
            .agg(
                count_if("picked").alias("picked_sessions"),
                count_if(~col("is_session")).alias("conversions"),
                count_if("lacks_flag").alias("sessions_lacking_flags"),
            )
            .first()
        )
