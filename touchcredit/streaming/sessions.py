"""Streaming jobs that maintain the session table, spend per channel and open user journeys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from touchcredit.functions.measures import totals
from touchcredit.functions.moments import parse_timestamp
from touchcredit.functions.text import strip
from touchcredit.operators.history import union_events, place_sessions
from touchcredit.operators.journeys import MAX_SESSIONS
from touchcredit.operators.revisions import (
    REVISED_SESSIONS,
    parse_feed,
    split_feed_lines,
)
from touchcredit.plans.ingest import REJECTED_LINES
from touchcredit.schemas import DOUBLE, LONG, TEXT, TableSpec
from touchcredit.streaming.arrivals import (
    arrival_range,
    deduplicate_stream,
    is_first_arrival,
    with_arrival_time,
)
from touchcredit.streaming.job import StreamJob

CHANNEL_SPEND = TableSpec(
    "channel_spend",
    {
        "channel_label": TEXT,
        "date": TEXT,
        "sessions": LONG,
        "billed_sessions": LONG,
        "cost": DOUBLE,
    },
    key=("channel_label", "date"),
)

_TOUCHPOINT_SCHEMA = StructType().add("position", TEXT).add("channel_label", TEXT)
OPEN_JOURNEYS = TableSpec(
    "open_journeys",
    {
        "user_id": TEXT,
        "sessions": LONG,
        "first": _TOUCHPOINT_SCHEMA,
        "last": _TOUCHPOINT_SCHEMA,
    },
    key=("user_id",),
)


class SessionUpsert(StreamJob):
    """Upserts sessions from the raw tracker feed, keeping the latest record for each session."""

    def __init__(self, feed_df: DataFrame, sessions: DataFrame, output_dir: str):
        super().__init__(feed_df, output_dir)
        self.rejected = self.table(REJECTED_LINES)
        self.sessions = self.table(REVISED_SESSIONS.spec, REVISED_SESSIONS.newest)
        if not self.sessions.exists():
            self.sessions.create(REVISED_SESSIONS.unrevised(sessions))

    def write(self, rows: DataFrame, tag: str) -> None:
        accepted_df, rejected_df = split_feed_lines(self.settle(parse_feed(rows)))
        self.rejected.append(rejected_df, tag=tag)
        self.sessions.upsert(accepted_df, tag=tag)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("received_at")


class ChannelSpend(StreamJob):
    """Maintains session counts and spend per channel and day.

    Costs may arrive before or after their sessions, so state holds one small row per session ID.
    A session is counted on first arrival, and its cost is added once both records have arrived.
    """

    output_mode = "update"

    def __init__(self, sessions: DataFrame, costs_df: DataFrame, output_dir: str):
        is_new_session = is_first_arrival("session_arrived")
        is_new_cost = is_first_arrival("cost_arrived")
        is_newly_billed = (
            is_new_session.isNotNull()
            & is_new_cost.isNotNull()
            & (is_new_session | is_new_cost)
        )
        increments_df = (
            with_arrival_time(
                union_events(
                    sessions.select("session_id", "channel_name", "event_date"),
                    costs_df,
                )
            )
            .groupBy("session_id")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("channel_name", "event_date", "cost")
                ],
                arrival_range(col("is_session")).alias("session_arrived"),
                arrival_range(col("cost").isNotNull()).alias("cost_arrived"),
            )
            .filter(is_new_session | is_newly_billed)
            .select(
                strip("channel_name").alias("channel_label"),
                col("event_date").alias("date"),
                is_new_session.cast("long").alias("sessions"),
                is_newly_billed.cast("long").alias("billed_sessions"),
                when(is_newly_billed, col("cost")).alias("cost"),
            )
        )
        super().__init__(increments_df, output_dir)
        self.spend = self.table(CHANNEL_SPEND, self._summed)

    def write(self, rows: DataFrame, tag: str) -> None:
        self.spend.upsert(rows, tag=tag)

    def result(self) -> DataFrame:
        return self.spend.read()

    @staticmethod
    def _summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*CHANNEL_SPEND.key).agg(
            *totals("sessions", "billed_sessions", "cost")
        )


class OpenJourneys(StreamJob):
    """Tracks each user's sessions so far and flags journeys that would exceed ``max_sessions``."""

    output_mode = "update"

    def __init__(
        self, sessions: DataFrame, output_dir: str, max_sessions: int = MAX_SESSIONS
    ):
        touchpoint = struct(*_TOUCHPOINT_SCHEMA.names)
        deduplicated_df = deduplicate_stream(
            place_sessions(sessions).select("user_id", *_TOUCHPOINT_SCHEMA.names)
        )
        increments_df = deduplicated_df.withColumns(
            {"sessions": lit(1), "first": touchpoint, "last": touchpoint}
        )
        super().__init__(increments_df, output_dir)
        self.max_sessions = max_sessions
        self.users = self.table(OPEN_JOURNEYS, self._per_user)

    def write(self, rows: DataFrame, tag: str) -> None:
        self.users.upsert(rows, tag=tag)

    def result(self) -> DataFrame:
        columns = [col("user_id"), col("sessions")]
        for boundary in ("first", "last"):
            columns.append(
                parse_timestamp(f"{boundary}.position").alias(f"{boundary}_at")
            )
            columns.append(col(f"{boundary}.channel_label").alias(f"{boundary}_label"))
        over_limit = (col("sessions") > self.max_sessions).alias("over_limit")
        return self.users.read().select(*columns, over_limit)

    @staticmethod
    def _per_user(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id").agg(
            *totals("sessions"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
