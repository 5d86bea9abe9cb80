"""Streaming conversion attribution."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchcredit.operators.credits import built_in_credits
from touchcredit.operators.skew import find_hot_keys, semi_join
from touchcredit.schemas import CREDITS, DOUBLE, SESSIONS, TEXT
from touchcredit.sources.inputs import Inputs
from touchcredit.streaming.arrivals import deduplicate_stream
from touchcredit.streaming.job import StreamJob

LABELLED_CREDITS = CREDITS.extended(channel_label=TEXT, ihc_revenue=DOUBLE)


class ConversionAttribution(StreamJob):
    """Attributes each conversion once, using the sessions stored at the time it arrives.

    Sessions are read from a table because journeys have an unbounded lookback, so a stream-stream
    join would have to keep every session in state. Each micro-batch scans the table once,
    filtering to the users who converted in that batch.
    """

    output_mode = "update"

    def __init__(self, conversions: DataFrame, inputs: Inputs, output_dir: str):
        super().__init__(deduplicate_stream(conversions), output_dir)
        self.stored = inputs
        self.credits = self.table(LABELLED_CREDITS)

    def write(self, rows: DataFrame, tag: str) -> None:
        conversions_df = self.settle(rows)
        sessions_df = semi_join(
            self.stored.read(SESSIONS), conversions_df, "user_id", self._hot_users
        )
        credits_df = built_in_credits(self.settle(sessions_df), conversions_df)
        attributed_revenue = col("ihc") * col("revenue")
        # The stream is deduplicated, so an append is enough and no upsert is needed.
        self.credits.append(
            credits_df.withColumn("ihc_revenue", attributed_revenue), tag=tag
        )

    def result(self) -> DataFrame:
        return self.credits.read()

    @cached_property
    def _hot_users(self) -> list:
        """Skewed user IDs, cached across micro-batches because they only affect partitioning."""
        return find_hot_keys(self.stored.read(SESSIONS), "user_id")
