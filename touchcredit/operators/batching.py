"""Bin packing of whole journeys into batches within a scoring service's request limits.

The packing algorithms are sequential, longest journey first. Since journeys of equal length are
interchangeable, the layout can be computed from a histogram of at most ``max_sessions`` lengths.
Each journey's batch ID is then derived from its rank among journeys of the same length.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    from_json,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from touchcredit.functions.measures import total
from touchcredit.operators.journeys import MAX_SESSIONS, touchpoint_records
from touchcredit.operators.skew import get_shuffle_partitions
from touchcredit.operators.timeline import Timeline, running_count
from touchcredit.schemas import TOUCHPOINTS
from touchcredit.sources.workspace import materialize, create_small_dataframe

log = logging.getLogger(__name__)

# About 2 MB and 100 MB of requests at the default limits.
MIN_BATCHES_PER_FILE = 50
MAX_BATCHES_PER_FILE = 2_000
_FILES_PER_TASK = 4


@dataclass(frozen=True)
class BatchLimits:
    """Maximum number of sessions and conversions per request."""

    max_sessions: int = MAX_SESSIONS
    max_conversions: int = 100

    def __post_init__(self) -> None:
        if min(self.max_sessions, self.max_conversions) < 1:
            raise ValueError(
                "a request must have room for at least one session and conversion"
            )

    def room(self, length: int, sessions: int = 0, conversions: int = 0) -> int:
        """Return how many more journeys of ``length`` fit in a batch with the given counts."""
        return min(
            (self.max_sessions - sessions) // length, self.max_conversions - conversions
        )


DEFAULT_LIMITS = BatchLimits()


class BatchRange(NamedTuple):
    """Consecutive equal-length journeys, assigned to consecutive batches, ``per_batch`` to each."""

    length: int
    first_rank: int
    journeys: int
    first_batch: int
    per_batch: int

    @property
    def last_batch(self) -> int:
        return self.first_batch + (self.journeys - 1) // self.per_batch


PackingStrategy = Callable[[Mapping[int, int], BatchLimits], list[BatchRange]]


def next_fit(histogram: Mapping[int, int], limits: BatchLimits) -> list[BatchRange]:
    """Pack by next-fit decreasing: use the current batch if the journey fits, else start a new one."""
    layout = []
    batch_id = 1
    sessions = 0
    conversions = 0
    for length, count in sorted(histogram.items(), reverse=True):
        fit_count = min(count, limits.room(length, sessions, conversions))
        if fit_count:
            layout.append(BatchRange(length, 0, fit_count, batch_id, fit_count))
            sessions = sessions + fit_count * length
            conversions = conversions + fit_count
        if fit_count < count:
            overflow = BatchRange(
                length, fit_count, count - fit_count, batch_id + 1, limits.room(length)
            )
            layout.append(overflow)
            batch_id = overflow.last_batch
            conversions = (overflow.journeys - 1) % overflow.per_batch + 1
            sessions = conversions * length
    return layout


def first_fit(histogram: Mapping[int, int], limits: BatchLimits) -> list[BatchRange]:
    """Pack by first-fit decreasing: use the earliest batch with capacity, yielding fewer batches.

    This is equivalent to filling each batch in turn with the longest journeys that fit. The
    resulting pattern repeats until too few journeys of one of its lengths remain.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    layout, batch_id = [], 1
    while remaining := {length: count for length, count in remaining.items() if count}:
        pattern, sessions, conversions = {}, 0, 0
        for length, count in remaining.items():
            if fit_count := min(count, limits.room(length, sessions, conversions)):
                pattern[length] = fit_count
                sessions = sessions + fit_count * length
                conversions = conversions + fit_count
        repeats = min(
            remaining[length] // fit_count for length, fit_count in pattern.items()
        )
        for length, fit_count in pattern.items():
            first_rank = histogram[length] - remaining[length]
            layout.append(
                BatchRange(length, first_rank, fit_count * repeats, batch_id, fit_count)
            )
            remaining[length] -= fit_count * repeats
        batch_id += repeats
    return layout


def batch_count(layout: Sequence[BatchRange]) -> int:
    return max((batch_range.last_batch for batch_range in layout), default=0)


class LengthHistogram:
    """Journey, session and revenue totals per length, with one overflow bucket above the limit."""

    def __init__(self, journeys: DataFrame, max_length: int):
        length = least("session_count", lit(max_length + 1))
        self._rows = (
            journeys.groupBy(length.alias("length"))
            .agg(
                F.count("*").alias("journeys"),
                total("session_count").alias("sessions"),
                total("revenue").alias("revenue"),
            )
            .collect()
        )

    def up_to(self, max_length: int, measure: str = "journeys") -> dict[int, int]:
        """Return the measure for each length up to and including ``max_length``."""
        return {
            row.length: row[measure] for row in self._rows if row.length <= max_length
        }

    def beyond(self, max_length: int, measure: str = "journeys") -> int | float:
        """Sum the measure over all lengths greater than ``max_length``."""
        return sum(row[measure] for row in self._rows if row.length > max_length)


class BatchPlan:
    """Assignment of journeys to batches, numbered consecutively from 1.

    Accepts any DataFrame with ``conv_id``, ``session_count`` and ``revenue``, and materializes it.
    Journeys over the session limit or with a null length are excluded and counted in ``too_long``.
    """

    def __init__(
        self,
        journeys: DataFrame,
        limits: BatchLimits = DEFAULT_LIMITS,
        strategy: PackingStrategy = next_fit,
    ):
        journeys = materialize(journeys)
        histogram = LengthHistogram(journeys, limits.max_sessions)
        self._packed = journeys.filter(col("session_count") <= limits.max_sessions)
        self._layout = strategy(histogram.up_to(limits.max_sessions), limits)
        self.too_long = histogram.beyond(limits.max_sessions)
        self.batch_count = batch_count(self._layout)
        if self.too_long:
            log.warning(
                "left out %d journeys over %d sessions",
                self.too_long,
                limits.max_sessions,
            )

    @cached_property
    def journeys(self) -> DataFrame:
        """The packed journeys with their ``batch_id``. Ties in length are broken by ``conv_id``."""
        df = self._packed.withColumn("position", col("conv_id"))
        row_count = sum(batch_range.journeys for batch_range in self._layout)
        timeline = Timeline.planned(df, "session_count", row_count)
        ranked_df = timeline.forward(
            rank=running_count(lit(True)).before_this_row()
        ).rows

        # Using length as the only join key lets Spark skip the ranking when batch_id is unused.
        # The layout is safe to broadcast because its size depends only on the limits.
        ranges_by_length = defaultdict(list)
        for batch_range in self._layout:
            ranges_by_length[batch_range.length].append(batch_range)
        fields = ", ".join(f"{name}: long" for name in BatchRange._fields)
        schema = f"session_count long, stretches array<struct<{fields}>>"
        layout_df = broadcast(
            create_small_dataframe(df.sparkSession, ranges_by_length.items(), schema)
        )

        candidate_ranges = F.filter(
            "stretches", lambda batch_range: batch_range["first_rank"] <= col("rank")
        )
        batch_id = expr("own.first_batch + (rank - own.first_rank) div own.per_batch")
        return (
            ranked_df.join(layout_df, "session_count")
            .withColumn("own", element_at(candidate_ranges, -1))
            .select(*self._packed.columns, batch_id.alias("batch_id"))
        )

    def payloads(self, persisted_df: DataFrame | None = None) -> DataFrame:
        """Run ``build_batch_payloads`` on nested journeys, sizing files for full parallelism.

        Pass a persisted copy of ``journeys`` as ``persisted_df`` to avoid recomputing the ranks.
        """
        target_files = _FILES_PER_TASK * get_shuffle_partitions(
            self._packed.sparkSession
        )
        batches_per_file = min(
            max(self.batch_count // target_files, MIN_BATCHES_PER_FILE),
            MAX_BATCHES_PER_FILE,
        )
        return build_batch_payloads(
            self.journeys if persisted_df is None else persisted_df, batches_per_file
        )


def with_batch_totals(journeys: DataFrame) -> DataFrame:
    """Add the number of conversions and sessions in each packed journey's batch."""
    batch_window = Window.partitionBy("batch_id")
    return journeys.withColumns(
        {
            "batch_conversions": F.count("*").over(batch_window),
            "batch_sessions": F.sum("session_count").over(batch_window),
        }
    )


def batch_stats(journeys: DataFrame, limits: BatchLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return each batch's conversions, sessions, revenue and session limit utilization."""
    return journeys.groupBy("batch_id").agg(
        F.count("*").alias("conversions"),
        F.sum("session_count").alias("sessions"),
        total("revenue").alias("revenue"),
        (F.sum("session_count") / limits.max_sessions).alias("fill"),
    )


def build_batch_payloads(
    journeys: DataFrame, batches_per_file: int = MAX_BATCHES_PER_FILE
) -> DataFrame:
    """Serialize each batch of nested journeys as a JSON request: ``{"customer_journeys": [...]}``.

    Touchpoints are sorted by conversion, then in journey order, and null fields are included.
    Batches for the same output file, identified by ``first_batch``, are built in the same task.
    """
    batch_id = col("batch_id")
    sorted_journeys = sort_array(collect_list(touchpoint_records()))
    request = struct(flatten(sorted_journeys).alias("customer_journeys"))
    return (
        journeys.withColumn("first_batch", batch_id - (batch_id - 1) % batches_per_file)
        .repartition("first_batch")
        .groupBy("first_batch", "batch_id")
        .agg(to_json(request, {"ignoreNullFields": "false"}).alias("payload"))
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse JSON requests into touchpoints with their batch ID and 1-based record number."""
    request_schema = StructType().add(
        "customer_journeys", ArrayType(TOUCHPOINTS.schema)
    )
    records = from_json("payload", request_schema, {"mode": "FAILFAST"})[
        "customer_journeys"
    ]
    return payloads.select(
        "batch_id", posexplode(records).alias("index", "record")
    ).select("batch_id", (col("index") + 1).alias("record_number"), "record.*")
