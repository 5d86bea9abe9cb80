"""Scoring results, the built-in scorer, and parsing of scoring service responses."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from touchcredit.functions import replies
from touchcredit.functions.evaluation import evaluate_once
from touchcredit.functions.phases import EQUAL_WEIGHTS, PhaseWeights
from touchcredit.operators.credits import three_phase_credits
from touchcredit.schemas import CREDITS, INT, LONG, TEXT, TIMESTAMP, TableSpec

FAILURES = TableSpec(
    "scoring_failures",
    {
        "response_id": LONG,
        "batch_id": LONG,
        "outcome": TEXT,
        "status_code": INT,
        "detail": TEXT,
    },
    key=("response_id",),
)
RETRY_QUEUE = TableSpec(
    "scoring_retry_queue",
    {
        "batch_id": LONG,
        "attempts": LONG,
        "first_sent_at": TIMESTAMP,
        "last_sent_at": TIMESTAMP,
        "last_status_code": INT,
        "last_outcome": TEXT,
    },
    key=("batch_id",),
)


@dataclass(frozen=True)
class ScoringResult:
    """The result of scoring batches: credits with their ``batch_id``, and failed calls.

    ``hot`` lists the skewed conversion IDs (too many credits for one task), if known to the scorer.
    """

    credits: DataFrame
    failures: DataFrame | None = None
    hot: Collection | None = None

    @classmethod
    def from_responses(cls, responses: DataFrame) -> ScoringResult:
        return cls(
            extract_response_credits(responses, "batch_id"), failed_responses(responses)
        )


# Takes nested journeys with their ``batch_id``.
Scorer = Callable[[DataFrame], ScoringResult]


@dataclass(frozen=True)
class BuiltInModel:
    """Scores journeys in Spark with the three-phase model. Never produces failed batches."""

    weights: PhaseWeights = EQUAL_WEIGHTS

    def __call__(self, journeys: DataFrame) -> ScoringResult:
        credits = three_phase_credits(journeys, self.weights)
        # No hot keys: each conversion's credits come from a single row, so they fit in one task.
        return ScoringResult(credits.select("batch_id", *CREDITS.columns), hot=())


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``failure`` reason (null on success) and parsed ``records`` array.

    A response succeeds if its status is exactly 200 and its whole body is a JSON object. A call
    log that already has both columns is returned unchanged.
    """
    if {"failure", "records"} <= set(responses.columns):
        return responses
    status = col("status_code")
    response_object = col("reply")
    failure_reason = (
        when(status.isNull(), "no_reply")
        .when(status != replies.STATUS_OK, "bad_status")
        .when(response_object.isNull(), "bad_body")
    )
    parsed_body = when(status == replies.STATUS_OK, replies.parse_body("body"))
    return (
        responses.withColumn("parsed", evaluate_once(parsed_body))
        .withColumn("reply", replies.extract_response_object("parsed"))
        .withColumns(
            {
                "failure": failure_reason,
                "records": replies.extract_credit_records(response_object),
            }
        )
        .drop("parsed", "reply")
    )


def extract_response_credits(responses: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode successful responses into credit records, retaining duplicates and ``keep_cols``."""
    records = parse_responses(responses).select(
        *keep_cols, evaluate_once("records").alias("records")
    )
    return records.select(*keep_cols, inline("records"))


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return failed responses, with the reason as ``outcome`` and error or body as ``detail``."""
    detail = coalesce(
        *[name for name in ("error", "body") if name in responses.columns]
    )
    return (
        parse_responses(responses)
        .filter(col("failure").isNotNull())
        .withColumns({"outcome": col("failure"), "detail": detail})
        .select(*FAILURES.columns)
    )


def with_response_outcomes(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome``, record count, conversion count and total credit."""
    records = col("records")
    success_outcome = when(array_size(records) > 0, "scored").otherwise("empty")
    conversion_ids = array_distinct(array_compact(records["conv_id"]))
    return parse_responses(responses).withColumns(
        {
            "outcome": coalesce("failure", success_outcome),
            "succeeded": col("failure").isNull(),
            "credit_rows": array_size(records).cast("long"),
            "conversions": array_size(conversion_ids).cast("long"),
            "ihc": aggregate(
                array_compact(records["ihc"]), lit(0.0), lambda acc, x: acc + x
            ),
        }
    )


def with_attempt_number(responses: DataFrame) -> DataFrame:
    """Add a 1-based ``attempt`` number to each call within its batch, in the order sent."""
    window = Window.partitionBy("batch_id").orderBy("response_id")
    return responses.withColumn("attempt", row_number().over(window))


def find_failed_batches(responses: DataFrame) -> DataFrame:
    """Return batches that never succeeded, with their attempt count and latest failure."""
    latest_attempt = F.max(struct("sent_at", "response_id", "status_code", "failure"))
    return (
        parse_responses(responses)
        .groupBy("batch_id")
        .agg(
            count("*").alias("attempts"),
            count("failure").alias("failures"),
            F.min("sent_at").alias("first_sent_at"),
            latest_attempt.alias("latest"),
        )
        .filter(col("failures") == col("attempts"))
        .select(
            "batch_id",
            "attempts",
            "first_sent_at",
            col("latest.sent_at").alias("last_sent_at"),
            col("latest.status_code").alias("last_status_code"),
            col("latest.failure").alias("last_outcome"),
        )
    )


def hourly_health(responses: DataFrame) -> DataFrame:
    """Aggregate calls, failures and latency by hour. Supports batch and streaming DataFrames."""
    # Avoid ``date_trunc``: it converts via the session time zone, which may have DST gaps.
    hour = substring(col("sent_at").cast("string"), 1, len("YYYY-MM-DD HH"))
    return (
        parse_responses(responses)
        .groupBy(concat(hour, lit(":00:00")).cast("timestamp_ntz").alias("hour_start"))
        .agg(
            count("*").alias("calls"),
            count("failure").alias("failures"),
            count_if(col("status_code") == replies.STATUS_THROTTLED).alias("throttled"),
            (count("failure") / count("*")).alias("failure_rate"),
            avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )
