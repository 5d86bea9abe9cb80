"""Queries for scoring service requests and responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchcredit.operators import batching, capacity, scoring
from touchcredit.operators.batching import BatchLimits, BatchPlan
from touchcredit.operators.calls import Endpoint, ScoringService
from touchcredit.operators.history import EventHistory
from touchcredit.operators.journeys import journey_sizes
from touchcredit.plans import attribution
from touchcredit.plans.attribution import RunOutputs
from touchcredit.sources.inputs import DataDir, FolderInputs
from touchcredit.sources.stored import StoredTable
from touchcredit.sources.workspace import resolve_output_folder


def _packed_sizes(
    spark: SparkSession,
    data_dir: DataDir,
    strategy: batching.PackingStrategy = batching.next_fit,
) -> DataFrame:
    sizes = journey_sizes(EventHistory.of(FolderInputs(spark, data_dir)))
    return BatchPlan(sizes, strategy=strategy).journeys.withColumnRenamed(
        "conv_id", "conversion_id"
    )


def batch_assignment(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the batch a run assigns each journey to, with that batch's totals."""
    return batching.with_batch_totals(_packed_sizes(spark, data_dir).drop("revenue"))


def batch_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the conversion count, session count, revenue and utilization of each batch."""
    return batching.batch_stats(_packed_sizes(spark, data_dir))


def tight_batch_packing(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Pack journeys into fewer requests using first-fit instead of the default next-fit."""
    return _packed_sizes(spark, data_dir, batching.first_fit).drop("revenue")


def request_tier_comparison(
    spark: SparkSession,
    data_dir: DataDir,
    session_limits: Sequence[int] = (200, 1000, 5000),
) -> DataFrame:
    """Compare journey coverage, revenue coverage and call counts across request limits."""
    history = EventHistory.of(FolderInputs(spark, data_dir))
    return capacity.compare_limits(
        history, [BatchLimits(limit) for limit in session_limits]
    )


def request_payloads(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Export each batch's JSON payload and return the records parsed from the export."""
    payload_export = RunOutputs.in_folder(spark, output_dir).payloads
    batches = attribution.prepare_batches(FolderInputs(spark, data_dir))
    payload_export.write(batches.payloads())
    return batching.parse_payloads(payload_export.read())


def custom_scorer_batches(
    spark: SparkSession,
    data_dir: DataDir,
    endpoint: Endpoint,
    conversion_type: str,
    output_dir: str | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Score all batches with ``endpoint``, store credits and failures, and return the outcomes."""
    service = ScoringService(endpoint, conversion_type, concurrency)
    calls = _score(
        FolderInputs(spark, data_dir), RunOutputs.in_folder(spark, output_dir), service
    )
    outcomes = scoring.with_response_outcomes(calls)
    return outcomes.select("batch_id", "status_code", "succeeded", "credit_rows", "ihc")


def scoring_call_log(
    spark: SparkSession,
    data_dir: DataDir,
    endpoint: Endpoint,
    conversion_type: str,
    output_dir: str | None = None,
    concurrency: int = 8,
    attempts: int = 3,
) -> DataFrame:
    """Score all batches with retries, queue those that never succeed, and return the call log."""
    outputs = RunOutputs.in_folder(spark, output_dir)
    service = ScoringService(endpoint, conversion_type, concurrency, attempts)
    _score(FolderInputs(spark, data_dir), outputs, service)
    queue = StoredTable(spark, outputs.folder, scoring.RETRY_QUEUE)
    queue.replace(scoring.find_failed_batches(outputs.calls.read()))
    return (
        scoring.with_response_outcomes(
            scoring.with_attempt_number(outputs.calls.read())
        )
        .select(
            "batch_id",
            "attempt",
            "status_code",
            "outcome",
            "credit_rows",
            "conversions",
        )
        .join(
            queue.read().select("batch_id", lit(True).alias("queued")),
            "batch_id",
            "left",
        )
        .fillna(False, "queued")
    )


def _score(
    inputs: FolderInputs, outputs: RunOutputs, service: ScoringService
) -> DataFrame:
    """Send all batches, store their credits and failures, and return the call records."""
    calls = service.send(attribution.prepare_batches(inputs).payloads(), outputs.calls)
    attribution.store_failures(outputs, scoring.failed_responses(calls))
    attribution.store_credits(outputs, scoring.extract_response_credits(calls))
    return calls


def response_credits_load(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Parse credits from the logged responses and store them, replacing existing credits."""
    outputs = RunOutputs.in_folder(spark, output_dir)
    responses = FolderInputs(spark, data_dir).responses
    attribution.store_credits(outputs, scoring.extract_response_credits(responses))
    return outputs.credits.read()


def response_outcomes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each logged call's outcome (success or failure reason) and credit row count."""
    outcomes = scoring.with_response_outcomes(FolderInputs(spark, data_dir).responses)
    return outcomes.select(
        "response_id", "batch_id", "outcome", "credit_rows", "conversions"
    )


def scoring_retry_queue(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write batches with no successful response to the retry queue."""
    queue = StoredTable(
        spark, resolve_output_folder(spark, output_dir), scoring.RETRY_QUEUE
    )
    queue.replace(scoring.find_failed_batches(FolderInputs(spark, data_dir).responses))
    return queue.read()
