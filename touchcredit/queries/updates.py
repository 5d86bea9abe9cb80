"""Queries that ingest late and corrected data into stored table copies, created on first use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchcredit.operators.credits import built_in_credits
from touchcredit.operators.reporting import compare_reports
from touchcredit.plans import ingest, upkeep
from touchcredit.plans.attribution import RunOutputs, store_report
from touchcredit.schemas import CONVERSIONS, COSTS, CREDITS, SESSIONS
from touchcredit.sources.inputs import DataDir, FolderInputs
from touchcredit.sources.workspace import resolve_output_folder


def session_feed_ingest(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load raw feed lines as typed sessions or quarantine them, and return each line's result."""
    feed = FolderInputs(spark, data_dir).feed
    accepted, rejected = ingest.ingest_feed(
        feed, resolve_output_folder(spark, output_dir)
    )
    lines = accepted.unionByName(rejected, allowMissingColumns=True)
    return lines.select("line_id", "reject_reason", *SESSIONS.columns)


def conversion_changes_merge(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Merge new, updated and cancelled orders into the conversions table."""
    inputs = FolderInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    merged = ingest.merge_conversion_changes(
        inputs.conversions, inputs.conversion_changes, folder
    )
    return merged.select(*CONVERSIONS.columns, "change_id")


def cost_corrections_merge(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert cost corrections into the session costs table."""
    inputs = FolderInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    merged = ingest.merge_cost_corrections(
        inputs.costs, inputs.cost_corrections, folder
    )
    return merged.select(*COSTS.columns, "correction_id")


def credits_upsert(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly received credits into the credits table by conversion."""
    inputs = FolderInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    merged = ingest.merge_credits(inputs.credits, inputs.responses, folder)
    return merged.select(*CREDITS.columns, "response_id")


def incremental_attribution(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Score only conversions without credits and return all credits with an ``is_new`` flag."""
    inputs = FolderInputs(spark, data_dir)
    credits = RunOutputs.in_folder(spark, output_dir).credits
    credits.create(inputs.credits)
    existing_credits = credits.read().withColumn("is_new", lit(False))
    new_credits = upkeep.score_pending(inputs.sessions, inputs.conversions, credits)
    return existing_credits.unionByName(new_credits.withColumn("is_new", lit(True)))


def late_session_rescore(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Ingest the session feed, rescore the affected conversions, and return the changes."""
    inputs = FolderInputs(spark, data_dir)
    outputs = RunOutputs.in_folder(spark, output_dir)
    if not outputs.credits.exists():
        outputs.credits.create(built_in_credits(inputs.sessions, inputs.conversions))
    return upkeep.rescore_late_sessions(inputs, outputs)


def report_restatement(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Restate the stored report for refunds and cost corrections; return old and new values."""
    inputs = FolderInputs(spark, data_dir)
    outputs = RunOutputs.in_folder(spark, output_dir)
    outputs.credits.create(inputs.credits)
    if not outputs.report.exists():
        store_report(inputs, outputs, inputs.credits)
    previous_report = outputs.report.read()
    upkeep.restate_report(inputs, outputs.credits, outputs.report)
    return compare_reports(outputs.report.read(), previous_report)
