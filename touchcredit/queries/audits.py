"""Data quality checks to run before and after an attribution run."""

from pyspark.sql import DataFrame, SparkSession

from touchcredit.operators import audits
from touchcredit.operators.history import EventHistory
from touchcredit.plans.attribution import warn_if_unbalanced
from touchcredit.schemas import CREDITS
from touchcredit.sources.inputs import DataDir, FolderInputs
from touchcredit.sources.workspace import materialize


def credit_sum_audit(
    spark: SparkSession, data_dir: DataDir, tolerance: float = 0.01
) -> DataFrame:
    """Return conversions whose stored credits do not sum to 1 and log a warning with the count."""
    credits = FolderInputs(spark, data_dir).credits
    unbalanced = materialize(audits.unbalanced_conversions(credits, tolerance))
    warn_if_unbalanced(unbalanced)
    return unbalanced


def credit_key_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return stored credits with duplicate keys or null values."""
    return audits.find_key_violations(FolderInputs(spark, data_dir).credits, CREDITS)


def input_quality_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile data quality violations in the three input tables. Raises if a column is missing."""
    return audits.check_input_quality(*FolderInputs(spark, data_dir).for_run())


def orphan_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return costs and credits the report omits because their session or conversion is missing."""
    inputs = FolderInputs(spark, data_dir)
    return audits.find_orphan_records(
        inputs.sessions, inputs.conversions, inputs.costs, inputs.credits
    )


def stale_credit_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return conversions whose credits no longer match their journey, e.g. after late sessions."""
    inputs = FolderInputs(spark, data_dir)
    return audits.find_stale_conversions(EventHistory.of(inputs), inputs.credits)


def revenue_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down the daily difference between booked and attributed revenue."""
    inputs = FolderInputs(spark, data_dir)
    return audits.reconcile_revenue(EventHistory.of(inputs), inputs.credits)
