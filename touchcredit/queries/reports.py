"""Reports on stored credits and spend. These queries do not perform any scoring."""

from pyspark.sql import DataFrame, SparkSession

from touchcredit.operators import customers, reporting, trends
from touchcredit.operators.catalog import aggregate_daily_totals
from touchcredit.plans.attribution import RunOutputs, export_report, store_report
from touchcredit.sources.inputs import DataDir, FolderInputs


def session_ledger(inputs: FolderInputs) -> DataFrame:
    """Return each session with its cost, stored credit and attributed revenue."""
    return reporting.build_session_ledger(
        inputs.sessions, inputs.costs, inputs.credits, inputs.conversions
    )


def daily_spend(inputs: FolderInputs) -> DataFrame:
    """Aggregate actual spend by catalog channel and day."""
    return aggregate_daily_totals(
        reporting.with_costs(inputs.sessions, inputs.costs), inputs.catalog, "cost"
    )


def channel_report(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and store cost, credit and attributed revenue per channel and session date."""
    return _rebuild_report(spark, data_dir, output_dir).report.read()


def channel_report_export(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Export the stored report and its two ratios to a single CSV and return the exported rows."""
    outputs = _rebuild_report(spark, data_dir, output_dir)
    return outputs.export.read(export_report(outputs))


def _rebuild_report(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None
) -> RunOutputs:
    """Rebuild and store the report, preferring credits from a previous run in the output folder."""
    inputs = FolderInputs(spark, data_dir)
    outputs = RunOutputs.in_folder(spark, output_dir)
    credits = outputs.credits.read() if outputs.credits.exists() else inputs.credits
    store_report(inputs, outputs, credits)
    return outputs


def channel_true_spend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report spend with each session's cost counted once, alongside the standard report's cost."""
    ledger = session_ledger(FolderInputs(spark, data_dir))
    return reporting.with_ratios(reporting.true_spend_report(ledger))


def catalog_channel_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the daily report using actual spend and the catalog's channel names."""
    inputs = FolderInputs(spark, data_dir)
    return aggregate_daily_totals(
        session_ledger(inputs), inputs.catalog, *reporting.MEASURES
    )


def channel_period_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up the catalog report by week, by month and overall, per channel and across channels."""
    return trends.period_rollup(catalog_channel_report(spark, data_dir))


def rolling_channel_ratios(
    spark: SparkSession, data_dir: DataDir, days: int = 7
) -> DataFrame:
    """Compute rolling cost per order and return on ad spend over a gap-filled date range."""
    return trends.rolling_ratios(catalog_channel_report(spark, data_dir), days)


def spend_anomalies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect days when a channel's spend spiked or dropped relative to its recent baseline."""
    return trends.detect_spend_anomalies(daily_spend(FolderInputs(spark, data_dir)))


def conversion_lag_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report session-to-conversion lag in days, which shows when a day's metrics are mature."""
    inputs = FolderInputs(spark, data_dir)
    return customers.conversion_lags(
        inputs.credits, inputs.sessions, inputs.conversions
    )


def new_versus_repeat_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report credit and attributed revenue for first and repeat orders by channel and order date."""
    inputs = FolderInputs(spark, data_dir)
    return customers.credit_by_buyer_type(
        inputs.credits, inputs.sessions, inputs.conversions
    )


def unconverted_spend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down channel spend: before an order, after a user's last order, and on non-converters."""
    inputs = FolderInputs(spark, data_dir)
    return customers.spend_by_stage(inputs.sessions, inputs.costs, inputs.conversions)


def acquisition_cohort_value(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report user cost and subsequent revenue by acquisition month and channel."""
    inputs = FolderInputs(spark, data_dir)
    return customers.cohort_value(inputs.sessions, inputs.costs, inputs.conversions)
