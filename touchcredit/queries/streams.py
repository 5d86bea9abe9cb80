"""Streaming jobs that process all available files in the data folder and then stop.

Rerunning a job with the same ``output_dir`` processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from touchcredit.schemas import CONVERSIONS, COSTS, FEED, RESPONSES, SESSIONS
from touchcredit.sources.inputs import DataDir, FolderInputs
from touchcredit.sources.workspace import resolve_output_folder
from touchcredit.streaming.conversions import ConversionAttribution
from touchcredit.streaming.responses import CreditReport, ScoringHealth
from touchcredit.streaming.sessions import ChannelSpend, OpenJourneys, SessionUpsert


def stream_session_upsert(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected records from the tracker feed into the session table."""
    inputs = FolderInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return SessionUpsert(inputs.stream(FEED), inputs.sessions, folder).catch_up()


def stream_conversion_attribution(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Attribute each incoming conversion to the stored sessions."""
    inputs = FolderInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return ConversionAttribution(inputs.stream(CONVERSIONS), inputs, folder).catch_up()


def stream_channel_spend(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Update daily spend per channel from separate session and cost streams."""
    inputs = FolderInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return ChannelSpend(
        inputs.stream(SESSIONS), inputs.stream(COSTS), folder
    ).catch_up()


def stream_credit_report(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Update daily credit per channel as later responses supersede earlier ones."""
    inputs = FolderInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return CreditReport(inputs.stream(RESPONSES), inputs, folder).catch_up()


def stream_scoring_health(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Monitor the scoring service's hourly failure rate and latency."""
    inputs = FolderInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return ScoringHealth(inputs.stream(RESPONSES), folder).catch_up()


def stream_open_journeys(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Track each user's open journey and flag those too long to score at the next conversion."""
    inputs = FolderInputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return OpenJourneys(inputs.stream(SESSIONS), folder).catch_up()
