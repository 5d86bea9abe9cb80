"""Attribution models that split conversion credit across journeys, and per-channel aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchcredit.operators import channel_credit, credits
from touchcredit.operators.history import EventHistory
from touchcredit.operators.journeys import MAX_SESSIONS, truncate_long_journeys
from touchcredit.schemas import CREDITS
from touchcredit.sources.inputs import DataDir, FolderInputs


def ihc_credits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Split one unit of credit over each scorable journey with the built-in three-phase model."""
    inputs = FolderInputs(spark, data_dir)
    return credits.built_in_credits(inputs.sessions, inputs.conversions).select(
        *CREDITS.columns
    )


def oversize_journey_credits(
    spark: SparkSession, data_dir: DataDir, max_sessions: int = MAX_SESSIONS
) -> DataFrame:
    """Score journeys over the length limit, truncating each to its first and latest sessions."""
    journeys = truncate_long_journeys(
        EventHistory.of(FolderInputs(spark, data_dir)), max_sessions
    )
    return credits.three_phase_credits(journeys).select(
        *CREDITS.columns, "session_count"
    )


def time_decay_credits(
    spark: SparkSession, data_dir: DataDir, half_life_days: float = 7
) -> DataFrame:
    """Compute time-decay attribution, weighting recent sessions more heavily."""
    return credits.time_decay_credits(
        EventHistory.of(FolderInputs(spark, data_dir)), half_life_days
    )


def last_non_direct_touch(
    spark: SparkSession, data_dir: DataDir, direct_channel: str = "Typed Address"
) -> DataFrame:
    """Attribute each conversion to its last non-direct session (the standard baseline)."""
    return credits.last_non_direct_touch(
        EventHistory.of(FolderInputs(spark, data_dir)), direct_channel
    )


def uncapped_channel_credit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return daily channel credit for all journeys and the portion the length limit excludes."""
    return channel_credit.credit_by_day(
        EventHistory.of(FolderInputs(spark, data_dir)), MAX_SESSIONS
    )


def phase_credit_by_channel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down each channel's credit by phase: initializer, holder and closer."""
    return channel_credit.credit_by_phase(
        EventHistory.of(FolderInputs(spark, data_dir))
    )


def rule_model_comparison(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare channel credit under first-touch, last-touch, linear and position-based models."""
    return channel_credit.credit_by_rule(EventHistory.of(FolderInputs(spark, data_dir)))


def lookback_sensitivity(
    spark: SparkSession, data_dir: DataDir, lookback_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compare channel credit across lookback windows."""
    history = EventHistory.of(FolderInputs(spark, data_dir))
    return channel_credit.credit_by_lookback(history, lookback_days)
