"""Customer journey and channel path queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchcredit.operators import journeys, paths
from touchcredit.operators.history import EventHistory
from touchcredit.operators.journeys import MAX_SESSIONS, DateBound
from touchcredit.sources.inputs import DataDir, FolderInputs


def customer_journeys(
    spark: SparkSession,
    data_dir: DataDir,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Join each conversion to all of its user's sessions at or before the conversion time."""
    inputs = FolderInputs(spark, data_dir)
    conversions = journeys.filter_by_date_range(
        inputs.conversions, start_date, end_date
    )
    return journeys.touchpoints(EventHistory(inputs.sessions, conversions))


def journey_sizes(
    spark: SparkSession, data_dir: DataDir, max_sessions: int = MAX_SESSIONS
) -> DataFrame:
    """Return each journey's session count and whether it is within the scoring limit."""
    return journeys.journey_sizes(
        EventHistory.of(FolderInputs(spark, data_dir))
    ).select(
        col("conv_id").alias("conversion_id"),
        "session_count",
        (col("session_count") <= max_sessions).alias("kept"),
        "revenue",
    )


def exclusive_journeys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build journeys that assign each session to at most one order to avoid double-counting cost."""
    inputs = FolderInputs(spark, data_dir)
    costs = inputs.costs.dropDuplicates(["session_id"])
    return paths.exclusive_journeys(EventHistory.of(inputs)).join(
        costs, "session_id", "left"
    )


def assisted_conversions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count last-touch and assisted conversions per channel."""
    return paths.count_assists(EventHistory.of(FolderInputs(spark, data_dir)))


def top_conversion_paths(
    spark: SparkSession, data_dir: DataDir, count: int = 100
) -> DataFrame:
    """Return the most common channel sequences among scorable journeys."""
    history = EventHistory.of(FolderInputs(spark, data_dir))
    return paths.top_paths(journeys.nested_journeys(history), count)


def channel_transitions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute channel-to-channel transitions up to each user's first conversion or drop-off."""
    return paths.transitions(
        EventHistory.of(FolderInputs(spark, data_dir), everyone=True)
    )


def frequent_channel_sets(
    spark: SparkSession,
    data_dir: DataDir,
    min_support: float = 0.02,
    min_journeys: int = 10,
) -> DataFrame:
    """Find sets of channels that frequently co-occur in a journey."""
    return paths.find_frequent_channel_sets(
        EventHistory.of(FolderInputs(spark, data_dir)), min_support, min_journeys
    )


def approx_time_to_convert(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return journey duration and length percentiles per first-touch channel, for tuning limits."""
    return paths.time_to_convert(EventHistory.of(FolderInputs(spark, data_dir)))
