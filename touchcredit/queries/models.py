"""Data-driven attribution, estimates and forecasts."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from touchcredit.models import (
    bootstrap,
    markov,
    media_mix,
    propensity,
    segments,
    shapley,
    spend,
    surrogate,
)
from touchcredit.operators.history import EventHistory
from touchcredit.operators.sampling import estimate_channel_credit
from touchcredit.queries.journeys import channel_transitions
from touchcredit.queries.reports import (
    catalog_channel_report,
    daily_spend,
    session_ledger,
)
from touchcredit.sources.inputs import DataDir, FolderInputs
from touchcredit.sources.stored import StoredTable
from touchcredit.sources.workspace import resolve_output_folder


def markov_removal_attribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Credit each channel by its removal effect: the drop in conversion probability without it."""
    return markov.removal_effects(channel_transitions(spark, data_dir))


def shapley_group_attribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Allocate the conversion rate to channel groups by their Shapley values."""
    inputs = FolderInputs(spark, data_dir)
    return shapley.compute_shapley_values(
        inputs.sessions, inputs.conversions, inputs.catalog
    )


def credit_surrogate_model(
    spark: SparkSession, data_dir: DataDir, split_date: str = "2025-02-01"
) -> DataFrame:
    """Train a surrogate model on a service's credits and score later journeys of any length."""
    inputs = FolderInputs(spark, data_dir)
    return surrogate.predict_credits(
        EventHistory.of(inputs), inputs.credits, split_date
    )


def phase_weight_fit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit the built-in model's three phase weights to a scoring service's stored credits."""
    inputs = FolderInputs(spark, data_dir)
    return surrogate.fit_phase_weights(EventHistory.of(inputs), inputs.credits)


def sampled_attribution_estimate(
    spark: SparkSession, data_dir: DataDir, probability: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each channel's credit by scoring a random sample of conversions."""
    inputs = FolderInputs(spark, data_dir)
    return estimate_channel_credit(
        inputs.sessions, inputs.conversions, probability, seed
    )


def roas_bootstrap_intervals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each paid channel's return on ad spend."""
    inputs = FolderInputs(spark, data_dir)
    return bootstrap.roas_intervals(session_ledger(inputs), inputs.catalog)


def conversion_propensity(
    spark: SparkSession, data_dir: DataDir, cutoff_date: str = "2025-03-01"
) -> DataFrame:
    """Predict which existing users will convert in the four weeks starting at ``cutoff_date``."""
    inputs = FolderInputs(spark, data_dir)
    cutoff = datetime.date.fromisoformat(cutoff_date)
    return propensity.predict_conversion_propensity(
        inputs.sessions, inputs.conversions, cutoff
    )


def journey_segments(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    count: int = 5,
) -> DataFrame:
    """Cluster journeys by channel group mix and store each segment's size and mean mix."""
    inputs = FolderInputs(spark, data_dir)
    segmentation = segments.segment_journeys(
        EventHistory.of(inputs), inputs.catalog, count
    )
    profiles = StoredTable(
        spark, resolve_output_folder(spark, output_dir), segments.SEGMENT_PROFILES
    )
    profiles.replace(segmentation.profiles)
    return segmentation.journeys


def spend_response_curves(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit a response curve of attributed revenue against daily spend for each paid channel."""
    return spend.fit_response_curves(catalog_channel_report(spark, data_dir))


def channel_spend_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    start_date: str = "2025-03-18",
    days: int = 14,
) -> DataFrame:
    """Forecast each paid channel's daily spend from ``start_date``, alongside actual spend."""
    daily_spend_df = daily_spend(FolderInputs(spark, data_dir))
    return spend.forecast_spend(
        daily_spend_df, datetime.date.fromisoformat(start_date), days
    )


def media_mix_budget(
    spark: SparkSession, data_dir: DataDir, max_shift: float = 0.3
) -> DataFrame:
    """Fit a media mix model of total revenue on channel spend and recommend a budget allocation."""
    inputs = FolderInputs(spark, data_dir)
    return media_mix.plan_budget(daily_spend(inputs), inputs.conversions, max_shift)


def regional_media_mix(
    spark: SparkSession, data_dir: DataDir, max_shift: float = 0.3
) -> DataFrame:
    """Fit channel response curves from regional spend variation and recommend a budget allocation."""
    inputs = FolderInputs(spark, data_dir)
    regional_dfs = inputs.region_spend, inputs.region_revenue
    return media_mix.plan_regional_budget(*regional_dfs, inputs.catalog, max_shift)
