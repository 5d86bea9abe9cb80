"""Trends in daily channel totals: period rollups, rolling ratios and spend anomalies."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    percentile,
    sequence,
    struct,
    trunc,
    when,
)

from touchcredit.functions.measures import totals
from touchcredit.operators.reporting import MEASURES, with_ratios
from touchcredit.sources.workspace import materialize


def fill_missing_dates(
    daily_df: DataFrame,
    *measures: str,
    span: tuple[datetime.date, datetime.date] | None = None,
) -> DataFrame:
    """Return a row for each channel and date in ``span``, zero-filling days without sessions.

    ``span`` defaults to the minimum and maximum dates across all channels.
    """
    daily_df = materialize(daily_df.select("channel", "date", *measures))
    start_date, end_date = span or daily_df.agg(F.min("date"), F.max("date")).first()
    dates = sequence(lit(start_date).cast("date"), lit(end_date).cast("date"))
    date_spine = (
        daily_df.select("channel").distinct().withColumn("date", explode(dates))
    )
    return date_spine.join(daily_df, ["channel", "date"], "left").fillna(0, measures)


def period_rollup(daily_df: DataFrame) -> DataFrame:
    """Compute weekly, monthly and overall totals and ratios. A null channel means all channels."""
    period_starts = {
        "week": trunc("date", "week"),
        "month": trunc("date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    period_cols = ["grain", "period_start"]
    return with_ratios(
        daily_df.select("*", inline(array(*periods)))
        .groupingSets([[*period_cols, "channel"], period_cols], *period_cols, "channel")
        .agg(*totals("sessions", *MEASURES))
    )


def rolling_ratios(daily_df: DataFrame, days: int = 7) -> DataFrame:
    """Compute sums and ratios over the trailing ``days`` calendar days, including the current one."""
    window = Window.partitionBy("channel").orderBy("date").rowsBetween(1 - days, 0)
    suffix = f"_{days}d"
    sums = [F.sum(name).over(window).alias(name + suffix) for name in MEASURES]
    return with_ratios(
        fill_missing_dates(daily_df, *MEASURES).select("channel", "date", *sums), suffix
    )


def detect_spend_anomalies(
    daily_df: DataFrame, days: int = 28, factor: int = 3
) -> DataFrame:
    """Return days whose cost is more than ``factor`` times above or below the prior days' median.

    Costs are rounded and compared as whole thousandths, so floating-point error cannot flag a day
    that is exactly at the threshold.
    """
    lookback_window = (
        Window.partitionBy("channel").orderBy("date").rowsBetween(-days, -1)
    )
    cost = col("thousandths")
    median_cost = col("usual")
    direction = when(cost > factor * median_cost, "high").when(
        factor * cost < median_cost, "low"
    )
    return (
        fill_missing_dates(daily_df, "cost")
        .withColumn("thousandths", F.round(F.round("cost", 3) * 1000))
        .withColumns(
            {
                "usual": percentile(cost, 0.5).over(lookback_window),
                "days_before": count("*").over(lookback_window),
            }
        )
        .filter(
            (col("days_before") == days) & (median_cost > 0) & direction.isNotNull()
        )
        .select(
            "channel",
            "date",
            (cost / 1000).alias("cost"),
            (median_cost / 1000).alias("usual_cost"),
            direction.alias("direction"),
        )
    )
