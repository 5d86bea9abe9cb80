"""Response curves and forecasts for the daily spend of paid channels."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log,
    median,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    when,
)

from touchcredit.functions.measures import (
    sum_columns,
    zero_if_null,
    safe_divide,
    totals,
)
from touchcredit.operators.trends import fill_missing_dates
from touchcredit.sources.workspace import materialize

# Differences between log values below this are floating-point noise from summation order.
_LOG_TOLERANCE = 1e-12

_DAYS_PER_WEEK = 7
_PROFILE_WEEKS = 8
_LEVEL_DAYS = (7, 14)


def fit_response_curves(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares regression of log credited revenue on log cost per paid channel."""
    x, y = log("cost"), log("ihc_revenue")

    def has_variance(column: Column) -> Column:
        return F.max(column) - F.min(column) > _LOG_TOLERANCE

    can_fit = (count("*") >= min_days) & has_variance(x)
    return (
        daily.filter("is_paid AND cost > 0 AND ihc_revenue > 0")
        .groupBy("channel")
        .agg(
            count("*").alias("days"),
            when(can_fit, regr_slope(y, x)).alias("elasticity"),
            when(can_fit, regr_intercept(y, x)).alias("intercept"),
            when(can_fit & has_variance(y), regr_r2(y, x)).alias("r_squared"),
        )
    )


def forecast_spend(daily: DataFrame, start: datetime.date, days: int = 14) -> DataFrame:
    """Forecast each paid channel's daily cost from data before ``start``, alongside actual cost.

    The forecast is a recent level times a weekday factor. Both use medians, so a one-day spike is
    not projected forward. The factor is pooled across channels to stabilize low-volume ones.
    """
    paid_df = materialize(daily.filter("is_paid").select("channel", "date", "cost"))
    historical_df = paid_df.filter(col("date") < lit(start))
    (min_date,) = historical_df.agg(F.min("date")).first()
    lookback_end = start - datetime.timedelta(days=1)
    lookback_start = max(
        min_date or lookback_end, start - datetime.timedelta(weeks=_PROFILE_WEEKS)
    )
    recent_df = fill_missing_dates(
        historical_df, "cost", span=(lookback_start, lookback_end)
    )
    recent_df = recent_df.withColumn("age", datediff(lit(lookback_end), "date"))

    factor = lit(_weekday_factors(recent_df))[F.weekday("date")]
    adjusted_cost = when(factor > 0, col("cost") / factor)
    levels = [
        zero_if_null(median(when(col("age") < span, adjusted_cost)))
        for span in _LEVEL_DAYS
    ]
    forecast_dates = sequence(lit(start), date_add(lit(start), days - 1))
    return (
        recent_df.groupBy("channel")
        .agg(greatest(sum_columns(levels) / len(levels), lit(0.0)).alias("level"))
        .withColumn("date", explode(forecast_dates))
        .join(paid_df, ["channel", "date"], "left")
        .select(
            "channel",
            "date",
            zero_if_null("cost").alias("actual_cost"),
            (col("level") * factor).alias("forecast_cost"),
        )
    )


def _weekday_factors(recent_df: DataFrame) -> list[float]:
    """Return each weekday's median ratio of spend to the weekly mean, starting with Monday."""
    week_window = Window.partitionBy(floor(col("age") / _DAYS_PER_WEEK))
    factors = dict(
        recent_df.groupBy("date", "age")
        .agg(*totals("cost"))
        .withColumn("week_mean", avg("cost").over(week_window))
        .groupBy(F.weekday("date").alias("weekday"))
        .agg(median(safe_divide("cost", "week_mean")).alias("factor"))
        .dropna()
        .collect()
    )
    return [max(factors.get(weekday, 1.0), 0.0) for weekday in range(_DAYS_PER_WEEK)]
