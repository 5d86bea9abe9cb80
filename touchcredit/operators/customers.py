"""Customer spend and credit metrics by conversion lag, buyer type, lifecycle stage and cohort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from touchcredit.functions import moments
from touchcredit.functions.evaluation import evaluate_once
from touchcredit.functions.measures import safe_divide, total, totals
from touchcredit.functions.text import strip
from touchcredit.operators.history import (
    is_valid_conversion,
    is_valid_session,
    place_conversions,
    place_sessions,
)
from touchcredit.operators.reporting import with_costs
from touchcredit.operators.skew import find_hot_keys, lookup, join_dimensions
from touchcredit.sources.workspace import materialize


def _enrich_credits(
    credits: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Join credit rows to their sessions and conversions, dropping unmatched rows."""
    unique_sessions = sessions.dropDuplicates(["session_id"]).select(
        "session_id", "channel_name", "event_date"
    )
    return join_dimensions(
        credits, {"conv_id": conversions, "session_id": unique_sessions}
    ).withColumns(
        {
            "channel_label": strip("channel_name"),
            "ihc_revenue": col("ihc") * col("revenue"),
        }
    )


def conversion_lags(
    credits: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Sum credit by channel and days to conversion, with each channel's cumulative share."""
    lag = datediff(moments.parse_date("conv_date"), moments.parse_date("event_date"))
    channel_window = Window.partitionBy("channel_label")
    return (
        _enrich_credits(credits, sessions, conversions.dropDuplicates(["conv_id"]))
        .filter(col("ihc").isNotNull())
        .withColumn("lag_days", evaluate_once(lag))
        .filter(col("lag_days").isNotNull())
        .groupBy("channel_label", "lag_days")
        .agg(*totals("ihc", "ihc_revenue"))
        .withColumns(
            {
                "arrived": F.sum("ihc").over(channel_window.orderBy("lag_days")),
                "final": F.sum("ihc").over(channel_window),
            }
        )
        .withColumn("cumulative_share", safe_divide("arrived", "final"))
        .drop("arrived", "final")
    )


def with_buyer_type(conversions: DataFrame) -> DataFrame:
    """Deduplicate conversions and label each as 'new' (the user's first), 'repeat' or 'unknown'."""
    first_orders = (
        place_conversions(conversions)
        .groupBy("user_id")
        .agg(min_by("conv_id", "position").alias("conv_id"))
        .select("conv_id", lit(True).alias("is_first"))
    )
    buyer_type = when(col("is_first"), "new").when(is_valid_conversion(), "repeat")
    return (
        conversions.dropDuplicates(["conv_id"])
        .join(first_orders, "conv_id", "left")
        .select(
            *conversions.columns, buyer_type.otherwise("unknown").alias("buyer_kind")
        )
    )


def credit_by_buyer_type(
    credits: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Sum credit and attributed revenue by channel, conversion date and buyer type."""
    return (
        _enrich_credits(credits, sessions, with_buyer_type(conversions))
        .groupBy("channel_label", "conv_date", "buyer_kind")
        .agg(*totals("ihc", "ihc_revenue"))
    )


def spend_by_stage(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Count sessions and sum cost by channel and stage relative to the user's last conversion."""
    last_orders = (
        place_conversions(conversions)
        .groupBy("user_id")
        .agg(F.max("position").alias("last_order"))
    )
    timestamp = moments.concat_date_time("event_date", "event_time")
    stage = (
        when(~is_valid_session(), "untraceable")
        .when(col("last_order").isNull(), "never_ordered")
        .when(timestamp < col("last_order"), "before_order")
        .otherwise("after_last_order")
    )
    sessions_with_stage = lookup(sessions, last_orders, "user_id").withColumn(
        "stage", stage
    )
    return (
        with_costs(sessions_with_stage, costs)
        .groupBy(strip("channel_name").alias("channel_label"), "stage")
        .agg(count("*").alias("sessions"), *totals("cost"))
    )


def cohort_value(
    sessions: DataFrame,
    costs: DataFrame,
    conversions: DataFrame,
    horizon_days: Sequence[int] = (7, 30),
) -> DataFrame:
    """Aggregate cost and revenue by acquisition cohort (month and channel of the first session)."""
    users = materialize(
        place_sessions(with_costs(sessions, costs))
        .groupBy("user_id")
        .agg(F.min(struct("position", "channel_name")).alias("first"), *totals("cost"))
        .select(
            "user_id",
            "cost",
            substring("first.position", 1, len("YYYY-MM")).alias("cohort_month"),
            strip("first.channel_name").alias("channel_label"),
            moments.to_epoch_seconds("first.position").alias("acquired"),
        )
    )
    elapsed_seconds = moments.to_epoch_seconds("position") - col("acquired")

    def revenue_within(days: int) -> Column:
        return when(elapsed_seconds <= days * moments.SECONDS_PER_DAY, col("revenue"))

    revenue_exprs = {f"revenue_{days}d": revenue_within(days) for days in horizon_days}
    revenue_exprs["revenue_all"] = col("revenue")
    orders = place_conversions(conversions.distinct())
    buyers = (
        lookup(orders, users, "user_id", "inner", find_hot_keys(conversions, "user_id"))
        .filter(elapsed_seconds >= 0)
        .groupBy("user_id")
        .agg(*[total(expr).alias(name) for name, expr in revenue_exprs.items()])
    )
    return (
        users.join(buyers, "user_id", "left")
        .groupBy("cohort_month", "channel_label")
        .agg(
            count("*").alias("users"),
            *totals("cost"),
            count("revenue_all").alias("buyers"),
            *totals(*revenue_exprs),
        )
    )
