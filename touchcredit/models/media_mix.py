"""A media mix model that estimates each paid channel's revenue effect and optimizes the budget.

Response curves come from ``response_panel``. The model is observational, so proposals stay close to
historical spend, and the budget is only reallocated if the model outperforms a no-channel baseline.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, desc, lit, unix_date

from touchcredit.functions.measures import totals
from touchcredit.functions.moments import parse_date
from touchcredit.models.response_panel import Panel
from touchcredit.operators.catalog import with_catalog
from touchcredit.sources.workspace import materialize, create_small_dataframe

_BUDGET_SCHEMA = (
    "channel string, daily_cost double, proposed_daily_cost double, beats_baseline boolean, "
    "carry_over double, half_saturation double, marginal_roas double, daily_revenue double, "
    "proposed_daily_revenue double, holdout_error double, baseline_holdout_error double"
)
_MIN_DAYS = 28
_HOLDOUT_SHARE = 0.15
_MAX_HOLDOUT_DAYS = 56


def plan_budget(
    daily_df: DataFrame, conversions_df: DataFrame, max_shift: float = 0.3
) -> DataFrame:
    """Run ``optimize_budget`` for one shop, using its orders and ``aggregate_daily_totals`` costs.

    Only dates with at least one session, paid or unpaid, are included.
    """
    daily_df = materialize(daily_df.withColumn("market", lit(0)))
    orders_by_date = conversions_df.distinct().groupBy(
        parse_date("conv_date").alias("date")
    )
    active_days_df = daily_df.select("market", "date").distinct()
    revenue_df = active_days_df.join(
        orders_by_date.agg(*totals("revenue")), "date", "left"
    ).fillna(0.0, "revenue")
    return optimize_budget(daily_df.filter("is_paid"), revenue_df, max_shift)


def plan_regional_budget(
    spend_df: DataFrame,
    revenue_df: DataFrame,
    catalog_df: DataFrame,
    max_shift: float = 0.3,
) -> DataFrame:
    """Run ``optimize_budget`` for an average region after deduplicating the regional ledgers."""
    paid_spend_df = with_catalog(spend_df.distinct(), catalog_df).filter("is_paid")
    column_mapping = {
        "region_id": "market",
        "spend_date": "date",
        "revenue_date": "date",
    }
    renamed_dfs = (
        df.withColumnsRenamed(column_mapping)
        for df in (paid_spend_df, revenue_df.distinct())
    )
    return optimize_budget(*renamed_dfs, max_shift)


def optimize_budget(
    spend_df: DataFrame, revenue_df: DataFrame, max_shift: float = 0.3
) -> DataFrame:
    """Return each channel's current and proposed cost per market-day, and its fitted curve.

    ``spend_df`` has ``market``, ``date``, ``channel`` and ``cost``; ``revenue_df`` has ``market``,
    ``date`` and ``revenue``. The proposal preserves total spend and changes no channel by more than
    the fraction ``max_shift``. It equals the current allocation unless the model ``beats_baseline``
    on a holdout of the most recent days. Fitted columns are null with less than four weeks of data,
    and for channels whose net cost is not positive.
    """
    day = unix_date("date").alias("day")
    spend_df = materialize(
        spend_df.groupBy("market", day, "channel").agg(*totals("cost"))
    )
    revenue_df = materialize(revenue_df.groupBy("market", day).agg(*totals("revenue")))
    num_market_days = (
        spend_df.select("market", "day")
        .union(revenue_df.drop("revenue"))
        .distinct()
        .count()
    )
    channel_totals = sorted(spend_df.groupBy("channel").sum("cost").collect())
    mean_costs = {channel: cost / num_market_days for channel, cost in channel_totals}

    rows = {
        channel: (channel, cost, cost, False) for channel, cost in mean_costs.items()
    }
    positive_costs = {channel: cost for channel, cost in mean_costs.items() if cost > 0}
    num_days, revenue_scale = revenue_df.agg(
        count_distinct("day"), avg(F.abs("revenue"))
    ).first()
    if positive_costs and revenue_scale and num_days >= _MIN_DAYS:
        num_holdout_days = min(round(_HOLDOUT_SHARE * num_days), _MAX_HOLDOUT_DAYS)
        panel = _build_scaled_panel(
            spend_df, revenue_df, positive_costs, revenue_scale, num_holdout_days
        )
        rows |= {
            row[0]: row
            for row in _fit_budget_rows(panel, positive_costs, revenue_scale, max_shift)
        }
    return create_small_dataframe(spend_df.sparkSession, rows.values(), _BUDGET_SCHEMA)


def allocate_budget(
    max_revenue: np.ndarray,
    half_saturation: np.ndarray,
    current_spend: np.ndarray,
    max_shift: float,
) -> np.ndarray:
    """Maximize revenue at the current total spend by equalizing marginal returns within bounds."""
    min_spend = current_spend * (1 - max_shift)
    max_spend = current_spend * (1 + max_shift)

    def solve_spend(marginal_return: float) -> np.ndarray:
        unconstrained_spend = (
            np.sqrt(max_revenue * half_saturation / marginal_return) - half_saturation
        )
        return np.clip(unconstrained_spend, min_spend, max_spend)

    is_ineffective = max_revenue == 0
    remaining_budget = current_spend.sum() - max_spend[~is_ineffective].sum()
    if is_ineffective.any() and remaining_budget >= min_spend[is_ineffective].sum():
        return np.where(
            is_ineffective,
            current_spend * remaining_budget / current_spend[is_ineffective].sum(),
            max_spend,
        )
    low = 0.0
    high = float((max_revenue / half_saturation).max())
    while low < (mid := (low + high) / 2) < high:
        if solve_spend(mid).sum() >= current_spend.sum():
            low = mid
        else:
            high = mid
    return solve_spend(high)


def _build_scaled_panel(
    spend_df: DataFrame,
    revenue_df: DataFrame,
    mean_costs: dict[str, float],
    revenue_scale: float,
    num_holdout_days: int,
) -> Panel:
    """Build a panel normalized by each channel's mean cost and by mean absolute revenue."""
    channel_rows = [(*entry, i) for i, entry in enumerate(mean_costs.items())]
    channels_df = create_small_dataframe(
        spend_df.sparkSession, channel_rows, "channel string, mean double, number int"
    )
    scaled_spend_df = spend_df.join(channels_df, "channel").withColumns(
        {"channel": col("number"), "cost": col("cost") / col("mean")}
    )
    holdout_days = (
        revenue_df.select("day").distinct().orderBy(desc("day")).take(num_holdout_days)
    )
    scaled_revenue_df = revenue_df.withColumn("revenue", col("revenue") / revenue_scale)
    return Panel(
        scaled_spend_df, scaled_revenue_df, len(mean_costs), holdout_days[-1].day
    )


def _fit_budget_rows(
    panel: Panel, mean_costs: dict[str, float], revenue_scale: float, max_shift: float
) -> list[tuple]:
    curves = panel.fit()
    current_spend = np.array(list(mean_costs.values()))
    errors = panel.holdout_errors(curves)
    half_saturation = current_spend * curves.half_saturation
    max_revenue = revenue_scale * curves.effect * (1 + curves.half_saturation)
    proposed_spend = current_spend
    if errors.beats_baseline:
        proposed_spend = allocate_budget(
            max_revenue, half_saturation, current_spend, max_shift
        )
    channel_metrics = zip(
        curves.carry_over,
        half_saturation,
        max_revenue * half_saturation / (current_spend + half_saturation) ** 2,
        max_revenue * current_spend / (current_spend + half_saturation),
        max_revenue * proposed_spend / (proposed_spend + half_saturation),
    )
    return [
        (
            channel,
            current,
            proposed,
            errors.beats_baseline,
            *metrics,
            errors.model,
            errors.baseline,
        )
        for channel, current, proposed, metrics in zip(
            mean_costs, current_spend, proposed_spend, channel_metrics
        )
    ]
