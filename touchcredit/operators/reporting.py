"""The channel report: cost, credit and attributed revenue per channel and session date."""

from collections.abc import Collection, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from touchcredit.functions.measures import safe_divide, total, totals
from touchcredit.operators.skew import lookup
from touchcredit.schemas import REPORT

MEASURES = ("cost", "ihc", "ihc_revenue")


class CostMode(StrEnum):
    """Controls how many times a session's cost is counted.

    ``PER_CREDIT`` counts it once per conversion the session is credited to, or once if there are
    none. The standard report uses this mode and overstates spend. ``PER_SESSION`` is actual spend.
    """

    PER_CREDIT = "per_credit"
    PER_SESSION = "per_session"

    def cost(self) -> Column:
        """Return the cost expression for a ledger row."""
        if self is CostMode.PER_SESSION:
            return col("cost")
        return col("cost") * coalesce("credit_rows", lit(1))


def with_costs(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Deduplicate sessions and costs, then left join them. Each side is shuffled only once."""
    join_keys = ["session_id"]
    return sessions.dropDuplicates(join_keys).join(
        costs.dropDuplicates(join_keys), join_keys, "left"
    )


def session_earnings(
    credits: DataFrame, conversions: DataFrame, hot_keys: Collection | None = None
) -> DataFrame:
    """Aggregate ``credit_rows``, ``ihc`` and ``ihc_revenue`` per credited ``session_id``.

    All credit rows are included; those with no matching conversion add credit but no revenue.
    Pre-aggregating means a session in many journeys still joins as one row. Unless ``hot_keys``
    is provided, credits are counted and sampled to detect skewed conversion IDs.
    """
    revenues = conversions.select("conv_id", "revenue").dropDuplicates(["conv_id"])
    return (
        lookup(credits, revenues, "conv_id", hot=hot_keys)
        .groupBy("session_id")
        .agg(
            count("*").alias("credit_rows"),
            F.sum("ihc").alias("ihc"),
            F.sum(col("ihc") * col("revenue")).alias("ihc_revenue"),
        )
    )


def build_ledger(
    sessions: DataFrame, costs: DataFrame, earnings: DataFrame
) -> DataFrame:
    """Return one row per session with its ``date``, cost and earnings, null where missing."""
    ledger = with_costs(sessions, costs).join(earnings, "session_id", "left")
    return ledger.withColumn("date", col("event_date"))


def build_session_ledger(
    sessions: DataFrame,
    costs: DataFrame,
    credits: DataFrame,
    conversions: DataFrame,
    hot_keys: Collection | None = None,
) -> DataFrame:
    """Compute session earnings from the credits and pass them to ``build_ledger``."""
    return build_ledger(
        sessions, costs, session_earnings(credits, conversions, hot_keys)
    )


def channel_report(
    ledger: DataFrame,
    cost_mode: CostMode = CostMode.PER_CREDIT,
    by: Sequence[str] = REPORT.key,
) -> DataFrame:
    """Aggregate a ledger, by default by raw channel name and date, keeping null keys."""
    cost = total(CostMode(cost_mode).cost()).alias("cost")
    return ledger.groupBy(*by).agg(cost, *totals("ihc", "ihc_revenue"))


def true_spend_report(ledger: DataFrame) -> DataFrame:
    """Build the report using actual spend, with the standard report's cost as ``reported_cost``."""
    reported_cost = total(CostMode.PER_CREDIT.cost()).alias("reported_cost")
    return ledger.groupBy(*REPORT.key).agg(*totals(*MEASURES), reported_cost)


def with_ratios(report: DataFrame, suffix: str = "") -> DataFrame:
    """Add cost per order and return on ad spend; each is null unless its divisor is positive."""
    return report.withColumns(
        {
            f"cpo{suffix}": safe_divide(f"cost{suffix}", f"ihc{suffix}"),
            f"roas{suffix}": safe_divide(f"ihc_revenue{suffix}", f"cost{suffix}"),
        }
    )


def compare_reports(new_report: DataFrame, old_report: DataFrame) -> DataFrame:
    """Full outer join two reports on the report key, prefixing the old columns with ``old_``."""
    old_report = old_report.toDF(*[f"old_{name}" for name in old_report.columns])
    join_condition = [col(name).eqNullSafe(col(f"old_{name}")) for name in REPORT.key]
    return (
        new_report.join(old_report, join_condition, "full")
        .withColumns({name: coalesce(name, f"old_{name}") for name in REPORT.key})
        .drop(*[f"old_{name}" for name in REPORT.key])
    )
