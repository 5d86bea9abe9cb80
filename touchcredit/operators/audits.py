"""Data quality checks on inputs and stored credits. They report issues but never raise or repair."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when

from touchcredit.functions.measures import any_of, zero_if_null, total
from touchcredit.functions.moments import is_valid_timestamp
from touchcredit.functions.text import strip
from touchcredit.operators.history import EventHistory
from touchcredit.operators.journeys import MAX_SESSIONS, journey_sizes
from touchcredit.operators.skew import lookup
from touchcredit.schemas import CONVERSIONS, COSTS, FLAGS, SESSIONS, TableSpec

# Round sums before comparing them, so that 0.33 + 0.33 + 0.33 counts as exactly 0.99.
_SUM_DECIMALS = 6


def unbalanced_conversions(credits: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return conversions whose credits do not sum to 1 within the tolerance. Null sums pass."""
    low, high = (round(1 + sign * tolerance, _SUM_DECIMALS) for sign in (-1, 1))
    return (
        credits.groupBy("conv_id")
        .agg(
            F.round(F.sum("ihc"), _SUM_DECIMALS).alias("ihc_sum"),
            F.count("*").alias("credit_rows"),
        )
        .filter(~col("ihc_sum").between(low, high))
    )


def find_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys that are duplicated or have a null in any column.

    ``distinct_values`` counts a key's distinct null-free rows, which distinguishes exact duplicates
    from conflicting records.
    """
    value_cols = [name for name in spec.columns if name not in spec.key]
    null_counts = {
        f"null_{name}_rows": total(when(isnull(name), col("count")))
        for name in value_cols
    }
    is_complete = ~any_of([isnull(name) for name in value_cols])
    violations = [
        col("row_count") > 1,
        col("null_key"),
        *[col(name) > 0 for name in null_counts],
    ]
    return (
        df.groupBy(*spec.columns)
        .count()
        .groupBy(*spec.key)
        .agg(
            F.sum("count").alias("row_count"),
            any_of([isnull(name) for name in spec.key]).alias("null_key"),
            *[count.alias(name) for name, count in null_counts.items()],
            count_if(is_complete).alias("distinct_values"),
        )
        .filter(any_of(violations))
    )


def check_input_quality(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame
) -> DataFrame:
    """Count the raw input rows that fail each data quality check."""

    def build_amount_checks(name: str) -> dict[str, Column]:
        return {"null_amount": isnull(name), "negative_amount": col(name) < 0}

    def build_event_checks(date_col: str, time_col: str) -> dict[str, Column]:
        return {
            "null_user": isnull("user_id"),
            "bad_moment": ~is_valid_timestamp(date_col, time_col),
        }

    session_checks = build_event_checks("event_date", "event_time") | {
        "null_channel": isnull("channel_name"),
        "padded_channel": strip("channel_name") != col("channel_name"),
        "bad_flag": any_of([isnull(flag) | ~col(flag).isin(0, 1) for flag in FLAGS]),
    }
    conversion_checks = build_event_checks(
        "conv_date", "conv_time"
    ) | build_amount_checks("revenue")
    return (
        _profile_table(sessions, SESSIONS, session_checks)
        .unionByName(_profile_table(conversions, CONVERSIONS, conversion_checks))
        .unionByName(_profile_table(costs, COSTS, build_amount_checks("cost")))
    )


def _profile_table(
    df: DataFrame, spec: TableSpec, checks: dict[str, Column]
) -> DataFrame:
    """Return one result row per check, plus one for duplicate rows, computed in a single pass."""
    row_count = col("count")
    failure_counts = {"repeated_row": row_count - 1}
    failure_counts |= {
        name: when(is_invalid, row_count) for name, is_invalid in checks.items()
    }
    return (
        df.groupBy(*spec.columns)
        .count()
        .agg(
            total(row_count).alias("total_rows"),
            *[total(n).alias(c) for c, n in failure_counts.items()],
        )
        .unpivot("total_rows", list(failure_counts), "check_name", "bad_rows")
        .select(
            lit(spec.name).alias("table_name"), "check_name", "bad_rows", "total_rows"
        )
    )


def find_orphan_records(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame, credits: DataFrame
) -> DataFrame:
    """Find costs and credits that reference a nonexistent session or conversion.

    All references to an ID are unioned and aggregated once, which avoids both sorts and joins.
    """

    def select_references(
        df: DataFrame, key: str, role: str, amount: Column | str
    ) -> DataFrame:
        return df.select(lit(key == "session_id"), key, lit(role), amount)

    null_amount = lit(None).cast("double")
    amount = col("amount")
    reference_dfs = [
        select_references(sessions, "session_id", "source", null_amount),
        select_references(conversions, "conv_id", "source", null_amount),
        select_references(costs, "session_id", "cost", "cost"),
        select_references(credits, "session_id", "credit", "ihc"),
        select_references(credits, "conv_id", "credit", "ihc"),
    ]
    is_source, is_cost, is_credit = (
        col("role") == r for r in ("source", "cost", "credit")
    )
    issues_expr = """stack(
        2,
        'cost_without_session', least(cost_rows, 1), cost,
        if(names_session, 'credit_without_session', 'credit_without_conversion'), credit_rows, ihc
    ) AS (issue, row_count, amount)"""
    return (
        reduce(DataFrame.union, reference_dfs)
        .toDF("names_session", "missing_id", "role", "amount")
        .filter(col("missing_id").isNotNull())
        .groupBy("missing_id", "names_session")
        .agg(
            bool_or(is_source).alias("exists"),
            count_if(is_cost).alias("cost_rows"),
            zero_if_null(F.max(when(is_cost, amount))).alias("cost"),
            count_if(is_credit).alias("credit_rows"),
            total(when(is_credit, amount)).alias("ihc"),
        )
        .filter(~col("exists"))
        .selectExpr("missing_id", issues_expr)
        .filter("row_count > 0")
        .select("issue", "missing_id", "row_count", "amount")
    )


def find_stale_conversions(history: EventHistory, credits: DataFrame) -> DataFrame:
    """Find scored conversions whose credited sessions no longer exactly match their journey."""
    pairs = credits.select("conv_id", "session_id").distinct()
    credited_df = pairs.groupBy("conv_id").agg(
        F.count("session_id").alias("credited_sessions")
    )
    matched_df = (
        history.match(pairs, history.orders, credits).groupBy("conv_id").count()
    )
    journey_length = zero_if_null("session_count")
    matched_count = zero_if_null("count")
    return (
        credited_df.join(history.conversions.select("conv_id").distinct(), "conv_id")
        .join(matched_df, "conv_id", "left")
        .join(journey_sizes(history), "conv_id", "left")
        .select(
            "conv_id",
            journey_length.alias("journey_sessions"),
            "credited_sessions",
            (journey_length - matched_count).alias("missing_sessions"),
            (col("credited_sessions") - matched_count).alias("extra_sessions"),
        )
        .filter("missing_sessions > 0 OR extra_sessions > 0")
    )


def reconcile_revenue(
    history: EventHistory, credits: DataFrame, max_sessions: int = MAX_SESSIONS
) -> DataFrame:
    """Aggregate booked and credited revenue by conversion date and attribution outcome."""
    known_sessions = (
        history.sessions.select("session_id")
        .distinct()
        .withColumn("is_known", lit(True))
    )
    credit_totals = (
        lookup(credits, known_sessions, "session_id")
        .groupBy("conv_id")
        .agg(total(when(col("is_known"), col("ihc"))).alias("ihc"))
    )
    outcome = (
        when(col("ihc").isNotNull(), "credited")
        .when(col("user_id").isNull(), "no_user")
        .when(~is_valid_timestamp("conv_date", "conv_time"), "bad_moment")
        .when(col("session_count").isNull(), "no_sessions")
        .when(col("session_count") > max_sessions, "too_long")
        .otherwise("unscored")
    )
    return (
        history.conversions.dropDuplicates(["conv_id"])
        .join(credit_totals, "conv_id", "left")
        .join(journey_sizes(history).drop("revenue"), "conv_id", "left")
        .groupBy("conv_date", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("conversions"),
            total("revenue").alias("revenue"),
            total(col("ihc") * col("revenue")).alias("credited_revenue"),
        )
    )
