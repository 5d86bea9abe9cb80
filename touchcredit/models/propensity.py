"""Conversion propensity scoring for known users."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    lit,
    log2,
    struct,
    when,
)

from touchcredit.functions.measures import sum_columns, total
from touchcredit.functions.moments import parse_date
from touchcredit.operators.history import (
    union_events,
    place_conversions,
    place_sessions,
)
from touchcredit.schemas import FLAGS
from touchcredit.sources.workspace import materialize

_REGULARIZATION = 1e-3


def predict_conversion_propensity(
    sessions_df: DataFrame,
    conversions_df: DataFrame,
    cutoff: datetime.date,
    horizon_days: int = 28,
) -> DataFrame:
    """Predict the probability that each user seen before the cutoff orders within the next horizon.

    A logistic regression is trained on a snapshot from one horizon earlier, so no data on or after
    the cutoff leaks into the model. ``converted`` holds the actual outcome, for evaluation.
    """
    snapshots_df = materialize(
        _build_user_snapshots(sessions_df, conversions_df, cutoff, horizon_days)
    )
    probability = _fit_logistic_regression(
        snapshots_df.filter("past.sessions > 0").select("past.*")
    )
    users_df = snapshots_df.filter("now.sessions > 0").select("user_id", "now.*")
    return users_df.select(
        "user_id", "sessions", "converted", probability.alias("probability")
    )


def _build_user_snapshots(
    sessions_df: DataFrame,
    conversions_df: DataFrame,
    cutoff: datetime.date,
    horizon_days: int,
) -> DataFrame:
    """Build per-user snapshots as of the cutoff (``now``) and one horizon earlier (``past``)."""
    day = col("day")
    is_session = col("is_session")

    def days_from_cutoff(date_col: str) -> Column:
        return datediff(parse_date(date_col), lit(cutoff)).alias("day")

    def build_snapshot(as_of_day: int) -> Column:
        is_prior_session = is_session & (day < as_of_day)
        is_prior_order = ~is_session & (day < as_of_day)
        is_order_in_horizon = ~is_session & day.between(
            as_of_day, as_of_day + horizon_days - 1
        )
        return struct(
            count_if(is_prior_session).alias("sessions"),
            count_if(is_prior_session & (day >= as_of_day - 7)).alias(
                "sessions_last_week"
            ),
            *[
                count_if(is_prior_session & (col(flag) == 1)).alias(flag)
                for flag in FLAGS
            ],
            count_if(is_prior_order).alias("orders"),
            (as_of_day - F.max(when(is_prior_session, day))).alias(
                "days_since_session"
            ),
            (as_of_day - F.max(when(is_prior_order, day))).alias("days_since_order"),
            bool_or(is_order_in_horizon).alias("converted"),
        )

    visits_df = place_sessions(sessions_df).select(
        "user_id", "session_id", days_from_cutoff("event_date"), *FLAGS
    )
    orders_df = place_conversions(conversions_df).select(
        "user_id", "conv_id", days_from_cutoff("conv_date")
    )
    return (
        union_events(visits_df.distinct(), orders_df.distinct())
        .groupBy("user_id")
        .agg(
            build_snapshot(-horizon_days).alias("past"), build_snapshot(0).alias("now")
        )
    )


def _feature_columns() -> list[Column]:
    """Return features with log-binned counts, keeping cardinality low for any number of users."""
    count_cols = [
        "sessions",
        "sessions_last_week",
        *FLAGS,
        "orders",
        "days_since_session",
    ]
    ordered_since_last_session = (
        col("days_since_order") <= col("days_since_session")
    ).eqNullSafe(True)
    return [F.round(2 * log2(col(name) + 1)) for name in count_cols] + [
        ordered_since_last_session.cast("double")
    ]


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over snapshot columns."""
    features = _feature_columns()
    label = col("converted").cast("double").alias("label")
    weighted_df = materialize(
        train_df.groupBy(array(*features).alias("cell"), label).count()
    )
    num_users, num_converted = weighted_df.agg(
        total("count"), total(col("count") * col("label"))
    ).first()
    if num_converted in (0, num_users):
        return lit((num_converted + 1) / (num_users + 2))
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION, tol=1e-4
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(col("cell")))
    )
    terms = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return 1 / (1 + exp(-sum_columns(terms) - model.intercept))
