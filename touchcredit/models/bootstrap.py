"""Bootstrap confidence intervals for return on ad spend (ROAS).

To avoid resampling billions of users thousands of times, users are hashed into buckets and the
buckets are resampled. Bucket sums are also i.i.d., so the ratio has the same sampling variability
(Chamandy et al., "Estimating uncertainty for massive data streams", 2012).
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from touchcredit.functions.measures import totals
from touchcredit.functions.moments import parse_date
from touchcredit.operators.catalog import with_catalog

_NUM_BUCKETS = 4_096
_INTERVALS_SCHEMA = (
    "channel string, units long, roas double, roas_low double, roas_high double"
)


def roas_intervals(
    ledger_df: DataFrame,
    catalog_df: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Compute each paid channel's ROAS with a user-level bootstrap confidence interval.

    Each anonymous session is its own sampling unit. Channels without positive cost are excluded.
    """
    tail_probability = (1 - confidence) / 2

    def compute_interval(key: tuple[str], buckets_pdf: pd.DataFrame) -> pd.DataFrame:
        bucket_sums = buckets_pdf.sort_values("bucket")[
            ["cost", "ihc_revenue"]
        ].to_numpy()
        total_cost, total_revenue = bucket_sums.sum(axis=0)
        if total_cost <= 0:
            return pd.DataFrame()
        rng = np.random.default_rng(seed)
        num_buckets = len(bucket_sums)
        resamples = (
            rng.integers(num_buckets, size=num_buckets) for _ in range(num_resamples)
        )
        weights = (
            np.bincount(resample, minlength=num_buckets) for resample in resamples
        )
        ratios = [
            revenue / cost
            for cost, revenue in (w @ bucket_sums for w in weights)
            if cost > 0
        ]
        low, high = np.quantile(
            ratios or [total_revenue / total_cost],
            [tail_probability, 1 - tail_probability],
        )
        return pd.DataFrame(
            [(*key, buckets_pdf["units"].sum(), total_revenue / total_cost, low, high)]
        )

    anonymous_session_id = when(col("user_id").isNull(), col("session_id")).alias(
        "lone_session"
    )
    bucket = pmod(xxhash64(lit(seed), "user_id", "lone_session"), lit(_NUM_BUCKETS))
    return (
        with_catalog(ledger_df, catalog_df)
        .where(col("is_paid") & parse_date("event_date").isNotNull())
        .groupBy("user_id", anonymous_session_id, "channel")
        .agg(*totals("cost", "ihc_revenue"))
        .groupBy("channel", bucket.alias("bucket"))
        .agg(count("*").alias("units"), *totals("cost", "ihc_revenue"))
        .groupBy("channel")
        .applyInPandas(compute_interval, _INTERVALS_SCHEMA)
    )
