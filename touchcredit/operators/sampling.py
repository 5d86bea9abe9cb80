"""Estimate channel credit from a sample of conversions to reduce scoring calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from touchcredit.functions.measures import total
from touchcredit.functions.text import strip
from touchcredit.operators.credits import built_in_credits


def draw(conversions: DataFrame, probability: float, seed: int) -> DataFrame:
    """Sample conversions by ID hash, so selection is independent of duplicates and row order."""
    if not 0 < probability <= 1:
        raise ValueError(
            f"the probability must be above 0 and at most 1, not {probability}"
        )
    normalized_hash = xxhash64(lit(seed), "conv_id") / 2.0**64 + 0.5
    return conversions.filter(normalized_hash <= probability)


def estimate_channel_credit(
    sessions: DataFrame, conversions: DataFrame, probability: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sum each channel's credit over a sample and extrapolate it to all conversions."""
    sampled_conversions = draw(conversions, probability, seed)
    credits = built_in_credits(sessions, sampled_conversions).select(
        "channel_label", "ihc"
    )
    channel_names = sessions.select("channel_name").distinct()
    channel_labels = channel_names.select(strip("channel_name").alias("channel_label"))
    return (
        credits.unionByName(channel_labels, allowMissingColumns=True)
        .groupBy("channel_label")
        .agg(total("ihc").alias("sampled_ihc"))
        .withColumn("estimated_ihc", col("sampled_ihc") * (1 / probability))
    )
