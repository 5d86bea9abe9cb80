"""Mapping of raw tracker channel names to the marketing channel catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct

from touchcredit.functions.evaluation import evaluate_once
from touchcredit.functions.measures import totals
from touchcredit.functions.moments import parse_date
from touchcredit.functions.text import normalise_name
from touchcredit.sources.workspace import create_small_dataframe

UNMAPPED = "unmapped"

_BROADCAST_ROWS = 50_000


def with_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``channel``, ``channel_group`` and ``is_paid`` by looking up ``channel_name``.

    Matching ignores case and surrounding whitespace, and duplicate catalog entries resolve to the
    minimum. Unmatched rows get the channel 'unmapped' and nulls in the other two columns.
    """
    entry = struct(col("channel_name").alias("channel"), "channel_group", "is_paid")
    lookup_df = catalog.select(
        normalise_name("channel_name").alias("spelling"), entry.alias("entry")
    )
    head_rows = lookup_df.take(_BROADCAST_ROWS + 1)
    if len(head_rows) <= _BROADCAST_ROWS:
        deduplicated = dict(sorted(head_rows, reverse=True))
        lookup_df = broadcast(
            create_small_dataframe(
                rows.sparkSession, deduplicated.items(), lookup_df.schema
            )
        )
    else:
        lookup_df = lookup_df.groupBy("spelling").agg(F.min("entry").alias("entry"))
    return (
        rows.join(lookup_df, normalise_name("channel_name") == col("spelling"), "left")
        .select(*rows.columns, "entry.*")
        .fillna({"channel": UNMAPPED})
    )


def with_channel_group(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``channel_group``, defaulting to 'unmapped' for names missing from the catalog."""
    return with_catalog(rows, catalog).fillna({"channel_group": UNMAPPED})


def aggregate_daily_totals(
    ledger: DataFrame, catalog: DataFrame, *measures: str
) -> DataFrame:
    """Count ``sessions`` and sum measures per catalog channel and valid date.

    Expects deduplicated sessions. Pre-aggregates by raw name and date to keep the join small.
    """
    raw_totals = ledger.groupBy("channel_name", "event_date").agg(
        count("*").alias("sessions"), *totals(*measures)
    )
    return (
        with_catalog(raw_totals, catalog)
        .withColumn("date", evaluate_once(parse_date("event_date")))
        .filter(col("date").isNotNull())
        .groupBy("channel", "date", "channel_group", "is_paid")
        .agg(*totals("sessions", *measures))
    )
