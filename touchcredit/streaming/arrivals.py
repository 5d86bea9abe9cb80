"""Stream deduplication that detects each row's first arrival within an aggregation.

``dropDuplicates`` on a stream shuffles every duplicate of a row to one task. An aggregation
combines duplicates before the shuffle, and can also merge partial records from two streams. It
requires the ``update`` output mode, in which each micro-batch emits the keys it updated.

On a stream, ``current_timestamp`` returns the micro-batch timestamp, which Spark records and reuses
on replay. It is used here to identify the micro-batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, when


def with_arrival_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``arrived_at``, for use by ``arrival_range``."""
    return stream.withColumn("arrived_at", current_timestamp())


def arrival_range(condition: Column) -> Column:
    """Aggregate the first and last micro-batch timestamps of rows matching ``condition``."""
    arrival_time = when(condition, col("arrived_at"))
    return struct(F.min(arrival_time).alias("first"), F.max(arrival_time).alias("last"))


def is_first_arrival(range_col: str) -> Column:
    """Check whether an ``arrival_range`` covers only the current micro-batch; null if empty."""
    batch_time = current_timestamp()
    return (col(range_col)["first"] == batch_time) & (
        col(range_col)["last"] == batch_time
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives."""
    return (
        with_arrival_time(stream)
        .groupBy(*stream.columns)
        .agg(arrival_range(lit(True)).alias("arrived"))
        .filter(is_first_arrival("arrived"))
        .drop("arrived")
    )
