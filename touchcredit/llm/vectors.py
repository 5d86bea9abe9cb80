"""Shared vector search helpers for input validation, dense matrix conversion and ranking."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, lit, pmod, row_number, xxhash64

from touchcredit.llm.arrays import flatten_lists


def select_valid_vectors(df: DataFrame, key_col: str) -> DataFrame:
    """Select the key and ``embedding`` (as a ``vector`` of doubles) where all values are finite.

    Rows with a null key or embedding are dropped. Duplicate keys keep the lexicographic minimum.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        df.filter(col(key_col).isNotNull() & is_finite)
        .groupBy(col(key_col).cast("long").alias(key_col))
        .agg(F.min(vector).alias("vector"))
    )


def to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each vector column to a matrix, right-padded with zeros to a common width."""
    flattened = [flatten_lists(column) for column in columns]
    width = max(sizes.max(initial=1) for _, sizes in flattened)
    matrices = [
        np.zeros((len(sizes), width), values.dtype) for values, sizes in flattened
    ]
    for matrix, (values, sizes) in zip(matrices, flattened):
        matrix[np.arange(width) < sizes[:, None]] = values
    return matrices


def hash_bucket(key_col: Column | str, num_buckets: int) -> Column:
    return pmod(xxhash64(key_col), lit(num_buckets)).cast("int")


def top_n_per_group(
    df: DataFrame, group_col: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``. No task shuffles more per group."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)
