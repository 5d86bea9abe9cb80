"""Document column helpers and utilities for processing text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20

ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_MAX_BYTES = 4 << 20


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_hash() -> Column:
    """Hash ``text`` to form a composite key with ``doc_id``, which may be null or non-unique."""
    return xxhash64("text").alias("text_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left-join ``(doc_id, text_hash, value)`` rows to add ``output_col``, null where unmatched."""
    right_id, right_hash, left_hash = (
        unique_column_name(docs, base)
        for base in ("owner_id", "owner_hash", "own_hash")
    )
    join_condition = col("doc_id").eqNullSafe(col(right_id)) & (
        col(left_hash) == col(right_hash)
    )
    # Hash before the join so the text is not shuffled unless it is needed downstream.
    hashed_docs = docs.withColumn(left_hash, text_hash())
    return hashed_docs.join(
        findings.toDF(right_id, right_hash, output_col), join_condition, "left"
    ).drop(right_id, right_hash, left_hash)


def slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices that each exceed ``target_size`` by at most their last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_by_size(values: pa.Array, target_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Return ``slices`` sized by byte length for string or binary values, or by list length."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slices(length_func(values).fill_null(0).to_numpy(), target_size)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches so ``column`` totals about ``target_size``; one large value may exceed it."""
    for batch in batches:
        for batch_slice in slice_by_size(batch[column], target_size):
            yield batch[batch_slice]
            # Arrow's pool would otherwise retain freed memory, leaving it unavailable to NumPy.
            pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size limit suited to rows containing full texts.

    Spark sends up to 64 MB to Python per batch, and each task holds several off-heap copies of it.
    This sets the session's limit to ``ARROW_MAX_BYTES`` unless one is already configured. The
    setting is not restored, because Spark reads it only when the result is computed.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_MAX_BYTES_KEY, None) is None:
        conf.set(ARROW_MAX_BYTES_KEY, ARROW_MAX_BYTES)
    return df.mapInArrow(func, schema)


def map_column(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], pa.Array],
    output_ddl: str,
    keep_cols: Sequence[str],
    target_size: int = BATCH_BYTES,
) -> DataFrame:
    """Return ``keep_cols`` plus a column computed by applying ``func`` to batches of ``input_col``.

    ``output_ddl`` declares the new column, e.g. ``"size long"``. It replaces any column of the same
    name in ``keep_cols``.
    """
    (output_field,) = StructType.fromDDL(output_ddl)
    keep_cols = [
        name for name in keep_cols if name.lower() != output_field.name.lower()
    ]
    schema = StructType([*df.select(*keep_cols).schema, output_field])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, target_size, output_field.name):
            *passthrough, values = batch.columns
            yield pa.record_batch([*passthrough, func(values)], names=schema.names)

    return map_texts(
        df.select(*keep_cols, input_col.alias(output_field.name)), map_batches, schema
    )
