"""Bitmap prefilter that avoids shuffling long texts in joins where few rows match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from touchcredit.llm.texts import unique_column_name, with_findings

# The bitmap stores 2^24 bits in 64-bit words, so at most 262,144 pairs of longs are broadcast.
_WORD_INDEX_BITS = 18


def split_by_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and the rest.

    The integer keys are hashed into a fixed-size bitmap (a single-hash Bloom filter). Beyond about
    ten million keys it saturates and most rows pass, which affects performance but not correctness.
    """
    key_hash = xxhash64(col(key).cast("long"))
    word_idx = shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS)
    bit_idx = key_hash.bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
    index_col = unique_column_name(df, "word_number")
    word_col = unique_column_name(df, "word")
    bitmap = keys_df.groupBy(word_idx.alias(index_col)).agg(
        bit_or(bit_mask).alias(word_col)
    )
    joined = df.join(broadcast(bitmap), word_idx == col(index_col), "left")
    is_set = coalesce(word_col, lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_set).drop(index_col, word_col), joined.filter(~is_set).drop(
        index_col, word_col
    )


def with_sparse_findings(
    docs: DataFrame, findings: DataFrame, output_col: str
) -> DataFrame:
    """Attach findings like ``with_findings``, shuffling only the documents that may have any."""
    candidate_docs, unmatched_docs = split_by_bitmap_filter(docs, findings, "doc_id")
    return with_findings(candidate_docs, findings, output_col).unionByName(
        unmatched_docs, allowMissingColumns=True
    )
