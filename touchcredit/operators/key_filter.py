"""Bloom filters for prefiltering a large table against many keys without a shuffle.

Only candidate rows then need an exact join. The filter affects shuffle size, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from touchcredit.sources.workspace import materialize

# With 16 bits per key, four of them set, the false positive rate is under 1%.
_WORDS_PER_PAGE = 16
_KEYS_PER_PAGE = 64
_BITS_SET = 4

# Caps the bit array at 32 MB. Beyond 16 million keys, the false positive rate increases.
MAX_PAGES = 1 << 18


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a broadcast table. Null is treated as a regular key.

    The key columns must have the same names and types in every DataFrame it is applied to.
    """

    key: tuple[str, ...]
    pages: DataFrame
    page_count: int

    @classmethod
    def of(cls, rows: DataFrame, *key: str) -> BloomFilter:
        """Build a filter from the keys of a stored or materialized table."""
        return cls._of_hashes(rows.select(xxhash64(*key).alias("hash")), key)

    @classmethod
    def of_repeated(cls, rows: DataFrame, *key: str) -> BloomFilter:
        """Build a filter from the duplicate keys, shuffling only key hashes."""
        hash_counts = rows.groupBy(xxhash64(*key).alias("hash")).count()
        return cls._of_hashes(
            materialize(hash_counts.filter("count > 1").select("hash")), key
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key matches the filter, including false positives."""
        return self._probe(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows excluded from ``candidates``."""
        return self._probe(rows, "left_anti")

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, key: tuple[str, ...]) -> BloomFilter:
        page_count = min(hashes.count() // _KEYS_PER_PAGE + 1, MAX_PAGES)
        page_index, word_index, mask = _locate_bits(col("hash"), page_count)
        words = [
            bit_or(when(word_index == i, mask).otherwise(0))
            for i in range(_WORDS_PER_PAGE)
        ]
        # Shuffle hashes first: they are smaller than the sparse pages from partial aggregation.
        repartitioned = hashes.withColumn("filter_page", page_index).repartition(
            "filter_page"
        )
        pages = repartitioned.groupBy("filter_page").agg(
            array(*words).alias("filter_words")
        )
        return cls(key, materialize(pages), page_count)

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        page_index, word_index, mask = _locate_bits(
            xxhash64(*self.key), self.page_count
        )
        missing_bits = mask.bitwiseAND(bitwise_not(get("filter_words", word_index)))
        might_contain = (page_index == col("filter_page")) & (missing_bits == 0)
        return rows.join(broadcast(self.pages), might_contain, how)


class Duplicates(NamedTuple):
    """A Bloom filter of a table's duplicate ``keys``, and the distinct ``rows`` that match it."""

    keys: BloomFilter
    rows: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, *key: str, also: DataFrame | None = None
    ) -> Duplicates:
        """Find duplicates in a stored table. Keys shared with ``also`` count as duplicates."""
        keys = rows if also is None else rows.select(*key).union(also.select(*key))
        duplicate_filter = BloomFilter.of_repeated(keys, *key)
        return cls(duplicate_filter, duplicate_filter.candidates(rows).distinct())

    def materialized(self) -> Duplicates:
        """Return a copy with the rows materialized for reuse."""
        return Duplicates(self.keys, materialize(self.rows, dense=True))


def deduplicate(
    rows: DataFrame, *key: str, repeats: Duplicates | None = None
) -> DataFrame:
    """Return the distinct rows of a stored table, shuffling only candidate duplicates.

    Pass ``repeats`` to reuse duplicates already computed for the table.
    """
    repeats = repeats or Duplicates.of(rows, *key)
    return repeats.keys.others(rows).union(repeats.rows)


def _locate_bits(key_hash: Column, page_count: int) -> tuple[Column, Column, Column]:
    """Map a hash to its page index, word index within the page, and bitmask within the word."""

    def extract_index(shift: int, modulus: int) -> Column:
        return (shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    one = lit(1).cast("long")
    bits_used = 6 * _BITS_SET
    masks = [
        call_function("shiftleft", one, extract_index(shift, 64))
        for shift in range(0, bits_used, 6)
    ]
    page_index = extract_index(bits_used + _WORDS_PER_PAGE.bit_length(), page_count)
    return (
        page_index,
        extract_index(bits_used, _WORDS_PER_PAGE),
        reduce(lambda a, b: a.bitwiseOR(b), masks),
    )
