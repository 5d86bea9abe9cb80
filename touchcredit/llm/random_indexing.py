"""Word vectors built with random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of adjacent words across the corpus, so words in similar contexts get similar vectors. The
sums are integers and are computed in one pass. Words are hashed into a fixed number of slots, which
bounds the table size regardless of vocabulary size. Runs of punctuation count as words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from touchcredit.llm import arrays
from touchcredit.llm.texts import split_batches, map_texts, to_valid_utf8
from touchcredit.llm.words import ALPHANUMERIC, NOT_SPACE, Words, byte_classes
from touchcredit.operators.skew import get_shuffle_partitions

_WORD_AND_PUNCTUATION_CLASSES = byte_classes(NOT_SPACE, ALPHANUMERIC)
_SIGNS = (1, -1, 1, -1)
_NUM_STRIPES = 256
_WORDS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit-length vector per hash slot."""

    table: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, slots: int = 1 << 15, dimensions: int = 64
    ) -> WordVectors:
        """Learn word vectors by summing contexts within each task, then by stripe of slots."""
        schema = "stripe int, sums binary"
        texts = docs.select(to_valid_utf8().alias("text"))
        partial_sums = map_texts(
            texts, partial(_compute_context_sums, slots, dimensions), schema
        )
        # With more tasks than stripes, salt the stripe key and pre-aggregate.
        if (num_salts := get_shuffle_partitions(docs.sparkSession) // _NUM_STRIPES) > 1:
            salted = partial_sums.withColumn("lane", spark_partition_id() % num_salts)
            partial_sums = salted.groupBy("stripe", "lane").applyInArrow(
                _merge_partial_sums, schema
            )
        stripes = (
            partial_sums.groupBy("stripe")
            .applyInArrow(_merge_partial_sums, schema)
            .toArrow()
            .sort_by("stripe")
        )
        table = np.zeros((slots, dimensions), np.float32)
        for sign, dim_indices in zip(
            _SIGNS, _get_nonzero_dimensions(slots, dimensions)
        ):
            table[np.arange(slots), dim_indices] += sign
        if len(stripes):
            sums = arrays.flatten_strings(stripes["sums"].combine_chunks())[0].view(
                np.int64
            )
            contexts = sums.reshape(slots, dimensions).astype(float)
            # Project out the component common to all words, since it does not distinguish them.
            mean_direction = _unit(contexts.sum(0))
            table = _unit(table) + _unit(
                contexts - np.outer(contexts @ mean_direction, mean_direction)
            )
        return cls(_unit(table).astype(np.float32))

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text: its mean word vector and four summary statistics.

        The statistics are the norm of the mean, the mean cosine similarities of words one and two
        positions apart, and the log word count. A text with no words gets all zeros.
        """
        words = Words.of(texts, _WORD_AND_PUNCTUATION_CLASSES)
        slot_ids = _hash_to_slots(words, len(self.table))
        bounds = words.bounds.tolist()
        sums = np.zeros((len(texts), self.table.shape[1]))
        cosine_sums = np.zeros((len(texts), 2))
        for text_idx, (text_start, text_end) in enumerate(zip(bounds, bounds[1:])):
            for start in range(text_start, text_end, _WORDS_PER_BATCH):
                vectors = self.table.take(
                    slot_ids[start : min(start + _WORDS_PER_BATCH + 2, text_end)], 0
                )
                sums[text_idx] += np.einsum("ij->j", vectors[:_WORDS_PER_BATCH])
                for lag in (1, 2):
                    shifted = vectors[lag : lag + _WORDS_PER_BATCH]
                    cosine_sums[text_idx, lag - 1] += np.einsum(
                        "ij,ij->", vectors[: len(shifted)], shifted
                    )
        counts = np.maximum(words.counts, 1)[:, None]
        means = sums / counts
        norms = np.linalg.norm(means, axis=1)
        return np.column_stack([means, norms, cosine_sums / counts, np.log(counts)])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _hash_to_slots(words: Words, slots: int) -> np.ndarray:
    return (words.hashes() % slots).astype(np.int64)


def _get_nonzero_dimensions(slots: int, dimensions: int) -> np.ndarray:
    """Return the dimension assigned to each of ``_SIGNS`` in each slot's index vector."""
    hashes = arrays.mix(np.arange(1, len(_SIGNS) * slots + 1, dtype=np.uint64))
    return (hashes % dimensions).astype(np.int32).reshape(len(_SIGNS), slots)


def _compute_context_sums(
    slots: int, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(slots * dimensions, np.int64)
    nonzero_dims = _get_nonzero_dimensions(slots, dimensions)
    for batch in split_batches(batches):
        words = Words.of(batch["text"], _WORD_AND_PUNCTUATION_CLASSES)
        slot_ids = _hash_to_slots(words, slots)
        is_same_text = np.diff(words.text_numbers) == 0
        left = slot_ids[:-1][is_same_text]
        right = slot_ids[1:][is_same_text]
        for row_offsets, neighbour_slots in (
            (left * dimensions, right),
            (right * dimensions, left),
        ):
            for sign, dim_indices in zip(_SIGNS, nonzero_dims):
                np.add.at(sums, row_offsets + dim_indices[neighbour_slots], sign)
    if sums.any():
        stripes = arrays.as_binary(
            sums, np.arange(_NUM_STRIPES + 1) * len(sums) // _NUM_STRIPES
        )
        yield pa.record_batch(
            {"stripe": np.arange(_NUM_STRIPES, dtype=np.int32), "sums": stripes}
        )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += (
            arrays.flatten_strings(batch["sums"])[0]
            .view(np.int64)
            .reshape(len(batch), -1)
            .sum(0)
        )
    sums = arrays.as_binary(total, [0, len(total)])
    yield pa.record_batch({"stripe": batch["stripe"][:1], "sums": sums})
