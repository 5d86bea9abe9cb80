"""Tokenize a batch of texts into words, stored as offsets into the batch's byte buffer."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from touchcredit.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    flatten_strings,
    group_indices,
    mix,
    positions_in_group,
)

SPACE = b" \t\n\v\f\r"
NOT_SPACE = bytes(sorted(set(range(256)) - set(SPACE)))
# Treat all non-ASCII bytes as letters so that multi-byte characters are never split.
ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_classes(*alphabets: bytes) -> np.ndarray:
    """Map each byte to the 1-based index of the last alphabet containing it, or 0 if none does."""
    classes = np.zeros(256, np.uint8)
    for class_id, alphabet in enumerate(alphabets, 1):
        classes[list(alphabet)] = class_id
    return classes


NON_SPACE_CLASSES = byte_classes(NOT_SPACE)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, classes: np.ndarray = NON_SPACE_CLASSES) -> Words:
        """Tokenize texts into maximal runs of bytes that share a non-zero class."""
        data, text_bounds = flatten_strings(texts)
        class_ids = classes[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]])
        starts = boundaries[word_runs]
        return cls(
            data,
            text_bounds,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return group_indices(self.counts)

    def strings(self) -> pa.Array:
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        separators_and_words = as_binary(self.data, np.concatenate([[0], boundaries]))
        return separators_and_words.take(np.arange(1, len(boundaries), 2)).cast(
            pa.string()
        )

    def excerpt(self, start: int, stop: int) -> bytes:
        """Return the bytes spanning words ``start:stop``, including the separators between them."""
        return self.data[self.starts[start] : self.ends[stop - 1]].tobytes()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) // 8
        word_ids = group_indices(chunk_counts)
        chunk_offsets = 8 * positions_in_group(chunk_counts)
        chunks = uint64_windows[self.starts[word_ids] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - chunk_offsets, 8)]
        salts = mix((chunk_offsets + (seed << 32) + 1).astype(np.uint64))
        sums = np.add.reduceat(mix(chunks + salts), sizes_to_offsets(chunk_counts)[:-1])
        return mix(sums + lengths.astype(np.uint64))
