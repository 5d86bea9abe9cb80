"""Batch text encoding with a ``tokenizers`` file, caching the token ids of each distinct word."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from touchcredit.llm import arrays
from touchcredit.llm.texts import slice_by_size
from touchcredit.llm.words import SPACE, byte_classes

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = byte_classes(SPACE + b"\xc2\xe1\xe2\xe3").astype(bool)
_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 1 << 16


class BatchEncoder:
    """Batch equivalent of ``Tokenizer.encode`` without special tokens.

    Special-token strings in the input are encoded as plain text.

    A byte-level tokenizer starts a new pre-token at every space followed by a non-whitespace
    character. Texts are split into chunks at those positions, and each chunk's token ids are stored
    in a size-limited cache. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str):
        # Default to single-threaded encoding, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _get_token_byte_lengths(json.loads(tokenizer_json))
        self._chunks = pa.array([], pa.binary())
        self._chunk_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            token_ids, sizes = arrays.flatten_lists(self._encode_whole(texts))
            return token_ids, arrays.sizes_to_offsets(sizes)
        data, text_offsets = arrays.flatten_strings(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = arrays.as_binary(data, chunk_offsets).dictionary_encode()
        encoded_chunks = self._recall(chunks.dictionary).take(chunks.indices)
        first_chunk_idx = chunk_offsets.searchsorted(text_offsets)
        return (
            encoded_chunks.values.to_numpy(),
            encoded_chunks.offsets.to_numpy()[first_chunk_idx],
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._chunk_ids.nbytes > _MAX_CACHE_BYTES:
            self._chunks, self._chunk_ids = self._chunks[:0], self._chunk_ids[:0]
        input_idx = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_idx = np.full(len(chunks) + 1, -1)
        cache_idx[input_idx] = np.arange(len(input_idx))
        misses = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[misses] = len(self._chunks) + np.arange(len(misses))
        self._chunks = pa.concat_arrays([self._chunks, chunks.take(misses)])
        self._chunk_ids = pa.concat_arrays(
            [self._chunk_ids, self._encode_chunks(chunks.take(misses))]
        )
        return self._chunk_ids.take(cache_idx[:-1])

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in concatenated groups, then split the token ids per chunk by byte offset."""
        data, offsets = arrays.flatten_strings(chunks)
        can_append = _word_start_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_append[::64] = False
        strings = arrays.as_binary(data, offsets[np.append(~can_append, True)]).cast(
            pa.string()
        )
        token_ids = arrays.flatten_lists(self._encode_whole(strings))[0]
        return arrays.as_lists(
            token_ids,
            arrays.sizes_to_offsets(self._token_bytes[token_ids]).searchsorted(offsets),
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        token_ids = (
            encoding.ids
            for batch_slice in slice_by_size(texts, _BYTES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
        )
        return pa.array(token_ids, pa.list_(pa.int32()), size=len(texts))


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace, with an extra entry for the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    mask[: max(len(data) - 1, 0)] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[
        data[1:]
    ]
    return mask


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token id's byte length, or ``None`` if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(token["special"] for token in config["added_tokens"])
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths
