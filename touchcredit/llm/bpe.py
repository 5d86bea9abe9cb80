"""Byte-level BPE encoding and decoding with tiktoken-compatible token ids.

Each task encodes a batch's distinct pre-tokens together. Their bytes form one doubly linked list,
and a bucket queue groups list positions by merge rank. A hierarchical bitmap over the buckets
yields the next rank by find-first-set; entries invalidated by earlier merges are skipped when their
bucket is popped. The cost of a merge is independent of pre-token length, so a megabyte without
whitespace is no more expensive than a megabyte of words.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchcredit.llm import arrays
from touchcredit.llm.pre_tokens import PreTokenizer
from touchcredit.llm.texts import map_column, to_valid_utf8

# The pre-tokenisation pattern used by GPT-2 family vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = np.iinfo(np.int32).max
_BATCH_BYTES = 4 << 20


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """Encode each ``text`` without truncation, returning the ``keep`` columns and ``token_ids``.

    The ids are an array or, if ``packed``, one binary value of little-endian unsigned 32-bit
    integers. Each input row yields one output row, regardless of duplicates or other column values.
    Null or empty text yields no ids, and empty input yields no rows. There are no special tokens,
    and rank ties merge leftmost first. Letter classification follows tiktoken's Unicode version.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return (arrays.as_binary if packed else arrays.as_lists)(
            *vocabulary.encode(texts)
        )

    output_field = "token_ids " + ("binary" if packed else "array<int>")
    return map_column(
        docs_df, to_valid_utf8(), encode_batch, output_field, keep, _BATCH_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed or array ``token_ids``, returning the ``keep`` columns and ``decoded`` bytes.

    Null ``token_ids`` decode to empty bytes. An out-of-vocabulary id raises an error.
    """

    def decode_batch(encoded: pa.Array) -> pa.Array:
        if pa.types.is_nested(encoded.type):
            ids, sizes = arrays.flatten_lists(encoded)
            return vocabulary.decode(ids, arrays.sizes_to_offsets(sizes))
        data, offsets = arrays.flatten_strings(encoded)
        return vocabulary.decode(data.view("<u4"), offsets // 4)

    return map_column(df, col("token_ids"), decode_batch, "decoded binary", keep)


class Vocabulary:
    """A BPE vocabulary whose merge ranks are also token ids. Must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.splitter = PreTokenizer(pattern)
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        sentinel = (np.iinfo(np.int64).max, _NO_RANK)
        self._pairs, self._pair_ranks = np.array([*merges, sentinel]).T.copy()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            entries = filter(None, map(bytes.split, lines))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def merged_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_RANK`` if it cannot be merged."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        pre_tokens = self.splitter.split(texts)
        dict_encoded = pre_tokens.flatten().cast(pa.binary()).dictionary_encode()
        ids, offsets = _LinkedTokenList(dict_encoded.dictionary, self).merge_all()
        id_lists = arrays.as_lists(ids, offsets).take(dict_encoded.indices)
        text_offsets = id_lists.offsets.to_numpy()[pre_tokens.offsets.to_numpy()]
        return id_lists.values.to_numpy(), text_offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = arrays.flatten_strings(tokens)
        return arrays.as_binary(data, token_offsets[offsets])


class RankQueue:
    """A bucket queue of positions by rank. A 64-ary hierarchical bitmap marks non-empty buckets."""

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-num_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = arrays.run_starts(ranks).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:stop])
            elif rank != _NO_RANK:
                self._buckets[rank] = [positions[start:stop]]
                for level in self._levels:
                    rank, bit = divmod(rank, 64)
                    level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all positions in its bucket."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class _LinkedTokenList:
    """A doubly linked list of the tokens in a batch of pre-tokens, indexed by start byte offset.

    ``pair`` holds the merge rank of each token with its successor. One extra position, ``outside``,
    holds no token and acts as the sentinel before and after every pre-token.
    """

    def __init__(self, pre_tokens: pa.Array, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        data, self.bounds = arrays.flatten_strings(pre_tokens)
        self.outside = len(data)
        self.pre_token = arrays.group_indices(np.diff(self.bounds))
        self.token = np.append(vocabulary.byte_ranks[data], np.int32(_NO_RANK))
        self.after = np.arange(1, self.outside + 2, dtype=np.int32)
        self.before = self.after - 2
        self.after[self.bounds - 1] = self.before[self.bounds] = self.outside

        # A pre-token in the vocabulary is emitted as one token, even if no merges produce it.
        vocab_ids = pc.index_in(pre_tokens, vocabulary.tokens).fill_null(-1).to_numpy()
        self.token[:-1][vocab_ids[self.pre_token] >= 0] = _NO_RANK
        self.token[self.bounds[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]

        self.pair = np.full_like(self.token, _NO_RANK)
        self.queue = RankQueue(len(vocabulary.tokens))
        self._offer(np.arange(self.outside, dtype=np.int32))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the resulting token ids and per-pre-token offsets."""
        while self.queue:
            rank, bucket = self.queue.pop()
            valid_positions = bucket[self.pair[bucket] == rank]
            if len(valid_positions):
                self._merge(self._independent(np.sort(valid_positions), rank), rank)
        remaining = np.flatnonzero(self.token != _NO_RANK)
        return self.token[remaining], remaining.searchsorted(self.bounds)

    def _offer(self, positions: np.ndarray) -> None:
        self.pair[positions] = self.vocabulary.merged_ranks(
            self.token[positions], self.token[self.after[positions]]
        )
        self.queue.push(self.pair[positions], positions)

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        next_positions = self.after[positions]
        self.token[positions] = rank
        self.token[next_positions] = self.pair[next_positions] = _NO_RANK
        self.after[positions] = self.after[next_positions]
        self.before[self.after[positions]] = positions
        self._offer(np.concatenate([self.before[positions], positions]))

    def _independent(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Select the merges that give the same result batched as when applied left to right."""
        if not (self.pre_token[positions[1:]] == self.pre_token[positions[:-1]]).any():
            return positions
        positions = positions[arrays.run_starts(positions)]
        # In a run of overlapping pairs, such as "aaaa", merge every other pair.
        run_ids = np.cumsum(
            np.append(True, self.after[positions[:-1]] != positions[1:])
        )
        selected = positions[
            arrays.positions_in_group(arrays.run_lengths(run_ids)) % 2 == 0
        ]

        # If a merge creates a lower-rank pair, that pair must merge before the rest of the bucket.
        next_positions = self.after[selected]
        prev_positions = self.before[selected]
        left_tokens = np.where(
            prev_positions == np.append(-1, next_positions[:-1]),
            rank,
            self.token[prev_positions],
        )
        new_ranks = np.minimum(
            self.vocabulary.merged_ranks(left_tokens, rank),
            self.vocabulary.merged_ranks(rank, self.token[self.after[next_positions]]),
        )
        if (new_ranks < rank).any():
            selected = selected[: np.argmax(new_ranks < rank) + 1]
            self._offer(positions[positions > selected[-1]])
        return selected
