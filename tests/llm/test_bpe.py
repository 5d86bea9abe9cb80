import base64
import random
import struct
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_rows_equal
from touchcredit.llm import bpe, queries
from touchcredit.llm.tables import read_documents


@pytest.fixture(scope="module")
def tokenizers():
    path = queries.resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return bpe.Vocabulary.from_file(path), make_tiktoken_encoder(ranks)


def make_tiktoken_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("aaeth s'\n\t\x1c\x85  1é日😀.=\0", max_size=60), max_size=5))
def test_token_ids_match_tiktoken(tokenizers, texts):
    vocabulary, reference_encode = tokenizers
    assert encode_texts(vocabulary, texts) == list(map(reference_encode, texts))


def test_unicode_pre_tokenisation_matches_tiktoken(tokenizers):
    vocabulary, reference_encode = tokenizers
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    # "'s" remains a single token only when it follows a letter, a digit or whitespace.
    texts = [
        "'s".join(map(chr, code_points[n : n + 512])) + "'s"
        for n in range(0, len(code_points), 512)
    ]
    mismatches = [
        t[0]
        for t, ids in zip(texts, encode_texts(vocabulary, texts))
        if ids != reference_encode(t)
    ]
    assert mismatches == []


def test_very_long_pre_tokens(tokenizers):
    vocabulary, reference_encode = tokenizers
    texts = ["a" * 20_001, "=" * 9_999, "the" * 5_000, " " * 5_000]
    texts.append(generate_text(1, 4_000).replace(" ", ""))
    assert encode_texts(vocabulary, texts) == list(map(reference_encode, texts))


@pytest.mark.parametrize("seed", range(20))
def test_shuffled_ranks_merge_lowest_and_leftmost_first(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)})
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([n]) for n in range(256)] + tokens)
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(30)]
    assert encode_texts(bpe.Vocabulary(ranks), texts) == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_rank_queue_pops_ranks_in_order_with_positions():
    queue = bpe.RankQueue(300_000)
    queue.push(np.array([299_999, 64, 0, 64, 4096]), np.arange(5))
    popped = [queue.pop() for _ in range(4)]
    expected = [(0, [2]), (64, [1, 3]), (4096, [4]), (299_999, [0])]
    assert [(rank, sorted(bucket)) for rank, bucket in popped] == expected
    assert not queue


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, tokenizers, packed):
    vocabulary, _ = tokenizers
    rows = [(1, None), (2, ""), (None, "x <|endoftext|>"), (3, "é😀"), (3, "é😀")]
    rows.append((4, "ab" * 300_000))
    docs = create_documents_df(spark, rows).withColumnRenamed("kind", "token_ids")
    encoded_df = bpe.encode(docs, vocabulary, keep=docs.columns, packed=packed)
    decoded_df = bpe.decode(encoded_df, vocabulary, keep=["doc_id", "score"])
    assert_rows_equal(
        decoded_df, [(doc_id, "extra", (text or "").encode()) for doc_id, text in rows]
    )
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).isEmpty()


def test_decode_raises_on_unknown_token_id(tokenizers):
    with pytest.raises((ValueError, IndexError)):
        tokenizers[0].decode(np.array([60_000]), np.array([0, 1]))


def test_corpus_digests_match_reference(spark, data_dir, tokenizers):
    def compute_digests(row):
        ids = tokenizers[1](row.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        return (
            row.doc_id,
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        )

    expected = map(compute_digests, read_documents(spark, data_dir).collect())
    assert_rows_equal(queries.bpe_round_trip(spark, data_dir), expected)
