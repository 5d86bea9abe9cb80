import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, generate_text
from touchcredit.llm import nnls, packing, queries
from touchcredit.llm.packing_plan import enumerate_exact_fits, plan_recipes
from touchcredit.llm.tables import read_documents
from touchcredit.llm.tokenizer import BatchEncoder


def load_encoders(filename):
    definition = Path(queries.resolve_tokenizer_path(filename)).read_text(
        encoding="utf-8"
    )
    reference = Tokenizer.from_str(definition)
    reference.encode_special_tokens = True
    return (
        BatchEncoder(definition),
        lambda text: reference.encode(text, add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return load_encoders(request.param)


def check_packing_utilisation(pieces, texts, window):
    """Assert that pieces cover each token once with no gaps; return the non-padding fraction."""
    encode = load_encoders("byte_bpe_50k.json")[1]
    ids = {doc_id: np.array([*encode(text or ""), 0], "<u4") for doc_id, text in texts}
    spans_by_sequence = defaultdict(list)
    coverage = Counter()
    for piece in pieces:
        positions = range(piece.start, piece.start + piece.length)
        assert piece[3:5] == (
            zlib.crc32(ids[piece.doc_id][positions]),
            len(ids[piece.doc_id]),
        )
        coverage.update((piece.doc_id, pos) for pos in positions)
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert coverage == Counter(
        (doc_id, pos) for doc_id, _ in texts for pos in range(len(ids[doc_id]))
    )
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= window
    return sum(piece.length for piece in pieces) / (len(spans_by_sequence) * window)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("at   s'\n\x1c\x85  　1é—😀.", max_size=30), max_size=5))
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(reference_encode, texts)
    )


def test_enumerates_all_exact_fits():
    expected = [
        row[::-1]
        for row in combinations_with_replacement(range(21), 3)
        if sum(row) == 20
    ]
    assert sorted(map(tuple, enumerate_exact_fits(20, 3).tolist())) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_optimality_conditions(seed):
    columns = enumerate_exact_fits(40, 3)
    target = np.random.default_rng(seed).integers(0, 100, 40) * np.linspace(seed, 1, 40)
    matrix = np.array([np.bincount(column, minlength=41)[1:] for column in columns]).T
    x = nnls.solve(columns, target, tolerance=1e-10)
    gradient = (target - matrix @ x) @ matrix
    assert (
        x.min() >= 0 and gradient.max() < 1e-6 and np.abs(gradient[x > 0]).max() < 1e-6
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned_counts = Counter()
    for recipe, repeats in plan_recipes(np.array([0, *counts])).items():
        assert 0 < sum(recipe) <= len(counts)
        for length in recipe:
            assigned_counts[length] += repeats
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_plan_finds_exact_fit_missed_by_greedy_packing():
    histogram = np.bincount([4, 3, 3], minlength=11) * 600
    assert plan_recipes(histogram) == {(4, 3, 3): 600}


def test_edge_case_rows_are_packed_and_assembled(spark):
    rows = [(n, generate_text(n, n)) for n in range(60)] + [
        (n, generate_text(0, 9)) for n in range(60, 160)
    ]
    rows += [(160, None), (None, "a <|endoftext|>"), rows[7]]
    rows += [(161, generate_text(1, 30_000)), (162, " a" * 63)]
    tokenizer_path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    pieces_df = packing.tokenise_and_split(
        create_documents_df(spark, rows), tokenizer_path, window=64
    )
    pieces_df = pieces_df.selectExpr("*", "1 AS rank", "2 AS piece", "3 AS offset")
    packed_df = packing.pack_pieces(pieces_df, window=64)
    packed_rows = packed_df.collect()
    assert check_packing_utilisation(packed_rows, rows, 64) > 0.98

    sequences = {
        row.sequence_id: row.token_ids
        for row in packing.build_sequences(packed_df, 64).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {4 * 64}
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)
        for row in packed_rows
    )
    assert packing.pack_pieces(
        packing.tokenise_and_split(create_documents_df(spark, []), tokenizer_path)
    ).isEmpty()
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack_pieces(pieces_df, window=8)


@pytest.mark.parametrize("max_padding, fill", [(0.005, 0.99), (1.0, 40 / 64)])
def test_splits_unpairable_pieces_only_to_reduce_padding(spark, max_padding, fill):
    rows = [(n, " a b c" * 13) for n in range(800)]
    tokenizer_path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    pieces_df = packing.tokenise_and_split(
        create_documents_df(spark, rows), tokenizer_path, window=64
    )
    packed_df = packing.pack_pieces(
        pieces_df, window=64, max_padding=max_padding, with_ids=False
    )
    assert (
        fill <= check_packing_utilisation(packed_df.collect(), rows, 64) < fill + 0.01
    )


def test_packs_corpus_with_low_padding(spark, data_dir):
    texts = read_documents(spark, data_dir).select("doc_id", "text").collect()
    assert (
        check_packing_utilisation(
            queries.packed_pieces(spark, data_dir).collect(), texts, 1024
        )
        > 0.99
    )
