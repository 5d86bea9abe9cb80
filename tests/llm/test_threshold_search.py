import math

import numpy as np
import pytest

from tests.llm.support import create_embeddings_df, fetch_sql_rows
from tests.support import assert_rows_equal
from touchcredit.llm import queries
from touchcredit.llm.threshold_search import SortedLists, top_inner_products


def brute_force_top_k(rows, query_ids, k):
    quantized = {
        key: [math.floor(64 * value) for value in vector] for key, vector in rows
    }
    for query_id in query_ids:
        query = quantized[query_id]
        products = {
            key: sum(map(math.prod, zip(query, vector)))
            for key, vector in quantized.items()
        }
        top_ids = sorted(
            quantized.keys() - {query_id}, key=lambda key: (-products[key], key)
        )[:k]
        yield from (
            (query_id, rank, key, products[key]) for rank, key in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize("dimensions, spread", [(1, 3), (2, 1000), (3, 2), (16, 50)])
def test_sorted_lists_match_brute_force_with_ties(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-spread, spread, (3000, dimensions))
    query_vectors = rng.integers(-2, 3, (30, dimensions))
    expected = np.argsort(-query_vectors @ vectors.T, axis=1, kind="stable")[:, :7]
    index = SortedLists(vectors)
    assert (index.top(query_vectors, 7)[0] == expected).all()
    assert all(
        (index.top(query[None], 7)[0] == top_ids).all()
        for query, top_ids in zip(query_vectors, expected)
    )


def test_threshold_prunes_most_rows():
    index = SortedLists(
        np.random.default_rng(0).normal(0, 1000, (50_000, 3)).astype(int)
    )
    index.top(np.array([[3, -2, 1]]), 10)
    assert index.accesses < 5_000


def test_handles_edge_case_vectors_across_shards_and_blocks(spark):
    rows = list(
        enumerate((np.random.default_rng(1).integers(-9, 9, (120, 3)) / 128).tolist())
    )
    rows += [(120, [0.0] * 3), (121, [1.0]), (122, []), (123, [2.0**22 + 1, 0.0, 1.0])]
    rows += [(124, [2.0**22 + 3, 1.0, 1 / 64])]
    invalid_rows = [(200, None), (201, [None, 1.0]), (202, [math.nan])]
    invalid_rows += [(203, [-math.inf]), (None, [1.0])]
    query_rows = rows[::10] + rows[121:]
    actual_df = top_inner_products(
        create_embeddings_df(spark, rows + invalid_rows + rows[:3]),
        create_embeddings_df(
            spark, query_rows + invalid_rows + query_rows[:1], "query_id"
        ),
        k=5,
        shard_rows=30,
        block_rows=6,
    )
    assert_rows_equal(actual_df, brute_force_top_k(rows, dict(query_rows), 5))


def test_handles_few_candidates_overflow_and_empty_inputs(spark):
    rows = [(0, [1e30]), (1, [-1e30]), (2, [1e30])]
    candidates_df = create_embeddings_df(spark, rows)
    queries_df = create_embeddings_df(spark, rows[:1], "query_id")
    assert_rows_equal(
        top_inner_products(candidates_df, queries_df),
        [(0, 1, 2, 2**63 - 1), (0, 2, 1, -(2**63))],
    )
    assert top_inner_products(candidates_df.limit(0), queries_df).isEmpty()
    assert top_inner_products(candidates_df, queries_df.limit(0)).isEmpty()


def test_corpus_top_k_matches_reference_sql(spark, data_dir):
    expected = fetch_sql_rows(data_dir, "embeddings", queries.TOP_INNER_PRODUCTS_SQL)
    assert_rows_equal(queries.exact_top_k(spark, data_dir), expected)
