import math
import re

import numpy as np

from tests.llm.support import create_embeddings_df
from tests.support import assert_rows_equal, get_physical_plan
from touchcredit.llm.graph_search import (
    _expand_beams,
    _init_beams,
    find_nearest_neighbours,
)
from touchcredit.llm.neighbour_graph import (
    _GRAPH_SCHEMA,
    NeighbourGraph,
    _NNDescent,
    with_digest,
)
from touchcredit.llm.recall import estimate_recall
from touchcredit.sources.workspace import create_small_dataframe


def brute_force_knn(vectors, query, k, exclude_id=None):
    distances = np.linalg.norm(vectors.astype(float) - query, axis=1)
    return [
        (n, distances[n])
        for n in distances.argsort(kind="stable").tolist()
        if n != exclude_id
    ][:k]


def test_nn_descent_and_search_find_nearest_neighbours_in_clusters(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 4, (12, 12))
    points = (
        centres[rng.integers(12, size=4040)] + rng.normal(size=(4040, 12))
    ).astype("f4")
    indexed = points[:4000]
    rows = list(enumerate(points.tolist()))
    graph = NeighbourGraph.build(
        create_embeddings_df(spark, rows[:4000]), degree=12, block_rows=250
    )

    links = dict(graph.links.collect())
    assert len(links) == 4000
    nearest = {
        node: dict(brute_force_knn(indexed, points[node], 5, node))
        for node in range(200)
    }
    assert np.mean([n in links[node] for node in nearest for n in nearest[node]]) >= 0.9

    result_df = find_nearest_neighbours(
        graph, create_embeddings_df(spark, rows[3960:], "query_id"), beam_width=64
    )
    scores = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    expected = {
        (q, n): d
        for q, point in rows[3960:]
        for n, d in brute_force_knn(indexed, point, 10, q)
    }
    assert len(scores) == len(expected) and len(
        scores.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(
        math.isclose(scores[pair], expected[pair])
        for pair in scores.keys() & expected.keys()
    )


def create_collinear_nodes(spark, *positions):
    rows = [(node, [position]) for node, position in enumerate(positions)]
    return with_digest(
        create_small_dataframe(spark, rows, "node long, vector array<double>")
    )


def test_groups_edges_only_by_pivot_and_prunes_hubs_to_nearest_neighbours(spark):
    edges = [(0, 1, 1.0), (1, 0, 1.0), (2, 0, 1.5), (3, 0, 1.5), (4, 0, 4.0)]
    graph_df = create_small_dataframe(
        spark, [(src, [dst], [dist], [True]) for src, dst, dist in edges], _GRAPH_SCHEMA
    )
    descent = _NNDescent(
        create_collinear_nodes(spark, 5.0, 6.0, 6.5, 3.5, 1.0), degree=2, blocks=3
    )
    improved_df = descent.improved(graph_df)
    assert set(
        re.findall(r"Aggregate\(keys=\[(\w+)", get_physical_plan(improved_df))
    ) == {"neighbour"}
    # Nodes 2 and 3 tie; only the smaller ID joins the hub's neighbourhood and is compared with 1.
    expected = [(0, [1]), (1, [2, 0]), (2, [1, 0]), (3, [0]), (4, [0])]
    assert_rows_equal(improved_df.select("node", "neighbour"), expected)
    links_df = descent.links(graph_df, graph_df.filter("node = 4")).selectExpr(
        "node", "sort_array(links)"
    )
    assert_rows_equal(links_df, [(0, [1, 2]), (1, [0]), (2, [0]), (3, [0]), (4, [0])])


def test_beam_expansion_keeps_links_as_arrays_and_deduplicates_nodes(spark):
    nodes_df = create_collinear_nodes(spark, 1.0, 2.0, 4.0, 8.0, 16.0)
    links_df = create_small_dataframe(
        spark, [(0, [1, 2]), (1, [0, 2])], "node long, links array<long>"
    )
    graph = NeighbourGraph(
        nodes_df, nodes_df.selectExpr("node AS vec_id", "node"), links_df, blocks=3
    )
    queries_df = create_embeddings_df(
        spark, [(7, [1.0]), (7, [1.0]), (8, None), (None, [2.0])], "query_id"
    )
    beams_df = (
        _init_beams(graph, queries_df)
        .drop("frontier")
        .selectExpr("*", "array(0L, 1L, 3L) AS frontier")
    )
    expanded_df = _expand_beams(graph, beams_df, count=1, width=8)
    assert get_physical_plan(expanded_df).count("Generate") == 1
    expected_beam = [(0.0, 0), (1.0, 1), (3.0, 2), (7.0, 3)]
    assert_rows_equal(expanded_df.select("query_id", "beam"), [(7, expected_beam)])


def test_recall_estimate_matches_known_values(spark):
    nodes_df = create_small_dataframe(
        spark, [([x],) for x in (1.0, 2.0, 3.0, 5.0, 9.0)], "vector array<double>"
    )
    # The first query found 2.0 and one of the tied 1.0 and 5.0; the second found 5.0 but not 3.0.
    rows = [(1, [3.0], [0.0, 1.0, 2.0]), (2, [9.0, 0.0], [0.0, 4.0, 7.0])]
    schema = "query_id long, vector array<double>, distances array<double>"
    searches_df = create_small_dataframe(spark, rows, schema)
    assert estimate_recall(nodes_df, searches_df, 2, 10) == 0.75
    assert estimate_recall(nodes_df, searches_df, 2, 1) in (0.5, 1)
    assert estimate_recall(nodes_df.limit(0), searches_df, 2, 10) == 1
    assert estimate_recall(nodes_df, searches_df.limit(0), 2, 10) == 1


def test_beam_width_increases_until_min_recall_is_met(spark, monkeypatch, caplog):
    points = np.random.default_rng(1).normal(size=(1000, 24)).astype("f4")
    rows = list(enumerate(points.tolist()))
    graph = NeighbourGraph.build(
        create_embeddings_df(spark, rows[:960]), degree=8, max_passes=2
    )
    queries_df = create_embeddings_df(spark, rows[960:], "query_id")
    expected = {
        (q, n)
        for q, point in rows[960:]
        for n, _ in brute_force_knn(points[:960], point, 10)
    }

    def measure_recall():
        results = find_nearest_neighbours(
            graph, queries_df, beam_width=1, min_recall=0.99
        ).collect()
        return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
            expected
        )

    assert measure_recall() >= 0.99 and "higher degree" not in caplog.text
    monkeypatch.setattr("touchcredit.llm.graph_search._MAX_BEAM_WIDTH", 1)
    assert measure_recall() < 0.99 and "higher degree" in caplog.text


def test_handles_duplicates_ties_and_edge_case_rows(spark, skewed, monkeypatch):
    monkeypatch.setattr("touchcredit.llm.graph_search._VISITS_PER_TASK", 2)
    grid = [[n % 5 + 2, n // 5] for n in range(25)]
    points = np.array([[1, 1]] * 150 + grid + [[9, 0], [2.0**100, 0]])
    rows = [
        (n, vector[:1] if n == 175 else vector)
        for n, vector in enumerate(points.tolist())
    ]
    invalid_rows = [(200, None), (201, [None, 1.0]), (202, [math.nan])]
    invalid_rows += [(203, [0.0, 0.0]), (None, [1.0])]
    graph = NeighbourGraph.build(
        create_embeddings_df(spark, rows + invalid_rows + rows[:2])
    )
    query_rows = [rows[n] for n in (0, 149, 150, 162, 175)]
    expected = [
        (q, rank, n, float(distance))
        for q, _ in query_rows
        for rank, (n, distance) in enumerate(
            brute_force_knn(points, points[q], 10, q), 1
        )
    ]
    result_df = find_nearest_neighbours(
        graph, create_embeddings_df(spark, query_rows + invalid_rows, "query_id")
    )
    assert_rows_equal(result_df, expected)
    assert find_nearest_neighbours(
        graph, create_embeddings_df(spark, [], "query_id")
    ).isEmpty()


def test_single_node_and_empty_graphs(spark):
    queries_df = create_embeddings_df(spark, [(0, [4.0])], "query_id")
    for rows, expected in [([(0, [1.0]), (1, [1.0])], [(0, 1, 1, 3.0)]), ([], [])]:
        graph = NeighbourGraph.build(create_embeddings_df(spark, rows))
        assert_rows_equal(find_nearest_neighbours(graph, queries_df), expected)
