"""Approximate nearest neighbour search using greedy beam search over a ``NeighbourGraph``.

Each query keeps a beam of its nearest candidates so far. Each iteration expands the frontier (the
nodes newly added to a beam) by joining it with the graph, then scores the candidates in the blocks
that hold their vectors. No task ever loads the whole graph.

Recall at a fixed beam width drops as the graph grows, so it is estimated by brute force on a sample
of queries. The beam width is doubled for all queries until the sample reaches the target recall.
"""

import logging
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_prepend,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from touchcredit.llm import arrays
from touchcredit.llm.lanes import cogroup_salted_shards
from touchcredit.llm.neighbour_graph import (
    NeighbourGraph,
    select_nonzero_vectors,
    with_digest,
)
from touchcredit.llm.recall import estimate_recall
from touchcredit.llm.vectors import hash_bucket, top_n_per_group, to_padded_matrices
from touchcredit.sources.workspace import materialize, materialize_steps

log = logging.getLogger(__name__)

_CANDIDATES_TYPE = "array<struct<distance: double, node: long>>"
_DISTANCES_SCHEMA = "query_id long, distance double, node long"
_VISITS_SCHEMA = "query_id long, shard int, nodes array<long>"
_ENTRY_NODES = 32
_NODES_PER_ENTRY_POINT = 1024
_VISITS_PER_TASK = 1 << 16
_MAX_BEAM_WIDTH = 1 << 13


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 256,
    min_recall: float = 0.93,
    recall_sample_size: int = 128,
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` needs ``query_id`` and ``embedding`` columns. The score is the exact Euclidean
    distance; ties go to the smaller id, and a query's own id is excluded. A search stops when an
    iteration adds nothing to the nearest quarter of its beam, so wider beams trade time for recall.
    The width starts at ``beam_width`` and doubles until a sample of ``recall_sample_size`` queries
    reaches ``min_recall``; a ``min_recall`` of zero skips this check. If recall is still too low at
    a width of 8,192, the results are returned and a warning is logged.

    Null, zero and non-finite queries produce no rows. Queries are deduplicated by id, and short
    vectors are zero-padded. Other columns are ignored. An empty graph or input returns no rows.
    """
    width = max(beam_width, 4 * (k + 1))
    beams = _run_beam_search(graph, materialize(_init_beams(graph, queries)), width)
    while min_recall:
        search_results = beams.withColumn(
            "distances", F.slice("beam.distance", 1, k + 1)
        )
        recall = estimate_recall(graph.nodes, search_results, k, recall_sample_size)
        log.info("beams of %d nodes have a recall of %.3f", width, recall)
        if recall >= min_recall:
            break
        if width >= _MAX_BEAM_WIDTH:
            log.warning(
                "the recall stays at %.3f; build the graph with a higher degree", recall
            )
            break
        width = min(2 * width, _MAX_BEAM_WIDTH)
        beams = _run_beam_search(
            graph, beams.withColumn("frontier", col("beam.node")), width
        )

    nearest_node = explode(F.slice("beam.node", 1, width // 4)).alias("node")
    candidates = beams.select("query_id", col("vector").alias("own"), nearest_node)
    diffs = zip_with("own", "vector", lambda a, b: zeroifnull(a) - zeroifnull(b))
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    scored = (
        candidates.join(graph.nodes, "node")
        .select("query_id", "node", distance.alias("score"))
        .join(top_n_per_group(graph.members, "node", k + 1, "vec_id"), "node")
        .filter("vec_id != query_id")
    )
    top_k = top_n_per_group(scored, "query_id", k, "score", "vec_id")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _init_beams(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Create empty beams with a frontier of random entry nodes plus any exact match."""
    num_buckets = graph.nodes.count() // _NODES_PER_ENTRY_POINT + 1
    sample = F.slice(
        sort_array(collect_list(struct(F.hash("node"), "node"))), 1, _ENTRY_NODES
    )
    entry_buckets = graph.nodes.groupBy(
        hash_bucket("node", num_buckets).alias("entrance")
    )
    frontier = array_compact(array_prepend(coalesce("entries", array()), col("node")))
    return (
        with_digest(select_nonzero_vectors(queries, "query_id"))
        .join(graph.nodes.select("digest", "node"), "digest", "left")
        .withColumn("entrance", hash_bucket("query_id", num_buckets))
        .join(entry_buckets.agg(sample["node"].alias("entries")), "entrance", "left")
        .select("query_id", "vector", frontier.alias("frontier"))
        .withColumns({"beam": array().cast(_CANDIDATES_TYPE), "searching": lit(True)})
    )


def _run_beam_search(graph: NeighbourGraph, beams: DataFrame, width: int) -> DataFrame:
    """Expand each beam until it converges and return the final beams."""
    converged = [beams.limit(0)]
    while count := beams.count():
        beams = materialize_steps(
            beams.sparkSession, partial(_expand_beams, graph, beams, count, width)
        )
        converged.append(beams.filter("NOT searching"))
        beams = beams.filter("searching")
    return reduce(DataFrame.union, converged)


def _expand_beams(
    graph: NeighbourGraph, beams: DataFrame, count: int, width: int
) -> DataFrame:
    radius = coalesce(get("beam.distance", width - 1), lit(float("inf")))
    candidate_nodes = array_append(coalesce("links", array()), col("node"))
    shard = hash_bucket("node", graph.blocks).alias("shard")
    shards = transform("nodes", lambda node: hash_bucket(node, graph.blocks))
    visits = (
        beams.select("query_id", explode("frontier").alias("node"))
        .join(graph.links, "node", "left")
        .select("query_id", candidate_nodes.alias("nodes"))
        .repartition("query_id")
        .withColumn("shards", shards)
        .groupBy("query_id")
        .applyInArrow(_group_visits_by_shard, _VISITS_SCHEMA)
        .join(beams.select("query_id", "vector", radius.alias("radius")), "query_id")
    )
    # A query visits a block at most once per iteration, so the query count bounds a block's load.
    load_per_visit = lit(1 / _VISITS_PER_TASK) if count > _VISITS_PER_TASK else None
    blocks = graph.nodes.select("node", "vector", shard)
    candidates = (
        cogroup_salted_shards(
            blocks,
            visits,
            load_per_visit,
            partial(_score_candidates, width),
            _DISTANCES_SCHEMA,
        )
        .groupBy("query_id")
        .agg(collect_list(struct("distance", "node")).alias("met"))
    )
    # Revisited nodes sort next to their earlier entry, so deduplicate adjacent entries.
    ordered = col("ordered")
    adjacent_pairs = arrays_zip(
        ordered.alias("own"), F.slice(ordered, 2, size(ordered)).alias("next")
    )
    deduplicated = F.filter(
        adjacent_pairs, lambda pair: ~pair.own.node.eqNullSafe(pair.next.node)
    )["own"]
    return (
        beams.join(candidates, "query_id", "left")
        .withColumn("ordered", sort_array(concat("beam", coalesce("met", array()))))
        .withColumns(
            {"known": col("beam.node"), "beam": F.slice(deduplicated, 1, width)}
        )
        .withColumn("frontier", array_except("beam.node", "known"))
        .withColumn(
            "searching", arrays_overlap(F.slice("beam.node", 1, width // 4), "frontier")
        )
        .select(beams.columns)
    )


def _group_visits_by_shard(onward: pa.Table) -> pa.Table:
    """Deduplicate the nodes reached from one query's frontier and group them by shard."""
    nodes, first_idx = np.unique(
        arrays.flatten_lists(onward["nodes"])[0], return_index=True
    )
    shards = arrays.flatten_lists(onward["shards"])[0][first_idx]
    order = shards.argsort(kind="stable")
    starts = arrays.run_starts(shards[order])
    visits = {
        "query_id": pa.repeat(onward["query_id"][0], len(starts)),
        "shard": shards[order[starts]],
        "nodes": arrays.as_lists(nodes[order], np.append(starts, len(order))),
    }
    return pa.table(visits)


def _score_candidates(width: int, block: pa.Table, visits: pa.Table) -> pa.Table:
    """Score a block's visited nodes, keeping each query's nearest ``width`` within its radius."""
    block = block.sort_by("node")
    ids = block["node"].to_numpy()
    vectors, queries = to_padded_matrices(block["vector"], visits["vector"])
    nodes, sizes = arrays.flatten_lists(visits["nodes"])
    row_idx = ids.searchsorted(nodes)
    offsets = arrays.sizes_to_offsets(sizes)
    visit_idx = arrays.group_indices(sizes)
    distances = np.empty(len(nodes))
    for query, start, stop in zip(queries, offsets, offsets[1:]):
        distances[start:stop] = np.linalg.norm(
            vectors[row_idx[start:stop]] - query, axis=1
        )
    selected = np.flatnonzero(distances <= visits["radius"].to_numpy()[visit_idx])
    selected = selected[
        arrays.top_k_per_group(
            visit_idx[selected], distances[selected], nodes[selected], count=width
        )
    ]
    query_ids = visits["query_id"].to_numpy()[visit_idx[selected]]
    return pa.table(
        {
            "query_id": query_ids,
            "distance": distances[selected],
            "node": nodes[selected],
        }
    )
