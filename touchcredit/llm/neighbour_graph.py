"""An approximate nearest neighbour graph built with NN-descent.

A neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and Li, "Efficient k-nearest
neighbor graph construction for generic similarity measures", 2011). Each pass combines forward and
reverse edges to form a neighbourhood around every node (the pivot), then joins in the vectors. The
members of each neighbourhood are compared pairwise, and candidates that are closer than a node's
farthest neighbour are merged into its adjacency list.

A neighbourhood holds at most twice the graph degree, regardless of the pivot's in-degree. Pivots
are processed in blocks, and a vector is shuffled once to each block that needs it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    exists,
    explode,
    first,
    flatten,
    get,
    inline,
    lead,
    lit,
    pmod,
    xxhash64,
)

from touchcredit.llm import arrays
from touchcredit.llm.vectors import (
    hash_bucket,
    top_n_per_group,
    to_padded_matrices,
    select_valid_vectors,
)
from touchcredit.operators.skew import lookup
from touchcredit.sources.workspace import materialize, materialize_steps

_ADJACENCY_SCHEMA = "node long, neighbour array<long>, distance array<float>"
_GRAPH_SCHEMA = f"{_ADJACENCY_SCHEMA}, fresh array<boolean>"
_MEMBERSHIP_SCHEMA = "block int, node long, pivot array<long>, fresh array<boolean>"
_MIN_BLOCKS = 8
_PAIRS_PER_BATCH = 1 << 20
_SEED_NEIGHBOURHOOD_SIZE = 512


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest neighbour index over all valid vectors.

    ``nodes`` holds each distinct ``vector``, keyed by its smallest id (``node``). ``members`` maps
    each ``vec_id`` to its node. ``links`` holds the adjacency lists used for search: a node's
    neighbours, its nearest reverse neighbours and a few long-range shortcuts.
    """

    nodes: DataFrame
    members: DataFrame
    links: DataFrame
    blocks: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = 32,
        convergence_threshold: float = 0.1,
        max_passes: int = 20,
        block_rows: int = 4096,
    ) -> NeighbourGraph:
        """Index rows of ``vec_id`` and ``embedding`` by Euclidean distance.

        NN-descent stops when the fraction of edges replaced in a pass is at most
        ``convergence_threshold``. Null, zero and non-finite vectors are excluded; see also
        ``select_valid_vectors``. Identical vectors share a node so that duplicates cannot fill a
        neighbourhood.
        """
        spark = vectors.sparkSession
        valid_vectors = materialize(
            with_digest(select_nonzero_vectors(vectors, "vec_id"))
        )
        nodes = materialize(
            valid_vectors.groupBy("digest").agg(
                F.min("vec_id").alias("node"), first("vector").alias("vector")
            )
        )
        members = lookup(valid_vectors.drop("vector"), nodes.drop("vector"), "digest")
        num_nodes = nodes.count()
        descent = _NNDescent(
            nodes, degree, max(_MIN_BLOCKS, -(-num_nodes // block_rows))
        )

        graph = seed_graph = materialize(descent.seeds())
        for _ in range(max_passes):
            graph = materialize_steps(spark, partial(descent.improved, graph))
            num_replaced = (
                graph.select(explode("fresh").alias("fresh")).filter("fresh").count()
            )
            if num_replaced <= convergence_threshold * num_nodes * degree:
                break
        links = materialize(descent.links(graph, seed_graph))
        return cls(nodes, members.drop("digest"), links, descent.blocks)


def select_nonzero_vectors(df: DataFrame, key: str) -> DataFrame:
    return select_valid_vectors(
        df.filter(exists("embedding", lambda value: value != 0)), key
    )


def with_digest(df: DataFrame) -> DataFrame:
    """Add a ``digest`` column that hashes ``vector`` to identify duplicates."""
    hashes = [xxhash64(lit(seed), "vector").cast("string") for seed in (0, 1)]
    return df.withColumn("digest", concat_ws(" ", *hashes))


@dataclass(frozen=True)
class _NNDescent:
    """The NN-descent build steps. Graphs are stored as adjacency lists, nearest neighbour first."""

    nodes: DataFrame
    degree: int
    blocks: int

    def seeds(self) -> DataFrame:
        """Build the initial graph from two random groupings, which overlap for connectivity."""
        block_ids = [
            pmod(xxhash64(lit(seed), "node"), lit(self.blocks)) for seed in (1, 2)
        ]
        blocked_nodes = self._compact().withColumn(
            "block", explode(array_distinct(array(block_ids)))
        )
        offers = self._offers(blocked_nodes, _generate_seed_candidates)
        empty_graph = offers.limit(0).withColumn(
            "fresh", array().cast("array<boolean>")
        )
        return self._accept(empty_graph, offers)

    def improved(self, graph: DataFrame) -> DataFrame:
        radius = coalesce(get("distance", self.degree - 1), lit(float("inf")))
        nodes_with_radius = self._compact().join(
            graph.select("node", radius.alias("radius")), "node"
        )
        blocked_nodes = (
            self._circles(graph)
            .select("*", self._block("pivot"))
            .groupBy("block")
            .applyInArrow(_group_memberships, _MEMBERSHIP_SCHEMA)
            .join(nodes_with_radius, "node")
        )
        return self._accept(
            graph, self._offers(blocked_nodes, _generate_neighbourhood_candidates)
        )

    def links(self, graph: DataFrame, seed_graph: DataFrame) -> DataFrame:
        """Link each node to its neighbourhood, its farthest seed neighbour and a random node."""
        random_order = Window.partitionBy(self._block("node")).orderBy(xxhash64("node"))
        shortcuts = array(element_at("neighbour", -1), lead("node").over(random_order))
        shortcut_links = seed_graph.select("node", array_compact(shortcuts))
        all_links = self._circles(graph).drop("fresh").union(shortcut_links)
        links = array_distinct(flatten(collect_list("nodes")))
        return all_links.groupBy("pivot").agg(links).toDF("node", "links")

    def _circles(self, graph: DataFrame) -> DataFrame:
        """Return each pivot's forward neighbours and nearest reverse neighbours as separate rows."""
        edges = graph.select(
            "node", inline(arrays_zip("neighbour", "distance", "fresh"))
        )
        nearest = top_n_per_group(edges, "neighbour", self.degree, "distance", "node")
        reverse = nearest.groupBy("neighbour").agg(
            collect_list("node"), collect_list("fresh")
        )
        forward = graph.select("node", "neighbour", "fresh")
        return forward.union(reverse).toDF("pivot", "nodes", "fresh")

    def _offers(
        self,
        blocked_nodes: DataFrame,
        candidate_fn: Callable[[int, pa.Table], pa.Table],
    ) -> DataFrame:
        degree = self.degree
        return blocked_nodes.groupBy("block").applyInArrow(
            lambda block: candidate_fn(degree, block), _ADJACENCY_SCHEMA
        )

    def _accept(self, graph: DataFrame, offers: DataFrame) -> DataFrame:
        graph, offers = (df.select("*", self._block("node")) for df in (graph, offers))
        cogrouped = graph.groupBy("block").cogroup(offers.groupBy("block"))
        return cogrouped.applyInArrow(
            partial(_merge_candidates, self.degree), _GRAPH_SCHEMA
        )

    def _compact(self) -> DataFrame:
        return self.nodes.select(
            "node", col("vector").cast("array<float>").alias("vector")
        )

    def _block(self, key: str) -> Column:
        return hash_bucket(key, self.blocks).alias("block")


def _group_memberships(circles: pa.Table) -> pa.Table:
    """Group a block's neighbourhoods by member node, collecting its pivots and ``fresh`` flags.

    A Spark aggregation would sort all edges and keep a buffer for each of these many short lists.
    """
    nodes, sizes = arrays.flatten_lists(circles["nodes"])
    order = nodes.argsort()
    starts = arrays.run_starts(nodes[order])
    offsets = np.append(starts, len(order))
    memberships = {
        "block": pa.repeat(circles["block"][0], len(starts)),
        "node": nodes[order[starts]],
        "pivot": arrays.as_lists(
            circles["pivot"].to_numpy().repeat(sizes)[order], offsets
        ),
        "fresh": arrays.as_lists(
            arrays.flatten_lists(circles["fresh"])[0][order], offsets
        ),
    }
    return pa.table(memberships)


def _generate_seed_candidates(degree: int, block: pa.Table) -> pa.Table:
    ids = block["node"].to_numpy()
    permutation = arrays.mix(ids.view(np.uint64)).argsort()
    group_ids = (
        np.arange(len(ids)) * -(-len(ids) // _SEED_NEIGHBOURHOOD_SIZE) // len(ids)
    )
    all_fresh = np.ones(len(ids), bool)
    return _local_join(
        block, np.full(len(ids), np.inf), group_ids, permutation, all_fresh, degree
    )


def _generate_neighbourhood_candidates(degree: int, block: pa.Table) -> pa.Table:
    pivots, sizes = arrays.flatten_lists(block["pivot"])
    row_idx = arrays.group_indices(sizes)
    fresh = arrays.flatten_lists(block["fresh"])[0]
    order = np.lexsort((fresh, block["node"].to_numpy()[row_idx], pivots))
    unique_idx = order[arrays.run_starts(pivots[order], row_idx[order])]
    radius = block["radius"].to_numpy()
    return _local_join(
        block,
        radius,
        pivots[unique_idx],
        row_idx[unique_idx],
        fresh[unique_idx],
        degree,
    )


def _local_join(
    block: pa.Table,
    radius: np.ndarray,
    group_ids: np.ndarray,
    row_idx: np.ndarray,
    fresh: np.ndarray,
    degree: int,
) -> pa.Table:
    """Return each node's nearest candidates within its radius from the neighbourhoods it is in.

    Each run of equal ``group_ids`` is one neighbourhood, and ``row_idx`` locates its members in the
    block. Pairs with no fresh member were compared in an earlier pass and are skipped.
    """
    ids, (vectors,) = block["node"].to_numpy(), to_padded_matrices(block["vector"])
    np.nan_to_num(vectors, copy=False)
    sizes = arrays.run_lengths(group_ids)
    positions = (arrays.group_indices(sizes), arrays.positions_in_group(sizes))
    member_rows = np.full((len(sizes), sizes.max()), -1, np.int32)
    is_fresh = np.zeros(member_rows.shape, bool)
    member_rows[positions], is_fresh[positions] = row_idx, fresh

    candidates = []
    batch_size = max(1, _PAIRS_PER_BATCH // sizes.max() ** 2)
    for start in range(0, len(member_rows), batch_size):
        rows = member_rows[start : start + batch_size]
        batch_fresh = is_fresh[start : start + batch_size]
        distances = _compute_pairwise_distances(vectors[rows])
        np.copyto(distances, np.inf, where=rows[:, None, :] < 0)
        max_distance = np.where(rows < 0, -1, radius[rows]).astype(distances.dtype)
        if rows.shape[1] > 2 * degree:
            max_distance = np.minimum(
                max_distance, np.partition(distances, degree)[:, :, degree]
            )
        is_new_pair = batch_fresh[:, :, None] | batch_fresh[:, None, :]
        selected = np.flatnonzero((distances <= max_distance[:, :, None]) & is_new_pair)
        group, src, dst = np.unravel_index(selected, distances.shape)
        valid = (src != dst) & (rows[group, dst] >= 0)
        candidates.append(
            (
                rows[group, src][valid],
                rows[group, dst][valid],
                distances.take(selected[valid]),
            )
        )
    src, dst, distance = map(np.concatenate, zip(*candidates))
    return _build_adjacency_lists(ids, src, dst, distance, degree)[0]


def _compute_pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    """Compute distances within each neighbourhood. Centring keeps precision for near-duplicates."""
    centred = vectors.astype(float)
    centred -= centred[:, :1].copy()
    sq_distances = centred @ (-2 * centred.transpose(0, 2, 1))
    sq_norms = np.einsum("ijk,ijk->ij", centred, centred)
    sq_distances += sq_norms[:, :, None]
    sq_distances += sq_norms[:, None, :]
    return np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances).astype(
        np.float32
    )


def _merge_candidates(degree: int, graph: pa.Table, offers: pa.Table) -> pa.Table:
    combined = pa.concat_tables(
        [graph.select(offers.schema.names).cast(offers.schema), offers]
    )
    neighbours, sizes = arrays.flatten_lists(combined["neighbour"])
    endpoints = pa.array(
        np.concatenate([combined["node"].to_numpy(), neighbours])
    ).dictionary_encode()
    src, dst = np.split(endpoints.indices.to_numpy(), [len(combined)])
    distance = arrays.flatten_lists(combined["distance"])[0]
    ids = endpoints.dictionary.to_numpy()
    adjacency, input_idx = _build_adjacency_lists(
        ids, src.repeat(sizes), dst, distance, degree
    )
    is_fresh = input_idx >= sizes[: len(graph)].sum()
    offsets = adjacency["neighbour"].combine_chunks().offsets
    return adjacency.append_column("fresh", arrays.as_lists(is_fresh, offsets))


def _build_adjacency_lists(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray, distance: np.ndarray, degree: int
) -> tuple[pa.Table, np.ndarray]:
    """Return each node's nearest distinct neighbours and the first input index of each edge."""
    first_idx = np.unique(src.astype(np.int64) * len(ids) + dst, return_index=True)[1]
    sort_keys = (distance[first_idx], ids[dst[first_idx]])
    selected = first_idx[
        arrays.top_k_per_group(src[first_idx], *sort_keys, count=degree)
    ]
    offsets = np.append(arrays.run_starts(src[selected]), len(selected))
    adjacency = {
        "node": ids[src[selected[offsets[:-1]]]],
        "neighbour": arrays.as_lists(ids[dst[selected]], offsets),
        "distance": arrays.as_lists(distance[selected], offsets),
    }
    return pa.table(adjacency), selected
