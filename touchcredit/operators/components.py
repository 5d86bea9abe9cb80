"""Find the connected components of a graph stored as an edge table.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020): each iteration ranks nodes by a newly seeded hash and merges each node
into its lowest-ranked neighbour. The graph shrinks by a constant factor per iteration, even for
long chains or nodes with millions of edges, and adjacency lists are never collected.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from touchcredit.operators.skew import lookup, join_dimensions
from touchcredit.sources.workspace import materialize


def find_connected_components(
    edges: DataFrame, finish_below: int = 200_000
) -> DataFrame:
    """Map each linked ``node`` to a ``root`` that uniquely identifies its component.

    ``edges`` must have two columns of the same type. Self-loops and edges with a null endpoint are
    ignored. Once at most ``finish_below`` edges remain, a single task finishes with union-find.
    """
    edges = edges.toDF("left", "right").filter("left != right")
    root_mappings = []
    while not root_mappings or edges.count() > finish_below:
        root_mappings.append(materialize(_choose_roots(edges, seed=len(root_mappings))))
        edges = materialize(_contract_edges(edges, root_mappings[-1]))

    roots = materialize(
        edges.coalesce(1).mapInArrow(_union_find, root_mappings[0].schema)
    )
    for mapping in reversed(root_mappings):
        resolved_roots = roots.select(
            col("node").alias("root"), col("root").alias("final")
        )
        final_root = coalesce("final", "root").alias("root")
        roots = materialize(
            lookup(mapping, resolved_roots, "root").select("node", final_root)
        )
    return roots


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""
    ranked_endpoints = [
        struct(xxhash64(lit(seed), side).alias("rank"), col(side).alias("id"))
        for side in ("left", "right")
    ]
    return (
        edges.withColumn("lower", least(*ranked_endpoints))
        .select(explode(array("left", "right")).alias("node"), "lower")
        .groupBy("node")
        .agg(F.min("lower")["id"].alias("root"))
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace endpoints with their roots, then drop self-loops and duplicate edges."""
    root_lookups = {
        side: roots.toDF(side, f"{side}_root") for side in ("left", "right")
    }
    root_cols = ("left_root", "right_root")
    return (
        join_dimensions(edges, root_lookups)
        .filter("left_root != right_root")
        .select(least(*root_cols).alias("left"), greatest(*root_cols).alias("right"))
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its component. The graph must fit in memory."""
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
            smaller, larger = sorted([find_root(left), find_root(right)])
            parents[larger] = smaller
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "root": [find_root(n) for n in parents]}
        )
