"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated, then range-partitioned by Gray rank into equally sized shards, each
indexed by a ``GrayIndex``. A top-level ``GrayIndex`` with one leaf per shard routes each fingerprint
to the later shards that may contain a neighbour. Each task returns a spanning forest of the edges
it finds, so even a dense cluster yields only about one edge per fingerprint.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    count,
    expr,
    lit,
    shiftrightunsigned,
    size,
    spark_partition_id,
    when,
)
from xxhash import xxh64_intdigest

from touchcredit.llm import arrays
from touchcredit.llm.gray_index import GrayIndex, gray_rank
from touchcredit.llm.lanes import cogroup_salted_shards
from touchcredit.llm.sieve import split_by_bitmap_filter
from touchcredit.llm.texts import (
    map_column,
    unique_column_name,
    text_hash,
    to_valid_utf8,
    with_findings,
)
from touchcredit.operators.components import find_connected_components
from touchcredit.operators.skew import lookup
from touchcredit.sources.workspace import materialize, materialize_steps

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_MIN_SHARD_SIZE = 1 << 13
_PROBES_PER_MEMBER = 4


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    The text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shifted = (
            words[i : i + _SHINGLES_PER_BATCH] for i in range(start, start + width)
        )
        hashes = [
            xxh64_intdigest(shingle, _SEED) for shingle in map(b" ".join, zip(*shifted))
        ]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, np.int32)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, a 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and empty texts have
    fingerprint 0, which is matched like any other. Duplicate rows are preserved. A row with a null
    id can connect other rows but never supplies the component id. Texts are never truncated, and
    tied bits resolve to 0. Other columns are ignored, and empty input returns no rows.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.array(hashes, np.uint64).view(np.int64))

    keyed_docs = docs.select("doc_id", text_hash(), "text")
    fingerprints = materialize(
        map_column(
            keyed_docs,
            to_valid_utf8(),
            compute_fingerprints,
            "fingerprint long",
            ["doc_id", "text_hash"],
        )
    )

    def assign_component_ids() -> DataFrame:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges = materialize(_find_spanning_edges(distinct, max_distance, shard_size))
        roots = find_connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        connected = materialize(distinct.join(roots, "fingerprint"))
        component_ids = connected.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        singletons = distinct.join(roots, "fingerprint", "left_anti")
        return (
            lookup(connected, component_ids, "root")
            .select("fingerprint", "component_id")
            .union(singletons)
        )

    components = materialize_steps(docs.sparkSession, assign_component_ids)
    return lookup(fingerprints, components, "fingerprint").select(
        *fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, only one is kept. Rows with a null id are dropped.
    """
    groups = materialize(find_near_duplicate_groups(docs, shingle_words, max_distance))
    canonical_hash = F.min(when(expr("doc_id = component_id"), col("text_hash")))
    id_stats = groups.groupBy("doc_id").agg(
        canonical_hash.alias("text_hash"), count("*").alias("rows")
    )
    candidates, unique_docs = split_by_bitmap_filter(
        docs, id_stats.filter("text_hash IS NULL OR rows > 1"), "doc_id"
    )

    temp_col = unique_column_name(docs, "kept")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(temp_col))
    ranked = (
        with_findings(candidates, id_stats, temp_col)
        .dropna(subset=temp_col)
        .withColumn(temp_col, row_number)
    )
    return unique_docs.union(ranked.filter(col(temp_col) == 1).drop(temp_col))


def _gray_rank(bits: Column) -> Column:
    """Return the Gray rank with its top bit flipped so it sorts correctly as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(lit(-(1 << 63)))


def _find_spanning_edges(
    distinct: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within ``radius``."""
    num_fingerprints = distinct.count()
    num_cores = distinct.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        -(-num_fingerprints // shard_size),
        min(num_cores, num_fingerprints // _MIN_SHARD_SIZE),
        1,
    )
    members = materialize(
        distinct.select("fingerprint", _gray_rank(col("fingerprint")).alias("rank"))
        .repartitionByRange(num_shards, "rank")
        .select("fingerprint", spark_partition_id().alias("shard"))
    )
    shard_masks = members.groupBy("shard").agg(
        bit_and("fingerprint"), bit_or("fingerprint")
    )
    shard_ids, *masks = (
        np.array(sorted(shard_masks.collect()), np.int64).reshape(-1, 3).T
    )
    shard_index = GrayIndex(*(mask.view(np.uint64) for mask in masks))

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            source_leaves = shard_ids.searchsorted(batch["shard"])
            for probe_idx, leaf_idx in shard_index.search(
                fingerprints.view(np.uint64), radius, source_leaves
            ):
                order = leaf_idx.argsort(kind="stable")
                target_leaves, sizes = np.unique(leaf_idx, return_counts=True)
                probe_lists = arrays.as_lists(
                    fingerprints[probe_idx[order]], arrays.sizes_to_offsets(sizes)
                )
                yield pa.record_batch(
                    {
                        "shard": shard_ids[target_leaves].astype(np.int32),
                        "sent": probe_lists,
                    }
                )

    probes = members.mapInArrow(route_probes, "shard int, sent array<long>")
    probe_load = size("sent") / (_PROBES_PER_MEMBER * shard_size)
    return cogroup_salted_shards(
        members,
        probes,
        probe_load,
        partial(_build_spanning_forest, radius),
        "left long, right long",
    )


def _build_spanning_forest(
    radius: int, members: pa.Table, probes: pa.Table
) -> pa.Table:
    """Build a spanning forest of the edges from probes to members that follow them in Gray order."""
    leaves = members["fingerprint"].to_numpy().view(np.uint64)
    leaves = leaves[gray_rank(leaves).argsort()]
    probe_hashes = arrays.flatten_lists(probes["sent"])[0].view(np.uint64)
    start_leaves = gray_rank(leaves).searchsorted(gray_rank(probe_hashes), "right")

    nodes, node_ids = np.unique(
        np.concatenate([leaves, probe_hashes]).view(np.int64), return_inverse=True
    )
    parents = np.arange(len(nodes))
    for probe_idx, leaf_idx in GrayIndex(leaves, leaves).search(
        probe_hashes, radius, start_leaves
    ):
        _union_sets(parents, node_ids[len(leaves) + probe_idx], node_ids[leaf_idx])
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.table(
        {"left": nodes[non_roots], "right": nodes[_find_roots(parents, non_roots)]}
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find each node's root in a union-find forest, applying path halving in place."""
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
