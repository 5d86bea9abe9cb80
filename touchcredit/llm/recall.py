"""Estimate nearest-neighbour search recall against brute force on a bounded sample of queries."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from touchcredit.llm.vectors import top_n_per_group, to_padded_matrices

# Relative tolerance for distances, which can vary with floating-point summation order.
_TOLERANCE = 1e-12


def estimate_recall(
    nodes: DataFrame, search_results: DataFrame, k: int, max_queries: int
) -> float:
    """Estimate recall@k from a sample of up to ``max_queries`` queries.

    ``nodes`` needs a ``vector`` column. ``search_results`` needs ``query_id``, ``vector`` and the
    ``distances`` of the retrieved nodes. Queries are sampled by id hash and compared with every node
    in one scan. A node tied with the k-th nearest counts as a hit. Nodes equal to the query are
    trivial matches and are excluded. Recall is 1 if there are no true neighbours.
    """
    sample_df = search_results.orderBy(xxhash64("query_id")).limit(max_queries)
    sample = sample_df.select("vector", "distances").toArrow()
    if not len(sample):
        return 1.0
    scan = partial(_compute_top_k_distances, sample["vector"], k)
    exact_distances = nodes.select("vector").mapInArrow(
        scan, "number long, distance double"
    )
    top_k_by_query = top_n_per_group(exact_distances, "number", k, "distance").groupBy(
        "number"
    )
    hits = total_relevant = 0
    for query_idx, count, max_distance in top_k_by_query.agg(
        F.count("*"), F.max("distance")
    ).collect():
        distances = np.array(sample["distances"][query_idx].as_py())
        hits += min(
            count,
            np.count_nonzero(
                (distances > 0) & (distances <= max_distance * (1 + _TOLERANCE))
            ),
        )
        total_relevant += count
    return hits / total_relevant if total_relevant else 1.0


def _compute_top_k_distances(
    queries: pa.ChunkedArray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's ``k`` smallest nonzero distances per query, indexed by ``number``."""
    top_k = np.full((len(queries), k), np.inf)
    for batch in batches:
        vectors, query_vectors = to_padded_matrices(batch["vector"], queries)
        for query_top_k, query_vector in zip(top_k, query_vectors):
            diffs = vectors - query_vector
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            query_top_k[:] = np.partition(
                np.concatenate([query_top_k, distances[distances > 0]]), k - 1
            )[:k]
    query_idx, neighbour_idx = np.nonzero(np.isfinite(top_k))
    yield pa.record_batch(
        {"number": query_idx, "distance": top_k[query_idx, neighbour_idx]}
    )
