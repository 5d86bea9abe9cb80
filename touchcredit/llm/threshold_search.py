"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are partitioned into shards and queries into blocks; each task handles one shard-block
pair. It sorts the shard once per dimension and scans these lists in descending order for positive
weights and ascending order for negative ones, fully scoring every row it encounters. The values at
the current depth give an upper bound on the score of any unseen row, so a query terminates once its
k-th score exceeds that bound. Queries in a block are scanned together, so each step's random
accesses become a single matrix multiplication.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, floor, lit, sequence, transform

from touchcredit.llm.arrays import top_k_per_group
from touchcredit.llm.vectors import (
    hash_bucket,
    top_n_per_group,
    to_padded_matrices,
    select_valid_vectors,
)
from touchcredit.sources.workspace import materialize

_QUERIES_PER_BATCH = 256
_MAX_STEP_ROWS = 4096
_INT64_LIMITS = np.iinfo(np.int64)


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: float = 64,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Candidates need a ``vec_id``, queries need a ``query_id``, and both need an ``embedding``. Each
    component ``x`` is quantised to the integer ``floor(scale * x)``, so scores are exact, saturating
    at the int64 limits. Ties are broken by the smaller id, and a query never matches its own id.

    Rows with a null id or a null or non-finite component are dropped, rows are deduplicated by id
    (see ``select_valid_vectors``), and short vectors are zero-padded. Other columns are ignored. If
    there are fewer than ``k`` candidates, all are returned. Empty input returns no rows.
    """

    def quantise(df: DataFrame, id_col: str) -> DataFrame:
        quantised = transform("vector", lambda value: floor(value * scale))
        return materialize(
            select_valid_vectors(df, id_col).withColumn("vector", quantised)
        )

    def explode_range(count: int):
        return explode(sequence(lit(0), lit(count - 1)))

    candidates = quantise(candidates, "vec_id")
    queries = quantise(queries, "query_id")
    num_shards = candidates.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1
    candidates = candidates.withColumn("shard", hash_bucket("vec_id", num_shards))
    queries = queries.withColumn("block", hash_bucket("query_id", num_blocks))
    matches = (
        candidates.withColumn("block", explode_range(num_blocks))
        .groupBy("shard", "block")
        .cogroup(
            queries.withColumn("shard", explode_range(num_shards)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            partial(_search_cell, k), "query_id long, vec_id long, score long"
        )
    )
    non_self_matches = matches.filter("query_id != vec_id")
    top_matches = top_n_per_group(
        non_self_matches, "query_id", k, desc("score"), "vec_id"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """Integer vectors presorted by each dimension. ``accesses`` counts the rows scored."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        order = rows.argsort(axis=0)
        self.ascending = np.take_along_axis(rows, order, 0)
        self.height = np.empty(rows.shape, np.int32)
        np.put_along_axis(self.height, order, np.arange(len(rows))[:, None], 0)
        self.accesses = 0

    def top(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and scores, breaking ties by lower index."""
        k = min(k, len(self.rows))
        exact_dtype = _choose_exact_dtype(queries, self.ascending[[0, -1]])
        weights = queries.astype(exact_dtype)
        top_rows = np.full((len(queries), k), len(self.rows))
        top_scores = np.full((len(queries), k), _INT64_LIMITS.min)
        active = np.arange(len(queries))

        for depth, new_rows in self._sorted_access(queries, k):
            scores = _clip_to_int64(
                weights[active] @ self.rows[new_rows].T.astype(exact_dtype)
            )
            self.accesses += scores.size
            merged = _merge_top_k(
                top_rows[active], top_scores[active], new_rows, scores
            )
            top_rows[active], top_scores[active] = merged
            lowest, highest = self.ascending[[depth, -1 - depth]].astype(exact_dtype)
            upper_bound = np.maximum(
                weights[active] * highest, weights[active] * lowest
            ).sum(1)
            # Continue on equality: an unseen row with the k-th score could still win the tie-break.
            active = active[_clip_to_int64(upper_bound) >= top_scores[active, -1]]
            if not len(active):
                break
        return top_rows, top_scores

    def _sorted_access(
        self, queries: np.ndarray, step: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(next depth, row indices)`` batches in the order the scan first reaches each row."""
        num_rows = len(self.rows)
        depth_from_top = (
            num_rows - 1 - self.height[:, (queries > 0).any(0)].max(1, initial=0)
        )
        depth_from_bottom = self.height[:, (queries < 0).any(0)].min(
            1, initial=num_rows - 1
        )
        depths = np.minimum(depth_from_top, depth_from_bottom)
        order, start = depths.argsort(), 0
        while start < num_rows:
            yield depths[order[min(start + step, num_rows - 1)]], order[
                start : start + step
            ]
            start = start + step
            step = max(step, min(2 * step, _MAX_STEP_ROWS))


def _choose_exact_dtype(queries: np.ndarray, extremes: np.ndarray) -> type:
    """Return ``float`` if doubles hold every inner product exactly, else ``object`` (Python ints)."""
    max_abs_score = (
        np.abs(queries.astype(float)).sum(1).max()
        * np.abs(extremes.astype(float)).max()
    )
    return float if max_abs_score < 2**52 else object


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    clipped = (
        scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
        if scores.dtype == object
        else scores
    )
    return clipped.astype(np.int64)


def _merge_top_k(
    top_rows: np.ndarray, top_scores: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    query_idx, candidate_idx = np.nonzero(scores >= top_scores[:, -1:])
    group_ids = np.concatenate(
        [np.arange(top_rows.size) // top_rows.shape[1], query_idx]
    )
    all_rows = np.concatenate([top_rows.ravel(), rows[candidate_idx]])
    all_scores = np.concatenate([top_scores.ravel(), scores[query_idx, candidate_idx]])
    top_idx = top_k_per_group(group_ids, ~all_scores, all_rows, count=top_rows.shape[1])
    return all_rows[top_idx].reshape(top_rows.shape), all_scores[top_idx].reshape(
        top_rows.shape
    )


def _search_cell(k: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    """Return the shard's top ``k + 1`` matches per query, since one may be a self-match."""
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    rows, queries = to_padded_matrices(shard["vector"], block["vector"])
    sorted_lists = SortedLists(rows)
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(queries) if len(rows) else 0, _QUERIES_PER_BATCH):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        top_rows, scores = sorted_lists.top(queries[batch_slice], k + 1)
        results.append(
            [
                query_ids[batch_slice].repeat(top_rows.shape[1]),
                vec_ids[top_rows].ravel(),
                scores.ravel(),
            ]
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])
