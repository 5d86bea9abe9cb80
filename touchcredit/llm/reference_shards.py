"""Select the reference passages to index in an automaton and the probes to match against it.

Matching every document against every other document's automaton would be quadratic. Instead, each
window of words gets an anchor: the minimum hash of its n-grams (winnowing: Schleimer, Wilkerson and
Aiken, 2003). Identical windows have identical anchors, and consecutive windows with the same anchor
form a run. A run whose anchor occurs in no other document is unique. For each shared anchor, one
run in the first document becomes reference text, and the rest are probes routed to its shard.

A passage is a row of ``doc_id``, ``text_hash``, ``start`` and ``text``, where ``start`` is its word
offset in the document. A window is identified by the document offset of its first word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from touchcredit.llm import arrays
from touchcredit.llm.sieve import split_by_bitmap_filter
from touchcredit.llm.texts import split_batches, map_texts
from touchcredit.llm.words import Words
from touchcredit.operators.skew import find_hot_keys, lookup
from touchcredit.sources.workspace import materialize

PASSAGE_KEY_COLUMNS = ["doc_id", "text_hash", "start"]
PASSAGE_SCHEMA = "doc_id long, text_hash long, start long"

# A long document's reference text is distributed across shards in sections of this many windows.
_SECTION_WINDOWS = 2048
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class AnchorScheme:
    """Winnowing parameters: the ``window`` and ``gram`` sizes in words, and the hash ``seed``."""

    window: int
    gram: int
    seed: int

    def stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each passage's runs of consecutive windows that share an ``anchor``.

        ``first`` is the offset of the run's first window and ``windows`` is the run length.
        """
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            ngram_hashes = _rolling_reduce(
                words.hashes(self.seed), self.gram, _combine_hashes
            )
            anchors = _rolling_reduce(
                ngram_hashes, self.window - self.gram + 1, np.minimum
            )
            window_counts = np.maximum(words.counts - self.window + 1, 0)
            passage_idx = arrays.group_indices(window_counts)
            offsets = arrays.positions_in_group(window_counts)
            anchors = anchors[words.bounds[passage_idx] + offsets].view(np.int64)
            offsets += batch["start"].to_numpy()[passage_idx]
            run_starts = arrays.run_starts(
                passage_idx, anchors, offsets // _SECTION_WINDOWS
            )
            keys = (
                batch.select(PASSAGE_KEY_COLUMNS).take(passage_idx[run_starts]).columns
            )
            run_columns = [
                offsets[run_starts],
                np.diff(run_starts, append=len(offsets)),
                anchors[run_starts],
            ]
            yield pa.record_batch(
                [*keys, *run_columns],
                names=[*PASSAGE_KEY_COLUMNS, "first", "windows", "anchor"],
            )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge contiguous runs with the same ``home`` and ``is_reference``, and extract their text."""
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            passage_idx = arrays.group_indices(
                batch["routes"].value_lengths().to_numpy()
            )
            routes = batch["routes"].flatten()
            section_ids, is_reference, offsets, window_counts = map(
                np.asarray, routes.flatten()
            )
            skipped_windows = offsets - arrays.sizes_to_offsets(window_counts)[:-1]
            merged_starts = arrays.run_starts(
                passage_idx, section_ids, is_reference, skipped_windows
            )
            passage_idx = passage_idx[merged_starts]
            offsets = offsets[merged_starts]
            word_counts = (
                np.add.reduceat(window_counts, merged_starts) + self.window - 1
            )
            word_starts = (
                words.bounds[passage_idx]
                + offsets
                - batch["start"].to_numpy()[passage_idx]
            )
            excerpts = {
                "doc_id": batch["doc_id"].take(passage_idx),
                "text_hash": batch["text_hash"].take(passage_idx),
                "start": offsets,
                "text": pa.array(
                    map(words.excerpt, word_starts, word_starts + word_counts),
                    pa.binary(),
                ),
                "words": word_counts,
                "is_reference": is_reference[merged_starts],
                "home": section_ids[merged_starts],
            }
            yield pa.record_batch(excerpts)


def shared_excerpts(passages: DataFrame, anchoring: AnchorScheme) -> DataFrame:
    """Return the excerpts whose anchors occur in multiple documents, as passage rows.

    Each row also has a word count (``words``), an ``is_reference`` flag and ``home``, the id of the
    reference section that it belongs to or will be matched against.
    """
    schema = f"{PASSAGE_SCHEMA}, first long, windows long, anchor long"
    anchor_runs = materialize(map_texts(passages, anchoring.stretches, schema))
    anchor_owners = materialize(
        anchor_runs.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("owner"),
            min_by("first", "doc_id").alias("owner_first"),
            F.max("doc_id").alias("latest"),
        )
        .filter("owner < latest")
    )
    candidate_runs, _ = split_by_bitmap_filter(anchor_runs, anchor_owners, "anchor")
    route = struct(
        xxhash64("owner", floor(col("owner_first") / _SECTION_WINDOWS)).alias("home"),
        expr("doc_id = owner AND first = owner_first").alias("is_reference"),
        "first",
        "windows",
    )
    routes = materialize(
        lookup(
            candidate_runs,
            anchor_owners,
            "anchor",
            "inner",
            find_hot_keys(anchor_runs, "anchor"),
        )
        .groupBy(PASSAGE_KEY_COLUMNS)
        .agg(sort_array(collect_set(route)).alias("routes"))
    )
    schema = (
        f"{PASSAGE_SCHEMA}, text binary, words long, is_reference boolean, home long"
    )
    candidate_passages, _ = split_by_bitmap_filter(passages, routes, "doc_id")
    return map_texts(
        candidate_passages.join(routes, PASSAGE_KEY_COLUMNS), anchoring.cut, schema
    )


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return arrays.mix(earlier * _HASH_MULTIPLIER + later)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
