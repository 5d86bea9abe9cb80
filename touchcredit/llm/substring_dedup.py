"""Exact substring deduplication across documents using suffix automata.

Potential source text is partitioned into reference shards of bounded size, and candidate duplicate
passages are streamed through their shard's suffix automaton (see ``reference_shards``). The
matching statistics give the maximal spans that meet the length threshold.

Automata for the hottest shards are built once and broadcast, up to a byte limit, so their probes
are matched without a shuffle. Every other shard is sent only to the tasks that need it.

A window missing from the first document that contains its anchor may still occur in the second.
Unmatched passages are therefore retried with full windows as anchors, until no two documents share
one. Hashes are used only for routing: every removed span has been compared word by word.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    flatten,
    length,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from touchcredit.llm import arrays
from touchcredit.llm.automaton import SuffixAutomaton
from touchcredit.llm.lanes import cogroup_salted_shards
from touchcredit.llm.reference_shards import (
    PASSAGE_KEY_COLUMNS,
    PASSAGE_SCHEMA,
    AnchorScheme,
    shared_excerpts,
)
from touchcredit.llm.sieve import with_sparse_findings
from touchcredit.llm.texts import (
    split_batches,
    map_texts,
    unique_column_name,
    text_hash,
)
from touchcredit.llm.words import SPACE, Words
from touchcredit.sources.workspace import materialize_steps

# Duplicate runs have a null text; unmatched runs keep their text for the next attempt.
_RUNS_SCHEMA = f"{PASSAGE_SCHEMA}, words long, text binary"
_RUN_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in [*PASSAGE_KEY_COLUMNS, "words"]),
        ("text", pa.binary()),
    ]
)
# Upper bound on the pickled size of two states and three transitions, excluding the words.
_AUTOMATON_BYTES_PER_WORD = 96
_MAX_BROADCAST_SHARDS = 256
_PROBE_WORDS_PER_REFERENCE_WORD = 16


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = 50_000,
    broadcast_bytes: int = 32 << 20,
    counts: bool = True,
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Spans are matched against
    the original input, and repeats within a document are kept. Each word is removed along with its
    trailing whitespace; the rest of ``text`` and all other columns are unchanged. ``counts`` adds
    ``n_words`` (before removal) and ``n_removed``, replacing any existing columns with those names.

    Null and empty texts have no words and are kept. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Duplicate rows get the
    same result, texts can be any length, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spark = docs.sparkSession
    matcher = _Matcher(min_words, shard_words, broadcast_bytes)

    def find_duplicate_spans() -> DataFrame:
        keys = (
            col("doc_id").cast("long"),
            text_hash(),
            lit(0).cast("long").alias("start"),
        )
        passages = docs.select(*keys, col("text").cast("binary")).dropna()
        runs = [passages.withColumn("words", col("start")).limit(0)]
        for attempt in count():
            ngram_size = min_words if attempt else max(1, 2 * min_words // 5)
            anchor_scheme = AnchorScheme(min_words, ngram_size, seed=attempt)
            excerpts = materialize_steps(
                spark, partial(shared_excerpts, passages, anchor_scheme)
            )
            if excerpts.isEmpty():
                break
            runs.append(materialize_steps(spark, partial(matcher.match, excerpts)))
            passages = runs[-1].filter("text IS NOT NULL").drop("words")
        duplicates = reduce(DataFrame.unionByName, runs).filter("text IS NULL")
        span = array("start", col("start") + col("words"))
        return duplicates.groupBy("doc_id", "text_hash").agg(flatten(collect_set(span)))

    counts_schema = (
        StructType.fromDDL("n_words long, n_removed long") if counts else StructType()
    )
    base_docs = docs.drop(*counts_schema.names)
    duplicate_spans = materialize_steps(spark, find_duplicate_spans)
    docs_with_spans = with_sparse_findings(
        base_docs, duplicate_spans, unique_column_name(base_docs, "copied")
    )
    return map_texts(
        docs_with_spans,
        partial(_remove_spans, counts),
        StructType([*base_docs.schema, *counts_schema]),
    )


@dataclass(frozen=True)
class _Matcher:
    min_words: int
    shard_words: int
    broadcast_bytes: int

    def match(self, excerpts: DataFrame) -> DataFrame:
        """Split the probes into runs that match their reference shard and runs that do not."""
        (reference_words,) = excerpts.filter("is_reference").agg(F.sum("words")).first()
        num_shards = reference_words // self.shard_words + 1
        excerpts = excerpts.withColumn("shard", pmod("home", lit(num_shards))).drop(
            "home"
        )
        references = excerpts.filter("is_reference")
        probes = excerpts.filter("NOT is_reference")

        hot_shards = self._busiest_shards(excerpts)
        is_hot = col("shard").isin(hot_shards)
        hot_groups = references.filter(is_hot).groupBy("shard")
        automata = hot_groups.applyInArrow(
            _build_pickled_automaton, "shard long, automaton binary"
        ).collect()
        broadcast_automata = excerpts.sparkSession.sparkContext.broadcast(
            dict(automata)
        )
        min_words = self.min_words

        def match_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch["shard"].unique().to_pylist():
                    automaton = SuffixAutomaton(
                        **pickle.loads(broadcast_automata.value[shard])
                    )
                    shard_probes = pa.table(
                        batch.filter(batch["shard"].to_numpy() == shard)
                    )
                    yield _find_runs(automaton, shard_probes, min_words)

        def match_cogroup(reference: pa.Table, shard_probes: pa.Table) -> pa.Table:
            return pa.table(
                _find_runs(_build_automaton(reference), shard_probes, min_words)
            )

        hot_runs = probes.filter(is_hot).mapInArrow(match_broadcast, _RUNS_SCHEMA)
        if len(hot_shards) == num_shards:
            return hot_runs
        probe_load = col("words") / (_PROBE_WORDS_PER_REFERENCE_WORD * self.shard_words)
        remaining = references.filter(~is_hot), probes.filter(~is_hot)
        return hot_runs.union(
            cogroup_salted_shards(*remaining, probe_load, match_cogroup, _RUNS_SCHEMA)
        )

    def _busiest_shards(self, excerpts: DataFrame) -> list[int]:
        """Return the top shards by word count whose worst-case total size fits the broadcast limit."""
        estimated_bytes = length("text") + _AUTOMATON_BYTES_PER_WORD * (
            col("words") + 1
        )
        shard_stats = excerpts.groupBy("shard").agg(
            F.sum("words").alias("words"),
            F.sum(when(col("is_reference"), estimated_bytes)).alias("size"),
        )
        top_shards = shard_stats.orderBy(desc("words"), "shard").take(
            _MAX_BROADCAST_SHARDS
        )
        cumulative_bytes = accumulate(row.size for row in top_shards)
        return [
            row.shard
            for row, total in zip(top_shards, cumulative_bytes)
            if total <= self.broadcast_bytes
        ]


def _find_runs(
    automaton: SuffixAutomaton, probes: pa.Table, min_words: int
) -> pa.RecordBatch:
    """Find maximal runs of windows that do or do not match an earlier document in the automaton."""
    runs = []
    for doc_id, digest, start, text in zip(
        *probes.select([*PASSAGE_KEY_COLUMNS, "text"]).to_pydict().values()
    ):
        words = text.split()
        match_lengths = np.array(automaton.matching_statistics(words, before=doc_id))
        is_duplicate = match_lengths[min_words - 1 :] >= min_words
        run_starts = arrays.run_starts(is_duplicate).tolist()
        for run_start, run_end in zip(run_starts, [*run_starts[1:], len(is_duplicate)]):
            num_words = run_end - run_start + min_words - 1
            unmatched_text = (
                None
                if is_duplicate[run_start]
                else b" ".join(words[run_start : run_start + num_words])
            )
            runs.append((doc_id, digest, start + run_start, num_words, unmatched_text))
    return pa.RecordBatch.from_struct_array(pa.array(runs, _RUN_TYPE))


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    passages = sorted(
        set(zip(reference["doc_id"].to_pylist(), reference["text"].to_pylist()))
    )
    return SuffixAutomaton.of((doc_id, text.split()) for doc_id, text in passages)


def _build_pickled_automaton(reference: pa.Table) -> pa.Table:
    pickled = pickle.dumps(vars(_build_automaton(reference)))
    return pa.table({"shard": reference["shard"][:1], "automaton": [pickled]})


def _remove_spans(
    counts: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove the spans listed in the last column as alternating start and end word offsets."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        span_offsets, sizes = arrays.flatten_lists(batch.columns[-1])
        span_offsets = span_offsets + words.bounds[:-1].repeat(sizes)
        deltas = np.bincount(
            span_offsets, np.resize([1, -1], len(span_offsets)), len(words.starts) + 1
        )
        is_removed = deltas.cumsum()[:-1] > 0

        texts = batch["text"].cast(pa.binary()).to_pylist()
        for row in np.flatnonzero(sizes):
            word_slice = slice(*words.bounds[row : row + 2])
            starts = words.starts[word_slice] - words.text_bounds[row]
            texts[row] = _remove_words(texts[row], starts, is_removed[word_slice])

        columns = dict(zip(batch.schema.names[:-1], batch.columns))
        columns["text"] = pa.array(texts, pa.binary()).view(pa.string())
        if counts:
            columns["n_words"] = words.counts
            columns["n_removed"] = np.diff(
                arrays.sizes_to_offsets(is_removed)[words.bounds]
            )
        yield pa.record_batch(columns)


def _remove_words(
    text: bytes, word_starts: np.ndarray, is_removed: np.ndarray
) -> bytes:
    is_boundary = np.diff(is_removed, prepend=False, append=False)
    offsets = [0, *np.append(word_starts, len(text))[is_boundary].tolist(), len(text)]
    remaining_text = b"".join(
        text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
    )
    return remaining_text.rstrip(SPACE) if is_removed[-1] else remaining_text
