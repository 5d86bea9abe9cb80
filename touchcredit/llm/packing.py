"""Pack tokenised documents into training sequences with little padding.

Each document is split into pieces: full windows and one remainder. Only the histogram of piece
lengths is collected to the driver, where ``packing_plan`` turns it into recipes (combinations of
lengths). Each piece is then assigned a slot by its rank among pieces of the same length. Pieces
that pack poorly are concatenated instead and split again at window boundaries.
"""

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    element_at,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from touchcredit.llm import arrays
from touchcredit.llm.packing_plan import Recipe, plan_recipes, find_wasteful_recipes
from touchcredit.llm.texts import split_batches, map_texts, to_valid_utf8
from touchcredit.llm.tokenizer import BatchEncoder
from touchcredit.sources.workspace import materialize, create_small_dataframe

_PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, token_ids binary"
_SLOTS_SCHEMA = "length long, seats array<struct<first_rank: long, first_position: long, stride: long>>"
_BATCH_BYTES = 2 << 20
# Rank each length in this many hash buckets to avoid skew, since one length may dominate the corpus.
_RANK_GROUPS = 4096


def tokenise_and_split(
    docs: DataFrame, tokenizer_path: str, window: int = 1024, separator_id: int = 0
) -> DataFrame:
    """Tokenise each text, append the separator and split into pieces of up to ``window`` tokens.

    Each output row has the ``doc_id``, the piece's ``start`` and ``length`` in tokens, its checksum
    ``ids_crc32``, the document's token count ``doc_tokens``, and the ``token_ids`` as little-endian
    unsigned 32-bit integers. A null or empty text yields only the separator. All rows are processed
    without truncation, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, _BATCH_BYTES):
            encoder = encoder or BatchEncoder(tokenizer_definition)
            ids, offsets = encoder.encode(batch["text"])
            ids_with_separators = np.insert(ids, offsets[1:], separator_id).astype(
                "<u4"
            )
            yield _split_into_pieces(
                batch["doc_id"], ids_with_separators, np.diff(offsets) + 1, window
            )

    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    return map_texts(texts, tokenise_batches, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    window: int = 1024,
    max_depth: int = 3,
    max_padding: float = 0.005,
    with_ids: bool = True,
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece from ``tokenise_and_split``.

    Both start at 0 and leave no gaps. ``max_depth`` limits the number of pieces in a fitted recipe.
    If padding would exceed ``max_padding`` as a fraction of the tokens, pieces from the least full
    sequences are split in two until the limit is met, not counting the last sequence. With
    ``with_ids=False`` only the layout is returned, which shuffles far less data.

    Extra columns are preserved, but an existing ``sequence_id`` or ``offset`` is replaced. The
    assignment is deterministic, and an empty input returns no rows.
    """

    def prune_token_ids(may_be_split: Column) -> DataFrame:
        return pieces.withColumn(
            "token_ids", when(may_be_split | with_ids, col("token_ids"))
        )

    length = col("length")
    pieces = materialize(prune_token_ids(length < window).drop("sequence_id", "offset"))
    recipes = plan_recipes(_compute_length_histogram(pieces, window), max_depth)
    wasteful = find_wasteful_recipes(recipes, window, max_padding)
    slots = create_small_dataframe(
        pieces.sparkSession,
        _allocate_slots(recipes - wasteful, wasteful, window).items(),
        _SLOTS_SCHEMA,
    )
    slot_run = element_at(
        F.filter("seats", lambda run: run.first_rank <= col("rank")), -1
    )
    positioned = (
        _rank_within_length(prune_token_ids(length.isin(set().union(*wasteful))))
        .join(broadcast(slots), "length")
        .withColumn("run", slot_run)
        .withColumn(
            "position",
            expr("run.first_position + (rank - run.first_rank) * run.stride"),
        )
    )
    packed = _split_at_window_boundaries(positioned, window)
    return packed if with_ids else packed.drop("token_ids")


def build_sequences(
    packed: DataFrame, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its piece ``lengths`` and padded ``token_ids``."""
    pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(concatenated, 4 * window, lit(padding_id.to_bytes(4, "little")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.length").alias("lengths"),
            padded.alias("token_ids"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, window: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // window)
    doc_idx = arrays.group_indices(piece_counts)
    start = window * arrays.positions_in_group(piece_counts)
    length = np.minimum(doc_lengths[doc_idx] - start, window)
    token_ids = arrays.as_binary(ids, arrays.sizes_to_offsets(length))
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "start": start,
        "length": length,
        "ids_crc32": pa.array(map(zlib.crc32, token_ids.to_pylist()), pa.int64()),
        "doc_tokens": doc_lengths[doc_idx].astype(np.int64),
        "token_ids": token_ids,
    }
    return pa.record_batch(columns)


def _compute_length_histogram(pieces: DataFrame, window: int) -> np.ndarray:
    histogram = np.zeros(window + 1, np.int64)
    length = when(col("length").between(1, window), col("length")).otherwise(0)
    for size, count in pieces.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
    return histogram


def _allocate_slots(
    padded: Counter[Recipe], unpadded: Counter[Recipe], window: int
) -> dict[int, list[tuple]]:
    """Map each length to its runs of evenly spaced slots. Positions are global across sequences."""
    slots = defaultdict(list)
    next_rank = Counter()
    position = 0
    for recipes, is_padded in ((padded, True), (unpadded, False)):
        for recipe, count in sorted(recipes.items(), reverse=True):
            stride = window if is_padded else sum(recipe)
            for length, first_position in zip(
                recipe, accumulate(recipe, initial=position)
            ):
                slots[length].append((next_rank[length], first_position, stride))
                next_rank[length] += count
            position += count * stride
    return slots


def _split_at_window_boundaries(positioned: DataFrame, window: int) -> DataFrame:
    """Flatten each ``piece`` with its sequence and offset, splitting it at a window boundary."""
    length = col("piece.length")
    part_offset = col("skipped")
    capacity = window - col("position") % window
    part_offsets = when(capacity < length, array(lit(0), capacity)).otherwise(
        array(lit(0))
    )
    part_length = when(part_offset > 0, length - part_offset).otherwise(
        least(length, capacity)
    )
    ids = substring(
        "piece.token_ids",
        (4 * part_offset + 1).cast("int"),
        (4 * part_length).cast("int"),
    )
    checksum = when(part_length < length, crc32(ids)).otherwise(col("piece.ids_crc32"))
    part = (
        col("piece")
        .withField("start", col("piece.start") + part_offset)
        .withField("length", part_length)
        .withField("ids_crc32", checksum)
        .withField("token_ids", ids)
    )
    parts = positioned.withColumn("skipped", explode(part_offsets))
    parts = parts.select(
        part.alias("part"), (col("position") + part_offset).alias("at")
    )
    return parts.selectExpr(
        "part.*", f"at DIV {window} AS sequence_id", f"at % {window} AS offset"
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each ``piece`` with its ``length`` and 0-based ``rank`` among pieces of that length."""
    bucket = pmod(xxhash64("doc_id", "start"), lit(_RANK_GROUPS)).alias("group")
    bucketed = pieces.select("length", bucket, struct("*").alias("piece"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    bucket_sizes = pieces.groupBy("length", bucket).count()
    bucket_window = Window.partitionBy("length", "group").orderBy(
        "piece.doc_id", "piece.start"
    )
    return (
        bucketed.withColumn("place", row_number().over(bucket_window) - 1)
        .join(bucket_sizes.withColumn("earlier", rank_offset), ["length", "group"])
        .select("piece", "length", (col("earlier") + col("place")).alias("rank"))
    )
