"""Hot key detection and skew-aware joins.

Tracking data always has hot keys: all users who refuse cookies share one user id. Sampling only
affects how rows are partitioned. Every row is processed, and results do not depend on the sample.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from touchcredit.operators.key_filter import BloomFilter
from touchcredit.sources.workspace import materialize, create_small_dataframe

# Spark config key for the minimum number of rows that justifies a separate task.
MIN_SLICE_ROWS = "spark.touchcredit.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000

# Maximum slices per table. This bounds the data collected or broadcast in this module.
MAX_SLICES = 20_000
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 20

_MAX_HOT_BYTES = 32 << 20
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
_HASH_BYTES = 8
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def get_min_slice_rows(spark: SparkSession) -> int:
    setting = spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS))
    return max(int(setting), _SAMPLES_PER_SLICE)


def get_sample_fraction(spark: SparkSession) -> float:
    """Return a sampling fraction large enough to plan slices for a table of any size."""
    return _SAMPLES_PER_SLICE / get_min_slice_rows(spark)


@dataclass(frozen=True)
class _Sample:
    """A table sample with about ``_SAMPLES_PER_SLICE`` rows per slice.

    A key is hot if it has at least ``hot_from`` sampled rows. This threshold corresponds to half
    the average rows per task or two slices, whichever is larger.
    """

    rows: DataFrame
    hot_from: int

    @classmethod
    def of(
        cls, df: DataFrame, row_count: int | None, input_fraction: float = 1.0
    ) -> _Sample | None:
        """Sample a table, or return None if it is too small to have a hot key.

        If ``df`` is already a sample, ``input_fraction`` is the fraction it was sampled with.
        """
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        rows_per_task = row_count / get_shuffle_partitions(spark)
        target_rows = max(rows_per_task / _SLICES_PER_TASK, row_count / MAX_SLICES)
        slice_rows = max(target_rows, get_min_slice_rows(spark))
        min_hot_rows = max(2 * slice_rows, rows_per_task / 2)
        fraction = _SAMPLES_PER_SLICE / slice_rows
        if row_count < min_hot_rows:
            return None
        return cls(
            df.sample(min(fraction / input_fraction, 1.0), seed=0),
            round(min_hot_rows * fraction),
        )


def find_hot_keys(df: DataFrame, key: str, row_count: int | None = None) -> list:
    """Return the key values, including null, that are frequent enough to skew a partition."""
    sample = _Sample.of(df, row_count)
    if sample is None:
        return []
    counts = Counter(value for (value,) in sample.rows.select(key).collect())
    return [value for value, count in counts.items() if count >= sample.hot_from]


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    hot: Collection | None = None,
    max_hot_bytes: int = _MAX_HOT_BYTES,
) -> DataFrame:
    """Join facts to a dimension with one row per key, handling skew in the join key.

    Dimension rows for hot keys are broadcast, so the matching facts are not shuffled. If those rows
    have variable-width columns, their size is measured first. Above ``max_hot_bytes``, a salted
    join is used instead: facts are salted by row hash and dimension rows are replicated per salt.

    Pass ``hot`` when the facts are expensive to compute and their source has the same skew.
    """
    hot = find_hot_keys(facts, key) if hot is None else hot
    if not hot:
        return facts.join(dimension, key, how)
    is_hot_key = col(key).isin([value for value in hot if value is not None])
    hot_facts = facts.filter(is_hot_key | col(key).isNull())
    non_hot_facts = facts.filter(~is_hot_key & col(key).isNotNull())
    return non_hot_facts.join(dimension, key, how).unionByName(
        _join_hot_keys(hot_facts, dimension.filter(is_hot_key), key, how, max_hot_bytes)
    )


def _join_hot_keys(
    facts: DataFrame, rows: DataFrame, key: str, how: str, max_bytes: int
) -> DataFrame:
    if not all(
        isinstance(column.dataType, _FIXED_WIDTH) for column in rows.drop(key).schema
    ):
        rows = materialize(rows)
        (size_bytes,) = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()
        if (size_bytes or 0) > max_bytes:
            num_salts = lit(get_shuffle_partitions(rows.sparkSession))
            salted = facts.withColumn(
                "hot_lane", pmod(F.hash(*facts.columns), num_salts)
            )
            replicated = rows.withColumn(
                "hot_lane", explode(sequence(lit(0), num_salts - 1))
            )
            # Force a sort-merge join. Spark would otherwise estimate the size of the replicated
            # rows from their compressed source and broadcast them.
            return salted.join(replicated.hint("merge"), [key, "hot_lane"], how).drop(
                "hot_lane"
            )
    return facts.join(broadcast(rows), key, how)


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    source: DataFrame | None = None,
) -> DataFrame:
    """Inner join each dimension using ``lookup``. Hot keys are detected in ``source``, if given."""
    source = facts if source is None else source
    row_count = source.count()
    for key, dimension in dimensions.items():
        facts = lookup(
            facts, dimension, key, "inner", find_hot_keys(source, key, row_count)
        )
    return facts


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, wanted_count: int
) -> DataFrame:
    """Filter out rows that cannot match a later join, if this is possible without a shuffle.

    Key hashes are broadcast if ``wanted_count`` of them fit within the session's broadcast
    threshold. Otherwise the rows are returned unchanged, so the join must not rely on this filter.
    """
    if not can_prefilter(rows.sparkSession, wanted_count):
        return rows
    hashes = keys_df.select(xxhash64(key).alias("wanted_hash"))
    return rows.join(
        broadcast(hashes), xxhash64(key) == col("wanted_hash"), "left_semi"
    )


def semi_join(
    rows: DataFrame,
    keys_df: DataFrame,
    key: str,
    hot: Collection | None = None,
    exact: bool = True,
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, handling large key sets and skew.

    The keys are broadcast if they fit within the session's broadcast threshold. Otherwise a Bloom
    filter is broadcast, and only rows that pass it are joined. Set ``exact=False`` if a few false
    positives are acceptable: the table is then scanned once with no shuffle, regardless of skew.
    """
    keys = materialize(keys_df.select(key).dropna().distinct())
    (size_bytes,) = keys.agg(
        F.sum(octet_length(col(key).cast("string")) + _HASH_BYTES)
    ).first()
    if can_prefilter(rows.sparkSession, (size_bytes or 0) // _HASH_BYTES):
        return rows.join(broadcast(keys), key, "left_semi")
    candidates = BloomFilter.of(keys, key).candidates(rows)
    return lookup(candidates, keys, key, "left_semi", hot) if exact else candidates


def can_prefilter(spark: SparkSession, wanted_count: int) -> bool:
    """Return whether ``wanted_count`` key hashes fit within the session's broadcast threshold."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return wanted_count * _HASH_BYTES <= int(number) * _BYTE_UNITS[unit]


@dataclass(frozen=True)
class SkewSlices:
    """Range boundaries (``cuts``) that split each hot key's ordered rows into task-sized slices.

    Rows are partitioned by the column named by ``owner`` and ordered by the string column
    ``position``. Nearly all keys have no boundaries, so all of their rows go to slice 0.
    """

    owner: str
    cuts: dict[object, list[str]] = field(default_factory=dict)
    has_hot_copies: bool = False

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        partition_key: str,
        place: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        row_count: int | None = None,
        input_fraction: float = 1.0,
    ) -> SkewSlices:
        """Compute slice boundaries from a sample; ``place`` adds ``position`` to the sampled rows.

        ``df`` may itself be a random ``input_fraction`` of a table with ``row_count`` rows.
        """
        sample = _Sample.of(df, row_count, input_fraction)
        if sample is None:
            return cls(partition_key)
        positions_by_key = defaultdict(list)
        for key, position in (
            place(sample.rows).select(partition_key, "position").collect()
        ):
            positions_by_key[key].append(position)
        bounds = {
            key: sorted(positions)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
            for key, positions in positions_by_key.items()
            if len(positions) >= sample.hot_from
        }
        # A repeated boundary means duplicates of one row fill a whole slice and cannot be split.
        distinct_bounds = {
            key: sorted(set(positions)) for key, positions in bounds.items()
        }
        return cls(
            partition_key, distinct_bounds, has_hot_copies=distinct_bounds != bounds
        )

    def __or__(self, other: SkewSlices) -> SkewSlices:
        """Merge the slice boundaries of two tables to cover their combined rows."""
        bounds = {
            key: sorted({*self.cuts.get(key, ()), *other.cuts.get(key, ())})
            for key in (*self.cuts, *other.cuts)
        }
        return SkewSlices(
            self.owner, bounds, self.has_hot_copies or other.has_hot_copies
        )

    @property
    def hot_owners(self) -> list:
        return list(self.cuts)

    @property
    def is_hot(self) -> Column:
        return col(self.owner).isin(self.hot_owners)

    def assign(
        self, rows: DataFrame, slice_col: str = "slice", position: str = "position"
    ) -> DataFrame:
        """Add the index of the slice that contains each row's position."""
        rows = self._with_cuts(rows).withColumn(slice_col, lit(0))
        # Binary search, unrolled so that it stays within whole-stage codegen.
        for power in reversed(
            range(max(map(len, self.cuts.values()), default=0).bit_length())
        ):
            reached_bound = get("cuts", col(slice_col) + (2**power - 1)) <= col(
                position
            )
            rows = rows.withColumn(
                slice_col, col(slice_col) + when(reached_bound, 2**power).otherwise(0)
            )
        return rows.drop("cuts")

    def with_end(self, rows: DataFrame) -> DataFrame:
        """Add ``slice_end``, the slice's exclusive upper bound (null for a key's last slice)."""
        return (
            self._with_cuts(rows)
            .withColumn("slice_end", get("cuts", "slice"))
            .drop("cuts")
        )

    def _with_cuts(self, rows: DataFrame) -> DataFrame:
        schema = rows.select(self.owner).schema.add("cuts", ArrayType(StringType()))
        bounds_df = create_small_dataframe(rows.sparkSession, self.cuts.items(), schema)
        return rows.join(broadcast(bounds_df), self.owner, "left")
