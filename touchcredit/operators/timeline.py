"""Skew-aware running aggregates over each partition key's ordered rows.

A plain window over ``user_id`` sorts all rows of the largest user in a single task. Here the window
runs within each slice of a key, and the result is combined with a *carry*: the aggregate of all
preceding slices. Computing the carries takes one extra pass over the rows of hot keys, and is
skipped when there are no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    first,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from touchcredit.functions.measures import zero_if_null
from touchcredit.operators.skew import SkewSlices
from touchcredit.sources.workspace import materialize, create_small_dataframe

SortDirection = Callable[[str], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate: ``fold`` aggregates rows and ``resume`` merges in a carry."""

    value: Column | str
    fold: Callable[[Column | str], Column]
    resume: Callable[[Column, Column], Column]
    includes_own_row: bool = True

    def before_this_row(self) -> RunningAggregate:
        """Return the same aggregate with the current row excluded from the window frame."""
        return replace(self, includes_own_row=False)

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.includes_own_row else -1
        return self.fold(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a cumulative sum that is 0 when there are no values."""
    return RunningAggregate(
        value, F.sum, lambda carry, local: zero_if_null(carry) + zero_if_null(local)
    )


def running_count(condition: Column) -> RunningAggregate:
    """Return a cumulative count of the rows that satisfy the condition."""
    return running_sum(condition.cast("int"))


def running_first(value: Column | str) -> RunningAggregate:
    """Return a running aggregate of the first non-null value in scan order."""
    return RunningAggregate(value, partial(first, ignorenulls=True), coalesce)


def running_last(value: Column | str) -> RunningAggregate:
    """Return a running aggregate of the last non-null value in scan order."""
    last_non_null = partial(last, ignorenulls=True)
    return RunningAggregate(
        value, last_non_null, lambda carry, local: coalesce(local, carry)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows with a non-null partition key and ``position``. All scans share one shuffle."""

    rows: DataFrame
    slices: SkewSlices
    has_copies: bool = False
    landmarks: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, slices: SkewSlices, has_copies: bool = False
    ) -> Timeline:
        """Assign rows to slices. With ``has_copies``, the first scan deduplicates by position."""
        return cls(slices.assign(df) if slices.cuts else df, slices, has_copies)

    @classmethod
    def planned(
        cls, df: DataFrame, partition_key: str, row_count: int | None = None
    ) -> Timeline:
        """Build a timeline from materialized, distinct rows, planning slices from a sample."""
        return cls.of(df, SkewSlices.plan(df, partition_key, row_count=row_count))

    @property
    def partition(self) -> list[str]:
        """The columns that the rows are partitioned by."""
        return [self.slices.owner, "slice"] if self.slices.cuts else [self.slices.owner]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Add or drop columns before the first scan."""
        return replace(self, rows=func(self.rows))

    def keeping(self, *columns: str) -> Timeline:
        """Select the given columns, plus the partition columns and ``position``."""
        return self.transform(
            lambda df: df.select(*self.partition, "position", *columns)
        )

    def distinct(self, direction: SortDirection = asc) -> Timeline:
        """Deduplicate by position. Duplicates are adjacent, so this needs no extra shuffle."""
        if not self.has_copies:
            return self
        is_duplicate = (
            lag("position").over(self._order(direction)).eqNullSafe(col("position"))
        )
        df = (
            self.rows.withColumn("is_copy", is_duplicate)
            .filter(~col("is_copy"))
            .drop("is_copy")
        )
        return Timeline(df, self.slices)

    def with_next_position(self) -> Timeline:
        """Add ``next_position`` within each key. The slices must be planned from these same rows.

        Each boundary is then the position of a slice's first row, so no carry is needed.
        """
        df = self.distinct().rows
        next_position = lead("position").over(self._order(asc))
        df = df.withColumn("next_position", next_position)
        if self.slices.cuts:
            df = self.slices.with_end(df)
            df = df.withColumn("next_position", coalesce("next_position", "slice_end"))
        return Timeline(df.drop("slice_end"), self.slices)

    def forward(
        self, landmarks: Column | None = None, **aggregates: RunningAggregate
    ) -> Timeline:
        """Add running aggregates per key, from the oldest row to the newest.

        If all later scans take their values from only a few rows, such as orders, select those with
        the ``landmarks`` predicate. They are materialized, and later carries use only those rows.
        """
        return self._scan(asc, aggregates, landmarks)

    def backward(self, **aggregates: RunningAggregate) -> Timeline:
        """Add running aggregates per key, from the newest row to the oldest."""
        return self._scan(desc, aggregates)

    def read_off(
        self, condition: Column, columns: list[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        """Return ``columns`` and ``forward`` aggregates for the matching rows in a single pass.

        The matching rows are materialized along with the last row of each hot slice, and the
        carries are applied afterwards.
        """
        df = self._accumulate(self.distinct().rows, asc, aggregates).withColumn(
            "wanted", condition
        )
        carries = None
        if self.slices.cuts:
            required_cols = dict.fromkeys(
                [*self.partition, *columns, *aggregates, "wanted", "slice_total"]
            )
            df = materialize(
                df.filter("wanted OR slice_total IS NOT NULL").select(*required_cols)
            )
            carries = self._carries(df, asc, aggregates)
        return self._resume(df.filter("wanted"), carries, aggregates).select(
            *columns, *aggregates
        )

    def _scan(
        self,
        direction: SortDirection,
        aggregates: dict[str, RunningAggregate],
        is_landmark: Column | None = None,
    ) -> Timeline:
        df = self.distinct(direction).rows
        carries = None
        landmarks = self.landmarks
        if self.slices.cuts:
            hot_df = df.filter(self.slices.is_hot) if landmarks is None else landmarks
            hot_df = self._accumulate(hot_df, direction, aggregates)
            if is_landmark is not None:
                hot_df = materialize(
                    hot_df.filter(is_landmark | col("slice_total").isNotNull())
                )
            carries = self._carries(hot_df, direction, aggregates)
            if is_landmark is not None or landmarks is not None:
                landmarks = self._resume(hot_df, carries, aggregates)
        df = self._resume(
            self._accumulate(df, direction, aggregates), carries, aggregates
        )
        return Timeline(df, self.slices, landmarks=landmarks)

    def _order(self, direction: SortDirection) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(direction("position"))

    def _accumulate(
        self,
        df: DataFrame,
        direction: SortDirection,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Add running aggregates per slice, and ``slice_total`` on each hot slice's last row."""
        window = self._order(direction)
        columns = {name: agg.over(window) for name, agg in aggregates.items()}
        if not self.slices.cuts:
            return df.withColumns(columns)
        totals = [
            (
                col(name) if agg.includes_own_row else agg.resume(col(name), agg.value)
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        is_slice_end = self.slices.is_hot & lead("position").over(window).isNull()
        return (
            df.withColumns(columns | {"ends_slice": is_slice_end})
            .withColumn("slice_total", when(col("ends_slice"), struct(*totals)))
            .drop("ends_slice")
        )

    def _carries(
        self,
        df: DataFrame,
        direction: SortDirection,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Eagerly compute the carry for each slice of a hot key, one row per slice."""
        window = (
            Window.partitionBy(self.slices.owner)
            .orderBy(direction("slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = [
            agg.fold(f"slice_total.{name}").over(window).alias(name)
            for name, agg in aggregates.items()
        ]
        carries = df.filter(col("slice_total").isNotNull()).select(
            *self.partition, struct(*carry).alias("carry")
        )
        return create_small_dataframe(
            df.sparkSession, carries.collect(), carries.schema
        )

    def _resume(
        self,
        df: DataFrame,
        carries: DataFrame | None,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        carry_cols = dict.fromkeys(aggregates, lit(None))
        if carries is not None:
            df = df.join(broadcast(carries), self.partition, "left")
            carry_cols = {name: col("carry")[name] for name in aggregates}
        merged_cols = {
            name: agg.resume(carry_cols[name], col(name))
            for name, agg in aggregates.items()
        }
        return df.withColumns(merged_cols).drop("carry", "slice_total")
