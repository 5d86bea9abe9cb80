"""Merge late and corrected data: the tracker feed, order changes, cost corrections and new credits.

Merged tables store each row's latest revision time. The latest revision therefore wins regardless
of arrival order, and applying a revision is idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, max_by, struct, when

from touchcredit import schemas
from touchcredit.functions.evaluation import evaluate_once
from touchcredit.functions.text import parse_csv_line
from touchcredit.operators.key_filter import Duplicates, deduplicate
from touchcredit.operators.skew import lookup
from touchcredit.schemas import FLAGS, LONG, SESSIONS, TEXT, TIMESTAMP, TableSpec

DELETE = "delete"
CHANGE_KINDS = ("insert", "update", DELETE)


@dataclass(frozen=True)
class RevisionSpec:
    """A table versioned by revision timestamp and sequence number, both null on unrevised rows."""

    spec: TableSpec
    order: tuple[str, str]

    def unrevised(
        self, df: DataFrame, duplicates: Duplicates | None = None
    ) -> DataFrame:
        """Deduplicate the original rows and conform them to the revised table's schema."""
        return self.padded(deduplicate(df, *self.spec.key, repeats=duplicates))

    def padded(self, df: DataFrame) -> DataFrame:
        """Conform rows to the revised table's schema, filling missing columns with nulls."""
        missing_cols = {
            name: lit(None) for name in self.spec.columns if name not in df.columns
        }
        return self.spec.conform(df.withColumns(missing_cols))

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key.

        Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
        """
        value_cols = [name for name in self.spec.columns if name not in self.spec.key]
        latest = max_by(struct(*value_cols), struct(*self.order)).alias("newest")
        df = df.groupBy(*self.spec.key).agg(latest).select(*self.spec.key, "newest.*")
        return df.select(*self.spec.columns)

    def apply(self, df: DataFrame, revisions: DataFrame) -> DataFrame:
        """Upsert revisions into the original rows, keeping the latest row for each key."""
        return self.newest(df.unionByName(revisions, allowMissingColumns=True))


REVISED_SESSIONS = RevisionSpec(
    SESSIONS.extended(line_id=LONG, received_at=TIMESTAMP), ("received_at", "line_id")
)
REVISED_CONVERSIONS = RevisionSpec(
    schemas.CONVERSIONS.extended(
        change_id=LONG, changed_at=TIMESTAMP, change_kind=TEXT
    ),
    ("changed_at", "change_id"),
)
REVISED_COSTS = RevisionSpec(
    schemas.COSTS.extended(correction_id=LONG, issued_at=TIMESTAMP),
    ("issued_at", "correction_id"),
)
SOURCED_CREDITS = schemas.CREDITS.extended(response_id=LONG, sent_at=TIMESTAMP)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into session columns, or keep it with a ``reject_reason``.

    As with stored sessions, a missing user or a malformed date or time is still accepted.
    """
    column_names = list(SESSIONS.columns)
    raw_values = {name: get("fields", i) for i, name in enumerate(column_names)}
    reject_reason = (
        when(col("fields").isNull(), "malformed")
        .when(raw_values["session_id"] == "session_id", "header")
        .when(raw_values["session_id"].isNull(), "no_id")
    )
    for flag in FLAGS:
        reject_reason = reject_reason.when(
            ~raw_values[flag].isin("0", "1").eqNullSafe(True), "bad_flag"
        )
    is_accepted = col("reject_reason").isNull()
    typed_cols = {
        n: when(is_accepted, raw_values[n].try_cast(t))
        for n, t in SESSIONS.columns.items()
    }
    return (
        feed.withColumn(
            "fields", evaluate_once(parse_csv_line("raw_line", len(column_names)))
        )
        .withColumn("reject_reason", reject_reason)
        .withColumns(typed_cols | {"raw_line": when(~is_accepted, col("raw_line"))})
        .drop("fields")
    )


def split_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``parse_feed`` into accepted and rejected rows."""
    is_accepted = col("reject_reason").isNull()
    return lines.filter(is_accepted), lines.filter(~is_accepted)


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order changes into those with a valid ``change_kind`` and those without."""
    is_valid = col("change_kind").isin(*CHANGE_KINDS).eqNullSafe(True)
    return changes.filter(is_valid), changes.filter(~is_valid)


def drop_deleted_conversions(conversions: DataFrame) -> DataFrame:
    """Filter out deleted conversions, which are stored as tombstones to block older updates."""
    return conversions.filter(~col("change_kind").eqNullSafe(DELETE))


def select_newer_credits(
    stored_credits: DataFrame, incoming_credits: DataFrame
) -> DataFrame:
    """Return credits from each conversion's latest response, if newer than any stored credits.

    Both DataFrames use the ``SOURCED_CREDITS`` schema, and ``incoming_credits`` must have no nulls.
    If a response has multiple values for the same conversion and session, the largest is kept.
    """
    version = struct("sent_at", "response_id")
    stored_versions = (
        stored_credits.dropna(subset="response_id")
        .groupBy("conv_id")
        .agg(F.max(version).alias("held"))
    )
    newer_versions = (
        incoming_credits.groupBy("conv_id")
        .agg(F.max(version).alias("newest"))
        .join(stored_versions, "conv_id", "left")
        .filter("held IS NULL OR held < newest")
    )
    return (
        lookup(incoming_credits, newer_versions, "conv_id", "inner")
        .filter(version == col("newest"))
        .groupBy("conv_id", "session_id", "response_id", "sent_at")
        .agg(F.max("ihc").alias("ihc"))
    )
