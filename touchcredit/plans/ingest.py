"""Ingest raw feed lines and change logs into stored tables, quarantining invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchcredit.operators import revisions
from touchcredit.operators.key_filter import Duplicates
from touchcredit.operators.revisions import SOURCED_CREDITS, RevisionSpec
from touchcredit.operators.scoring import extract_response_credits
from touchcredit.schemas import CONVERSION_CHANGES, CREDITS, FEED, TEXT, TableSpec
from touchcredit.sources.stored import ORIGINAL, KeyedTable, StoredTable
from touchcredit.sources.workspace import materialize

FEED_SESSIONS = TableSpec(
    "fed_sessions", revisions.REVISED_SESSIONS.spec.columns, ("line_id",)
)
REJECTED_LINES = TableSpec(
    "rejected_lines", FEED.columns | {"reject_reason": TEXT}, ("line_id",)
)
REJECTED_CHANGES = TableSpec(
    "rejected_changes", CONVERSION_CHANGES.columns, ("change_id",)
)
REJECTED_CREDITS = TableSpec("rejected_credits", SOURCED_CREDITS.columns)


def get_or_create_revised_table(
    output_dir: str,
    revision_spec: RevisionSpec,
    original_df: DataFrame,
    duplicates: Duplicates | None = None,
) -> KeyedTable:
    """Return the target table for revisions, initializing it from ``original_df`` on first use."""
    table = KeyedTable(
        original_df.sparkSession, output_dir, revision_spec.spec, revision_spec.newest
    )
    if not table.exists():
        table.create(revision_spec.unrevised(original_df, duplicates), tag=ORIGINAL)
    return table


def ingest_feed(feed: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store a feed's accepted sessions and its rejected lines, and read both back."""
    sessions_table, rejected_table = (
        StoredTable(feed.sparkSession, output_dir, spec)
        for spec in (FEED_SESSIONS, REJECTED_LINES)
    )
    accepted, rejected = revisions.split_feed_lines(
        materialize(revisions.parse_feed(feed))
    )
    sessions_table.replace(accepted)
    rejected_table.replace(rejected)
    return sessions_table.read(), rejected_table.read()


def merge_conversion_changes(
    conversions: DataFrame, changes: DataFrame, output_dir: str
) -> DataFrame:
    """Apply inserts, updates and deletes to the stored conversions, and read them back."""
    table = get_or_create_revised_table(
        output_dir, revisions.REVISED_CONVERSIONS, conversions
    )
    valid_changes, rejected_changes = revisions.split_changes(changes)
    quarantine(output_dir, REJECTED_CHANGES, rejected_changes)
    table.upsert(valid_changes)
    return revisions.drop_deleted_conversions(table.read())


def merge_cost_corrections(
    costs: DataFrame, corrections: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert cost corrections into the stored costs, and read them back."""
    table = get_or_create_revised_table(output_dir, revisions.REVISED_COSTS, costs)
    table.upsert(corrections)
    return table.read()


def merge_credits(
    credits: DataFrame, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Merge scoring service responses into the stored credits, keyed by conversion."""
    table = StoredTable(credits.sparkSession, output_dir, SOURCED_CREDITS)
    table.create(credits.withColumns({"response_id": lit(None), "sent_at": lit(None)}))
    records = materialize(extract_response_credits(responses, "response_id", "sent_at"))
    has_null = " OR ".join(f"{name} IS NULL" for name in CREDITS.columns)
    quarantine(output_dir, REJECTED_CREDITS, records.filter(has_null))
    valid_records = records.dropna(subset=list(CREDITS.columns))
    newer_credits = materialize(
        revisions.select_newer_credits(table.read(), valid_records)
    )
    table.swap(newer_credits, newer_credits)
    return table.read()


def quarantine(output_dir: str, spec: TableSpec, rejected_df: DataFrame) -> None:
    """Append the distinct rejected rows that are not already in the quarantine table."""
    table = StoredTable(rejected_df.sparkSession, output_dir, spec)
    table.append(
        spec.conform(rejected_df).distinct().subtract(table.read()), unless_empty=True
    )
