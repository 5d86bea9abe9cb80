"""Incremental updates to the stored credits and report.

Each job recomputes only the conversions and report rows affected by its changes and replaces them
in the stored tables. Changes are recorded as processed last, so an interrupted job can safely be
rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
)

from touchcredit.functions.measures import any_of, total
from touchcredit.operators import revisions
from touchcredit.operators.audits import unbalanced_conversions
from touchcredit.operators.credits import built_in_credits, three_phase_credits
from touchcredit.operators.history import EventHistory
from touchcredit.operators.journeys import MAX_SESSIONS, nested_journeys
from touchcredit.operators.key_filter import BloomFilter, Duplicates
from touchcredit.operators.reporting import (
    MEASURES,
    CostMode,
    channel_report,
    compare_reports,
    build_session_ledger,
)
from touchcredit.operators.revisions import (
    REVISED_CONVERSIONS,
    REVISED_COSTS,
    REVISED_SESSIONS,
    RevisionSpec,
)
from touchcredit.operators.skew import (
    can_prefilter,
    find_hot_keys,
    lookup,
    prefilter_by_keys,
    semi_join,
)
from touchcredit.plans import ingest
from touchcredit.plans.attribution import RunOutputs, export_report, warn_if_unbalanced
from touchcredit.schemas import CONVERSIONS, COSTS, CREDITS, REPORT, SESSIONS, TableSpec
from touchcredit.sources.inputs import Inputs
from touchcredit.sources.stored import KeyedTable, StoredTable, null_safe_join
from touchcredit.sources.workspace import materialize

log = logging.getLogger(__name__)

# Late-arriving sessions from the feed that are already reflected in the stored credits.
LATE_SESSIONS = TableSpec("late_sessions", REVISED_SESSIONS.spec.columns, SESSIONS.key)

# Relative and absolute tolerance for floating-point differences caused by summation order.
_VALUE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Change:
    """The result of merging revisions into a table.

    ``newer`` holds the revisions to upsert. ``versions`` holds the old and new rows for each key
    whose values changed, and ``merged`` is the full table after the merge. ``excerpt`` is a subset
    of ``merged`` that covers all revised and watched keys and can be read without scanning the
    table. Only rows that may match those keys are shuffled, and reading any of the four DataFrames
    requires no further shuffle.
    """

    newer: DataFrame
    versions: DataFrame
    merged: DataFrame
    excerpt: DataFrame

    @classmethod
    def of(
        cls,
        revision_spec: RevisionSpec,
        target: DataFrame,
        incoming: DataFrame,
        *watched: DataFrame,
        repeats: Duplicates | None = None,
    ) -> Change:
        """Build the change set for merging ``incoming`` into ``target``.

        Scans ``target`` once and the other DataFrames repeatedly, so pass materialized inputs. To
        skip the target scan, pass its duplicates as ``repeats``, which must also cover the
        incoming and watched keys.
        """
        (key,) = revision_spec.spec.key
        if repeats:
            key_filter, candidates = repeats.keys, revision_spec.padded(repeats.rows)
        else:
            key_filter = BloomFilter.of(_union_column(key, incoming, *watched), key)
            candidates = materialize(key_filter.candidates(target), dense=True)
        old, new = (
            revision_spec.newest(df).select(
                key, struct(*revision_spec.spec.columns).alias(name)
            )
            for df, name in ((candidates, "old"), (incoming, "new"))
        )

        def get_version(side: str) -> Column:
            return struct(*(f"{side}.{name}" for name in revision_spec.order))

        def get_values(side: str) -> Column:
            return col(side).dropFields(*revision_spec.order)

        is_newer = get_version("new") > get_version("old")
        upserts = materialize(new.join(old, key, "left").filter(is_newer), dense=True)
        changed = upserts.filter(~get_values("new").eqNullSafe(get_values("old")))
        unchanged = materialize(candidates.join(upserts.select(key), key, "left_anti"))
        merged_subset = unchanged.unionByName(upserts.select("new.*"))
        return cls(
            upserts.select("new.*"),
            changed.select(inline(array_compact(array("old", "new")))),
            key_filter.others(target).unionByName(merged_subset),
            merged_subset,
        )


def score_pending(
    sessions: DataFrame, conversions: DataFrame, credits: StoredTable
) -> DataFrame:
    """Score conversions that have no stored credits and return the appended rows."""
    scored = credits.read().select("conv_id").distinct()
    pending = conversions.dropDuplicates(["conv_id"]).join(
        scored, "conv_id", "left_anti"
    )
    version = credits.version()
    credits.append(built_in_credits(sessions, materialize(pending)), unless_empty=True)
    return credits.added_after(version)


def rescore_late_sessions(inputs: Inputs, outputs: RunOutputs) -> DataFrame:
    """Rescore the conversions of users with new or updated sessions in the feed.

    The stored credits then match a full run on the sessions with all feeds to date merged in.
    Returns every credit that was added, removed or changed.
    """
    late_table = KeyedTable(
        outputs.credits.spark, outputs.folder, LATE_SESSIONS, REVISED_SESSIONS.newest
    )
    processed = late_table.read()
    current = inputs.sessions.join(
        processed.select("session_id"), "session_id", "left_anti"
    )
    current = current.unionByName(processed, allowMissingColumns=True)
    accepted, _ = _split_feed(inputs.feed)
    sessions = Change.of(REVISED_SESSIONS, current, accepted)

    affected = materialize(
        semi_join(inputs.conversions, sessions.versions, "user_id").distinct()
    )
    old = semi_join(outputs.credits.read(), affected, "conv_id")
    new = _rescore(_sessions_for_users(sessions.merged, affected), affected)
    outputs.credits.swap(affected, new)
    late_table.append(sessions.newer, unless_empty=True)

    old = old.withColumnRenamed("ihc", "old_ihc")
    new = new.withColumnRenamed("ihc", "new_ihc")
    return old.join(new, list(CREDITS.key), "full").filter(
        "old_ihc IS DISTINCT FROM new_ihc"
    )


def restate_report(inputs: Inputs, credits: StoredTable, report: StoredTable) -> None:
    """Apply all order changes and cost corrections to date to the stored report.

    Deletes the credits of cancelled orders without rescoring. Idempotent: a rerun writes nothing.
    """
    valid_changes, _ = revisions.split_changes(inputs.conversion_changes)
    changes = materialize(REVISED_CONVERSIONS.newest(valid_changes))
    cancelled = changes.filter(col("change_kind") == revisions.DELETE).select("conv_id")
    affected_credits = materialize(semi_join(credits.read(), changes, "conv_id"))
    affected_session_ids = _union_column(
        "session_id", affected_credits, inputs.cost_corrections
    )
    _refresh_report(
        report,
        semi_join(inputs.sessions, affected_session_ids, "session_id"),
        inputs.sessions,
        REVISED_COSTS.apply(inputs.costs, inputs.cost_corrections),
        lookup(credits.read(), cancelled, "conv_id", "left_anti"),
        revisions.drop_deleted_conversions(
            REVISED_CONVERSIONS.apply(inputs.conversions, changes)
        ),
    )
    credits.swap(
        cancelled.join(affected_credits.select("conv_id").distinct(), "conv_id")
    )


def update_run(
    inputs: Inputs, outputs: RunOutputs, cost_mode: CostMode = CostMode.PER_CREDIT
) -> str | None:
    """Merge the feed, order changes and cost corrections into a completed run; return the CSV path.

    The run must have used the built-in model without date bounds. The updated credits and report
    match a full run on the merged tables, which are stored alongside them. Change logs may arrive
    in batches, out of order or more than once.
    """
    accepted, rejected = _split_feed(inputs.feed)
    valid_changes, invalid_changes = revisions.split_changes(inputs.conversion_changes)
    ingest.quarantine(outputs.folder, ingest.REJECTED_LINES, rejected)
    ingest.quarantine(outputs.folder, ingest.REJECTED_CHANGES, invalid_changes)
    order_table, orders = _prepare_changes(
        outputs, REVISED_CONVERSIONS, inputs.conversions, valid_changes
    )
    cost_table, costs = _prepare_changes(
        outputs, REVISED_COSTS, inputs.costs, inputs.cost_corrections
    )
    session_table, sessions = _prepare_changes(
        outputs, REVISED_SESSIONS, inputs.sessions, accepted, costs.versions
    )

    active_orders = CONVERSIONS.conform(
        revisions.drop_deleted_conversions(orders.merged)
    )
    changed_user_orders = semi_join(
        active_orders.select("user_id", "conv_id"), sessions.versions, "user_id"
    )
    affected = materialize(
        changed_user_orders.unionByName(orders.versions.select("user_id", "conv_id"))
    )
    to_score = materialize(semi_join(active_orders, affected, "conv_id", hot=()))
    buyer_sessions = _sessions_for_users(
        sessions.merged, _union_column("user_id", affected, to_score)
    )
    new_credits = _rescore(buyer_sessions, to_score)
    # New journeys are within the length limit, so hot keys can only occur in the stored credits.
    hot_keys = find_hot_keys(outputs.credits.read(), "conv_id")
    credits = _replace_credits(outputs.credits, affected, new_credits)
    warn_if_unbalanced(unbalanced_conversions(new_credits))

    repriced = semi_join(sessions.excerpt, costs.versions, "session_id", hot=())
    affected_sessions = buyer_sessions.unionByName(
        SESSIONS.conform(sessions.versions.unionByName(repriced))
    )
    merged = SESSIONS.conform(sessions.merged), COSTS.conform(costs.merged)
    _refresh_report(
        outputs.report,
        affected_sessions,
        *merged,
        credits,
        active_orders,
        cost_mode,
        hot_keys,
    )
    for table, change_set in (
        (session_table, sessions),
        (order_table, orders),
        (cost_table, costs),
    ):
        table.append(change_set.newer, unless_empty=True)
    return export_report(outputs)


def _union_column(column: str, *dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, (df.select(column) for df in dfs))


def _split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the feed once and return its accepted and rejected lines."""
    return revisions.split_feed_lines(
        materialize(revisions.parse_feed(feed), dense=True)
    )


def _prepare_changes(
    outputs: RunOutputs,
    revision_spec: RevisionSpec,
    original: DataFrame,
    incoming: DataFrame,
    *watched: DataFrame,
) -> tuple[KeyedTable, Change]:
    """Return the stored copy of a table and the change set for the incoming revisions.

    If the copy does not exist yet, a single scan finds both duplicate and revised rows.
    """
    (key,) = revision_spec.spec.key
    duplicates = None
    if not StoredTable(
        original.sparkSession, outputs.folder, revision_spec.spec
    ).exists():
        duplicates = Duplicates.of(
            original, key, also=_union_column(key, incoming, *watched)
        ).materialized()
    table = ingest.get_or_create_revised_table(
        outputs.folder, revision_spec, original, duplicates
    )
    return table, Change.of(
        revision_spec, _current_rows(table), incoming, *watched, repeats=duplicates
    )


def _current_rows(table: KeyedTable) -> DataFrame:
    """Return a table's current rows, merging prior updates once rather than on every read."""
    base, updates = table.layers()
    if updates is None:
        return base
    key_filter = BloomFilter.of(updates, *table.spec.key)
    merged = materialize(table.merged(key_filter.candidates(base), updates))
    return key_filter.others(base).unionByName(merged)


def _sessions_for_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Materialize the sessions of each ``user_id`` in ``users`` using an approximate semi join.

    False positives are harmless: scoring joins on the user, and only changed report rows are
    replaced.
    """
    matched = semi_join(SESSIONS.conform(sessions), users, "user_id", exact=False)
    return materialize(matched, dense=True)


def _rescore(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute built-in credits from materialized conversions and their users' materialized sessions."""
    history = EventHistory(sessions, conversions)
    journeys = materialize(nested_journeys(history, mark_too_long=True), dense=True)
    if oversize_count := journeys.filter("session_count IS NULL").count():
        log.warning(
            "left out %d journeys over %d sessions", oversize_count, MAX_SESSIONS
        )
    credits = three_phase_credits(journeys.dropna(subset="touches"))
    return materialize(CREDITS.conform(credits), dense=True)


def _replace_credits(
    credits: StoredTable, affected: DataFrame, new_credits: DataFrame
) -> DataFrame:
    """Replace the affected conversions' credits and return all credits.

    A Bloom filter limits the join to candidate rows.
    """
    old_credits = credits.read()
    key_filter = BloomFilter.of(affected, *CREDITS.unit)
    unchanged = null_safe_join(
        key_filter.candidates(old_credits), affected, CREDITS.unit, "left_anti"
    )
    credits.swap(affected, new_credits)
    return (
        key_filter.others(old_credits).unionByName(unchanged).unionByName(new_credits)
    )


def _refresh_report(
    report: StoredTable,
    affected_sessions: DataFrame,
    sessions: DataFrame,
    costs: DataFrame,
    credits: DataFrame,
    conversions: DataFrame,
    cost_mode: CostMode = CostMode.PER_CREDIT,
    hot_keys: Collection | None = None,
) -> None:
    """Recompute the report rows for ``affected_sessions`` and replace those that changed."""

    def has_changed(measure: str) -> Column:
        new, old = col(measure), col(f"old_{measure}")
        exceeds_tolerance = F.abs(new - old) > _VALUE_TOLERANCE * greatest(
            F.abs(old), lit(1.0)
        )
        return coalesce(exceeds_tolerance, lit(True))

    date = col("event_date").alias("date")
    groups = materialize(affected_sessions.groupBy("channel_name", date).count())
    group_sessions = sessions.select("session_id", "channel_name", "event_date", date)
    group_sessions = BloomFilter.of(groups, *REPORT.key).candidates(group_sessions)
    # Skip counting group_sessions if the affected sessions alone exceed the prefilter limit.
    (count,) = groups.agg(total("count")).first()
    if can_prefilter(report.spark, count):
        count = group_sessions.count()
    costs, credits = (
        prefilter_by_keys(df, group_sessions, "session_id", count)
        for df in (costs, credits)
    )
    recomputed = channel_report(
        build_session_ledger(group_sessions, costs, credits, conversions, hot_keys),
        cost_mode,
    )
    new, old = (
        null_safe_join(df, groups, REPORT.key)
        for df in (materialize(recomputed), report.read())
    )
    compared = compare_reports(new, old)
    changed = materialize(compared.filter(any_of(map(has_changed, MEASURES))))
    report.swap(changed, changed.filter("cost IS NOT NULL"))
