"""The attribution pipeline: from sessions, conversions and costs to credits, a report and its CSV.

The pipeline has two stages, linked by the credits table. ``prepare_batches`` and a scorer produce
credits; ``publish`` stores, validates and reports on them. Each stage can run independently.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from touchcredit.functions.phases import EQUAL_WEIGHTS, PhaseWeights
from touchcredit.operators.audits import unbalanced_conversions
from touchcredit.operators.batching import DEFAULT_LIMITS, BatchLimits, BatchPlan
from touchcredit.operators.calls import CALLS, ScoringService
from touchcredit.operators.channel_credit import credit_by_session
from touchcredit.operators.credits import unrounded_credits
from touchcredit.operators.history import EventHistory
from touchcredit.operators.journeys import (
    DateBound,
    filter_by_date_range,
    nested_journeys,
)
from touchcredit.operators.reporting import (
    CostMode,
    channel_report,
    build_ledger,
    build_session_ledger,
    with_ratios,
)
from touchcredit.operators.scoring import FAILURES, BuiltInModel, Scorer, ScoringResult
from touchcredit.schemas import CREDITS, REPORT
from touchcredit.sources.database import JdbcDatabase, JdbcTable
from touchcredit.sources.exports import PayloadExport, ReportExport
from touchcredit.sources.inputs import Inputs
from touchcredit.sources.stored import StoredTable
from touchcredit.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Attribution run settings. The date bounds are inclusive and apply to conversions only."""

    start_date: DateBound = None
    end_date: DateBound = None
    limits: BatchLimits = DEFAULT_LIMITS
    scorer: Scorer | ScoringService = BuiltInModel()
    cost_mode: CostMode = CostMode.PER_CREDIT


DEFAULT_SETTINGS = RunSettings()


@dataclass(frozen=True)
class RunOutputs:
    """The output tables and exports of a run."""

    folder: str
    credits: StoredTable | JdbcTable
    report: StoredTable | JdbcTable
    failures: StoredTable
    calls: StoredTable
    payloads: PayloadExport
    export: ReportExport

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str | None = None) -> RunOutputs:
        """Use one folder for all outputs; defaults to a new one under ``spark.checkpoint.dir``."""
        folder = resolve_output_folder(spark, folder)
        tables = [
            StoredTable(spark, folder, spec)
            for spec in (CREDITS, REPORT, FAILURES, CALLS)
        ]
        return cls(
            folder, *tables, PayloadExport(spark, folder), ReportExport(spark, folder)
        )

    @classmethod
    def in_database(
        cls, database: JdbcDatabase, folder: str | None = None
    ) -> RunOutputs:
        """Use the database for the credits and report, and the folder for all other outputs."""
        tables = {"credits": database.table(CREDITS), "report": database.table(REPORT)}
        return replace(cls.in_folder(database.spark, folder), **tables)


@dataclass(frozen=True)
class RunResult:
    """Run metrics and the stored report with ratios, ordered by date and channel."""

    report: DataFrame
    export_path: str | None
    credits_replaced: bool
    unbalanced_conversions: int
    failed_calls: int = 0
    batches: int = 0
    dropped_journeys: int = 0


def run_attribution(
    inputs: Inputs, outputs: RunOutputs, settings: RunSettings = DEFAULT_SETTINGS
) -> RunResult:
    """Build, batch and score the journeys in a date range, then store and report the credits.

    A missing column, a malformed date bound or a null flag in a journey fails the run before
    anything is written. New credits overwrite all stored ones, and the report covers every session.
    """
    batch_plan = prepare_batches(inputs, settings)
    outputs.payloads.write(batch_plan.payloads())
    if isinstance(settings.scorer, ScoringService):
        scores = ScoringResult.from_responses(
            settings.scorer.send(outputs.payloads.read(), outputs.calls)
        )
    else:
        scores = settings.scorer(batch_plan.journeys)
    result = publish(inputs, outputs, scores, settings.cost_mode)
    return replace(
        result, batches=batch_plan.batch_count, dropped_journeys=batch_plan.too_long
    )


def run_in_database(
    spark: SparkSession,
    url: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    properties: dict[str, str] | None = None,
    connections: int = 8,
) -> RunResult:
    """Run attribution against a JDBC database, overwriting its credits and report tables."""
    database = JdbcDatabase(spark, url, properties, connections)
    return run_attribution(
        database, RunOutputs.in_database(database, output_dir), settings
    )


def run_uncapped_attribution(
    inputs: Inputs,
    outputs: RunOutputs,
    start_date: DateBound = None,
    end_date: DateBound = None,
    weights: PhaseWeights = EQUAL_WEIGHTS,
    cost_mode: CostMode = CostMode.PER_CREDIT,
) -> RunResult:
    """Run the built-in model on journeys of any length, without batching or rounding.

    A user can have up to (sessions x orders) credit rows, so credits are written but not read
    back. The report is computed from running totals over each user's timeline.
    """
    history = _load_history(inputs, start_date, end_date)
    credits = unrounded_credits(history, weights)
    if not outputs.credits.replace(credits, unless_empty=True):
        return publish(inputs, outputs, ScoringResult(credits.limit(0)), cost_mode)
    ledger = build_ledger(
        inputs.sessions, inputs.costs, credit_by_session(history, weights)
    )
    outputs.report.replace(channel_report(ledger, cost_mode))
    return RunResult(read_report(outputs), export_report(outputs), True, 0)


def prepare_batches(
    inputs: Inputs, settings: RunSettings = DEFAULT_SETTINGS
) -> BatchPlan:
    """Batch the nested journeys in the date range, logging a warning if any are dropped."""
    history = _load_history(inputs, settings.start_date, settings.end_date)
    journeys = nested_journeys(
        history, settings.limits.max_sessions, mark_too_long=True
    )
    return BatchPlan(journeys, settings.limits)


def publish(
    inputs: Inputs,
    outputs: RunOutputs,
    scores: ScoringResult,
    cost_mode: CostMode = CostMode.PER_CREDIT,
) -> RunResult:
    """Store and validate new credits, then build and export the report from the credits table."""
    inputs.for_run()
    failed_calls = store_failures(outputs, scores.failures)
    replaced, unbalanced_count = store_credits(outputs, scores.credits)
    hot_keys = scores.hot if replaced else None
    store_report(inputs, outputs, outputs.credits.read(), cost_mode, hot_keys)
    export_path = export_report(outputs)
    return RunResult(
        read_report(outputs), export_path, replaced, unbalanced_count, failed_calls
    )


def audit_credits(outputs: RunOutputs) -> int:
    """Count the conversions whose stored credits do not sum to 1, and warn if there are any."""
    return warn_if_unbalanced(unbalanced_conversions(outputs.credits.read()))


def read_report(outputs: RunOutputs) -> DataFrame:
    """Return the stored report with ratios, ordered by date and channel."""
    return with_ratios(outputs.report.read()).orderBy("date", "channel_name")


def export_report(outputs: RunOutputs) -> str | None:
    """Export the stored report to CSV and return the path, or None if the report is empty."""
    return outputs.export.write(with_ratios(outputs.report.read()))


def store_failures(outputs: RunOutputs, failures: DataFrame | None) -> int:
    """Overwrite the failed calls table, if the scorer tracks failures, and return their count."""
    if failures is None:
        return 0
    outputs.failures.replace(failures)
    if count := outputs.failures.read().count():
        log.warning("%d scoring calls failed; see the table %s", count, FAILURES.name)
    return count


def store_credits(outputs: RunOutputs, credits: DataFrame) -> tuple[bool, int]:
    """Overwrite the credits table unless ``credits`` is empty, and validate the new totals.

    Return whether it was overwritten and the number of conversions whose credits do not sum to 1.
    """
    if not outputs.credits.replace(credits, unless_empty=True):
        log.warning("there are no new credits; the stored ones stay")
        outputs.credits.create()
        return False, 0
    return True, audit_credits(outputs)


def warn_if_unbalanced(unbalanced_df: DataFrame) -> int:
    """Count the rows returned by ``unbalanced_conversions``, and warn if there are any."""
    if count := unbalanced_df.count():
        log.warning("the credits of %d conversions do not sum to 1", count)
    return count


def store_report(
    inputs: Inputs,
    outputs: RunOutputs,
    credits: DataFrame,
    cost_mode: CostMode = CostMode.PER_CREDIT,
    hot_keys: Collection | None = None,
) -> DataFrame:
    """Build a report from the given credits, overwrite the report table and read it back."""
    ledger = build_session_ledger(
        inputs.sessions, inputs.costs, credits, inputs.conversions, hot_keys
    )
    outputs.report.replace(channel_report(ledger, cost_mode))
    return outputs.report.read()


def _load_history(
    inputs: Inputs, start_date: DateBound, end_date: DateBound
) -> EventHistory:
    sessions, conversions, _ = inputs.for_run()
    return EventHistory(
        sessions, filter_by_date_range(conversions, start_date, end_date)
    )
