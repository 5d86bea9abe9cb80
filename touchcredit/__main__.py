"""Run the attribution job from the command line: ``python -m touchcredit --help``."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from touchcredit.operators.batching import DEFAULT_LIMITS, BatchLimits
from touchcredit.operators.calls import ScoringService
from touchcredit.operators.reporting import CostMode
from touchcredit.operators.scoring import BuiltInModel
from touchcredit.plans import attribution
from touchcredit.plans.attribution import RunOutputs, RunSettings
from touchcredit.plans.resume import ResumableRun
from touchcredit.plans.upkeep import update_run
from touchcredit.sources.archives import ArchiveInputs
from touchcredit.sources.database import JdbcDatabase
from touchcredit.sources.inputs import FolderInputs, Inputs
from touchcredit.sources.service import HttpEndpoint

API_KEY_ENV_VAR = "TOUCHCREDIT_API_KEY"
STAGES = ("run", "update", "audit", "report", "export")


def parse_options(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="touchcredit",
        description="Credit conversions to sessions and report per channel.",
    )
    add = parser.add_argument
    add(
        "source",
        help="folder of the input tables, a zipped SQLite database, or a jdbc: address",
    )
    add("output_dir", help="folder for credits, report, request payloads and the CSV")
    add(
        "--stage",
        choices=STAGES,
        default="run",
        help="all but run work on a finished run",
    )
    add("--format", default="parquet", help="file format of the input tables")
    add("--multi-line", action="store_true", help="CSV fields may hold line breaks")
    add("--start-date", help="first conversion date to score, as YYYY-MM-DD")
    add("--end-date", help="last conversion date to score, as YYYY-MM-DD")
    add(
        "--max-sessions",
        type=int,
        default=DEFAULT_LIMITS.max_sessions,
        help="per request",
    )
    add(
        "--max-conversions",
        type=int,
        default=DEFAULT_LIMITS.max_conversions,
        help="per request",
    )
    add(
        "--cost-mode",
        type=CostMode,
        choices=list(CostMode),
        default=CostMode.PER_CREDIT,
    )
    add(
        "--service-url",
        help=f"score through this service, with the key in ${API_KEY_ENV_VAR}",
    )
    add(
        "--conversion-type",
        help="the conversion type that the service should score for",
    )
    add("--concurrency", type=int, default=8, help="calls to the service at a time")
    add(
        "--attempts",
        type=int,
        default=1,
        help="how often to send a batch that keeps failing",
    )
    add("--connections", type=int, default=8, help="database connections at a time")
    add(
        "--resumable",
        action="store_true",
        help="score in waves and continue after a stop",
    )
    add(
        "--publish-partial",
        action="store_true",
        help="publish a resumable run despite failures",
    )
    options = parser.parse_args(argv)
    if options.service_url and not (
        options.conversion_type and API_KEY_ENV_VAR in os.environ
    ):
        parser.error(f"--service-url needs --conversion-type and ${API_KEY_ENV_VAR}")
    if options.stage == "update" and (
        options.source.startswith("jdbc:") or options.service_url
    ):
        parser.error("--stage update needs a folder of tables and the built-in model")
    return options


def main(argv: Sequence[str] | None = None) -> int:
    """Run a stage and print its result. Return 1 if batches are incomplete or the audit fails."""
    options = parse_options(argv)
    spark = SparkSession.builder.appName("touchcredit").getOrCreate()
    inputs, outputs = open_tables(spark, options)
    is_complete, export_path = True, None
    match options.stage:
        case "audit":
            unbalanced_count = attribution.audit_credits(outputs)
            print(f"The credits of {unbalanced_count} conversions do not sum to 1.")
            return int(unbalanced_count > 0)
        case "report":
            credits_df = outputs.credits.read()
            report_df = attribution.store_report(
                inputs, outputs, credits_df, options.cost_mode
            )
            print(f"The report has {report_df.count()} rows.")
            return 0
        case "export":
            export_path = attribution.export_report(outputs)
        case "update":
            export_path = update_run(inputs, outputs, options.cost_mode)
        case "run" if options.resumable:
            run = ResumableRun(inputs, outputs, build_settings(options))
            is_complete = run.proceed(publish_partial=options.publish_partial)
            if not (is_complete or options.publish_partial):
                return 1
            export_path = (
                None if outputs.report.read().isEmpty() else outputs.export.path()
            )
        case "run":
            export_path = attribution.run_attribution(
                inputs, outputs, build_settings(options)
            ).export_path
    print(export_path or "The report is empty.")
    return int(not is_complete)


def open_tables(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Inputs, RunOutputs]:
    if options.source.startswith("jdbc:"):
        database = JdbcDatabase(spark, options.source, connections=options.connections)
        return database, RunOutputs.in_database(database, options.output_dir)
    outputs = RunOutputs.in_folder(spark, options.output_dir)
    if options.source.endswith(".zip"):
        return ArchiveInputs(spark, options.source), outputs
    return (
        FolderInputs(spark, options.source, options.format, options.multi_line),
        outputs,
    )


def build_settings(options: argparse.Namespace) -> RunSettings:
    scorer = BuiltInModel()
    if options.service_url:
        endpoint = HttpEndpoint(options.service_url, os.environ[API_KEY_ENV_VAR])
        request_settings = options.concurrency, options.attempts
        scorer = ScoringService(endpoint, options.conversion_type, *request_settings)
    limits = BatchLimits(options.max_sessions, options.max_conversions)
    return RunSettings(
        options.start_date, options.end_date, limits, scorer, options.cost_mode
    )


if __name__ == "__main__":
    logging.basicConfig(format="%(levelname)s %(message)s")
    sys.exit(main())
