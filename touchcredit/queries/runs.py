"""End-to-end attribution runs."""

from pyspark.sql import DataFrame, SparkSession

from touchcredit.operators import capacity
from touchcredit.operators.calls import Endpoint, ScoringService
from touchcredit.operators.history import EventHistory
from touchcredit.operators.journeys import DateBound
from touchcredit.operators.scoring import ScoringResult
from touchcredit.plans import attribution, ingest, upkeep
from touchcredit.plans.attribution import RunOutputs, RunSettings
from touchcredit.plans.resume import ResumableRun
from touchcredit.plans.snapshots import ShopTables
from touchcredit.sources.inputs import DataDir, FolderInputs, DataFrameInputs
from touchcredit.sources.workspace import resolve_output_folder


def attribution_run(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Score with the built-in model, write the credits, report and CSV, and return the report."""
    inputs = FolderInputs(spark, data_dir)
    outputs = RunOutputs.in_folder(spark, output_dir)
    return attribution.run_attribution(
        inputs, outputs, RunSettings(start_date, end_date)
    ).report


def attribution_run_date_range(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    start_date: DateBound = "2025-01-01",
    end_date: DateBound = "2025-01-31",
) -> DataFrame:
    """Run attribution for conversions in a date range, overwriting credits from previous runs."""
    inputs = FolderInputs(spark, data_dir)
    outputs = RunOutputs.in_folder(spark, output_dir)
    outputs.credits.create(inputs.credits)
    return attribution.run_attribution(
        inputs, outputs, RunSettings(start_date, end_date)
    ).report


def attribution_run_resume(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Score half of the batches, stop, resume from stored state and return the final credits."""
    output_dir = resolve_output_folder(spark, output_dir)

    def create_run() -> ResumableRun:
        inputs = FolderInputs(spark, data_dir)
        outputs = RunOutputs.in_folder(spark, output_dir)
        return ResumableRun(inputs, outputs, waves=2)

    create_run().proceed(max_waves=1)
    resumed_run = create_run()
    resumed_run.proceed()
    return resumed_run.credits()


def uncapped_attribution_run(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Run attribution without a length limit, crediting every conversion that has a journey."""
    inputs = FolderInputs(spark, data_dir)
    outputs = RunOutputs.in_folder(spark, output_dir)
    return attribution.run_uncapped_attribution(inputs, outputs).report


def hosted_service_run(
    spark: SparkSession,
    data_dir: DataDir,
    endpoint: Endpoint,
    conversion_type: str,
    output_dir: str | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Run attribution with a scoring service such as an ``HttpEndpoint``, skipping failed calls."""
    inputs = FolderInputs(spark, data_dir)
    outputs = RunOutputs.in_folder(spark, output_dir)
    settings = RunSettings(
        scorer=ScoringService(endpoint, conversion_type, concurrency)
    )
    return attribution.run_attribution(inputs, outputs, settings).report


def partial_run_publish(
    spark: SparkSession,
    data_dir: DataDir,
    endpoint: Endpoint,
    conversion_type: str,
    output_dir: str | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Run attribution, retry failed batches once, publish partial results and report pending work."""
    output_dir = resolve_output_folder(spark, output_dir)
    settings = RunSettings(
        scorer=ScoringService(endpoint, conversion_type, concurrency)
    )
    for publish_partial in (False, True):
        inputs = FolderInputs(spark, data_dir)
        outputs = RunOutputs.in_folder(spark, output_dir)
        run = ResumableRun(inputs, outputs, settings, waves=2)
        run.proceed(publish_partial=publish_partial)
    return run.report()


def stored_run_report(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Rerun the audit, report and export stages of a completed run with restated costs."""
    inputs = FolderInputs(spark, data_dir)
    folder = _get_or_create_run(inputs, output_dir).folder
    costs = ingest.merge_cost_corrections(inputs.costs, inputs.cost_corrections, folder)
    restated_inputs = DataFrameInputs(
        session_sources=inputs.sessions,
        conversions=inputs.conversions,
        session_costs=costs,
    )
    audit_outputs, report_outputs, export_outputs = (
        RunOutputs.in_folder(spark, folder) for _ in range(3)
    )
    attribution.audit_credits(audit_outputs)
    attribution.store_report(
        restated_inputs, report_outputs, report_outputs.credits.read()
    )
    return export_outputs.export.read(attribution.export_report(export_outputs))


def incremental_update_run(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Merge new and changed sessions, orders and costs into a completed run; return its report."""
    inputs = FolderInputs(spark, data_dir)
    outputs = _get_or_create_run(inputs, output_dir)
    upkeep.update_run(inputs, outputs)
    return attribution.read_report(outputs)


def _get_or_create_run(inputs: FolderInputs, output_dir: str | None) -> RunOutputs:
    """Return the run outputs in ``output_dir``, running attribution first if no report exists."""
    outputs = RunOutputs.in_folder(inputs.spark, output_dir)
    if not outputs.report.exists():
        attribution.run_attribution(inputs, outputs)
    return outputs


def recorded_response_run(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Store, audit, report and export the credits from a scoring service's logged responses."""
    inputs = FolderInputs(spark, data_dir)
    outputs = RunOutputs.in_folder(spark, output_dir)
    return attribution.publish(
        inputs, outputs, ScoringResult.from_responses(inputs.responses)
    ).report


def snapshot_setup(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load the shops' zipped databases into tables and return each archive's load state."""
    shops = ShopTables(spark, resolve_output_folder(spark, output_dir))
    manifest = shops.load(FolderInputs(spark, data_dir).archives)
    return manifest.drop("file_name", "unreadable_values")


def snapshot_attribution_run(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load the shops' zipped databases and compute each shop's credits and channel report."""
    shops = ShopTables(spark, resolve_output_folder(spark, output_dir))
    shops.load(FolderInputs(spark, data_dir).archives)
    return shops.attribute()


def run_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return counts for validating a run: touchpoints, dropped journeys, batches and report rows."""
    return capacity.summarize_run(EventHistory.of(FolderInputs(spark, data_dir)))
