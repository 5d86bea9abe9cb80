import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    SHOP_TABLES,
    SHOP_CREDITS,
    SHOP_REPORT,
    assert_rows_equal,
    create_df,
    make_inputs,
    write_tables,
)
from touchcredit.__main__ import main
from touchcredit.operators.batching import BatchLimits
from touchcredit.operators.calls import ScoringService
from touchcredit.operators.reporting import CostMode
from touchcredit.operators.scoring import BuiltInModel, ScoringResult
from touchcredit.plans.attribution import RunOutputs, RunSettings, run_attribution
from touchcredit.plans.resume import ResumableRun
from touchcredit.queries import audits, reports
from touchcredit.schemas import CREDITS, SchemaError

ONE_PER_BATCH = RunSettings(limits=BatchLimits(max_conversions=1))


@pytest.fixture
def shop(spark):
    return make_inputs(spark, **SHOP_TABLES)


@pytest.fixture
def outputs(spark, tmp_path):
    return RunOutputs.in_folder(spark, str(tmp_path))


def make_half_credit_scorer(failing):
    """Return settings whose scorer gives each first session 0.5 and fails on conversion `failing`."""

    def endpoint(payload, conversion_type):
        first_session = json.loads(payload)["customer_journeys"][0]
        status = 500 if first_session["conversion_id"] == failing else 200
        return status, json.dumps({"value": [first_session | {"ihc": 0.5}]})

    return replace(
        ONE_PER_BATCH, scorer=ScoringService(endpoint, "orders", concurrency=2)
    )


def test_run_writes_credits_report_payloads_and_csv_idempotently(shop, outputs):
    for _ in range(2):
        result = run_attribution(shop, outputs)
        assert_rows_equal(outputs.credits.read(), SHOP_CREDITS)
        assert_rows_equal(outputs.report.read(), SHOP_REPORT)
        assert outputs.payloads.read().count() == result.batches == 1
    assert result.credits_replaced and not result.unbalanced_conversions

    header, *rows = csv.reader(Path(result.export_path).read_text().splitlines())
    assert header == [
        "channel_name",
        "date",
        "cost",
        "ihc",
        "ihc_revenue",
        "CPO",
        "ROAS",
    ]
    assert [tuple(row[:2]) for row in rows] == [row[:2] for row in SHOP_REPORT]
    assert [row[5:] for row in rows[::2]] == [
        ["", ""],
        ["0.0", ""],
        ["4.0", "7.5"],
        ["", "0.0"],
    ]


def test_date_range_run_overwrites_all_credits_but_reports_all_sessions(
    spark, shop, outputs
):
    outputs.credits.create(create_df(spark, CREDITS, [("old", "s4", 1.0)]))
    result = run_attribution(shop, outputs, RunSettings(start_date="2024-01-03"))
    assert_rows_equal(
        outputs.credits.read(), [row for row in SHOP_CREDITS if row[0] == "c2"]
    )
    assert result.report.count() == len(SHOP_REPORT)


def test_run_without_new_credits_preserves_and_reports_existing_credits(
    spark, shop, outputs
):
    outputs.credits.create(create_df(spark, CREDITS, SHOP_CREDITS))
    settings = RunSettings(start_date="2030-01-01", cost_mode=CostMode.PER_SESSION)
    result = run_attribution(shop, outputs, settings)
    assert not result.credits_replaced
    assert_rows_equal(result.report.agg(F.sum("cost"), F.sum("ihc")), [(21.0, 3.0)])


def test_empty_inputs_produce_empty_report_and_no_csv(spark, outputs):
    result = run_attribution(
        make_inputs(spark, **dict.fromkeys(SHOP_TABLES, [])), outputs
    )
    assert result.report.isEmpty() and result.export_path is None
    assert outputs.export.path() is None and outputs.payloads.read().isEmpty()


def test_missing_column_fails_run_before_any_write(shop, outputs, tmp_path):
    shop.frames["session_costs"] = shop.frames["session_costs"].drop("cost")
    with pytest.raises(SchemaError, match="session_costs: cost is missing"):
        run_attribution(shop, outputs)
    assert not list(tmp_path.iterdir())


def test_failed_calls_and_unbalanced_credits_are_reported_without_failing_run(
    shop, outputs, caplog
):
    result = run_attribution(shop, outputs, make_half_credit_scorer(failing="c1"))
    assert_rows_equal(outputs.credits.read(), [("c2", "s1", 0.5), ("c3", "s5", 0.5)])
    assert_rows_equal(
        outputs.failures.read().select("batch_id", "status_code"), [(2, 500)]
    )
    assert (result.failed_calls, result.unbalanced_conversions) == (1, 2)
    assert "2 conversions do not sum to 1" in caplog.text


class SpyModel:
    """Wrap the built-in model to record batch IDs and fail when batch `crash_at` is written."""

    def __init__(self, crash_at=0):
        self.crash_at, self.batches = crash_at, []

    def __call__(self, journeys):
        self.batches += [row.batch_id for row in journeys.collect()]
        crash_expr = when(
            col("batch_id") == self.crash_at, raise_error("made-up crash")
        )
        credits = BuiltInModel()(journeys).credits
        return ScoringResult(
            credits.withColumn("ihc", crash_expr.otherwise(col("ihc")))
        )


def test_crashed_run_resumes_from_unfinished_batches(spark, shop, tmp_path):
    def make_run(model):
        outputs = RunOutputs.in_folder(spark, str(tmp_path))
        return ResumableRun(shop, outputs, replace(ONE_PER_BATCH, scorer=model))

    crashed = make_run(SpyModel(crash_at=2))
    with pytest.raises(Exception, match="made-up crash"):
        crashed.proceed()
    assert not crashed.outputs.report.exists()

    model = SpyModel()
    restarted = make_run(model)
    assert restarted.proceed() and model.batches == [2, 3]
    assert_rows_equal(restarted.outputs.credits.read(), SHOP_CREDITS)
    assert_rows_equal(restarted.outputs.report.read(), SHOP_REPORT)

    files = sorted(tmp_path.rglob("*"))
    assert make_run(model).proceed() and model.batches == [2, 3]
    assert sorted(tmp_path.rglob("*")) == files
    with pytest.raises(ValueError, match="other dates or limits"):
        ResumableRun(shop, restarted.outputs).proceed()


def test_resumed_run_retries_only_failed_batches(shop, outputs):
    assert not ResumableRun(
        shop, outputs, make_half_credit_scorer(failing="c1"), waves=1
    ).proceed()
    assert not outputs.credits.exists()
    assert ResumableRun(
        shop, outputs, make_half_credit_scorer(failing="c2"), waves=1
    ).proceed()
    assert_rows_equal(
        outputs.credits.read().select("conv_id"), [("c1",), ("c2",), ("c3",)]
    )


def test_cli_runs_attribution_for_date_range(spark, tmp_path, capsys):
    source = write_tables(tmp_path / "in", **SHOP_TABLES)
    target = str(tmp_path / "out")
    assert main([source, target, "--end-date", "2024-01-02"]) == 0
    assert Path(capsys.readouterr().out.strip()).is_file()
    credits = RunOutputs.in_folder(spark, target).credits.read()
    assert_rows_equal(credits, [row for row in SHOP_CREDITS if row[0] != "c2"])


def test_partial_report_shows_pending_touchpoints_and_completes_on_resume(
    shop, outputs, caplog
):
    run = ResumableRun(shop, outputs, make_half_credit_scorer(failing="c1"), waves=1)
    assert (
        not run.proceed(publish_partial=True) and "the report is partial" in caplog.text
    )
    assert_rows_equal(
        run.unfinished.read().select("batch_id", "status_code"), [(2, 500)]
    )
    pending = (
        run.report().filter("pending_touchpoints = 1").select("channel_name", "ihc")
    )
    assert_rows_equal(pending, [("Search", 0.5), ("Email", 0.0)])
    assert outputs.export.path()

    run = ResumableRun(shop, outputs, make_half_credit_scorer(failing=None), waves=1)
    assert run.proceed() and outputs.calls.read().count() == 4
    assert_rows_equal(
        run.report().groupBy().sum("ihc", "pending_touchpoints"), [(1.5, 0)]
    )


def test_downstream_stages_and_queries_read_run_output_tables(spark, tmp_path, capsys):
    stale = {"attribution_customer_journey": [("c1", "s4", 0.2)]}
    source = write_tables(tmp_path / "in", **SHOP_TABLES, **stale)
    target = str(tmp_path / "out")
    assert [
        main([source, target, "--stage", stage]) for stage in ("run", "report")
    ] == [0, 0]
    assert [
        main(["nowhere", target, "--stage", stage]) for stage in ("audit", "export")
    ] == [0, 0]
    exported = RunOutputs.in_folder(spark, target).export.read(
        capsys.readouterr().out.split()[-1]
    )
    assert_rows_equal(exported.drop("cpo", "roas"), SHOP_REPORT)

    assert audits.credit_sum_audit(spark, source).count() == 1
    assert audits.credit_sum_audit(spark, [target, source]).isEmpty()
    assert_rows_equal(reports.channel_report_export(spark, source, target), exported)


def test_empty_report_does_not_return_stale_export(spark, tmp_path, capsys):
    target = str(tmp_path / "out")
    empty_tables = dict.fromkeys([*SHOP_TABLES, CREDITS.name], [])
    main([write_tables(tmp_path / "full", **SHOP_TABLES), target])
    main([write_tables(tmp_path / "empty", **empty_tables), target])
    assert capsys.readouterr().out.endswith("The report is empty.\n")
    assert reports.channel_report_export(
        spark, str(tmp_path / "empty"), target
    ).isEmpty()


def test_restart_reuses_logged_responses(shop, outputs, monkeypatch):
    def succeed_on_retry(payload, conversion_type, attempt):
        first_session = json.loads(payload)["customer_journeys"][0]
        return 503 if attempt == 1 else 200, json.dumps(
            {"value": [first_session | {"ihc": 1}]}
        )

    def send_and_crash(*args, send=ScoringService.send):
        send(*args)
        raise RuntimeError("made-up crash")

    service = ScoringService(succeed_on_retry, "orders", attempts=2)
    run = ResumableRun(shop, outputs, replace(ONE_PER_BATCH, scorer=service), waves=1)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(ScoringService, "send", send_and_crash)
        run.proceed()
    assert run.proceed() and outputs.calls.read().count() == 6
    assert_rows_equal(
        outputs.credits.read().select("conv_id"), [("c1",), ("c2",), ("c3",)]
    )
