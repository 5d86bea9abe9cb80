"""Test the physical plan properties required to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan, settings
from touchcredit.queries import audits, credits, journeys, reports, runs, scoring


@pytest.fixture
def large(spark):
    """Disable auto-broadcast joins to simulate large tables, and show full scan metadata."""
    options = {"autoBroadcastJoinThreshold": "-1", "maxMetadataStringLength": "2000"}
    with settings(
        spark, {f"spark.sql.{name}": value for name, value in options.items()}
    ):
        yield


@pytest.mark.parametrize(
    "query",
    [
        journeys.customer_journeys,
        credits.ihc_credits,
        credits.time_decay_credits,
        reports.catalog_channel_report,
        audits.stale_credit_audit,
    ],
)
def test_plan_uses_equi_joins_and_no_python_udfs(spark, awkward_dir, skewed, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow|InPandas", plan
    )


def test_scoring_shuffles_sessions_once_after_per_user_limit(spark, data_dir, large):
    plan = get_physical_plan(credits.ihc_credits(spark, data_dir))
    session_subplan = plan[
        plan.index("collect_set") : plan.index("session_sources.parquet")
    ]
    assert session_subplan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*201, Partial", session_subplan)


def test_date_filters_are_pushed_down_to_conversion_scan(spark, data_dir, large):
    plan = get_physical_plan(
        journeys.customer_journeys(spark, data_dir, "2025-01-01", "2025-01-31")
    )
    assert "GreaterThanOrEqual(conv_date,2025-01-01)" in plan
    assert "LessThanOrEqual(conv_date,2025-01-31)" in plan


def test_report_prunes_columns_and_shuffles_each_table_once(spark, data_dir, large):
    plan = get_physical_plan(reports.channel_true_spend(spark, data_dir))
    assert (
        "ReadSchema: struct<session_id:string,event_date:string,channel_name:string>"
        in plan
    )
    assert plan.count("Exchange hashpartitioning(session_id") == 3


@pytest.mark.parametrize(
    "query",
    [
        journeys.journey_sizes,
        credits.uncapped_channel_credit,
        credits.rule_model_comparison,
    ],
)
def test_journey_aggregates_do_not_join_sessions_to_orders(
    spark, data_dir, large, query
):
    plan = get_physical_plan(query(spark, data_dir))
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_each_response_is_parsed_once(spark, data_dir):
    plan = get_physical_plan(scoring.response_outcomes(spark, data_dir))
    assert plan.count("StructField(seal") == plan.count("StructField(~ihc") == 1


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_run_scans_sessions_once_each_for_planning_scoring_and_reporting(
    spark, data_dir, written_plans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        runs.attribution_run(spark, data_dir)
    assert "".join(written_plans).count("session_sources.parquet") == 3


def test_archives_are_extracted_without_shuffle(spark, data_dir, written_plans):
    runs.snapshot_setup(spark, data_dir)
    assert "content" in written_plans[0] and "Exchange" not in written_plans[0]
