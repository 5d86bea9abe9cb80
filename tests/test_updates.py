"""Test that merges and maintenance jobs are idempotent and independent of arrival order."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward
from tests.support import (
    SHOP_TABLES,
    SHOP_CREDITS,
    SHOP_REPORT,
    assert_rows_equal,
    create_df,
    order,
    get_physical_plan,
    make_session,
    settings,
    fetch_sql_rows,
    write_tables,
)
from touchcredit.operators import audits, key_filter
from touchcredit.operators.revisions import REVISED_COSTS
from touchcredit.plans import ingest, upkeep
from touchcredit.queries import runs, streams, updates
from touchcredit.queries.definitions import load_definition
from touchcredit.schemas import COST_CORRECTIONS, COSTS, CREDITS, REPORT
from touchcredit.sources.stored import StoredTable


@pytest.mark.parametrize(
    ("query", "log", "quarantine", "unusable"),
    [
        (
            updates.conversion_changes_merge,
            "conversion_changes",
            ingest.REJECTED_CHANGES,
            "SELECT DISTINCT * FROM conversion_changes"
            " WHERE coalesce(change_kind, '') NOT IN ('insert', 'update', 'delete')",
        ),
        (
            updates.credits_upsert,
            "scoring_responses",
            ingest.REJECTED_CREDITS,
            "SELECT DISTINCT conv_id, session_id, ihc, response_id, sent_at"
            " FROM {{response_records}} WHERE conv_id || session_id || ihc IS NULL",
        ),
        (updates.cost_corrections_merge, "cost_corrections", None, None),
    ],
)
def test_merging_overlapping_batches_matches_full_log_merge(
    spark, awkward_dir, tmp_path, query, log, quarantine, unusable
):
    tables = awkward.tables()
    output_dir = str(tmp_path / "out")
    one_third = len(tables[log]) // 3
    for name, batch in [
        ("late", tables[log][one_third:]),
        ("early", tables[log][:-one_third]),
    ]:
        merged = query(
            spark, write_tables(tmp_path / name, **tables | {log: batch}), output_dir
        )
    assert_rows_equal(
        merged, fetch_sql_rows(awkward_dir, load_definition(query.__name__))
    )
    if quarantine:
        assert_rows_equal(
            StoredTable(spark, output_dir, quarantine).read(),
            fetch_sql_rows(awkward_dir, unusable),
        )


def test_rejected_lines_retain_raw_text_and_reject_reason(spark, awkward_dir, tmp_path):
    updates.session_feed_ingest(spark, awkward_dir, str(tmp_path))
    rejected = StoredTable(spark, str(tmp_path), ingest.REJECTED_LINES).read()
    reasons = ["malformed"] * 2 + ["header", "no_id", "no_id"] + ["malformed"] * 2
    reasons += ["bad_flag"] * 3 + ["malformed"] * 4
    actual = rejected.filter(f"line_id < {len(reasons)}").select(
        "raw_line", "reject_reason"
    )
    assert_rows_equal(actual, zip(awkward.BAD_LINES, reasons, strict=True))


def test_incremental_attribution_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = updates.incremental_attribution(spark, awkward_dir, str(tmp_path))
    second_run = updates.incremental_attribution(spark, awkward_dir, str(tmp_path))
    assert first_run.filter("is_new").count() > 0 == second_run.filter("is_new").count()
    assert_rows_equal(second_run.drop("is_new"), first_run.drop("is_new"))


def test_rescored_credits_match_full_run(spark, awkward_dir, tmp_path):
    updates.late_session_rescore(spark, awkward_dir, str(tmp_path))
    full_run_sql = "SELECT conv_id, session_id, ihc FROM {{rounded_credits of touchpoints_after_feed}}"
    assert_rows_equal(
        StoredTable(spark, str(tmp_path), CREDITS).read(),
        fetch_sql_rows(awkward_dir, full_run_sql),
    )
    assert updates.late_session_rescore(spark, awkward_dir, str(tmp_path)).isEmpty()


def test_later_feed_can_revert_earlier_update(spark, tmp_path):
    def ingest_line(line_id, raw_line):
        row = (line_id, datetime.datetime(2024, 2, line_id), raw_line)
        input_dir = write_tables(
            tmp_path / str(line_id), **SHOP_TABLES, session_feed=[row]
        )
        return updates.late_session_rescore(spark, input_dir, str(tmp_path))

    credit_changes = ingest_line(1, "s5,u3,2024-01-02,08:00:00,Direct,0,0,0")
    assert_rows_equal(
        credit_changes,
        [("c3", "s5", 0.5, None), ("c3", "s6", 0.5, 1.0), ("c4", "s5", None, 1.0)],
    )
    ingest_line(2, "s5,u2,2024-01-02,08:00:00,Direct,0,0,0")
    assert_rows_equal(StoredTable(spark, str(tmp_path), CREDITS).read(), SHOP_CREDITS)


def test_repeated_restatement_writes_no_files(spark, awkward_dir, tmp_path):
    first_run = updates.report_restatement(spark, awkward_dir, str(tmp_path))
    files_before = sorted(tmp_path.rglob("*"))
    second_run = updates.report_restatement(spark, awkward_dir, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == files_before
    assert (
        first_run.filter("cost != old_cost").count()
        > 0
        == second_run.filter("cost != old_cost").count()
    )


LOG_TABLES = ("session_feed", "conversion_changes", "cost_corrections")


def test_batched_updates_match_single_update_and_are_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = awkward.tables()
    output_dir = tmp_path / "out"
    for offset in (1, 0):
        logs = {name: tables[name][offset::2] for name in LOG_TABLES}
        input_dir = write_tables(tmp_path / str(offset), **tables | logs)
        runs.incremental_update_run(spark, input_dir, str(output_dir))
    files_before = set(output_dir.glob("*/*"))
    report = runs.incremental_update_run(spark, awkward_dir, str(output_dir))
    assert {
        file.parent.name for file in set(output_dir.glob("*/*")) - files_before
    } == {"export"}
    assert_rows_equal(
        report, fetch_sql_rows(awkward_dir, load_definition("incremental_update_run"))
    )
    credits_sql = "SELECT conv_id, session_id, ihc FROM {{rounded_credits of touchpoints_after_update}}"
    assert_rows_equal(
        StoredTable(spark, str(output_dir), CREDITS).read(),
        fetch_sql_rows(awkward_dir, credits_sql),
    )


@pytest.mark.parametrize(
    "query",
    [
        updates.late_session_rescore,
        updates.credits_upsert,
        updates.report_restatement,
        runs.incremental_update_run,
        streams.stream_conversion_attribution,
        streams.stream_credit_report,
    ],
)
def test_single_user_change_writes_few_rows(
    spark, skewed, tmp_path, monkeypatch, query
):
    def make_response(response_id, n):
        body = f'{{"value": [{{"conv_id": "c{n}", "session_id": "s{n}", "ihc": 1}}]}}'
        return response_id, n, update_ts, 1, 200, body

    users = range(2_000)
    update_ts = datetime.datetime(2024, 2, 1, 12)
    event_ts = "2024-01-01 10:00:00"
    input_dir = write_tables(
        tmp_path / "in",
        session_sources=[
            make_session(f"s{n}", f"u{n}", event_ts, f"channel {n}") for n in users
        ],
        conversions=[order(f"c{n}", f"u{n}", event_ts) for n in users],
        session_costs=[(f"s{n}", 1.0) for n in users],
        attribution_customer_journey=[(f"c{n}", f"s{n}", 1.0) for n in users],
        # Only streams skip already processed responses; batch jobs treat all of them as changes.
        scoring_responses=[
            make_response(n, n) for n in users if query is streams.stream_credit_report
        ],
        **dict.fromkeys(LOG_TABLES, []),
    )
    query(spark, input_dir, str(tmp_path / "out"))

    write_tables(
        input_dir,
        conversions=[order("new", "u0", event_ts)],
        scoring_responses=[make_response(9_999, 0)],
        session_feed=[(1, update_ts, "late,u0,2024-01-01,09:00:00,channel 0,0,0,0")],
        conversion_changes=[(1, update_ts, "delete", "c0", None, None, None, None)],
        cost_corrections=[(1, update_ts, "s0", 5.0)],
    )
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_rows(writer, path, **options):
        original_write(writer, path, **options)
        files = Path(path.removeprefix("file:")).glob("*.parquet")
        row_counts.extend(pq.read_metadata(file).num_rows for file in files)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    query(spark, input_dir, str(tmp_path / "out"))
    assert 0 < sum(row_counts) < 100


def test_merged_table_is_read_without_shuffle(spark, skewed, tmp_path):
    update_ts = datetime.datetime(2024, 2, 1, 12)
    costs = {f"s{n}": 1.0 for n in range(5_000)}
    corrected_costs = {f"s{n}": 2.0 for n in range(4_500, 5_100)}
    corrections = [
        (n, update_ts, *row) for n, row in enumerate(corrected_costs.items())
    ]
    table = ingest.get_or_create_revised_table(
        str(tmp_path), REVISED_COSTS, create_df(spark, COSTS, costs.items())
    )
    corrections_df = create_df(spark, COST_CORRECTIONS, corrections)
    merged = upkeep.Change.of(REVISED_COSTS, table.read(), corrections_df).merged
    assert "hashpartitioning" not in get_physical_plan(merged)
    assert_rows_equal(COSTS.conform(merged), (costs | corrected_costs).items())


def test_change_set_preserves_unaffected_null_and_duplicate_keys(spark):
    update_ts = datetime.datetime(2024, 2, 1, 12)
    tracked_rows = [
        ("twice", 1.0),
        ("twice", 2.0),
        ("copy", None),
        ("copy", None),
        (None, 3.0),
    ]
    rows = [*tracked_rows, ("fixed", 4.0), ("fixed", 5.0), ("other", 6.0)]
    target_df = create_df(
        spark, REVISED_COSTS.spec, [(*row, None, None) for row in rows]
    )
    corrections_df = create_df(
        spark, COST_CORRECTIONS, [(1, update_ts, "fixed", 7.0)] * 2
    )
    change_set = upkeep.Change.of(
        REVISED_COSTS, target_df, corrections_df, create_df(spark, COSTS, tracked_rows)
    )
    assert_rows_equal(
        COSTS.conform(change_set.excerpt), [*tracked_rows, ("fixed", 7.0)]
    )
    assert_rows_equal(
        COSTS.conform(change_set.merged),
        [*tracked_rows, ("fixed", 7.0), ("other", 6.0)],
    )


def test_update_scans_stored_sessions_only_for_scoring_and_reporting(
    spark, skewed, awkward_dir, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    # Undersized key filters match many users as false positives, which must not affect the results.
    monkeypatch.setattr(key_filter, "MAX_PAGES", 1)
    monkeypatch.setattr(key_filter, "_WORDS_PER_PAGE", 1)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        report = runs.incremental_update_run(spark, awkward_dir, str(tmp_path))
    assert "".join(plans).count("session_sources/000001-whole") == 2
    assert "".join(plans).count("session_costs/000001-whole") == 1
    assert_rows_equal(
        report, fetch_sql_rows(awkward_dir, load_definition("incremental_update_run"))
    )
    credits_sql = "SELECT conv_id, session_id, ihc FROM {{rounded_credits of touchpoints_after_update}}"
    assert_rows_equal(
        StoredTable(spark, str(tmp_path), CREDITS).read(),
        fetch_sql_rows(awkward_dir, credits_sql),
    )


def test_initial_update_finds_duplicates_and_revised_rows_in_one_scan(
    spark, tmp_path, scans
):
    update_ts = datetime.datetime(2024, 2, 1, 12)
    edge_cases = [
        ("twice", 1.0),
        ("twice", 2.0),
        ("copy", None),
        (None, 3.0),
        (None, 4.0),
    ]
    costs = (
        SHOP_TABLES["session_costs"]
        + edge_cases
        + edge_cases
        + [("fixed", 4.0), ("fixed", 5.0), ("once", 6.0)]
    )
    corrected_costs = [("fixed", 7.0), ("once", None), ("new", 8.0)]
    corrections = [(n, update_ts, *row) for n, row in enumerate(corrected_costs)]
    tables = SHOP_TABLES | dict.fromkeys(LOG_TABLES, [])
    input_dir = write_tables(
        tmp_path / "in",
        **tables | {"session_costs": costs, "cost_corrections": corrections},
    )
    report = runs.incremental_update_run(spark, input_dir, str(tmp_path))
    assert scans("session_costs/000001-whole") == 1
    # The initial run scans the credits to validate and report; the update, to count and split in two.
    assert scans(f"{CREDITS.name}/000001-whole") == 5
    assert_rows_equal(REPORT.conform(report), SHOP_REPORT)
    costs_table = ingest.get_or_create_revised_table(
        str(tmp_path), REVISED_COSTS, create_df(spark, COSTS, [])
    )
    assert_rows_equal(
        COSTS.conform(costs_table.read()),
        SHOP_TABLES["session_costs"] + edge_cases + corrected_costs,
    )


def test_base_rows_are_scanned_once_and_stale_revisions_are_ignored_after_compaction(
    spark, tmp_path
):
    earlier_ts, later_ts = (datetime.datetime(2024, 2, day) for day in (1, 2))
    duplicate_key_rows = [("twice", 1.0), ("twice", 2.0)]
    costs_df = create_df(
        spark,
        COSTS,
        [*duplicate_key_rows, ("a", 1.0), ("b", 1.0), ("b", 2.0), (None, 1.0)] * 2,
    )

    def merge_corrections(*rows):
        corrections_df = create_df(spark, COST_CORRECTIONS, rows)
        return COSTS.conform(
            ingest.merge_cost_corrections(costs_df, corrections_df, str(tmp_path))
        )

    restated = merge_corrections(
        (5, later_ts, "a", None), (6, None, "b", 6.0), (7, later_ts, None, 7.0)
    )
    expected = [*duplicate_key_rows, ("a", None), ("b", 6.0), (None, 7.0)]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert get_physical_plan(restated).count("session_costs/000001-whole") == 1
    assert_rows_equal(restated, expected)
    ingest.get_or_create_revised_table(str(tmp_path), REVISED_COSTS, costs_df).compact()
    assert_rows_equal(
        merge_corrections(
            (1, earlier_ts, "a", 0.0), (2, None, "b", 0.0), (3, earlier_ts, None, 0.0)
        ),
        expected,
    )


def test_run_skips_hot_key_detection_for_built_in_credits(spark, tmp_path, scans):
    input_dir = write_tables(tmp_path / "in", **SHOP_TABLES, cost_corrections=[])
    report = runs.stored_run_report(spark, input_dir, str(tmp_path))
    # Five scans: two audits, two reports, and a count of the credits for the standalone report.
    assert scans(f"{CREDITS.name}/000001-whole") == 5
    assert_rows_equal(REPORT.conform(report), SHOP_REPORT)


def test_credit_sum_tolerance_is_inclusive(spark):
    shares_by_conversion = {
        "low": [0.98],
        "edge": [0.33] * 3,
        "top": [0.91, 0.1],
        "high": [1.02],
        "none": [None],
    }
    rows = [
        (conv_id, "s", share)
        for conv_id, shares in shares_by_conversion.items()
        for share in shares
    ]
    unbalanced = audits.unbalanced_conversions(create_df(spark, CREDITS, rows))
    assert_rows_equal(unbalanced, [("low", 0.98, 1), ("high", 1.02, 1)])


def test_finds_key_violations_in_report(spark):
    rows = [
        ("a", "d", 1.0, 1.0, 1.0),
        ("b", "d", 1.0, 1.0, 1.0),
        ("b", "d", None, 1.0, 1.0),
    ]
    violations = audits.find_key_violations(create_df(spark, REPORT, rows), REPORT)
    assert_rows_equal(violations, [("b", "d", 2, False, 1, 0, 0, 1)])
