"""Test reports and audits on the small shop dataset against hand-calculated values.

The journeys are c1: s1 s2, c2: s1 s2 s3, and c3: s5 s6. Conversion c4 has no sessions.
"""

import datetime
from datetime import date

import pytest

from tests.support import (
    SHOP_TABLES,
    SHOP_CREDITS,
    assert_rows_equal,
    make_sessions,
    order,
    make_session,
    write_tables,
)
from touchcredit.operators import catalog, paths
from touchcredit.queries import audits, credits, journeys, reports, runs, scoring, users

TABLES = SHOP_TABLES | {
    "attribution_customer_journey": SHOP_CREDITS,
    "channel_catalog": [("Search", "search", True), ("search", "other", False)],
}
# One journey of exactly 200 sessions and one of 201.
SESSION_LIMIT_TABLES = {
    "session_sources": make_sessions("big", 201),
    "conversions": [
        order("fits", "big", "2024-01-01 00:03:19", 7.0),
        order("over", "big", "2024-01-01 00:03:20", 9.0),
    ],
}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner for the shop dataset, with optional extra rows and table overrides."""

    def run_query(query, extra_rows=None, **overrides):
        tables = TABLES | overrides
        tables |= {
            name: tables[name] + rows for name, rows in (extra_rows or {}).items()
        }
        return query(spark, write_tables(tmp_path, **tables))

    return run_query


def test_exclusive_journeys_assign_each_session_to_one_conversion(ask):
    tied_conversions = [order("c9", "u1", "2024-01-02 11:00:00")]
    assert_rows_equal(
        ask(journeys.exclusive_journeys, {"conversions": tied_conversions}),
        [
            ("s1", "c1", 1, 2, 10.0),
            ("s2", "c1", 2, 2, None),
            ("s3", "c2", 1, 1, 4.0),
            ("s5", "c3", 1, 2, None),
            ("s6", "c3", 2, 2, 2.0),
        ],
    )


def test_channel_can_close_and_assist_same_journey(ask):
    assert_rows_equal(
        ask(journeys.assisted_conversions),
        [
            ("Search", 1, 2, 60.0, 160.0, 2.0),
            ("Email", 1, 1, 100.0, 60.0, 1.0),
            ("Direct", 0, 1, 0.0, 30.0, None),
            ("Social", 1, 0, 30.0, 0.0, 0.0),
        ],
    )


def test_paths_collapse_consecutive_duplicates_and_break_ties_lexicographically(ask):
    channels = [None, "x ", "x"]
    extra_rows = {
        "session_sources": [
            make_session(f"p{n}", "u5", f"2024-01-01 10:00:0{n}", channel)
            for n, channel in enumerate(channels)
        ],
        "conversions": [
            order(f"d{n}", "u5", f"2024-01-01 10:00:0{n}", None) for n in (1, 2)
        ],
    }
    assert_rows_equal(
        ask(journeys.top_conversion_paths, extra_rows),
        [
            (" > x", 1, 2, 0.0, 2.5),
            ("Direct > Social", 2, 1, 30.0, 2.0),
            ("Search > Email", 3, 1, 100.0, 2.0),
            ("Search > Email > Search", 4, 1, 60.0, 3.0),
        ],
    )


def test_rule_based_models_match_expected_totals(ask):
    channels = ("Search", "Email", "Direct", "Social")
    totals_by_model = {
        "first_touch": [(2.0, 160.0), (0.0, 0.0), (1.0, 30.0), (0.0, 0.0)],
        "last_touch": [(1.0, 60.0), (1.0, 100.0), (0.0, 0.0), (1.0, 30.0)],
        "linear": [(7 / 6, 90.0), (5 / 6, 70.0), (0.5, 15.0), (0.5, 15.0)],
        "position": [(1.3, 98.0), (0.7, 62.0), (0.5, 15.0), (0.5, 15.0)],
    }
    expected = [
        (model, c, *metrics)
        for model, totals in totals_by_model.items()
        for c, metrics in zip(channels, totals)
    ]
    assert_rows_equal(ask(credits.rule_model_comparison), expected)


def test_weekly_rollup_spans_year_boundary(ask):
    sessions = [
        make_session("s1", "u", "2024-12-31 x"),
        make_session("s2", "u", "2025-01-05 x", "Email"),
    ]
    search_metrics = (1, 10.0, 0.6666, 53.328, 10 / 0.6666, 5.3328)
    unmapped_metrics = (1, 0.0, 0.8334, 76.672, 0.0, None)
    all_metrics = {
        "Search": search_metrics,
        "unmapped": unmapped_metrics,
        None: (2, 10.0, 1.5, 130.0, 10 / 1.5, 13.0),
    }
    periods = {
        ("week", date(2024, 12, 30)): all_metrics,
        ("month", date(2024, 12, 1)): {"Search": search_metrics, None: search_metrics},
        ("month", date(2025, 1, 1)): {
            "unmapped": unmapped_metrics,
            None: unmapped_metrics,
        },
        ("all", None): all_metrics,
    }
    expected = [
        (*period, c, *metrics)
        for period, rows in periods.items()
        for c, metrics in rows.items()
    ]
    assert_rows_equal(
        ask(reports.channel_period_rollup, session_sources=sessions), expected
    )


def test_rolling_window_covers_seven_days(ask):
    sessions = [
        make_session("s1", "u", "2024-01-01 x"),
        make_session("s3", "u", "2024-01-09 x", " SEARCH"),
    ]
    metrics = [(10.0, 0.6666, 53.328, 10 / 0.6666, 5.3328)] * 7
    metrics += [(0.0, 0.0, 0.0, None, None), (4.0, 0.5, 30.0, 8.0, 7.5)]
    expected = [
        ("Search", date(2024, 1, day), *row) for day, row in enumerate(metrics, 1)
    ]
    assert_rows_equal(
        ask(reports.rolling_channel_ratios, session_sources=sessions), expected
    )


def test_spend_at_exactly_three_times_baseline_is_not_anomalous(ask):
    costs = [0.3] * 28 + [0.9, 0.901, 0.1, 0.099, None, 0.3]
    days = [date(2024, 1, 1) + datetime.timedelta(n) for n in range(len(costs))]
    actual = ask(
        reports.spend_anomalies,
        session_sources=[
            make_session(str(d), None, f"{d} x") for d, cost in zip(days, costs) if cost
        ],
        session_costs=list(zip(map(str, days), costs)),
    )
    anomalies = [(29, 0.901, "high"), (31, 0.099, "low"), (32, 0.0, "low")]
    assert_rows_equal(
        actual,
        [("Search", days[n], cost, 0.3, direction) for n, cost, direction in anomalies],
    )


def test_lag_report_includes_negative_lags(ask):
    assert_rows_equal(
        ask(
            reports.conversion_lag_report,
            {"attribution_customer_journey": [("c1", "s4", 1.5)]},
        ),
        [
            ("Search", 0, 0.5, 30.0, 0.5 / 1.1666),
            ("Search", 1, 0.3333, 33.33, 0.8333 / 1.1666),
            ("Search", 2, 0.3333, 19.998, 1.0),
            ("Email", 0, 0.6667, 66.67, 0.6667 / 0.8334),
            ("Email", 1, 0.1667, 10.002, 1.0),
            ("Direct", 0, 0.5, 15.0, 1.0),
            ("Social", -1, 1.5, 150.0, 0.75),
            ("Social", 0, 0.5, 15.0, 1.0),
        ],
    )


def test_uncredited_conversion_counts_as_first_order(ask):
    extra_rows = {
        "conversions": [
            order("c0", "u2", "2024-01-02 09:00:00"),
            order("c5", None, "x y", None),
        ],
        "attribution_customer_journey": [("c5", "s4", 1.0)],
    }
    assert_rows_equal(
        ask(reports.new_versus_repeat_report, extra_rows),
        [
            ("Search", "2024-01-02", "new", 0.3333, 33.33),
            ("Email", "2024-01-02", "new", 0.6667, 66.67),
            ("Search", "2024-01-03", "repeat", 0.8333, 49.998),
            ("Email", "2024-01-03", "repeat", 0.1667, 10.002),
            ("Direct", "2024-01-02", "repeat", 0.5, 15.0),
            ("Social", "2024-01-02", "repeat", 0.5, 15.0),
            ("Social", "x", "unknown", 1.0, 0.0),
        ],
    )


def test_session_one_second_after_last_order_is_unconverted(ask):
    visitor_sessions = [make_session("s8", "u4", "2024-01-01 10:00:00", None)]
    assert_rows_equal(
        ask(reports.unconverted_spend, {"session_sources": visitor_sessions * 2}),
        [
            ("Search", "before_order", 2, 14.0),
            ("Email", "before_order", 1, 0.0),
            ("Direct", "before_order", 1, 0.0),
            ("Social", "before_order", 1, 2.0),
            ("Social", "after_last_order", 1, 5.0),
            ("Direct", "untraceable", 1, 0.0),
            (None, "never_ordered", 1, 0.0),
        ],
    )


def test_cohort_revenue_period_end_is_inclusive(ask):
    timestamps = [
        "01-01 08:59:59",
        "01-08 09:00:00",
        "01-08 09:00:01",
        "01-31 09:00:01",
    ]
    boundary_conversions = [
        order(ts, "u1", f"2024-{ts}", 2.0**n) for n, ts in enumerate(timestamps)
    ]
    assert_rows_equal(
        ask(reports.acquisition_cohort_value, {"conversions": boundary_conversions}),
        [
            ("2024-01", "Search", 1, 19.0, 1, 162.0, 166.0, 174.0),
            ("2024-01", "Direct", 1, 2.0, 1, 30.0, 30.0, 30.0),
        ],
    )


def test_input_profile_counts_duplicates_in_every_check(ask):
    extra_rows = {
        "session_sources": [
            make_session("s8", None, "2024-02-30 10:00:00", "\tx", holder=2)
        ]
        * 2,
        "conversions": [order("c5", "u1", "2024-01-01 9:00:00", -1.0)],
    }
    session_failures = {
        "repeated_row": 1,
        "null_user": 2,
        "bad_moment": 3,
        "null_channel": 0,
    }
    conversion_failures = {"repeated_row": 0, "null_user": 0, "bad_moment": 1}
    checks = {
        ("session_sources", 9): session_failures | {"padded_channel": 2, "bad_flag": 2},
        ("conversions", 5): conversion_failures
        | {"null_amount": 0, "negative_amount": 1},
        ("session_costs", 5): {
            "repeated_row": 0,
            "null_amount": 1,
            "negative_amount": 0,
        },
    }
    expected = [
        (table, *entry, n)
        for (table, n), failures in checks.items()
        for entry in failures.items()
    ]
    assert_rows_equal(ask(audits.input_quality_profile, extra_rows), expected)


def test_orphan_credit_is_reported_for_each_missing_parent(ask):
    extra_rows = {
        "session_costs": [("S1", 3.0)] * 2,
        "attribution_customer_journey": [("x", "y", 0.25)] * 2 + [(None, "z", None)],
    }
    assert_rows_equal(
        ask(audits.orphan_records, extra_rows),
        [
            ("cost_without_session", "S1", 1, 3.0),
            ("credit_without_session", "y", 2, 0.5),
            ("credit_without_session", "z", 1, 0.0),
            ("credit_without_conversion", "x", 2, 0.5),
        ],
    )


def test_stale_credit_audit_detects_missing_and_extra_sessions(ask):
    credit_keys = [
        ("c1", "s1"),
        ("c1", "s2"),
        ("c2", "s1"),
        ("c2", "s4"),
        ("c3", None),
        ("c4", "s1"),
    ]
    stored_credits = [(*key, None) for key in credit_keys * 2]
    actual = ask(audits.stale_credit_audit, attribution_customer_journey=stored_credits)
    assert_rows_equal(
        actual, [("c2", 3, 2, 2, 1), ("c3", 2, 0, 2, 0), ("c4", 0, 1, 0, 1)]
    )


def test_reconciliation_assigns_first_matching_reason(ask):
    invalid_conversions = [
        order("c5", None, "x y", 1.0),
        order("c6", "u1", "x y", None),
    ]
    extra_rows = SESSION_LIMIT_TABLES | {
        "conversions": SESSION_LIMIT_TABLES["conversions"] + invalid_conversions
    }
    assert_rows_equal(
        ask(audits.revenue_reconciliation, extra_rows),
        [
            ("2024-01-02", "credited", 2, 130.0, 130.0),
            ("2024-01-03", "credited", 1, 60.0, 60.0),
            ("2024-01-02", "no_sessions", 1, 99.0, 0.0),
            ("2024-01-01", "unscored", 1, 7.0, 0.0),
            ("2024-01-01", "too_long", 1, 9.0, 0.0),
            ("x", "no_user", 1, 1.0, 0.0),
            ("x", "bad_moment", 1, 0.0, 0.0),
        ],
    )


def test_identity_stitching_adds_sessions_from_linked_users(ask):
    links = [("u3", "u1", datetime.datetime(2024, 1, 1))]
    assert_rows_equal(
        ask(users.stitched_journey_gain, user_links=links),
        [
            ("c1", "u1", 2, 2, "Search", "Search"),
            ("c2", "u1", 3, 3, "Search", "Search"),
            ("c3", "u2", 2, 2, "Direct", "Direct"),
            ("c4", "u1", 0, 1, None, "Search"),
        ],
    )


def test_burst_window_excludes_sessions_24_hours_apart(ask):
    def make_burst(user_id, last_ts):
        timestamps = ["2024-02-01 00:00:00"] * 9 + [last_ts]
        return [
            make_session(f"{user_id}-{n}", user_id, ts)
            for n, ts in enumerate(timestamps)
        ]

    sessions = make_burst("u1", "2024-02-01 23:59:59") + make_burst(
        "u2", "2024-02-02 00:00:00"
    )
    actual = ask(users.suspect_traffic_users, {"session_sources": sessions})
    assert_rows_equal(actual, [("u1", 10, 14, 19.0, 2)])


def test_summary_drops_only_journeys_over_session_limit(ask):
    assert_rows_equal(
        ask(runs.run_summary, SESSION_LIMIT_TABLES), [(6, 408, 5, 1, 2, 207, 2, 7)]
    )


def test_higher_session_limits_include_long_journey(ask):
    expected = [
        (200, 2, 4, 207, 1, 9.0),
        (1000, 1, 5, 408, 0, 0.0),
        (5000, 1, 5, 408, 0, 0.0),
    ]
    assert_rows_equal(
        ask(scoring.request_tier_comparison, SESSION_LIMIT_TABLES), expected
    )


def test_journey_at_session_limit_fills_batch(ask):
    expected = [(1, 1, 200, 7.0, 1.0), (2, 3, 7, 190.0, 0.035)]
    assert_rows_equal(ask(scoring.batch_stats, SESSION_LIMIT_TABLES), expected)


def test_retry_queue_excludes_batches_with_any_successful_attempt(ask):
    earlier_ts = datetime.datetime(2024, 1, 1)
    later_ts = datetime.datetime(2024, 1, 2)
    attempts = [
        (1, earlier_ts, 200, "{}"),
        (1, later_ts, 500, ""),
        (2, later_ts, 429, ""),
        (2, earlier_ts, None, None),
    ]
    attempts += [(3, later_ts, 200, "[]"), (3, later_ts, None, None)]
    responses = [
        (n, batch_id, ts, 1, *response)
        for n, (batch_id, ts, *response) in enumerate(attempts)
    ]
    assert_rows_equal(
        ask(scoring.scoring_retry_queue, scoring_responses=responses),
        [
            (2, 2, earlier_ts, later_ts, 429, "bad_status"),
            (3, 2, later_ts, later_ts, None, "no_reply"),
        ],
    )


def test_catalog_join_gives_same_result_above_broadcast_threshold(ask, monkeypatch):
    monkeypatch.setattr(catalog, "_BROADCAST_ROWS", 1)
    actual = (
        ask(reports.catalog_channel_report)
        .groupBy("channel", "channel_group")
        .sum("cost")
    )
    assert_rows_equal(actual, [("Search", "search", 14.0), ("unmapped", None, 7.0)])


def test_frequent_channel_sets_are_unchanged_above_broadcast_threshold(
    ask, monkeypatch
):
    monkeypatch.setattr(paths, "_BROADCAST_LABELS", 0)
    repeat_conversions = [order(f"r{n}", "u2", "2024-02-01 00:00:00") for n in range(9)]
    actual = ask(journeys.frequent_channel_sets, {"conversions": repeat_conversions})
    channel_sets = [["Direct"], ["Social"], ["Direct", "Social"]]
    assert_rows_equal(actual, [(channels, 10, 10 / 12) for channels in channel_sets])
