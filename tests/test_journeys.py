import datetime

import pytest

from tests.support import (
    SHOP_TABLES,
    assert_rows_equal,
    make_history,
    make_inputs,
    make_sessions,
    order,
    make_session,
)
from touchcredit.operators import journeys
from touchcredit.operators.history import EventHistory
from touchcredit.schemas import CONVERSIONS, SESSIONS
from touchcredit.operators.history import EventHistory


def test_touchpoints_are_in_journey_order_and_flag_the_last_session(spark):
    rows = journeys.touchpoints(
        EventHistory.of(make_inputs(spark, **SHOP_TABLES)), ordered=True
    ).collect()
    assert [(row.conversion_id, row.session_id, row.conversion) for row in rows] == [
        *[("c1", "s1", 0), ("c1", "s2", 1)],
        *[("c2", "s1", 0), ("c2", "s2", 0), ("c2", "s3", 1)],
        *[("c3", "s5", 0), ("c3", "s6", 1)],
    ]


def test_fractional_seconds_affect_session_order_but_not_journey_membership(spark):
    sessions = [
        make_session("a", "u", "2024-01-01 10:00:00.900", "\xa0Late\t"),
        make_session("b", "u", "2024-01-01 10:00:00", None),
    ]
    orders = [order("c", "u", "2024-01-01 10:00:00.100", None)]
    history = make_history(spark, sessions * 2, orders * 2)
    assert_rows_equal(
        journeys.touchpoints(history),
        [
            ("c", "b", "2024-01-01 10:00:00", None, 0, 0, 0, 0, None),
            ("c", "a", "2024-01-01 10:00:00.900", "Late", 0, 0, 0, 1, None),
        ],
    )


def test_null_user_ids_do_not_match_each_other(spark):
    timestamp = "2024-01-01 10:00:00"
    history = make_history(
        spark, [make_session("s", None, timestamp)], [order("c", None, timestamp)]
    )
    assert journeys.touchpoints(history).isEmpty()


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, None, ["c1", "c2", "c3", "c4"]),
        ("", "", ["c1", "c2", "c3", "c4"]),
        ("2024-01-03", None, ["c2"]),
        (None, "2024-01-02", ["c1", "c3", "c4"]),
        (datetime.date(2024, 1, 3), "2024-01-03", ["c2"]),
        ("2024-01-03", "2024-01-02", []),
    ],
)
def test_date_bounds_are_inclusive_and_optional(spark, start, end, expected):
    conversions_df = journeys.filter_by_date_range(
        make_inputs(spark, **SHOP_TABLES).conversions, start, end
    )
    assert [row.conv_id for row in conversions_df.collect()] == expected


@pytest.mark.parametrize(
    "bound", ["2024-1-3", "2024-02-30", "20240103", "2024-W01-3", "x' OR 1=1"]
)
def test_malformed_date_bound_is_rejected(spark, bound):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        journeys.filter_by_date_range(
            make_inputs(spark, **SHOP_TABLES).conversions, end_date=bound
        )


@pytest.fixture
def at_the_limit(spark):
    orders = [
        order("fits", "u", "2024-01-01 00:03:19"),
        order("over", "u", "2024-01-01 00:03:20"),
    ]
    return make_history(spark, make_sessions("u", 230) * 2, orders)


def test_journeys_over_200_sessions_are_dropped(at_the_limit):
    def get_journey_sizes(**options):
        return journeys.nested_journeys(at_the_limit, **options).select(
            "conv_id", "session_count"
        )

    assert_rows_equal(get_journey_sizes(), [("fits", 200)])
    assert_rows_equal(
        get_journey_sizes(mark_too_long=True), [("fits", 200), ("over", None)]
    )


@pytest.mark.parametrize(("limit", "kept"), [(1, [0]), (3, [0, 199, 200])])
def test_truncation_keeps_first_and_latest_sessions(at_the_limit, limit, kept):
    journey = (
        journeys.truncate_long_journeys(at_the_limit, limit)
        .filter("conv_id = 'over'")
        .first()
    )
    assert journey.session_count == 201
    assert [touch.session_id for touch in journey.touches] == [
        f"u-{n:04d}" for n in kept
    ]


@pytest.mark.parametrize("build", [journeys.touchpoints, journeys.nested_journeys])
def test_null_flag_raises_only_if_session_is_in_a_journey(spark, build):
    sessions = [make_session("a", "u", "2024-01-01 10:00:00")]
    sessions += [make_session("b", "u", "2024-01-02 10:00:00", closer=None)]
    assert (
        build(
            make_history(spark, sessions, [order("c", "u", "2024-01-02 09:59:59")])
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="null flag"):
        build(make_history(spark, sessions, [order("c", "u", "2024-01-02 10:00:00")]))


def test_high_fanout_join_key_is_split_even_if_neither_side_is_hot(spark):
    user_and_time_exprs = ("'u'", "'2024-01-01'", "'10:00:00'")
    ids_df = spark.range(40_000)
    sessions_df = ids_df.selectExpr(
        "string(id)", *user_and_time_exprs, "'Search'", "0", "0", "0"
    ).toDF(*SESSIONS.columns)
    history = EventHistory(
        sessions_df,
        ids_df.selectExpr("string(id)", *user_and_time_exprs, "1D").toDF(
            *CONVERSIONS.columns
        ),
    )
    assert (
        history.order_lanes["u"] * (len(history.session_slices.cuts.get("u", [])) + 1)
        > 30
    )
