import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    SHOP_TABLES,
    SHOP_CREDITS,
    assert_rows_equal,
    create_df,
    make_history,
    make_inputs,
    order,
    make_session,
)
from touchcredit.functions.phases import PhaseWeights
from touchcredit.operators import channel_credit, credits
from touchcredit.operators.history import EventHistory
from touchcredit.operators.journeys import NESTED_JOURNEYS

FLAG = st.sampled_from([0, 0, 1, 2])
JOURNEYS = st.lists(
    st.lists(st.tuples(FLAG, FLAG, FLAG), min_size=1, max_size=12), min_size=15
)
WEIGHTS = st.builds(PhaseWeights, *[st.integers(1, 1_000)] * 3)


def compute_exact_shares(flags, weights):
    """Compute each session's credit under the three-phase model as an exact fraction."""
    touch_weights = [1 if impression == 1 else 2 for _, _, impression in flags]
    initializers = [1] + [0] * (len(flags) - 1)
    holders = [w * (holder == 1) for w, (holder, _, _) in zip(touch_weights, flags)]
    closers = [w * (closer == 1) for w, (_, closer, _) in zip(touch_weights, flags)]
    closers = closers if any(closers) else initializers[::-1]
    phases = [(weights.initializer, initializers), (weights.closer, closers)]
    phases += [(weights.holder, holders)] if any(holders) else []
    total_weight = sum(weight for weight, _ in phases)
    return [
        sum(
            Fraction(weight * scores[i], total_weight * sum(scores))
            for weight, scores in phases
        )
        for i in range(len(flags))
    ]


def round_shares(shares):
    units = {key: math.floor(share * 10_000) for key, share in shares.items()}
    by_largest_remainder = sorted(
        shares, key=lambda key: (units[key] - shares[key] * 10_000, key)
    )
    rounded_up = by_largest_remainder[: 10_000 - sum(units.values())]
    return {key: (units[key] + (key in rounded_up)) / 10_000 for key in shares}


def test_built_in_credits_match_hand_computed_values(spark):
    inputs = make_inputs(spark, **SHOP_TABLES)
    actual_df = credits.built_in_credits(inputs.sessions, inputs.conversions)
    assert_rows_equal(actual_df.select("conv_id", "session_id", "ihc"), SHOP_CREDITS)


@settings(max_examples=8, deadline=None)
@given(JOURNEYS, WEIGHTS)
def test_rounded_credits_match_exact_arithmetic(spark, journeys, weights):
    rows, expected = [], []
    for journey_index, flags in enumerate(journeys):
        session_ids = [f"s{i * 7 % 13}" for i in range(len(flags))]
        touches = [
            ("", session_id, None, *touch_flags)
            for session_id, touch_flags in zip(session_ids, flags)
        ]
        rows.append((f"c{journey_index}", None, touches, len(touches)))
        shares = round_shares(
            dict(zip(session_ids, compute_exact_shares(flags, weights)))
        )
        expected += [(f"c{journey_index}", *share) for share in shares.items()]
    actual_df = credits.three_phase_credits(
        create_df(spark, NESTED_JOURNEYS, rows), weights
    )
    assert_rows_equal(actual_df.select("conv_id", "session_id", "ihc"), expected)


def test_custom_weights_apply_to_unrounded_and_aggregated_credits(spark):
    flags = [(1, 0, 1), (1, 1, 0), (0, 1, 1), (0, 0, 0)]
    weights = PhaseWeights(2, 3, 5)
    timestamp = "2024-01-01 10:00:00"
    sessions = [
        make_session(f"s{n}", "u", timestamp, f"s{n}", *touch_flags)
        for n, touch_flags in enumerate(flags)
    ]
    history = make_history(spark, sessions, [order("c", "u", "2024-01-01 11:00:00")])
    expected = [
        (f"s{n}", float(share))
        for n, share in enumerate(compute_exact_shares(flags, weights))
    ]
    assert_rows_equal(
        credits.unrounded_credits(history, weights).drop("conv_id"), expected
    )
    for aggregated_df in (
        channel_credit.credit_by_day(history, 200, weights),
        channel_credit.credit_by_lookback(history, [1], weights),
    ):
        assert_rows_equal(aggregated_df.select("channel_label", "ihc"), expected)


def test_time_decay_halves_per_week_even_in_very_old_journeys(spark):
    sessions = [
        make_session("a", "u", "1950-01-01 00:00:00"),
        make_session("b", "u", "1950-01-08 00:00:00"),
    ]
    history = make_history(
        spark, sessions, [order("c", "u", "2024-01-01 00:00:00", 30.0)]
    )
    expected = [("c", "a", 1 / 3, 10.0), ("c", "b", 2 / 3, 20.0)]
    assert_rows_equal(credits.time_decay_credits(history), expected)


def test_lookback_window_start_is_inclusive(spark):
    sessions = [
        make_session("a", "u", "2024-01-01 09:59:59", "Out"),
        make_session("b", "u", "2024-01-01 10:00:00", "In"),
    ]
    history = make_history(
        spark, sessions, [order("c", "u", "2024-01-02 10:00:00.5", 8.0)]
    )
    assert_rows_equal(
        channel_credit.credit_by_lookback(history, [1]), [(1, "In", 1, 1.0, 8.0)]
    )


def test_lookback_windows_do_not_leak_rounding_error_to_earlier_sessions(spark):
    sessions = [
        make_session("a", "u", "2024-01-01 10:00:00", "Early", holder=1),
        make_session("b", "u", "2024-02-01 10:00:00", "Late", holder=1),
    ]
    orders = [order(f"c{n}", "u", "2024-02-01 11:00:00", 10**n / 7) for n in range(5)]
    history = make_history(
        spark, sessions, [*orders, order("c", "u", "2024-01-01 11:00:00", None)]
    )
    early_df = channel_credit.credit_by_lookback(history, [1]).filter(
        "channel_label = 'Early'"
    )
    assert early_df.first().ihc_revenue == 0


def test_large_order_does_not_reduce_precision_of_same_users_other_lookback_windows(
    spark,
):
    sessions = [
        make_session("a", "u", "2024-01-01 10:00:00", "Early", holder=1, closer=1),
        make_session("b", "u", "2024-01-01 20:00:00", "Late", holder=1, closer=1),
    ]
    orders = [
        order("small", "u", "2024-01-01 21:00:00", 19.99),
        order("huge", "u", "2024-01-02 15:00:00", 1e15),
    ]
    credits_df = channel_credit.credit_by_lookback(
        make_history(spark, sessions, orders), [1]
    )
    assert_rows_equal(
        credits_df.filter("channel_label = 'Early'").select("ihc_revenue"),
        [(19.99 * 2 / 3,)],
    )


def test_last_non_direct_touch_uses_direct_channel_only_as_fallback(spark):
    actual_df = credits.last_non_direct_touch(
        EventHistory.of(make_inputs(spark, **SHOP_TABLES)), " SEARCH"
    )
    assert_rows_equal(
        actual_df,
        [
            ("c1", "s2", "Email", 3_600),
            ("c2", "s2", "Email", 93_600),
            ("c3", "s6", "Social", 3_600),
            ("c4", None, None, None),
        ],
    )
