"""Validate models and estimates against brute-force results, known values or holdout data."""

import datetime
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every

from tests.support import (
    SHOP_TABLES,
    assert_rows_equal,
    create_df,
    make_history,
    make_inputs,
    order,
    run_sql,
    make_session,
    fetch_sql_rows,
)
from touchcredit.models import (
    markov,
    media_mix,
    propensity,
    segments,
    shapley,
    spend,
    surrogate,
)
from touchcredit.operators import identity, sampling
from touchcredit.operators.history import EventHistory
from touchcredit.queries import journeys, models, reports, users
from touchcredit.queries.definitions import load_definition
from touchcredit.schemas import CATALOG, CONVERSIONS, CREDITS
from touchcredit.sources.inputs import FolderInputs
from touchcredit.sources.stored import StoredTable
from touchcredit.sources.workspace import create_small_dataframe

TRANSITIONS_SCHEMA = (
    "from_state string, to_state string, transitions long, probability double"
)
DAILY_SCHEMA = (
    "channel string, date date, is_paid boolean, cost double, ihc_revenue double"
)


def table(folder, sql):
    columns, rows = run_sql(folder, sql)
    return pd.DataFrame(rows, columns=columns)


def day(offset):
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=offset)


def test_removal_effects_match_solving_chain_without_each_state(spark, awkward_dir):
    transitions = fetch_sql_rows(awkward_dir, load_definition("channel_transitions"))
    states = sorted({source for source, *_ in transitions})

    def conversion_prob(removed_state):
        matrix = np.zeros((len(states), len(states)))
        rhs = np.zeros(len(states))
        for source, target, _, probability in transitions:
            if target == "conversion":
                rhs[states.index(source)] = probability
            elif target not in ("lost", removed_state):
                matrix[states.index(source), states.index(target)] = probability
        return float(
            np.linalg.solve(np.eye(len(states)) - matrix, rhs)[states.index("start")]
        )

    baseline = conversion_prob(None)
    effects = {
        state: 1 - conversion_prob(state) / baseline
        for state in states
        if state != "start"
    }
    conversions = sum(
        count for _, target, count, _ in transitions if target == "conversion"
    )
    expected = [
        (s, baseline, e, conversions * e / sum(effects.values()))
        for s, e in effects.items()
    ]
    assert_rows_equal(models.markov_removal_attribution(spark, awkward_dir), expected)
    transitions_df = create_small_dataframe(spark, transitions, TRANSITIONS_SCHEMA)
    assert_rows_equal(markov.removal_effects(transitions_df, max_hubs=6), expected)


@pytest.mark.parametrize("max_hubs", [0, 10])
def test_non_converting_state_has_zero_removal_effect_in_memory_and_with_joins(
    spark, max_hubs
):
    transitions = [
        ("start", "channel:a", 2, 0.5),
        ("start", "channel:dead", 2, 0.5),
        ("channel:a", "channel:a", 2, 0.5),
        ("channel:a", "channel:dead", 1, 0.25),
        ("channel:a", "conversion", 1, 0.25),
        ("channel:dead", "lost", 3, 1.0),
    ]
    effects = markov.removal_effects(
        create_small_dataframe(spark, transitions, TRANSITIONS_SCHEMA), max_hubs
    ).collect()
    assert_rows_equal(
        effects, [("channel:a", 0.25, 1.0, 1.0), ("channel:dead", 0.25, 0.0, 0.0)]
    )
    assert min(row.removal_effect for row in effects) == 0


def test_removal_effects_are_zero_when_no_path_converts(spark):
    transitions = [("start", "channel:a", 1, 1.0), ("channel:a", "lost", 1, 1.0)]
    effects = markov.removal_effects(
        create_small_dataframe(spark, transitions, TRANSITIONS_SCHEMA)
    )
    assert effects.collect() == [("channel:a", 0.0, 0.0, 0.0)]


def test_shapley_values_match_mean_marginal_contribution_over_permutations(
    spark, awkward_dir
):
    paths = fetch_sql_rows(
        awkward_dir,
        "SELECT list(DISTINCT coalesce(channel_group, 'unmapped')), converted FROM {{user_paths}} p"
        " JOIN {{session_earnings}} USING (session_id) GROUP BY p.user_id, converted",
    )
    path_counts = Counter(group for groups, _ in paths for group in groups)

    def payoff(coalition):
        outcomes = [
            converted for groups, converted in paths if set(groups) <= set(coalition)
        ]
        return sum(outcomes) / max(len(outcomes), 1)

    values = defaultdict(float)
    for perm in itertools.permutations(path_counts):
        for i, player in enumerate(perm):
            values[player] += (
                payoff(perm[: i + 1]) - payoff(perm[:i])
            ) / math.factorial(len(perm))
    expected = [(group, count, values[group]) for group, count in path_counts.items()]
    assert_rows_equal(models.shapley_group_attribution(spark, awkward_dir), expected)

    inputs = FolderInputs(spark, awkward_dir)
    catalog = with_unused_groups(inputs.catalog)
    blockwise_df = shapley.compute_shapley_values(
        inputs.sessions, inputs.conversions, catalog, block_bits=1
    )
    assert_rows_equal(blockwise_df, expected)


def with_unused_groups(catalog):
    unused_rows = [(f"unused {n}", f"group {n}", True) for n in range(300)]
    return catalog.union(create_df(catalog.sparkSession, CATALOG, unused_rows))


def test_shapley_splits_conversion_rate_equally_across_many_symmetric_groups(spark):
    timestamp = "2024-01-01 10:00:00"
    names = [f"unused {n}" for n in range(22)]
    sessions = [make_session(name, name, timestamp, name) for name in names]
    history = make_history(
        spark, sessions, [order(name, name, timestamp) for name in names]
    )
    catalog = with_unused_groups(create_df(spark, CATALOG, []))
    actual = shapley.compute_shapley_values(
        history.sessions, history.conversions, catalog
    )
    assert_rows_equal(actual, [(f"group {n}", 1, 1 / 22) for n in range(22)])


def test_segments_are_independent_of_unused_groups_and_scan_count(
    spark, awkward_dir, monkeypatch
):
    inputs = FolderInputs(spark, awkward_dir)
    expected = segments.segment_journeys(EventHistory.of(inputs), inputs.catalog)
    monkeypatch.setattr(segments, "_GROUPS_PER_SCAN", 2)
    actual = segments.segment_journeys(
        EventHistory.of(inputs), with_unused_groups(inputs.catalog)
    )
    assert_rows_equal(actual.journeys, expected.journeys)
    assert_rows_equal(actual.profiles, expected.profiles)


LABELLED_SQL = (
    "{{phase_fractions of touchpoints}} JOIN (SELECT conv_id, session_id, avg(ihc) AS label"
    " FROM attribution_customer_journey WHERE ihc IS NOT NULL GROUP BY ALL)"
    " USING (conv_id, session_id)"
)


def test_phase_weights_match_least_squares_on_all_examples(spark, awkward_dir, skewed):
    features = "initializer_part / denominator, holder_part / denominator, closer_part / denominator"
    examples = np.array(
        fetch_sql_rows(awkward_dir, f"SELECT {features}, label FROM {LABELLED_SQL}")
    )
    weights, (squared_error,), *_ = np.linalg.lstsq(examples[:, :3], examples[:, 3])
    fit_stats = (len(examples), math.sqrt(squared_error / len(examples)))
    expected = [
        (p, w, *fit_stats)
        for p, w in zip(["initializer", "holder", "closer"], weights.tolist())
    ]
    assert_rows_equal(models.phase_weight_fit(spark, awkward_dir), expected)


def test_phase_weights_are_null_when_phases_are_collinear(spark):
    timestamp, names = "2024-01-01 10:00:00", "abcd"
    sessions = [
        make_session(name, name, timestamp, holder=n % 2)
        for n, name in enumerate(names)
    ]
    history = make_history(
        spark, sessions, [order(name, name, timestamp) for name in names]
    )
    fit = surrogate.fit_phase_weights(
        history, create_df(spark, CREDITS, [(n, n, 1.0) for n in names])
    )
    assert [row[1:] for row in fit.collect()] == [(None, 4, None)] * 3


def test_surrogate_beats_equal_split_without_label_leakage(spark, data_dir):
    predictions = models.credit_surrogate_model(spark, data_dir).collect()
    labels = table(
        data_dir,
        f"SELECT conv_id, session_id, session_count, label FROM {LABELLED_SQL}",
    )
    holdout = labels.merge(
        pd.DataFrame(predictions, columns=["conv_id", "session_id", "guess"])
    )
    mae = (holdout.guess - holdout.label).abs().mean()
    assert mae < 0.5 * (1 / holdout.session_count - holdout.label).abs().mean()

    inputs = FolderInputs(spark, data_dir)
    train_conversions = inputs.conversions.where("conv_date < '2025-02-01'")
    train_credits = inputs.credits.join(train_conversions, "conv_id", "left_semi")
    assert_rows_equal(
        surrogate.predict_credits(EventHistory.of(inputs), train_credits, "2025-02-01"),
        predictions,
    )


@pytest.mark.parametrize("split_date", ["2025-02-01", "1900-01-01"])
def test_surrogate_credits_sum_to_one_per_holdout_journey(
    spark, awkward_dir, skewed, split_date
):
    predictions = models.credit_surrogate_model(spark, awkward_dir, split_date)
    in_range = every(col("predicted_ihc").between(0, 1))
    actual = predictions.groupBy("conv_id").agg(
        F.count("*"), F.sum("predicted_ihc"), in_range
    )
    holdout_sql = "SELECT conv_id, count(*) FROM {{touchpoints}} WHERE conv_date >= '%s' GROUP BY ALL"
    assert_rows_equal(
        actual,
        [
            (*row, 1.0, True)
            for row in fetch_sql_rows(awkward_dir, holdout_sql % split_date)
        ],
    )


def test_propensity_ranks_buyers_without_data_leakage(spark, data_dir):
    predictions = models.conversion_propensity(spark, data_dir)
    buyers_sql = (
        "SELECT user_id FROM {{distinct_conversions}}"
        " WHERE order_moment::DATE BETWEEN '2025-03-01' AND '2025-03-28' AND user_id IS NOT NULL"
    )
    history_sql = (
        "FROM {{distinct_sessions}} WHERE user_id IS NOT NULL AND moment < '2025-03-01'"
    )
    expected_sql = f"SELECT user_id, count(*), user_id IN ({buyers_sql}) {history_sql} GROUP BY user_id"
    assert_rows_equal(
        predictions.drop("probability"), fetch_sql_rows(data_dir, expected_sql)
    )

    scored = pd.DataFrame(predictions.collect(), columns=predictions.columns)
    mean_rank = scored.probability.rank()[scored.converted].mean()
    positives = scored.converted.sum()
    assert (mean_rank - (positives + 1) / 2) / (len(scored) - positives) >= 0.65

    inputs = FolderInputs(spark, data_dir)
    sessions = inputs.sessions.where("event_date < '2025-03-01'")
    conversions = inputs.conversions.where("conv_date < '2025-03-01'")
    point_in_time_df = propensity.predict_conversion_propensity(
        sessions, conversions, datetime.date(2025, 3, 1)
    )
    assert_rows_equal(point_in_time_df.drop("converted"), predictions.drop("converted"))


def test_propensity_defaults_to_one_half_without_training_data(spark):
    inputs = make_inputs(spark, **SHOP_TABLES)
    predictions = propensity.predict_conversion_propensity(
        inputs.sessions, inputs.conversions, day(2)
    )
    assert_rows_equal(predictions, [("u1", 2, True, 0.5), ("u2", 2, False, 0.5)])


def test_segments_are_compact_and_profiles_match_centroids(spark, data_dir, tmp_path):
    result = models.journey_segments(spark, data_dir, str(tmp_path))
    actual = (
        pd.DataFrame(result.collect(), columns=result.columns)
        .set_index("conv_id")
        .sort_index()
    )
    touchpoints = table(
        data_dir,
        "SELECT conv_id, coalesce(channel_group, 'unmapped') AS name"
        " FROM {{touchpoints}} JOIN {{session_earnings}} USING (session_id)",
    )
    assert (
        actual.session_count.to_dict() == touchpoints.conv_id.value_counts().to_dict()
    )

    shares = pd.crosstab(touchpoints.conv_id, touchpoints.name, normalize="index")
    centroids = shares.groupby(actual.segment).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.segment]
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.9
    assert (actual.distance**2).sum() <= 0.65 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()

    for row in (
        StoredTable(spark, str(tmp_path), segments.SEGMENT_PROFILES).read().collect()
    ):
        assert row.journeys == (actual.segment == row.segment).sum()
        assert row.mean_share == pytest.approx(
            centroids.loc[row.segment].get(row.channel_group, 0)
        )


def test_bucketed_intervals_match_user_level_bootstrap(spark, data_dir):
    units = table(
        data_dir,
        "SELECT channel, coalesce(sum(cost), 0) AS cost, coalesce(sum(ihc_revenue), 0) AS revenue"
        " FROM {{session_earnings}} WHERE is_paid AND real_date IS NOT NULL"
        " GROUP BY channel, user_id, CASE WHEN user_id IS NULL THEN session_id END",
    )
    rows = models.roas_bootstrap_intervals(spark, data_dir).collect()
    intervals = {row.channel: row for row in rows}
    assert set(intervals) == set(units.channel)
    for channel, group in units.groupby("channel"):
        indices = np.random.default_rng(1).integers(
            len(group), size=(4_000, len(group))
        )
        roas_samples = group.revenue.to_numpy()[indices].sum(
            axis=1
        ) / group.cost.to_numpy()[indices].sum(axis=1)
        row = intervals[channel]
        assert row.units == len(group)
        assert row.roas == pytest.approx(group.revenue.sum() / group.cost.sum())
        assert 0.005 <= (roas_samples < row.roas_low).mean() <= 0.06
        assert 0.94 <= (roas_samples < row.roas_high).mean() <= 0.995


def test_ten_percent_conversion_sample_estimates_channel_credit(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        "SELECT channel_label, coalesce(sum(ihc), 0) FROM {{distinct_sessions}}"
        " LEFT JOIN {{ihc_credits}} USING (session_id) GROUP BY ALL",
    )
    estimates = models.sampled_attribution_estimate(spark, data_dir)
    rows = {row.channel_label: row for row in estimates.collect()}
    assert set(rows) == {label for label, _ in expected}
    assert all(
        abs(rows[label].estimated_ihc - ihc) <= 40 + 15 * ihc**0.5
        for label, ihc in expected
    )
    sampled_credit = sum(row.sampled_ihc for row in rows.values())
    assert sampled_credit == pytest.approx(round(sampled_credit))
    assert sampled_credit == pytest.approx(
        sum(ihc for _, ihc in expected) / 10, rel=0.3
    )


def test_sample_depends_on_seed_but_not_row_order(spark, data_dir):
    conversions = FolderInputs(spark, data_dir).conversions
    sample = set(sampling.draw(conversions, 0.1, seed=1).collect())
    assert sample == set(
        sampling.draw(conversions.repartition(5), 0.1, seed=1).collect()
    )
    assert sample != set(sampling.draw(conversions, 0.1, seed=2).collect())


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = fetch_sql_rows(
        folder,
        "SELECT channel_label, coalesce(left(event_date, 7), 'all'), count(DISTINCT user_id)"
        " FROM {{distinct_sessions}} WHERE user_id IS NOT NULL AND real_date IS NOT NULL"
        " GROUP BY channel_label, ROLLUP (left(event_date, 7))",
    )
    estimates = {
        row[:2]: row.users
        for row in users.approx_channel_reach(spark, folder).collect()
    }
    assert len(estimates) == len(expected)
    assert all(
        abs(estimates[row[:2]] - row[2]) <= max(2, 0.05 * row[2]) for row in expected
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, awkward_dir, skewed
):
    groups = defaultdict(list)
    for label, *values in fetch_sql_rows(
        awkward_dir,
        "SELECT channel_label, date_diff('second', moment, order_moment), session_count"
        " FROM {{touchpoints}} WHERE place = 1",
    ):
        groups[label].append(values)
    rows = journeys.approx_time_to_convert(spark, awkward_dir).collect()
    assert len(rows) == 3 * len(groups)
    for label, percentile, count, *estimates in rows:
        assert count == len(groups[label])
        for estimate, values in zip(estimates, zip(*groups[label])):
            ranks = [
                rank
                for rank, value in enumerate(sorted(values), 1)
                if value == estimate
            ]
            assert any(
                abs(rank - count * percentile / 100) <= 0.005 * count + 1
                for rank in ranks
            )


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, data_dir):
    start = datetime.date(2025, 3, 18)
    paid_costs_sql = (
        "SELECT channel, date, cost FROM {{catalog_channel_report}} WHERE is_paid"
    )
    costs = defaultdict(
        float, {row[:2]: row[2] for row in fetch_sql_rows(data_dir, paid_costs_sql)}
    )
    forecast = models.channel_spend_forecast(spark, data_dir)
    rows = forecast.collect()
    assert len(rows) == 14 * len({channel for channel, date in costs if date < start})

    error = naive_error = 0.0
    for channel, date, actual, predicted in rows:
        assert actual == pytest.approx(costs[channel, date]) and predicted >= 0
        last_week = start + datetime.timedelta(days=(date - start).days % 7 - 7)
        error += abs(predicted - actual)
        naive_error += abs(costs[channel, last_week] - actual)
    assert error < naive_error

    train_df = reports.daily_spend(FolderInputs(spark, data_dir)).where(
        col("date") < start
    )
    assert_rows_equal(
        spend.forecast_spend(train_df, start).drop("actual_cost"),
        forecast.drop("actual_cost"),
    )


def test_response_curves_require_three_days_and_nonzero_variance(spark):
    points_by_channel = {
        "root": [(1.0, 1.0), (4.0, 2.0), (9.0, 3.0), (0.0, 5.0)],
        "short": [(1.0, 1.0), (2.0, 2.0)],
        "same cost": [(0.3, 1.0), (0.1 + 0.2, 2.0), (0.3, 3.0)],
        "same revenue": [(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)],
    }
    rows = [
        (name, day(n), True, *p)
        for name, points in points_by_channel.items()
        for n, p in enumerate(points)
    ]
    assert_rows_equal(
        spend.fit_response_curves(create_small_dataframe(spark, rows, DAILY_SCHEMA)),
        [
            ("root", 3, 0.5, 0.0, 1.0),
            ("short", 2, None, None, None),
            ("same cost", 3, None, None, None),
            ("same revenue", 3, 0.0, 0.0, None),
        ],
    )


def test_media_mix_reallocates_budget_to_effective_channel(spark):
    rng, num_days = np.random.default_rng(3), 200
    costs = {name: rng.uniform(10, 190, num_days) for name in ("works", "idle")}
    adstock = pd.Series(costs["works"]).ewm(alpha=0.5, adjust=False).mean()
    revenue = 1_000 + 2_000 * adstock / (adstock + 100) + rng.normal(0, 20, num_days)
    daily = [
        (name, day(n), True, c, None)
        for name in costs
        for n, c in enumerate(costs[name])
    ]
    orders = [
        order(f"c{n}", None, f"{day(n)} 10:00:00", r) for n, r in enumerate(revenue)
    ]

    conversions = create_df(spark, CONVERSIONS, orders * 2)
    budget = media_mix.plan_budget(
        create_small_dataframe(spark, daily, DAILY_SCHEMA), conversions
    )
    ineffective, effective = budget.orderBy("channel").collect()
    assert effective.carry_over == pytest.approx(0.5, abs=0.15)
    assert (
        effective.marginal_roas == pytest.approx(5, rel=0.3)
        and ineffective.marginal_roas < 0.5
    )
    assert effective.holdout_error < 0.5 * effective.baseline_holdout_error
    reallocated = effective.proposed_daily_cost - effective.daily_cost
    assert (
        reallocated > 25
        and ineffective.daily_cost - ineffective.proposed_daily_cost
        == pytest.approx(reallocated)
    )

    date_outliers = [
        ("idle", datetime.date(year, 12, 31), True, 50.0, None) for year in (1970, 9999)
    ]
    with_outliers = media_mix.plan_budget(
        create_small_dataframe(spark, daily + date_outliers, DAILY_SCHEMA), conversions
    )
    proposals = [
        row.proposed_daily_cost for row in with_outliers.orderBy("channel").collect()
    ]
    assert proposals == pytest.approx(
        [ineffective.proposed_daily_cost, effective.proposed_daily_cost], 0.02
    )


def test_media_mix_returns_mean_cost_and_no_fit_for_short_history(spark):
    daily = [("a", day(n), True, cost, None) for n, cost in enumerate([9.0, -3.0, 0.0])]
    actual = media_mix.plan_budget(
        create_small_dataframe(spark, daily, DAILY_SCHEMA),
        create_df(spark, CONVERSIONS, []),
    )
    assert_rows_equal(actual, [("a", 2.0, 2.0, False, *[None] * 7)])


def test_budget_is_unchanged_when_model_does_not_beat_baseline(spark, data_dir):
    rows = models.media_mix_budget(spark, data_dir).collect()
    assert rows and not any(row.beats_baseline for row in rows)
    assert all(
        row.proposed_daily_cost == row.daily_cost and row.holdout_error for row in rows
    )


def test_regional_media_mix_beats_baseline_when_spend_varies_by_region(spark, data_dir):
    rows = models.regional_media_mix(spark, data_dir).toPandas()
    assert (
        rows.beats_baseline.all()
        and (rows.holdout_error < rows.baseline_holdout_error).all()
    )
    assert rows.proposed_daily_cost.sum() == pytest.approx(rows.daily_cost.sum())
    assert rows.proposed_daily_revenue.sum() > rows.daily_revenue.sum()


@pytest.mark.parametrize(
    "ceilings", [(0, 0, 0), (5, 0, 0), (0, 900, 0), (40, 90, 70), (1, 1, 900)]
)
def test_budget_allocation_maximizes_revenue(ceilings):
    ceilings = np.array(ceilings, float)
    half_saturation = np.array([20.0, 80.0, 50.0])
    current = np.array([10.0, 60.0, 30.0])
    proposed = media_mix.allocate_budget(ceilings, half_saturation, current, 0.3)
    assert proposed.sum() == pytest.approx(100)
    assert (abs(proposed / current - 1) <= 0.3 + 1e-9).all()
    best_revenue = ceilings @ (proposed / (proposed + half_saturation))
    for first, third in itertools.product(
        np.linspace(7, 13, 20), np.linspace(21, 39, 20)
    ):
        candidate = np.array([first, 100 - first - third, third])
        assert (
            ceilings @ (candidate / (candidate + half_saturation))
            <= best_revenue + 1e-9
        )


def test_graph_contraction_alone_resolves_chains_and_hubs(spark, awkward_dir):
    identities = identity.stitch_identities(
        FolderInputs(spark, awkward_dir).user_links, finish_below=0
    )
    assert_rows_equal(
        identities, fetch_sql_rows(awkward_dir, load_definition("identity_stitching"))
    )
