"""Test that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    first,
    last,
    lead,
    lit,
    nullif,
)

from tests.support import assert_rows_equal, get_physical_plan, settings
from touchcredit.operators.history import EventHistory
from touchcredit.operators.journeys import nested_journeys
from touchcredit.operators.skew import (
    SkewSlices,
    find_hot_keys,
    lookup,
    prefilter_by_keys,
)
from touchcredit.operators.timeline import (
    Timeline,
    running_first,
    running_last,
    running_sum,
)
from touchcredit.sources.inputs import FolderInputs
from touchcredit.sources.workspace import create_small_dataframe


@pytest.fixture
def events(spark):
    rng = random.Random(1)
    keys = ["hot"] * 2_000 + ["warm"] * 700 + [f"u{n % 300}" for n in range(3_300)]
    positions = rng.sample(range(10**6), len(keys))
    rows = [
        (k, f"{p:06d}", rng.choice([None] * 99 + [p])) for k, p in zip(keys, positions)
    ]
    return create_small_dataframe(
        spark, rows, "owner string, position string, value long"
    )


def test_hot_key_is_split_into_small_slices(events, skewed):
    slices = SkewSlices.plan(events, "owner")
    assert set(slices.hot_owners) == {"hot", "warm"}
    assert not slices.has_hot_copies
    (max_slice_size,) = (
        slices.assign(events)
        .groupBy("owner", "slice")
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_slice_size < events.count() / 15


def test_small_tables_are_not_sliced(events):
    assert SkewSlices.plan(events, "owner").cuts == {}
    assert find_hot_keys(events, "owner") == []


@pytest.mark.parametrize("count", [1, 2, 3, 7, 8])
def test_slice_index_counts_boundaries_at_or_before_position(spark, count):
    boundaries = list("bcdefghi"[:count])
    rows = [(key, position) for key in "xy" for position in "abcdefghij"]
    df = create_small_dataframe(spark, rows, "owner string, position string")
    expected = [
        (k, p, sum(bound <= p for bound in boundaries) if k == "x" else 0)
        for k, p in rows
    ]
    assert_rows_equal(SkewSlices("owner", {"x": boundaries}).assign(df), expected)


@pytest.mark.parametrize(("scan", "direction"), [("forward", asc), ("backward", desc)])
def test_sliced_scans_match_single_window_per_key(events, skewed, scan, direction):
    aggregates = {
        "total": running_sum("value"),
        "oldest": running_first("value"),
        "previous": running_last("value").before_this_row(),
    }
    timeline = getattr(Timeline.planned(events, "owner"), scan)(**aggregates)
    window = Window.partitionBy("owner").orderBy(direction("position"))
    expected = events.select(
        "position",
        coalesce(F.sum("value").over(window), lit(0)),
        first("value", True).over(window),
        last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_rows_equal(timeline.rows.select("position", *aggregates), expected)


def test_next_position_matches_lead_across_slice_boundaries(events, skewed):
    actual = Timeline.planned(events, "owner").with_next_position().rows
    next_position = lead("position").over(
        Window.partitionBy("owner").orderBy("position")
    )
    assert_rows_equal(
        actual.select("position", "next_position"),
        events.select("position", next_position),
    )


def test_running_aggregates_for_selected_rows_match_full_scan(events, skewed):
    timeline = Timeline.of(
        events.union(events), SkewSlices.plan(events, "owner"), has_copies=True
    )
    predicate = col("position").endswith("77")
    aggregates = {"total": running_sum("value")}
    expected = (
        timeline.forward(**aggregates)
        .rows.filter(predicate)
        .select("position", "total")
    )
    assert_rows_equal(
        timeline.read_off(predicate, ["position"], **aggregates), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [["a"], [None], ["a", "gone", None]])
def test_lookup_matches_regular_join(spark, how, hot):
    facts = create_small_dataframe(
        spark, enumerate(["a", "a", "b", "gone", "c", None]), "n int, key string"
    )
    dimension = create_small_dataframe(
        spark, [("a", 1), ("b", 2), (None, 3)], "key string, value int"
    )
    assert_rows_equal(
        lookup(facts, dimension, "key", how, hot), facts.join(dimension, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(2_000, True), (1_000, False)])
def test_wide_hot_key_rows_are_broadcast_only_within_size_limit(
    spark, skewed, how, max_bytes, is_broadcast
):
    facts = create_small_dataframe(
        spark, enumerate(["a"] * 40 + ["b", "gone", None]), "n int, key string"
    )
    dimension = create_small_dataframe(
        spark, [("a", ["x" * 1_500]), ("b", [])], "key string, texts array<string>"
    )
    joined = lookup(facts, dimension, "key", how, ["a", "gone", None], max_bytes)
    assert ("BroadcastExchange" in get_physical_plan(joined)) == is_broadcast
    assert_rows_equal(joined, facts.join(dimension, "key", how))


def test_null_is_detected_as_hot_key(events, skewed):
    with_nulls = events.withColumn("owner", nullif("owner", lit("hot")))
    assert set(find_hot_keys(with_nulls, "owner")) == {None, "warm"}


def test_prefilter_applies_only_within_broadcast_threshold(spark, events):
    keys_df = create_small_dataframe(spark, [("warm",)], "owner string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert (
            prefilter_by_keys(events, keys_df, "owner", wanted_count=128).count() == 700
        )
        assert prefilter_by_keys(events, keys_df, "owner", wanted_count=129) is events


def test_edge_case_dataset_covers_all_hot_key_types(spark, awkward_dir, skewed):
    inputs = FolderInputs(spark, awkward_dir)
    history = EventHistory.of(inputs)
    assert {"shared", "bot"} <= set(history.session_slices.hot_owners)
    assert {"shared", "kiosk"} <= set(history.order_slices.hot_owners)
    assert history.session_slices.has_hot_copies and history.order_slices.has_hot_copies
    assert {"shared1", None} <= set(find_hot_keys(inputs.credits, "conv_id"))
    assert "k0" in find_hot_keys(inputs.credits, "session_id")


def test_high_session_limits_are_applied_per_slice_for_hot_users(
    spark, awkward_dir, skewed
):
    history = EventHistory.of(FolderInputs(spark, awkward_dir))
    expected = nested_journeys(history).collect()
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        journeys = nested_journeys(history)
        assert "slice" in get_physical_plan(journeys)
        assert_rows_equal(journeys, expected)
