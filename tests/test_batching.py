import gzip
import json
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import SHOP_TABLES, assert_rows_equal, make_inputs, fetch_sql_rows
from touchcredit.operators.batching import (
    BatchLimits,
    BatchPlan,
    build_batch_payloads,
    first_fit,
    next_fit,
)
from touchcredit.plans.attribution import RunSettings, prepare_batches
from touchcredit.queries.scoring import tight_batch_packing
from touchcredit.schemas import TOUCHPOINTS
from touchcredit.sources.exports import PayloadExport
from touchcredit.sources.workspace import create_small_dataframe


def reference_batch_ids(lengths, limits, reopen):
    """Return each journey's batch ID, longest first, using first-fit if ``reopen`` and next-fit otherwise."""
    batches, batch_ids = [], []
    for length in sorted(lengths, reverse=True):
        candidates = list(enumerate(batches, 1))
        for batch_id, batch in candidates if reopen else candidates[-1:]:
            if (
                sum(batch) + length <= limits.max_sessions
                and len(batch) < limits.max_conversions
            ):
                batch.append(length)
                batch_ids.append(batch_id)
                break
        else:
            batches.append([length])
            batch_ids.append(len(batches))
    return batch_ids


def batch_ids_from_layout(layout):
    segments = sorted(layout, key=lambda segment: (-segment.length, segment.first_rank))
    return [
        s.first_batch + n // s.per_batch for s in segments for n in range(s.journeys)
    ]


@pytest.mark.parametrize(("strategy", "reopen"), [(next_fit, False), (first_fit, True)])
@given(
    data=st.data(), limits=st.builds(BatchLimits, st.integers(1, 30), st.integers(1, 8))
)
def test_layouts_match_sequential_bin_packing(strategy, reopen, data, limits):
    counts = data.draw(
        st.dictionaries(st.integers(1, limits.max_sessions), st.integers(1, 25))
    )
    expected = reference_batch_ids(Counter(counts).elements(), limits, reopen)
    assert batch_ids_from_layout(strategy(counts, limits)) == expected


def make_packing(spark, lengths):
    rows = [(f"c{n:03d}", length, 1.0) for n, length in enumerate(lengths)]
    return BatchPlan(
        create_small_dataframe(
            spark, rows, "conv_id string, session_count long, revenue double"
        )
    )


@pytest.mark.parametrize(
    ("lengths", "batches"),
    [([150, 100, 50, 50], [1, 2, 2, 2]), ([1] * 101, [1] * 100 + [2]), ([], [])],
)
def test_batches_close_at_either_limit_and_stay_closed(spark, skewed, lengths, batches):
    plan = make_packing(spark, lengths)
    assert [
        row.batch_id for row in plan.journeys.orderBy("conv_id").collect()
    ] == batches
    assert plan.batch_count == max(batches, default=0)


def test_oversized_journeys_are_counted_and_logged(spark, caplog):
    plan = make_packing(spark, [201, 200, None])
    assert (plan.too_long, plan.journeys.count()) == (2, 1)
    assert "left out 2 journeys" in caplog.text


def test_batch_limits_must_be_positive():
    with pytest.raises(ValueError, match="at least one"):
        BatchLimits(max_conversions=0)


def test_tight_packing_is_first_fit_decreasing(spark, awkward_dir, skewed):
    journey_sizes = (
        "SELECT conversion_id, session_count FROM {{journey_sizes}} WHERE kept"
    )
    journey_sizes = sorted(
        fetch_sql_rows(awkward_dir, journey_sizes), key=lambda row: (-row[1], row[0])
    )
    batch_ids = reference_batch_ids(
        [length for _, length in journey_sizes], BatchLimits(), reopen=True
    )
    expected = [
        (*journey, batch_id) for journey, batch_id in zip(journey_sizes, batch_ids)
    ]
    assert_rows_equal(tight_batch_packing(spark, awkward_dir), expected)


def test_finds_exported_payload_by_batch_id(spark, tmp_path):
    null_revenue_conversions = [(*row[:4], None) for row in SHOP_TABLES["conversions"]]
    inputs = make_inputs(
        spark, **SHOP_TABLES | {"conversions": null_revenue_conversions}
    )
    plan = prepare_batches(inputs, RunSettings(limits=BatchLimits(max_conversions=1)))
    export = PayloadExport(spark, str(tmp_path))
    export.write(build_batch_payloads(plan.journeys, batches_per_file=2))

    records = [
        ("c3", "s5", "2024-01-02 08:00:00", "Direct", 0, 0, 0, 0, None),
        ("c3", "s6", "2024-01-02 08:00:00", "Social", 0, 0, 0, 1, None),
    ]
    expected = [dict(zip(TOUCHPOINTS.columns, record)) for record in records]
    assert json.loads(export.find(3)) == {"customer_journeys": expected}
    assert export.find(0) is None and export.find(4) is None
    assert len(list(tmp_path.rglob("first_batch=*"))) == 2


def test_payloads_are_saved_as_gzipped_json_lines(spark, tmp_path):
    payloads_df = spark.sql(
        """SELECT 1 AS first_batch, 7 AS batch_id, '{"a": "é"}' AS payload"""
    )
    PayloadExport(spark, str(tmp_path)).write(payloads_df)
    (part_file,) = tmp_path.rglob("part-*")
    assert json.loads(gzip.decompress(part_file.read_bytes())) == {
        "batch_id": 7,
        "payload": {"a": "é"},
    }
