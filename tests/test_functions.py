import calendar
import csv
import datetime
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import BAD_DATES, BAD_TIMES
from touchcredit.functions import moments, text
from touchcredit.functions.phases import PhaseWeights
from touchcredit.sources.workspace import create_small_dataframe


def evaluate(spark, expression, values):
    rows = [value if isinstance(value, tuple) else (value, None) for value in values]
    result_df = create_small_dataframe(spark, rows, "a string, b string").select(
        expression
    )
    return [value for (value,) in result_df.collect()]


def test_timestamp_validation_requires_valid_zero_padded_date_and_time(spark):
    valid = [
        ("2024-02-29", "00:00:00"),
        ("2025-03-09", "02:30:00"),
        ("2025-12-31", "23:59:59.999"),
    ]
    edge_case_dates = [
        "2025-02-29",
        "2025-02-3T",
        "2025-02-3 ",
        " 2025-2-03",
        "02025-2-03",
        "2025-02",
    ]
    invalid = [(date, "10:00:00") for date in BAD_DATES + edge_case_dates]
    invalid += [
        ("2025-01-05", time)
        for time in BAD_TIMES + ["10:00:00\n", "1٠:00:00", "10:0:000"]
    ]
    actual = evaluate(spark, moments.is_valid_timestamp("a", "b"), valid + invalid)
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_epoch_seconds_ignore_session_time_zone_and_fractional_seconds(spark):
    timestamps = [
        "1969-12-31 23:59:59.9",
        "2025-03-09 02:30:00",
        "2025-11-02 01:30:00#s1",
    ]
    parsed = [
        datetime.datetime.fromisoformat(timestamp[:19]) for timestamp in timestamps
    ]
    expected = [calendar.timegm(dt.timetuple()) for dt in parsed]
    assert evaluate(spark, moments.to_epoch_seconds("a"), timestamps) == expected


def test_sort_keys_order_markers_sessions_and_conversions_within_a_second(spark):
    timestamp = "2025-01-01 10:00:00"
    sessions = [
        (timestamp, "a"),
        (timestamp, "a!"),
        (timestamp, "~"),
        (timestamp + ".5", "z"),
    ]
    sessions += [(timestamp + ".50", "a")]
    sort_keys = [
        *evaluate(
            spark, moments.sort_key_before_sessions("a", "b"), [(timestamp + ".9", "z")]
        ),
        *evaluate(spark, moments.session_sort_key("a", "b"), sessions),
        *evaluate(
            spark, moments.sort_key_after_sessions("a", "b"), [(timestamp + ".1", "")]
        ),
    ]
    assert sort_keys == sorted(sort_keys)


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    names = [f"{space}a{space}b{space}" for space in text.WHITE_SPACE]
    names += ["a\xa0", "　a", "", " \t", "é", "plain", "​kept​"]
    assert evaluate(spark, text.strip("a"), [*names, None]) == [
        *map(str.strip, names),
        None,
    ]


def test_normalise_name_ignores_case_and_padding(spark):
    keys = evaluate(
        spark, text.normalise_name("a"), ["Vidéo", " VIDÉO\xa0", "Straße", "STRASSE"]
    )
    assert keys[0] == keys[1] != keys[2] == keys[3]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.lists(st.text('a,"\n \\é', max_size=5), min_size=3, max_size=3), min_size=20
    )
)
def test_csv_records_round_trip(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    fields_col = text.parse_csv_line("a", 3)
    expected = [[field or None for field in record] for record in records]
    assert evaluate(spark, fields_col, [*map(to_csv_line, records)]) == expected


def test_long_quoted_csv_field_is_not_truncated(spark):
    field_col = text.parse_csv_line("a", 2)[1]
    assert evaluate(spark, field_col, ['x,"' + 'a""' * 100_000 + '"']) == [
        'a"' * 100_000
    ]


@pytest.mark.parametrize("weights", [(0, 1, 1), (1, -1, 1), (1, 1, 0.5)])
def test_phase_weights_must_be_positive_integers(weights):
    with pytest.raises(ValueError, match="positive whole numbers"):
        PhaseWeights(*weights)
