"""Streams give the batch result however their rows arrive, and survive a crash."""

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import SHOP_TABLES, assert_rows_equal, fetch_sql_rows, write_tables
from touchcredit.queries import streams
from touchcredit.queries.definitions import load_definition
from touchcredit.schemas import SESSIONS
from touchcredit.sources.inputs import FolderInputs
from touchcredit.streaming.job import StreamJob
from touchcredit.streaming.sessions import OpenJourneys


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (streams.stream_session_upsert, ["session_feed"]),
        (streams.stream_conversion_attribution, ["conversions"]),
        (streams.stream_channel_spend, ["session_sources", "session_costs"]),
        (streams.stream_credit_report, ["scoring_responses"]),
        (streams.stream_scoring_health, ["scoring_responses"]),
        (streams.stream_open_journeys, ["session_sources"]),
    ],
)
def test_three_deliveries_and_a_crash_give_the_batch_result(
    spark, awkward_dir, tmp_path, monkeypatch, query, streamed
):
    tables = awkward.tables()
    output = str(tmp_path / "out")
    folder = write_tables(
        tmp_path / "in", **{n: r for n, r in tables.items() if n not in streamed}
    )

    def deliver(part):
        write_tables(folder, **{name: tables[name][part::3] for name in streamed})
        return query(spark, folder, output)

    def store_and_crash(job, rows, number, take=StreamJob._take):
        take(job, rows, number)
        raise RuntimeError("made-up crash")

    deliver(2)
    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "_take", store_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            deliver(0)
    assert_rows_equal(
        deliver(1), fetch_sql_rows(awkward_dir, load_definition(query.__name__))
    )


def test_a_long_stream_compacts_its_tables(spark, awkward_dir, tmp_path):
    sessions = awkward.tables()["session_sources"]
    for part in range(5):
        folder = write_tables(tmp_path / "in", session_sources=sessions[part::5])
    stream = FolderInputs(spark, folder).stream(SESSIONS, max_files_per_batch=1)
    job = OpenJourneys(stream, str(tmp_path / "out"))
    job.compact_after = 2
    assert_rows_equal(
        job.catch_up(),
        fetch_sql_rows(awkward_dir, load_definition("stream_open_journeys")),
    )
    assert len(job.users.versions.committed()) == 3


def test_a_stream_can_start_before_its_first_file(spark, tmp_path):
    (tmp_path / "in" / "session_sources.parquet").mkdir(parents=True)
    job = OpenJourneys(
        FolderInputs(spark, tmp_path / "in").stream(SESSIONS), str(tmp_path / "out")
    )
    assert job.catch_up().isEmpty()
    write_tables(tmp_path / "in", session_sources=SHOP_TABLES["session_sources"])
    assert_rows_equal(
        job.catch_up().select("user_id", "sessions"), [("u1", 4), ("u2", 2)]
    )
