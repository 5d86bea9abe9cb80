"""Test response parsing, scoring calls and the HTTP client. Bodies, URL and API key are fake."""

import datetime
import io
import json
import time
import urllib.error
import urllib.response
from itertools import accumulate

import pytest

from tests.support import SHOP_TABLES, assert_rows_equal, create_df, write_tables
from touchcredit.operators import scoring
from touchcredit.operators.calls import CALLS, ScoringService
from touchcredit.queries import streams
from touchcredit.queries.scoring import (
    response_outcomes,
    scoring_call_log,
    scoring_retry_queue,
)
from touchcredit.schemas import RESPONSES
from touchcredit.sources.service import HttpEndpoint
from touchcredit.sources.stored import StoredTable
from touchcredit.sources.workspace import create_small_dataframe

VALID_BODY = '{"value": [{"conversion_id": "c", "session_id": "s", "ihc": 1}]}'


def responses(spark, status_body_pairs):
    return create_df(
        spark,
        RESPONSES,
        [(n, n, None, 1, *pair) for n, pair in enumerate(status_body_pairs)],
    )


def test_classifies_responses_by_outcome(spark):
    invalid_bodies = [
        None,
        "",
        "[]",
        "null",
        '"{}"',
        VALID_BODY[:-1],
        VALID_BODY + " x",
        "{},{}",
        "{}] ",
        "{'a': 1}",
    ]
    invalid_bodies += [
        '{"a": "x',
        '{},{"seal":true}]',
        '{"a": NaN}',
        '{"a": 1, "a": 2',
        '{"a": [1,]}',
    ]
    cases = [((200, body), "bad_body") for body in invalid_bodies]
    cases += [
        ((200, body), "empty")
        for body in ["{}", '\n{"value": 3} ', '{"value": [1, []]}']
    ]
    cases += [
        ((200, body), "empty")
        for body in ['{"value": "[{}]"}', '{"value": ["{}", null]}']
    ]
    cases += [
        ((None, VALID_BODY), "no_reply"),
        ((206, VALID_BODY), "bad_status"),
        ((200, VALID_BODY), "scored"),
    ]
    actual = scoring.with_response_outcomes(
        responses(spark, [response for response, _ in cases])
    )
    expected = [(n, outcome) for n, (_, outcome) in enumerate(cases)]
    assert_rows_equal(actual.select("response_id", "outcome"), expected)


def test_extracts_records_without_cleaning_or_deduplication(spark):
    records = [
        {
            "conv_id": " a ",
            "conversion_id": "b",
            "session_id": "s",
            "ihc": 0.123456789,
            "x": [1],
        },
        {"conv_id": None, "conversion_id": "b", "ihc": -1e-9},
        {"CONV_ID": "a", "session_id": "", "ihc": "0.5"},
        {"ihc": True},
        {"ihc": True},
    ]
    actual = scoring.extract_response_credits(
        responses(spark, [(200, json.dumps({"value": records}))])
    )
    expected = [(" a ", "s", 0.123456789), ("b", None, -1e-9), (None, "", None)]
    assert actual.collect() == expected + [(None, None, None)] * 2


def test_duplicate_json_keys_use_last_value_in_batch_and_streaming(spark, tmp_path):
    record = '{"conv_id": "c1", "session_id": "s1", "ihc": 0.25}'
    bodies = [
        f'{{"value": [{record}, {record}], "value": [{record}]}}',
        f'{{"value": [{record}], "meta": {{"a": 1, "a": 2}}}}',
        f'{{"value": [{{"session_id": 7, "ihc": "x", {record[1:]}]}}',
    ]
    log = [
        (n, n, datetime.datetime(2024, 1, 1), 1, 200, body)
        for n, body in enumerate(bodies)
    ]
    assert_rows_equal(
        scoring.extract_response_credits(create_df(spark, RESPONSES, log)),
        [("c1", "s1", 0.25)] * 3,
    )
    folder = write_tables(tmp_path, **SHOP_TABLES, scoring_responses=log)
    report = streams.stream_credit_report(spark, folder)
    assert_rows_equal(report, [("Search", "2024-01-01", 3, 0.75, 75.0)])


@pytest.fixture
def call_log(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), CALLS)


def create_payloads_df(spark, count):
    return spark.range(1, count + 1).selectExpr(
        "id AS batch_id", "string(id) AS payload"
    )


@pytest.mark.parametrize("concurrency", [3, 40])
def test_in_flight_calls_respect_concurrency_limit(spark, call_log, concurrency):
    def endpoint(payload, conversion_type):
        start_time = time.time()
        time.sleep(0.1)
        return 200, json.dumps({"span": [start_time, time.time()]})

    service = ScoringService(endpoint, "orders", concurrency)
    calls = service.send(create_payloads_df(spark, 8 * concurrency), call_log).collect()
    events = sorted(
        event for call in calls for event in zip(json.loads(call.body)["span"], (1, -1))
    )
    assert 1 < max(accumulate(delta for _, delta in events)) <= concurrency


def test_crash_loses_at_most_one_wave_of_calls(spark, call_log, tmp_path):
    calls_path = tmp_path / "calls.txt"

    def endpoint(payload, conversion_type):
        with calls_path.open("a") as calls_file:
            calls_file.write("call\n")
        if len(calls_path.read_text().split()) > 40:
            raise SystemExit("made-up crash")
        return 200, VALID_BODY

    service = ScoringService(endpoint, "orders", concurrency=2, calls_per_thread=4)
    with pytest.raises(Exception, match="made-up crash"):
        service.send(create_payloads_df(spark, 80), call_log)
    assert 40 - 16 <= call_log.read().count() <= 40


def test_call_log_feeds_response_queries_and_retains_previous_runs(spark, tmp_path):
    source = write_tables(tmp_path / "in", **SHOP_TABLES)
    target = str(tmp_path / "out")

    def succeed_on_retry(payload, conversion_type, attempt):
        return (200, VALID_BODY) if attempt > 1 else (503, "")

    first_log = scoring_call_log(
        spark, source, lambda *args: (200, "<p>"), "orders", target, attempts=2
    )
    assert_rows_equal(
        first_log, [(1, attempt, 200, "bad_body", 0, 0, True) for attempt in (1, 2)]
    )
    assert_rows_equal(
        scoring_retry_queue(spark, [target, source]).select("batch_id", "attempts"),
        [(1, 2)],
    )

    combined_log = scoring_call_log(spark, source, succeed_on_retry, "orders", target)
    outcomes = list(enumerate(["bad_body", "bad_body", "bad_status", "scored"], 1))
    assert_rows_equal(
        combined_log.filter("NOT queued").select("attempt", "outcome"), outcomes
    )
    assert_rows_equal(
        response_outcomes(spark, [target, source]).select("response_id", "outcome"),
        outcomes,
    )
    health = streams.stream_scoring_health(spark, [target, source])
    assert_rows_equal(health.groupBy().sum("calls", "failures"), [(4, 3)])


def test_failures_are_isolated_per_batch_and_calls_are_not_repeated(spark, call_log):
    call_count = spark.sparkContext.accumulator(0)
    stub_responses = {
        "good": (200, VALID_BODY),
        "down": (500, "oops"),
        "html": (200, "<p>"),
        "odd": ("OK", {}),
    }

    def endpoint(payload, conversion_type):
        call_count.add(conversion_type == "orders")
        return stub_responses[payload]

    requests = enumerate([*stub_responses, "unknown"], 1)
    payloads = create_small_dataframe(spark, requests, "batch_id long, payload string")
    log = ScoringService(endpoint, "orders").send(payloads, call_log)
    scores = scoring.ScoringResult.from_responses(log)

    assert_rows_equal(scores.credits, [(1, "c", "s", 1.0)])
    failures = {row.batch_id: row for row in scores.failures.collect()}
    outcomes = {batch_id: row.outcome for batch_id, row in failures.items()}
    assert outcomes == {2: "bad_status", 3: "bad_body", 4: "no_reply", 5: "no_reply"}
    assert (failures[2].detail, failures[5].detail) == ("oops", "KeyError('unknown')")
    assert call_count.value == 5


class FakeTransport:
    """Respond to requests with the given status codes or exceptions in order, without network I/O."""

    def __init__(self, *script):
        self.script, self.requests = iter(script), []

    def __call__(self, request, timeout):
        self.requests.append(request)
        outcome = next(self.script)
        body = io.BytesIO("réponse".encode())
        if isinstance(outcome, Exception):
            raise outcome
        if outcome >= 400:
            raise urllib.error.HTTPError(request.full_url, outcome, "refused", {}, body)
        return urllib.response.addinfourl(body, {}, request.full_url, outcome)


def make_endpoint(transport):
    url = "https://scoring.invalid/credits"
    return HttpEndpoint(url, "made-up-key", pause_seconds=0, open_url=transport)


def test_client_posts_json_with_api_key_and_conversion_type():
    transport = FakeTransport(200)
    assert make_endpoint(transport)('{"é": 1}', "a&b") == (200, "réponse")
    (request,) = transport.requests
    assert request.full_url == "https://scoring.invalid/credits?conv_type_id=a%26b"
    assert (request.method, request.data) == ("POST", '{"é": 1}'.encode())
    assert request.get_header("X-api-key") == "made-up-key"
    assert "made-up-key" not in repr(make_endpoint(transport))


@pytest.mark.parametrize(
    "script", [(429, TimeoutError(), 200), (503, 503, 503), (401,), (206,)]
)
def test_client_retries_only_transient_errors(script):
    transport = FakeTransport(*script)
    assert make_endpoint(transport)("{}", "orders") == (script[-1], "réponse")
    assert len(transport.requests) == len(script)


def test_client_raises_connection_error_after_exhausting_retries():
    with pytest.raises(ConnectionError):
        make_endpoint(FakeTransport(*[ConnectionError()] * 3))("{}", "orders")
