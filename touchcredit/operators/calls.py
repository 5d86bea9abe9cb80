"""Sending batches to a scoring service, with a limit on the calls in flight and a log of all.

Calls may be paid for, so little must be at stake at any time. The batches go in waves. A wave has
just enough tasks and threads to reach the limit, each with a bounded number of calls, and its
replies are committed to the log before the next one starts.
"""

import datetime
import inspect
import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from touchcredit.operators.scoring import parse_responses
from touchcredit.schemas import CREDITS, RESPONSES, TEXT
from touchcredit.sources.stored import StoredTable
from touchcredit.sources.workspace import materialize, scratch_scope

# Takes a request's JSON and a conversion type; gives the reply's status and body. If it also has a
# parameter named ``attempt``, it is told which call for that batch this is, from 1.
Endpoint = Callable[..., tuple[int, str | None]]

_RAW_CALLS_SPEC = RESPONSES.extended(error=TEXT)
_CALLS_ARROW_SCHEMA = to_arrow_schema(_RAW_CALLS_SPEC.schema)
# Each reply is decoded once, and logged both raw and decoded.
CALLS = _RAW_CALLS_SPEC.extended(failure=TEXT, records=ArrayType(CREDITS.schema))


@dataclass(frozen=True)
class ScoringService:
    """Scores batches through an endpoint, with at most ``concurrency`` calls at a time.

    A batch is sent until a call succeeds, ``attempts`` times at most; a failed call costs only its
    own batch. A lost task is repeated, and with it about ``calls_per_thread`` calls for each of its
    threads, of which only the later reply is kept. Tasks have more than one thread only if the
    limit exceeds the cluster's cores.
    """

    endpoint: Endpoint
    conversion_type: str
    concurrency: int = 8
    attempts: int = 1
    calls_per_thread: int = 250

    def __post_init__(self) -> None:
        if min(self.concurrency, self.attempts, self.calls_per_thread) < 1:
            raise ValueError(
                "concurrency, attempts and calls_per_thread must be at least 1"
            )

    def send(self, payloads: DataFrame, call_log: StoredTable) -> DataFrame:
        """Make the calls now, add them to a table of ``CALLS``, and give the rows that were added.

        Payloads have a ``payload``, a distinct, positive ``batch_id`` and, if some were sent
        before, their number of ``earlier_calls``.
        """
        started = call_log.version()
        earlier = (
            col("earlier_calls") if "earlier_calls" in payloads.columns else lit(0)
        )
        pending = payloads.select("batch_id", "payload", earlier.alias("attempt"))
        with scratch_scope():
            for _ in range(self.attempts):
                requests = materialize(
                    pending.withColumn("attempt", col("attempt") + 1)
                )
                version = call_log.version()
                self._send_each_once(requests, call_log)
                failed = call_log.added_after(version).where("failure IS NOT NULL")
                pending = requests.join(failed, "batch_id", "left_semi")
        return call_log.added_after(started)

    def _send_each_once(self, requests: DataFrame, call_log: StoredTable) -> None:
        tasks = min(
            self.concurrency, requests.sparkSession.sparkContext.defaultParallelism
        )
        threads = self.concurrency // tasks
        waves = math.ceil(requests.count() / (tasks * threads * self.calls_per_thread))
        logged = (
            call_log.read().agg(F.max("response_id")).first()[0]
            if call_log.exists()
            else 0
        )
        requests = requests.withColumns(
            {
                "response_id": col("batch_id") + (logged or 0),
                "wave": pmod(xxhash64("batch_id"), lit(waves)),
            }
        )
        if waves > 1:
            requests = materialize(requests.repartition("wave"), partition_by=["wave"])
        call = partial(
            _call_endpoint,
            self.endpoint,
            self.conversion_type,
            _accepts_attempt_arg(self.endpoint),
        )
        for wave in range(waves):
            own = requests.where(col("wave") == wave).drop("wave").repartition(tasks)
            calls = own.mapInArrow(
                partial(_call_concurrently, call, threads), _RAW_CALLS_SPEC.schema
            )
            call_log.append(parse_responses(calls))


def _accepts_attempt_arg(endpoint: Endpoint) -> bool:
    return "attempt" in inspect.signature(endpoint).parameters


def _call_concurrently(
    call: Callable[[dict], dict], threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(pool.map(call, batch.to_pylist())), _CALLS_ARROW_SCHEMA
            )


def _call_endpoint(
    endpoint: Endpoint, conversion_type: str, takes_attempt: bool, request: dict
) -> dict:
    """Make one call and describe it, whatever happens."""
    entry = request | {
        "sent_at": datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    }
    told = {"attempt": request["attempt"]} if takes_attempt else {}
    started = time.monotonic()
    try:
        status, body = endpoint(request["payload"], conversion_type, **told)
        # Converting here makes a reply of the wrong type fail its own batch, not the task.
        entry |= {
            "status_code": pa.scalar(status, pa.int32()).as_py(),
            "body": pa.scalar(body, pa.string()).as_py(),
        }
    except Exception as error:
        entry["error"] = repr(error)
    return entry | {"elapsed_ms": round((time.monotonic() - started) * 1000)}
