"""Base class for streaming jobs: checkpointing, exactly-once writes and table maintenance."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchcredit.schemas import TableSpec
from touchcredit.sources.stored import KeyedTable, StoredTable
from touchcredit.sources.workspace import materialize, scratch_scope

# State grows with the number of sessions, so store it on disk rather than on the heap. Row count
# tracking is disabled because it adds a read to every write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that write a stream to stored tables, one micro-batch at a time.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are tagged
    with that ID for idempotency, since a table accepts each tag only once. The checkpoint is stored
    alongside the tables so that they are retained or deleted together.
    """

    output_mode = "append"
    compact_after = 32

    def __init__(self, stream: DataFrame, output_dir: str):
        self.stream = stream
        self.output_dir = output_dir
        self.tables: list[StoredTable] = []

    @abstractmethod
    def write(self, rows: DataFrame, tag: str) -> None:
        """Write one micro-batch, passing ``tag`` to every write that must not be repeated."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored result."""

    def start(self, interval: str | None = "1 minute") -> StreamingQuery:
        """Start the query, triggering every ``interval``. If None, process the backlog and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.output_dir}/checkpoints/{type(self).__name__}",
            )
            .trigger(**trigger)
            .foreachBatch(self._take)
        )
        with _use_state_store_defaults(self.stream.sparkSession):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(interval=None).awaitTermination()
        return self.result()

    def table(
        self, spec: TableSpec, fold: Callable[[DataFrame], DataFrame] | None = None
    ) -> StoredTable:
        """Register and return an output table, as a ``KeyedTable`` if ``fold`` is given."""
        table_args = (self.stream.sparkSession, self.output_dir, spec)
        self.tables.append(
            KeyedTable(*table_args, fold) if fold else StoredTable(*table_args)
        )
        return self.tables[-1]

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialize a micro-batch for use in the caller's session, where joins can use AQE."""
        return materialize(rows, self.stream.sparkSession)

    def _take(self, rows: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        if any(table.has_tag(tag) for table in self.tables):
            # A replay may skip every write, but Spark only commits state for rows that were read.
            rows.write.format("noop").mode("append").save()
        else:
            self._tidy_tables()
        with scratch_scope():
            self.write(rows, tag)

    def _tidy_tables(self) -> None:
        for table in self.tables:
            table.versions.drop_own_superseded()
            if len(table.versions.current()) > self.compact_after:
                table.compact()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
