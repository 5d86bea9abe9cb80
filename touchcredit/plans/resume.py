"""An attribution run that can be interrupted at any point and resumed.

Batched journeys are stored once and then scored in waves (ranges of consecutive batch ids). Each
completed batch is recorded in the same row as its credits, so the two are committed atomically.
Logged service responses are reused on resume, even if their wave was interrupted.
"""

import hashlib
import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    max_by,
    struct,
)
from pyspark.sql.types import ArrayType

from touchcredit.operators.calls import ScoringService
from touchcredit.operators.journeys import NESTED_JOURNEYS
from touchcredit.operators.scoring import FAILURES, ScoringResult, failed_responses
from touchcredit.plans.attribution import (
    DEFAULT_SETTINGS,
    RunOutputs,
    RunSettings,
    prepare_batches,
    publish,
    read_report,
)
from touchcredit.schemas import CREDITS, LONG, REPORT, TableSpec
from touchcredit.sources.files import Folder
from touchcredit.sources.inputs import Inputs
from touchcredit.sources.stored import StoredTable
from touchcredit.sources.workspace import materialize

log = logging.getLogger(__name__)

PACKED_JOURNEYS = TableSpec(
    "packed_journeys", NESTED_JOURNEYS.columns | {"batch_id": LONG}
)
FINISHED_BATCHES = TableSpec(
    "finished_batches",
    {"batch_id": LONG, "credits": ArrayType(CREDITS.schema)},
    ("batch_id",),
)
UNFINISHED_BATCHES = TableSpec("unfinished_batches", FAILURES.columns, ("batch_id",))

_PUBLISHED_MARKER = "_PUBLISHED"


class ResumableRun:
    """A run tied to one output folder. Call ``proceed`` from any process until it returns True."""

    def __init__(
        self,
        inputs: Inputs,
        outputs: RunOutputs,
        settings: RunSettings = DEFAULT_SETTINGS,
        waves: int = 16,
    ):
        spark = inputs.sessions.sparkSession
        self.inputs = inputs
        self.outputs = outputs
        self.settings = settings
        self.waves = waves
        self._folder = Folder(spark, outputs.folder)
        self._packed = StoredTable(spark, outputs.folder, PACKED_JOURNEYS)
        self._finished = StoredTable(spark, outputs.folder, FINISHED_BATCHES)
        self.unfinished = StoredTable(spark, outputs.folder, UNFINISHED_BATCHES)

    def proceed(
        self, max_waves: int | None = None, publish_partial: bool = False
    ) -> bool:
        """Score pending batches, up to ``max_waves`` waves, and return whether the run is complete.

        Batches whose call failed are listed in ``unfinished`` and retried when the run resumes.
        The credits table, report and CSV are written once no batches are pending. With
        ``publish_partial`` they are written from the finished batches while the rest stay pending.
        """
        self._pack_once()
        if _PUBLISHED_MARKER in self._folder.names():
            return True
        (batch_count,) = self._packed.read().agg(F.max("batch_id")).first()
        wave_size = math.ceil((batch_count or 1) / self.waves)
        for wave in self._open_waves(wave_size)[:max_waves]:
            self._score(wave * wave_size + 1, (wave + 1) * wave_size)
        self.unfinished.replace(self._open_batches())
        if pending_count := self.unfinished.read().count():
            message = (
                "the report is partial" if publish_partial else "start the run again"
            )
            log.warning(
                "%s; the table %s lists %d",
                message,
                UNFINISHED_BATCHES.name,
                pending_count,
            )
        if publish_partial or not pending_count:
            publish(
                self.inputs,
                self.outputs,
                ScoringResult(self.credits()),
                self.settings.cost_mode,
            )
        if not pending_count:
            self._folder.touch(_PUBLISHED_MARKER)
        return not pending_count

    def report(self) -> DataFrame:
        """Return the published report with ``pending_touchpoints`` counted from unfinished batches."""
        touchpoints = self._open_journeys().select(
            explode("touches.session_id").alias("session_id")
        )
        group_key = struct("channel_name", col("event_date").alias("date")).alias(
            "group"
        )
        pending_counts = (
            self.inputs.sessions.dropDuplicates(["session_id"])
            .join(touchpoints.groupBy("session_id").count(), "session_id")
            .groupBy(group_key)
            .agg(F.sum("count").alias("pending_touchpoints"))
        )
        join_conditions = [
            col(name).eqNullSafe(col("group")[name]) for name in REPORT.key
        ]
        report = read_report(self.outputs).join(pending_counts, join_conditions, "left")
        return report.drop("group").fillna(0, "pending_touchpoints")

    def credits(self) -> DataFrame:
        """Return the credits of the batches finished so far, with their ``batch_id``."""
        return self._finished.read().select(inline("credits"), "batch_id")

    def _pack_once(self) -> None:
        settings = self.settings
        settings_key = (
            f"{settings.start_date or ''} {settings.end_date or ''} {settings.limits}"
        )
        digest = hashlib.sha256(settings_key.encode()).hexdigest()[:12]
        if self._packed.exists():
            if self._packing_tag()[0] == digest:
                return
            raise ValueError(
                f"{self._folder.path} holds a run with other dates or limits"
            )
        batch_plan = prepare_batches(self.inputs, settings)
        journeys = materialize(batch_plan.journeys)
        self.outputs.payloads.write(batch_plan.payloads(journeys))
        self._packed.replace(journeys, tag=f"{digest}-{self.outputs.calls.version()}")

    def _packing_tag(self) -> tuple[str, int]:
        """Return the digest of the run's dates and limits, and its starting call log version."""
        digest, _, log_version = self._packed.versions.current()[0].tag.partition("-")
        return digest, int(log_version or 0)

    def _open_journeys(self) -> DataFrame:
        return self._packed.read().join(self._finished.read(), "batch_id", "left_anti")

    def _open_batches(self) -> DataFrame:
        """Return the unfinished batches, each with its latest failure, if any."""
        latest_failure = max_by(struct(*FAILURES.columns), "response_id").alias("last")
        failures = (
            self.outputs.failures.read()
            .groupBy("batch_id")
            .agg(latest_failure)
            .select("last.*")
        )
        batches = self._open_journeys().select("batch_id").distinct()
        return batches.join(failures, "batch_id", "left")

    def _open_waves(self, wave_size: int) -> list[int]:
        waves = self._open_journeys().select(floor((col("batch_id") - 1) / wave_size))
        return sorted(wave for (wave,) in waves.distinct().collect())

    def _score(self, first_id: int, last_id: int) -> None:
        journeys = self._open_journeys().filter(
            col("batch_id").between(first_id, last_id)
        )
        batches = journeys.select("batch_id").distinct()
        if isinstance(self.settings.scorer, ScoringService):
            finished, failures = self._call_service(batches, first_id, last_id)
        else:
            scores = self.settings.scorer(journeys)
            credits = scores.credits.groupBy("batch_id").agg(
                collect_list(struct(*CREDITS.columns)).alias("credits")
            )
            finished = batches.join(credits, "batch_id", "left")
            failures = scores.failures
            if failures is not None:
                finished = finished.join(failures, "batch_id", "left_anti")
        if failures is not None:
            self.outputs.failures.append(failures, unless_empty=True)
        self._finished.append(finished)

    def _call_service(
        self, batches: DataFrame, first_id: int, last_id: int
    ) -> tuple[DataFrame, ...]:
        """Send the batches with no logged success; return all successes and the new failures."""
        call_log, (_, start_version) = self.outputs.calls, self._packing_tag()

        def read_batch_calls() -> DataFrame:
            calls = call_log.added_after(start_version).filter(
                col("batch_id").between(first_id, last_id)
            )
            return batches.join(calls, "batch_id", "left")

        call_counts = (
            read_batch_calls()
            .groupBy("batch_id")
            .agg(count("response_id"), count("failure"))
        )
        pending = call_counts.toDF("batch_id", "earlier_calls", "failed").filter(
            "failed = earlier_calls"
        )
        payloads = self.outputs.payloads.between(first_id, last_id).join(
            pending, "batch_id"
        )
        calls = self.settings.scorer.send(payloads, call_log)
        successful_calls = read_batch_calls().filter(
            "response_id IS NOT NULL AND failure IS NULL"
        )
        return successful_calls.withColumnRenamed(
            "records", "credits"
        ), failed_responses(calls)
