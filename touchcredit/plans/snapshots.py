"""Multi-shop attribution, with each shop's data delivered as a zipped database."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, split, substring_index

from touchcredit.operators.credits import three_phase_credits
from touchcredit.operators.history import EventHistory
from touchcredit.operators.journeys import (
    DateBound,
    filter_by_date_range,
    nested_journeys,
)
from touchcredit.operators.reporting import (
    channel_report,
    build_session_ledger,
    with_ratios,
)
from touchcredit.schemas import CREDITS, LONG, REPORT, RUN_INPUTS, TableSpec
from touchcredit.sources.archives import (
    LOADED,
    MANIFEST,
    unpack_archives,
    select_unpacked_table,
)
from touchcredit.sources.stored import StoredTable
from touchcredit.sources.workspace import materialize

log = logging.getLogger(__name__)

NULL_FLAG = "null_flag"

_ID_COLUMNS = ("session_id", "user_id", "conv_id")


class ShopTables:
    """Input and output tables for multiple shops, stored in one folder and keyed by ``archive_id``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        def build_table(spec: TableSpec) -> StoredTable:
            columns = {"archive_id": LONG} | spec.columns
            key = ("archive_id", *spec.key)
            return StoredTable(spark, output_dir, TableSpec(spec.name, columns, key))

        self.manifest = build_table(MANIFEST)
        self.inputs = [build_table(spec) for spec in RUN_INPUTS]
        self.credits = build_table(CREDITS)
        self.report = build_table(REPORT)

    def load(self, archives: DataFrame) -> DataFrame:
        """Overwrite the input tables with the archives' rows and return each archive's load state.

        Invalid archives are skipped without affecting the others. The credits and report tables
        are created if missing and otherwise left unchanged.
        """
        unpacked = unpack_archives(archives)
        for table in (*self.inputs, self.manifest):
            table.replace(select_unpacked_table(unpacked, table.spec))
        self.credits.create()
        self.report.create()
        if skipped_count := self.rejected().count():
            log.warning(
                "skipped %d unusable archives; see the table %s",
                skipped_count,
                MANIFEST.name,
            )
        return self.manifest.read()

    def rejected(self) -> DataFrame:
        """Return the manifest rows of archives that failed loading or attribution."""
        return self.manifest.read().filter(col("state") != LOADED)

    def attribute(
        self, start_date: DateBound = None, end_date: DateBound = None
    ) -> DataFrame:
        """Run attribution for all loaded shops and return their reports with ratios.

        IDs are prefixed with ``archive_id`` so that all shops can be processed in a single run.
        This distributes even a very large shop across the cluster, avoiding skew by shop. A shop
        with a null flag in a journey produces no rows and is marked ``null_flag`` in the manifest.
        """
        sessions, conversions, costs = (
            _add_archive_prefix(table.read()) for table in self.inputs
        )
        history = EventHistory(
            sessions, filter_by_date_range(conversions, start_date, end_date)
        )
        if invalid_shops := self._mark_faulty(history.users_lacking_flags()):
            sessions = sessions.join(invalid_shops, "archive_id", "left_anti")
            history = EventHistory(sessions, history.conversions)
        self.credits.replace(
            _strip_archive_prefix(three_phase_credits(nested_journeys(history)))
        )
        ledger = build_session_ledger(
            sessions,
            costs.drop("archive_id"),
            _add_archive_prefix(self.credits.read()),
            conversions,
        )
        self.report.replace(channel_report(ledger, by=self.report.spec.key))
        return with_ratios(self.report.read())

    def _mark_faulty(self, users: DataFrame) -> DataFrame | None:
        """Flag only these users' shops in the manifest and return them, or None if there are none."""
        archive_id = substring_index("user_id", ":", 1).cast("long").alias("archive_id")
        invalid_shops = materialize(
            users.select(archive_id, lit(NULL_FLAG).alias("fault")).distinct()
        )
        manifest = self.manifest.read()
        has_invalid = not invalid_shops.isEmpty()
        if has_invalid or not manifest.filter(col("state") == NULL_FLAG).isEmpty():
            marked = manifest.replace(NULL_FLAG, LOADED, "state").join(
                invalid_shops, "archive_id", "left"
            )
            self.manifest.replace(
                marked.withColumn("state", coalesce("fault", "state"))
            )
        if has_invalid:
            log.warning(
                "skipped shops with null flags; see the table %s", MANIFEST.name
            )
        return invalid_shops if has_invalid else None


def _add_archive_prefix(df: DataFrame) -> DataFrame:
    id_columns = [name for name in _ID_COLUMNS if name in df.columns]
    return df.withColumns(
        {name: concat("archive_id", lit(":"), name) for name in id_columns}
    )


def _strip_archive_prefix(credits: DataFrame) -> DataFrame:
    split_ids = {name: split(name, ":", 2) for name in CREDITS.key}
    original_ids = {name: parts[1] for name, parts in split_ids.items()}
    return credits.withColumns(
        original_ids | {"archive_id": split_ids["conv_id"][0].cast("long")}
    )
