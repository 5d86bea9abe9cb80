"""File exports for downstream consumers: the report as CSV and scoring requests as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from touchcredit.schemas import DOUBLE, REPORT
from touchcredit.sources.files import Folder
from touchcredit.sources.inputs import CSV_READ_OPTIONS
from touchcredit.sources.stored import VersionedFolder
from touchcredit.sources.workspace import create_small_dataframe

EXPORTED_REPORT = REPORT.extended(CPO=DOUBLE, ROAS=DOUBLE)

# Use RFC 4180 quoting and preserve leading and trailing whitespace in names.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ReportExport:
    """A single-file CSV export of the channel report, including CPO and ROAS."""

    FILE_NAME = f"{REPORT.name}.csv"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, f"{output_dir}/export")

    def path(self) -> str | None:
        """Return the path of the latest export, or ``None`` if there is none."""
        current = self.versions.current()
        return f"{self.versions.path(current[0])}/{self.FILE_NAME}" if current else None

    def write(self, report: DataFrame) -> str | None:
        """Export a stored report sorted by date and channel, and return the file path.

        An empty report is skipped and returns ``None``. Coalescing to one partition is safe at any
        input size because the report has one row per channel and day.
        """
        if report.isEmpty():
            return None
        df = EXPORTED_REPORT.conform(report).coalesce(1)
        with self.versions.replacing() as path:
            df.sortWithinPartitions("date", "channel_name").write.csv(
                path, **_CSV_WRITE_OPTIONS
            )
            folder = Folder(self.spark, path)
            (part_file,) = [name for name in folder.names() if name.startswith("part-")]
            folder.rename(part_file, self.FILE_NAME)
        return folder.child(self.FILE_NAME)

    def read(self, path: str | None) -> DataFrame:
        """Read the export at a path returned by ``write`` or ``path``, lowercasing column names."""
        schema = EXPORTED_REPORT.schema
        if path is None:
            df = create_small_dataframe(self.spark, [], schema)
        else:
            options = CSV_READ_OPTIONS | {"lineSep": "\n", "multiLine": True}
            df = self.spark.read.csv(path, schema, **options)
        return df.toDF(*map(str.lower, schema.names))


class PayloadExport:
    """A JSON Lines export with one request per batch: ``{"batch_id": 7, "payload": {...}}``.

    One file per batch would create billions of files on large inputs, so consecutive batches
    share a partition keyed by their first batch ID: ``first_batch=1``, ``first_batch=51``, ...
    The files are gzipped because every record repeats its field names.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, f"{output_dir}/request_payloads")

    def write(self, payloads: DataFrame) -> None:
        """Write the output of ``build_batch_payloads``, replacing the previous export."""
        line = concat(
            lit('{"batch_id":'), "batch_id", lit(',"payload":'), "payload", lit("}")
        )
        lines = payloads.select(line.alias("line"), "first_batch")
        with self.versions.replacing() as path:
            lines.write.partitionBy("first_batch").text(path, compression="gzip")

    def read(self) -> DataFrame:
        """Read all exported requests as ``batch_id`` and ``payload`` (a JSON string)."""
        return self._scan(self._current().path)

    def between(self, first_id: int, last_id: int) -> DataFrame:
        """Read the requests in an inclusive batch ID range, pruning partitions outside it."""
        folder = self._current()
        start_ids = [
            int(name.partition("=")[2]) for name in folder.names() if "=" in name
        ]
        min_start = max((start for start in start_ids if start <= first_id), default=0)
        paths = [
            folder.child(f"first_batch={s}")
            for s in start_ids
            if min_start <= s <= last_id
        ]
        return self._scan(paths).filter(col("batch_id").between(first_id, last_id))

    def find(self, batch_id: int) -> str | None:
        """Return a batch's payload, or ``None`` if the batch is not found."""
        row = self.between(batch_id, batch_id).first()
        return row.payload if row else None

    def _current(self) -> Folder:
        current = self.versions.current()
        if not current:
            raise FileNotFoundError("no request payloads have been saved")
        return Folder(self.spark, self.versions.path(current[0]))

    def _scan(self, path: str | list[str]) -> DataFrame:
        df = self.spark.read.json(
            path, "batch_id long, payload string", mode="FAILFAST"
        )
        return df.select("batch_id", "payload")
