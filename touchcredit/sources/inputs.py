"""Input table sources. Every table is validated against its declared schema."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, json_object_keys, lit

from touchcredit import schemas
from touchcredit.schemas import SchemaError, TableSpec
from touchcredit.sources.stored import APPEND, StoredTable

# An input folder, or a sequence of run output folders followed by an input folder.
DataDir = str | Sequence[str]

# RFC 4180 with a header that must match the declared columns. Setting nullValue to an unused
# sentinel reads unquoted empty fields as null and quoted empty fields as empty strings.
CSV_READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "nullValue": "\0",
    "mode": "FAILFAST",
}

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"
_RUN_OUTPUTS = (schemas.CREDITS, schemas.RESPONSES)


def _table_property(spec: TableSpec) -> cached_property:
    return cached_property(lambda inputs: inputs.read(spec))


class Inputs(ABC):
    """A set of input tables, each loaded lazily on first access."""

    sessions = _table_property(schemas.SESSIONS)
    conversions = _table_property(schemas.CONVERSIONS)
    costs = _table_property(schemas.COSTS)
    credits = _table_property(schemas.CREDITS)
    responses = _table_property(schemas.RESPONSES)
    archives = _table_property(schemas.ARCHIVES)
    feed = _table_property(schemas.FEED)
    conversion_changes = _table_property(schemas.CONVERSION_CHANGES)
    cost_corrections = _table_property(schemas.COST_CORRECTIONS)
    user_links = _table_property(schemas.USER_LINKS)
    catalog = _table_property(schemas.CATALOG)
    region_spend = _table_property(schemas.REGION_SPEND)
    region_revenue = _table_property(schemas.REGION_REVENUE)

    def for_run(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Load sessions, conversions and costs together so a run fails fast on an invalid table."""
        return self.sessions, self.conversions, self.costs

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table in its declared schema, or raise ``SchemaError`` if it is incompatible."""
        return spec.conform(self.open(spec))

    @abstractmethod
    def open(self, spec: TableSpec) -> DataFrame:
        """Read a table with its source schema."""


class FolderInputs(Inputs):
    """Inputs from a folder with one file or subfolder per table, named ``<table>.<format>``.

    Run output folders may be listed before the input folder. Credits and the call log are then
    read from the first run folder that contains them. CSV files are splittable unless
    ``multi_line`` is set to allow line breaks within fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: DataDir,
        file_format: str = "parquet",
        multi_line: bool = False,
    ):
        self.spark = spark
        folders = folder if isinstance(folder, (list, tuple)) else [folder]
        *self.run_folders, self.folder = (str(path).rstrip("/") for path in folders)
        self.file_format = file_format
        self._options = (
            CSV_READ_OPTIONS | {"multiLine": multi_line} if file_format == "csv" else {}
        )

    def open(self, spec: TableSpec) -> DataFrame:
        if run_folder := self._run_folder_with(spec):
            return StoredTable(self.spark, run_folder, spec).read()
        path = f"{self.folder}/{spec.name}.{self.file_format}"
        reader = self.spark.read.format(self.file_format).options(**self._options)
        # Read self-describing formats with their own schema: applying the declared schema
        # would silently fill a missing column with nulls.
        if self.file_format in ("csv", "json"):
            reader = reader.schema(spec.schema).option("mode", "FAILFAST")
        if self.file_format == "json":
            _require_fields(self.spark.read.text(path), spec)
        return reader.load(path)

    def stream(
        self, spec: TableSpec, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a file stream, using exactly the declared types."""
        reader = self.spark.readStream.schema(spec.schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        if run_folder := self._run_folder_with(spec):
            return reader.parquet(f"{run_folder}/{spec.name}/*-{APPEND}")
        try:
            self.read(spec)
        except AnalysisException as error:
            if error.getCondition() != _SCHEMA_INFERENCE_ERROR:
                raise
        reader = reader.format(self.file_format).options(**self._options)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.load(f"{self.folder}/{{{spec.name}}}.{self.file_format}")

    def _run_folder_with(self, spec: TableSpec) -> str | None:
        paths = self.run_folders if spec in _RUN_OUTPUTS else []
        return next(
            (path for path in paths if StoredTable(self.spark, path, spec).exists()),
            None,
        )


def _require_fields(lines: DataFrame, spec: TableSpec) -> None:
    """Raise ``SchemaError`` for declared columns that are absent from every JSON record.

    Writers omit null fields, so one record is not enough. The scan stops once all columns are seen.
    """
    fields = lines.select(json_object_keys("value").alias("names")).dropna()
    missing = list(spec.columns)
    while missing and (
        row := fields.filter(arrays_overlap("names", lit(missing))).first()
    ):
        missing = [name for name in missing if name not in row.names]
    if missing and not fields.isEmpty():
        raise SchemaError(
            f"{spec.name}: " + "; ".join(f"{name} is missing" for name in missing)
        )


class CatalogInputs(Inputs):
    """Inputs from Spark catalog tables or views, optionally within a namespace."""

    def __init__(self, spark: SparkSession, namespace: str | None = None):
        self.spark = spark
        self.namespace = namespace

    def open(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(
            f"{self.namespace}.{spec.name}" if self.namespace else spec.name
        )


class DataFrameInputs(Inputs):
    """Inputs from caller-supplied DataFrames, keyed by table name."""

    def __init__(self, **frames: DataFrame):
        self.frames = frames

    def open(self, spec: TableSpec) -> DataFrame:
        return self.frames[spec.name]
