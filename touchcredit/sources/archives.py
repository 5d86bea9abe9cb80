"""Zipped SQLite databases, one per shop, unpacked in parallel on the executors.

The task that reads an archive loads its database into memory once and streams its rows in chunks.
The chunks are stored in a splittable table, so even one large shop can be read by many tasks.
A database that exceeds task memory is marked ``too_large`` and can be read through JDBC instead.
"""

import io
import lzma
import sqlite3
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, xxhash64
from pyspark.sql.types import ArrayType, DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from touchcredit.schemas import DOUBLE, LONG, RUN_INPUTS, TEXT, TableSpec
from touchcredit.sources.inputs import Inputs
from touchcredit.sources.workspace import materialize

LOADED = "loaded"

MANIFEST = TableSpec(
    "archive_manifest",
    {
        "file_name": TEXT,
        "state": TEXT,
        "database_name": TEXT,
        "session_rows": LONG,
        "conversion_rows": LONG,
        "cost_rows": LONG,
        "unreadable_values": LONG,
    },
)

_UNPACKED_SCHEMA = StructType(
    [StructField("archive_id", LONG)]
    + [
        StructField(spec.name, ArrayType(spec.schema))
        for spec in (MANIFEST, *RUN_INPUTS)
    ]
)
_ROWS_PER_CHUNK = 1_000
_CHUNKS_PER_BATCH = 200

MAX_DATABASE_BYTES = 2**30

# Exceptions raised for corrupt, encrypted or unsupported ZIP files.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# The SQLite header bytes that set the journal mode, and their value in rollback (non-WAL) mode.
_JOURNAL_MODE = slice(18, 20)
_ROLLBACK_JOURNAL = b"\x01\x01"


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``*.zip`` file under ``path`` as a row, using its path hash as ``archive_id``."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    return files.select(
        xxhash64("path").alias("archive_id"), col("path").alias("file_name"), "content"
    )


def unpack_archives(
    archives: DataFrame, max_database_bytes: int = MAX_DATABASE_BYTES
) -> DataFrame:
    """Eagerly unpack all archives. Use ``select_unpacked_table`` to get tables from the result."""
    arrow_schema = to_arrow_schema(_UNPACKED_SCHEMA)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        chunks = (chunk for row in rows for chunk in _chunks(max_database_bytes, **row))
        while batch_chunks := list(islice(chunks, _CHUNKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_chunks, arrow_schema)

    return materialize(archives.mapInArrow(unpack_batches, _UNPACKED_SCHEMA))


def select_unpacked_table(unpacked: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the manifest or one input table across all archives, with ``archive_id``."""
    return unpacked.select("archive_id", inline(spec.name))


class ArchiveInputs(Inputs):
    """Input tables for a single shop, read from a zipped SQLite database."""

    def __init__(self, spark: SparkSession, path: str):
        self._unpacked = unpack_archives(read_archive_files(spark, path))
        states = [
            entry.state
            for entry in select_unpacked_table(self._unpacked, MANIFEST).take(2)
        ]
        if states != [LOADED]:
            raise ValueError(f"{path} should be one usable archive, but gives {states}")

    def open(self, spec: TableSpec) -> DataFrame:
        return select_unpacked_table(self._unpacked, spec)


def _chunks(
    max_bytes: int, archive_id: int, file_name: str, content: bytes | None
) -> Iterator[dict]:
    """Yield an archive's manifest entry, then its rows in chunks if it passes validation."""
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.text_factory = partial(str, encoding="utf-8", errors="replace")
        state, *metadata = _load_database(content, conn, max_bytes)
        entry = dict(zip(MANIFEST.columns, (file_name, state, *metadata)))
        yield {"archive_id": archive_id, MANIFEST.name: [entry]}
        for spec in RUN_INPUTS if state == LOADED else ():
            casts = ", ".join(
                _safe_cast_sql(name, dtype) for name, dtype in spec.columns.items()
            )
            cursor = conn.execute(f"SELECT {casts} FROM {spec.name}")
            while rows := cursor.fetchmany(_ROWS_PER_CHUNK):
                yield {"archive_id": archive_id, spec.name: rows}


def _load_database(
    content: bytes | None, conn: sqlite3.Connection, max_bytes: int
) -> tuple:
    """Load an archive's database and return its state, followed by any known manifest fields."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            member = next(
                (m for m in archive.infolist() if m.filename.endswith(".db")), None
            )
            if member is None:
                return ("no_database",)
            if member.file_size > max_bytes:
                return "too_large", member.filename
            db_bytes = bytearray(archive.read(member))
    except MemoryError:
        return ("too_large",)
    except _ZIP_ERRORS:
        return ("bad_archive",)
    try:
        if db_bytes:
            # SQLite cannot open a deserialized database whose header specifies WAL mode.
            db_bytes[_JOURNAL_MODE] = _ROLLBACK_JOURNAL
            conn.deserialize(db_bytes)
        if not all(_has_columns(conn, spec) for spec in RUN_INPUTS):
            return "bad_schema", member.filename
        row_counts, invalid_counts = zip(
            *(_count_rows_and_invalid_values(conn, spec) for spec in RUN_INPUTS)
        )
        return LOADED, member.filename, *row_counts, sum(invalid_counts)
    except (MemoryError, OverflowError):
        return "too_large", member.filename
    except (sqlite3.Error, UnicodeDecodeError):
        return "bad_database", member.filename


def _has_columns(conn: sqlite3.Connection, spec: TableSpec) -> bool:
    cursor = conn.execute("SELECT lower(name) FROM pragma_table_xinfo(?)", [spec.name])
    return set(spec.columns) <= {name for (name,) in cursor}


def _count_rows_and_invalid_values(
    conn: sqlite3.Connection, spec: TableSpec
) -> tuple[int, int]:
    """Count a table's rows and the values that cannot be cast to their declared type.

    The query reads every value, so corruption is detected before any row is loaded.
    """
    scan_exprs = [f"max({name})" for name in spec.columns]
    invalid_exprs = (
        f"count({c}) - count({_safe_cast_sql(c, t)})" for c, t in spec.columns.items()
    )
    aggregates = ", ".join(["count(*)", " + ".join(invalid_exprs), *scan_exprs])
    return conn.execute(f"SELECT {aggregates} FROM {spec.name}").fetchone()[:2]


def _safe_cast_sql(name: str, dtype: DataType) -> str:
    """Build SQL that casts a column to ``dtype``, or yields null if that would change its value.

    SQLite columns can hold any type. Text equals its numeric cast only if it is a valid number.
    """
    if dtype == TEXT:
        return f"CAST({name} AS TEXT)"
    if dtype == DOUBLE:
        return f"iif({name} = CAST({name} AS NUMERIC), CAST({name} AS REAL), NULL)"
    as_int = f"CAST({name} AS INTEGER)"
    return f"iif({name} = {as_int} AND {as_int} BETWEEN {-(2**31)} AND {2**31 - 1}, {as_int}, NULL)"
