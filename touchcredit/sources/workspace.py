"""Scratch storage in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchcredit.sources.files import Folder

_scoped_scratch_paths: ContextVar[list | None] = ContextVar(
    "made_in_scope", default=None
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``) shared by all executors.

    It is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchcredit-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark)}/touchcredit-output-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block when it exits, rather than at application exit."""
    scratch_paths: list[tuple[Folder, str]] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder, name in scratch_paths:
            folder.delete(name)


def _new_scratch_path(spark: SparkSession) -> str:
    folder = Folder(spark, get_shared_folder(spark))
    name = f"touchcredit-scratch-{uuid.uuid4().hex}"
    folder.delete_on_exit(name)
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append((folder, name))
    return f"{folder.child(name)}/rows"


def get_compression_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to zstd, which also compresses random IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    partition_by: list[str] | None = None,
    dense: bool = False,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    The table survives executor loss and truncates the lineage. Parquet also gives downstream steps
    accurate size statistics, cheap counts, column pruning and filter pushdown. The table is deleted
    at application exit. If ``dense`` is set, it uses the codec from ``get_compression_codec``.
    """
    spark = spark or df.sparkSession
    path = _new_scratch_path(spark)
    codec = get_compression_codec(spark) if dense else None
    df.write.parquet(path, partitionBy=partition_by, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def materialize_steps(
    spark: SparkSession, run_steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and clean up its intermediate files.

    Shuffle files are deleted as soon as their step finishes. Intermediate scratch tables are
    deleted once the result is written.
    """
    path = _new_scratch_path(spark)
    previous_cleanup_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope():
            result_df = run_steps()
            result_df.write.parquet(path)
    finally:
        if previous_cleanup_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup_setting)
    return spark.read.schema(result_df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
