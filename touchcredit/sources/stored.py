"""Versioned output tables with atomic commits, safe against failed or retried writes.

Overwriting a Parquet folder deletes it first, so a job that fails midway loses the table, and a job
cannot read the data it is overwriting. Instead, every write goes to a new numbered subfolder and is
committed by creating a marker file next to it::

    channel_reporting/000001-whole/      000001-whole.done
    channel_reporting/000002-added/      000002-added.done
    channel_reporting/000003-swapped/    000003-swapped.done

A table consists of its latest snapshot (``whole``) and all later versions. A ``swapped`` version
also stores the keys whose earlier rows it replaces. Only one writer at a time is supported.
Versions from earlier runs are never deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from touchcredit.schemas import TableSpec
from touchcredit.sources.files import Folder
from touchcredit.sources.workspace import get_compression_codec, create_small_dataframe

SNAPSHOT = "whole"
APPEND = "added"
REPLACE_KEYS = "swapped"

# Tag for a keyed table's base version when any later row with the same key supersedes the base row.
ORIGINAL = "original"

# Spark ignores subfolders with a leading underscore when reading a version's data.
_REPLACED_KEYS_PATH = "_keys/rows"
_COMMIT_SUFFIX = ".done"
_VERSION_PATTERN = re.compile(r"(\d+)-(whole|added|swapped)(?:-([\w-]+))?(?:\.done)?")


class Version(NamedTuple):
    """A table version: its sequence number, write mode and optional writer-supplied tag."""

    number: int
    kind: str
    tag: str

    @property
    def name(self) -> str:
        return f"{self.number:06d}-{self.kind}" + (f"-{self.tag}" if self.tag else "")


class VersionedFolder:
    """A folder of numbered versions, each visible only once its commit marker exists."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._written: list[Version] = []

    def path(self, version: Version) -> str:
        return self._folder.child(version.name)

    def committed(self) -> list[Version]:
        return _parse_versions(
            [name for name in self._folder.names() if name.endswith(_COMMIT_SUFFIX)]
        )

    def current(self) -> list[Version]:
        """Return the latest snapshot and all versions committed after it."""
        versions = self.committed()
        start = max(
            (i for i, version in enumerate(versions) if version.kind == SNAPSHOT),
            default=0,
        )
        return versions[start:]

    def reserve(self, kind: str = SNAPSHOT, tag: str = "") -> Version:
        """Return the next version, skipping any numbers left in use by failed writes."""
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(
                f"a tag holds only letters, digits, '_' and '-', unlike {tag!r}"
            )
        used_numbers = [
            version.number for version in _parse_versions(self._folder.names())
        ]
        return Version(max(used_numbers, default=0) + 1, kind, tag)

    def commit(self, version: Version) -> None:
        self._folder.touch(version.name + _COMMIT_SUFFIX)
        self._written.append(version)

    def abandon(self, version: Version) -> None:
        """Delete a version that has been written but not committed."""
        self._folder.delete(version.name)

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield the path for a new snapshot and commit it if the block succeeds."""
        version = self.reserve()
        yield self.path(version)
        self.commit(version)

    def drop_own_superseded(self) -> None:
        """Delete superseded versions that were written by this instance."""
        current = self.current()
        for version in [version for version in self._written if version not in current]:
            self._folder.delete(version.name + _COMMIT_SUFFIX)
            self._folder.delete(version.name)
            self._written.remove(version)


def _parse_versions(names: list[str]) -> list[Version]:
    matches = filter(None, map(_VERSION_PATTERN.fullmatch, names))
    return sorted(Version(int(match[1]), match[2], match[3] or "") for match in matches)


def null_safe_join(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Join ``rows`` to ``keys_df`` using null-safe equality. Defaults to a left semi join."""
    aliased_keys_df = keys_df.select(
        *[col(name).alias(f"wanted_{name}") for name in on]
    )
    return rows.join(
        aliased_keys_df,
        [col(name).eqNullSafe(col(f"wanted_{name}")) for name in on],
        how,
    )


class StoredTable:
    """A Parquet table with a declared schema, stored in ``<output_dir>/<table name>``."""

    def __init__(self, spark: SparkSession, output_dir: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.versions = VersionedFolder(spark, f"{output_dir}/{spec.name}")

    def exists(self) -> bool:
        return bool(self.versions.committed())

    def has_tag(self, tag: str) -> bool:
        """Return whether a committed version has this tag."""
        return any(version.tag == tag for version in self.versions.committed())

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        versions = self.versions.current()
        replacements = [version for version in versions if version.kind == REPLACE_KEYS]
        if not replacements:
            return self._scan(versions)
        split_index = versions.index(replacements[-1])
        return self._unswapped(versions[:split_index], replacements).union(
            self._scan(versions[split_index:])
        )

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((version.number for version in self.versions.committed()), default=0)

    def added_after(self, version_number: int) -> DataFrame:
        """Return the rows appended after the given version."""
        later_versions = [
            version
            for version in self.versions.committed()
            if version.number > version_number
        ]
        return self._scan(
            [version for version in later_versions if version.kind == APPEND]
        )

    def create(self, rows: DataFrame | None = None, *, tag: str = "") -> None:
        """Create the table if it does not exist, either empty or populated from ``rows``."""
        if not self.exists():
            self.replace(self._scan([]) if rows is None else rows, tag=tag)

    def replace(
        self, rows: DataFrame, *, unless_empty: bool = False, tag: str = ""
    ) -> bool:
        """Overwrite the table with ``rows`` and return whether the write was committed."""
        return self._write(rows, self.versions.reserve(SNAPSHOT, tag), unless_empty)

    def append(
        self, rows: DataFrame, *, unless_empty: bool = False, tag: str = ""
    ) -> bool:
        """Append ``rows`` unless ``tag`` already exists. Return whether the write was committed."""
        if tag and self.has_tag(tag):
            return False
        return self._write(rows, self.versions.reserve(APPEND, tag), unless_empty)

    def swap(self, keys_df: DataFrame, rows: DataFrame | None = None) -> bool:
        """Atomically delete all rows matching ``keys_df`` and insert ``rows``, if given.

        Rows are matched on the table's ``unit`` columns, falling back to its key. Only the keys
        and new rows are written. Return False without writing if ``keys_df`` is empty.
        """
        if keys_df.isEmpty():
            return False
        version = self.versions.reserve(REPLACE_KEYS)
        path = self.versions.path(version)
        self._save(self._scan([]) if rows is None else self.spec.conform(rows), path)
        self._save(
            keys_df.select(*self._unit.names).distinct(),
            f"{path}/{_REPLACED_KEYS_PATH}",
        )
        self.versions.commit(version)
        return True

    def compact(self) -> None:
        """Compact the current versions into a single snapshot."""
        if len(self.versions.current()) > 1:
            self.replace(self.read())

    def _write(self, rows: DataFrame, version: Version, unless_empty: bool) -> bool:
        self._save(self.spec.conform(rows), self.versions.path(version))
        # Checking the written files is cheap; checking the input DataFrame would recompute it.
        if unless_empty and self._scan([version]).isEmpty():
            self.versions.abandon(version)
            return False
        self.versions.commit(version)
        return True

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path, compression=get_compression_codec(self.spark))

    @property
    def _unit(self) -> StructType:
        return StructType(
            [self.spec.schema[name] for name in self.spec.unit or self.spec.key]
        )

    def _unswapped(
        self, versions: list[Version], replacements: list[Version]
    ) -> DataFrame:
        """Read ``versions``, excluding rows whose keys were replaced by a later version."""

        def read_replaced_keys(replacement: Version) -> DataFrame:
            path = f"{self.versions.path(replacement)}/{_REPLACED_KEYS_PATH}"
            keys_df = self.spark.read.schema(self._unit).parquet(path)
            return keys_df.select(
                struct("*").alias("swapped"), lit(replacement.number).alias("swap")
            )

        version_dfs = [
            self._scan([v]).withColumn("version", lit(v.number)) for v in versions
        ]
        rows = reduce(
            DataFrame.union, version_dfs, self._scan([]).withColumn("version", lit(0))
        )
        key_conditions = [
            col(name).eqNullSafe(col("swapped")[name]) for name in self._unit.names
        ]
        is_replaced = [*key_conditions, col("version") < col("swap")]
        replaced_keys_df = reduce(
            DataFrame.union, map(read_replaced_keys, replacements)
        )
        return rows.join(replaced_keys_df, is_replaced, "left_anti").drop("version")

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return create_small_dataframe(self.spark, [], self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(
            *map(self.versions.path, versions)
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    ``fold`` reduces each key to a single row, for example by taking the latest row or summing.
    It must be commutative and associative.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        spec: TableSpec,
        fold: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, output_dir, spec)
        self.fold = fold

    def upsert(self, rows: DataFrame, *, tag: str = "") -> bool:
        """Upsert ``rows`` unless ``tag`` already exists. Return whether the write was committed."""
        return self.append(self.fold(self.spec.conform(rows)), tag=tag)

    def read(self) -> DataFrame:
        base_df, changes_df = self.layers()
        return base_df if changes_df is None else self.merged(base_df, changes_df)

    def layers(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the base version's rows and all later changes (None if there are none)."""
        versions = self.versions.current()
        return self._scan(versions[:1]), (
            self._scan(versions[1:]) if versions[1:] else None
        )

    def merged(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge the changes into the base rows by key."""
        if any(version.tag == ORIGINAL for version in self.versions.current()[:1]):
            upserted_df = self.fold(changes_df)
        else:
            upserted_df = self.fold(
                null_safe_join(base_df, changes_df, self.spec.key).unionByName(
                    changes_df
                )
            )
        return null_safe_join(
            base_df, changes_df, self.spec.key, "left_anti"
        ).unionByName(upserted_df)

    def unfolded(self) -> DataFrame:
        """Read all current versions unmerged, so callers can filter by key before merging."""
        return self._scan(self.versions.current())
