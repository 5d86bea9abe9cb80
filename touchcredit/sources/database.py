"""Read and write relational database tables through JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from touchcredit.schemas import TableSpec
from touchcredit.sources.inputs import Inputs
from touchcredit.sources.workspace import materialize, create_small_dataframe

# String keys are range-partitioned by prefix counts. These limits affect only partition balance.
_PREFIX_GROWTH = 2
_MAX_PREFIXES = 200_000
_MAX_REFINEMENTS = 16

_WRITE_ATTEMPTS = 3


class JdbcDatabase(Inputs):
    """A JDBC database accessed with at most ``connections`` concurrent connections.

    Reading a table materializes it in the shared folder, with one task per key range. Each row is
    therefore fetched once, regardless of how many downstream steps or task retries use it.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self.properties = {
            "fetchsize": "10000",
            "batchsize": "10000",
            **(properties or {}),
        }
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def open(self, spec: TableSpec) -> DataFrame:
        source_df = self.scan(spec.name)
        spec.conform(source_df)
        (key,) = [
            field for field in source_df.schema if field.name.lower() == spec.key[0]
        ]
        predicates = self.key_ranges(spec.name, key)
        return materialize(spec.conform(self.scan(spec.name, predicates)))

    def table(self, spec: TableSpec) -> JdbcTable:
        return JdbcTable(self, spec)

    def scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table or parenthesized subquery, with one partition per predicate."""
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )

    def key_ranges(self, table: str, key: StructField) -> list[str]:
        """Return key predicates that partition the table evenly; each row matches exactly one."""
        column = self._dialect.quoteIdentifier(key.name)
        if key.metadata.get("jdbcClientType", "").upper().endswith("CLOB"):
            # CLOBs cannot be compared, but a prefix is enough to assign a partition.
            column = f"CAST({column} AS VARCHAR(255))"
        bounds = [
            str(self._dialect.compileValue(bound))
            for bound in self._cuts(table, column)
        ]
        if not bounds:
            return ["1 = 1"]
        # Assign each row to the first bound greater than its key. This keeps the ranges disjoint
        # even if the database returns the bounds out of order, as some do for a sorted subquery.
        gte_exprs = [f"{column} >= {bound}" for bound in bounds]
        ranges = [
            " AND ".join([*gte_exprs[:i], f"{column} < {b}"])
            for i, b in enumerate(bounds)
        ]
        return [*ranges, f"({' AND '.join(gte_exprs)} OR {column} IS NULL)"]

    def _cuts(self, table: str, column: str) -> list:
        """Return up to ``connections - 1`` partition bounds, ascending by database collation."""
        aggregates = f"MIN({column}) AS lo, MAX({column}) AS hi, COUNT({column}) AS n"
        low, high, count = self.scan(f"(SELECT {aggregates} FROM {table}) t").first()
        if low == high:
            return []
        if not isinstance(low, str):
            steps = range(1, self.connections)
            return sorted(
                {int(low + (high - low) * step // self.connections) for step in steps}
            )
        target_rows = count / self.connections
        bounds, cumulative_rows = [], 0
        for min_key, row_count in self._small_ranges(
            table, column, low, high, target_rows
        ):
            if cumulative_rows >= target_rows * (len(bounds) + 1):
                bounds.append(min_key)
            cumulative_rows += row_count
        return bounds

    def _small_ranges(
        self,
        table: str,
        column: str,
        low: str,
        high: str,
        max_rows: float,
        depth: int = 0,
    ) -> Iterator[tuple[str, int]]:
        """Yield each prefix's minimum key and row count, recursively splitting oversized ranges."""
        to_literal = self._dialect.compileValue
        prefix_length = len(commonprefix([low, high])) + _PREFIX_GROWTH
        keys_sql = (
            f"SELECT {column} AS k, SUBSTR({column}, 1, {prefix_length}) AS p FROM {table}"
            f" WHERE {column} BETWEEN {to_literal(low)} AND {to_literal(high)}"
            f" AND LENGTH({column}) >= {prefix_length}"
        )
        counts_sql = (
            f"SELECT p, MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM ({keys_sql}) s"
        )
        prefix_stats = self.scan(f"({counts_sql} GROUP BY p ORDER BY p) t").take(
            _MAX_PREFIXES
        )
        for _, min_key, max_key, row_count in prefix_stats:
            if row_count > max_rows and min_key != max_key and depth < _MAX_REFINEMENTS:
                yield from self._small_ranges(
                    table, column, min_key, max_key, max_rows, depth + 1
                )
            else:
                yield min_key, row_count


class JdbcTable:
    """A JDBC output table that a run can use in place of a ``StoredTable``."""

    def __init__(self, database: JdbcDatabase, spec: TableSpec):
        self.database = database
        self.spec = spec
        self._copy: DataFrame | None = None

    def read(self) -> DataFrame:
        """Return the rows cached by the last write, or fetch the table once and cache it."""
        if self._copy is None:
            self._copy = self.database.read(self.spec)
        return self._copy

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        self._write(
            create_small_dataframe(self.database.spark, [], self.spec.schema), "ignore"
        )

    def replace(self, rows: DataFrame, *, unless_empty: bool = False) -> bool:
        """Overwrite the table with ``rows`` and return whether it was written.

        The rows are materialized before the old table is dropped. Losing an executor just after a
        task commits causes duplicate inserts, so the write is retried on a row count mismatch.
        """
        rows = materialize(self.spec.conform(rows))
        expected = rows.count()
        if unless_empty and not expected:
            return False
        for _ in range(_WRITE_ATTEMPTS):
            self._write(rows, "overwrite")
            (count,) = self.database.scan(
                f"(SELECT COUNT(*) AS n FROM {self.spec.name}) t"
            ).first()
            if count == expected:
                self._copy = rows
                return True
        raise RuntimeError(
            f"{self.spec.name} holds {count} rows after writing {expected}"
        )

    def _write(self, rows: DataFrame, mode: str) -> None:
        database, self._copy = self.database, None
        writer = rows.write.option("numPartitions", database.connections)
        writer.jdbc(database.url, self.spec.name, mode, database.properties)
