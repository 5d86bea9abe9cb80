"""Helpers for building small test tables and comparing results with DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from touchcredit import schemas
from touchcredit.operators.history import EventHistory
from touchcredit.operators.skew import MIN_SLICE_ROWS
from touchcredit.queries.definitions import expand_references
from touchcredit.sources.inputs import DataFrameInputs
from touchcredit.sources.workspace import create_small_dataframe

SPECS = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec)
}
SKEW_SETTINGS = {MIN_SLICE_ROWS: "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_session(
    session_id, user_id, timestamp, channel="Search", holder=0, closer=0, impression=0
):
    return (
        session_id,
        user_id,
        *timestamp.split(" "),
        channel,
        holder,
        closer,
        impression,
    )


def order(conv_id, user_id, timestamp, revenue=100.0):
    return (conv_id, user_id, *timestamp.split(" "), revenue)


def make_sessions(user_id, count, date="2024-01-01"):
    """Build ``count`` session rows, one per second starting at midnight."""
    return [
        make_session(
            f"{user_id}-{n:04d}", user_id, f"{date} 00:{n // 60:02d}:{n % 60:02d}"
        )
        for n in range(count)
    ]


# Sample shop dataset, small enough to compute the expected results by hand.
SHOP_TABLES = {
    "session_sources": [
        make_session("s1", "u1", "2024-01-01 09:00:00", "Search"),
        make_session("s2", "u1", "2024-01-02 10:00:00", "Email", holder=1),
        make_session("s3", "u1", "2024-01-03 12:00:00", "Search", holder=1, closer=1),
        make_session("s4", "u1", "2024-01-03 12:00:01", "Social", impression=1),
        make_session("s5", "u2", "2024-01-02 08:00:00", "Direct"),
        make_session("s6", "u2", "2024-01-02 08:00:00", "Social"),
        make_session("s7", "u2", "2024-01-01 bad", "Direct"),
    ],
    "conversions": [
        order("c1", "u1", "2024-01-02 11:00:00", 100.0),
        order("c2", "u1", "2024-01-03 12:00:00", 60.0),
        order("c3", "u2", "2024-01-02 09:00:00", 30.0),
        order("c4", "u3", "2024-01-02 09:00:00", 99.0),
    ],
    "session_costs": [
        ("s1", 10.0),
        ("s3", 4.0),
        ("s4", 5.0),
        ("s5", None),
        ("s6", 2.0),
    ],
}
SHOP_CREDITS = [
    ("c1", "s1", 0.3333),
    ("c1", "s2", 0.6667),
    ("c2", "s1", 0.3333),
    ("c2", "s2", 0.1667),
    ("c2", "s3", 0.5),
    ("c3", "s5", 0.5),
    ("c3", "s6", 0.5),
]
SHOP_REPORT = [
    ("Direct", "2024-01-01", 0.0, 0.0, 0.0),
    ("Search", "2024-01-01", 20.0, 0.6666, 53.328),
    ("Direct", "2024-01-02", 0.0, 0.5, 15.0),
    ("Email", "2024-01-02", 0.0, 0.8334, 76.672),
    ("Social", "2024-01-02", 2.0, 0.5, 15.0),
    ("Search", "2024-01-03", 4.0, 0.5, 30.0),
    ("Social", "2024-01-03", 5.0, 0.0, 0.0),
]


def create_df(spark, spec, rows):
    return create_small_dataframe(spark, rows, spec.schema)


def make_inputs(spark, **tables):
    return DataFrameInputs(
        **{name: create_df(spark, SPECS[name], rows) for name, rows in tables.items()}
    )


def make_history(spark, sessions, conversions):
    return EventHistory.of(
        make_inputs(spark, session_sources=sessions, conversions=conversions)
    )


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        spec, table_path = SPECS[name], Path(data_dir, f"{name}.parquet")
        table_path.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
        part_file = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), part_file
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Expand SQL definition references, run the query in DuckDB and return its column names and rows."""
    connection = duckdb.connect()
    for name in SPECS:
        table_path = Path(data_dir, f"{name}.parquet")
        if table_path.exists():
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    result = connection.sql(expand_references(sql))
    return result.columns, result.fetchall()


def fetch_sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def assert_rows_equal(actual, expected):
    """Assert that both inputs have the same rows, ignoring order and floating-point rounding error."""

    def sort_rows(rows):
        def sort_key(row):
            exact_values = [
                repr(value) for value in row if not isinstance(value, float)
            ]
            return exact_values, [
                round(value, 7) for value in row if isinstance(value, float)
            ]

        return sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=sort_key,
        )

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
