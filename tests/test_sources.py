import csv
import datetime
import json
import uuid
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.awkward import EDGE_CASE_NAMES
from tests.support import (
    SHOP_TABLES,
    SHOP_CREDITS,
    SHOP_REPORT,
    assert_rows_equal,
    create_df,
    make_inputs,
    make_session,
    settings,
)
from touchcredit.operators.reporting import with_ratios
from touchcredit.plans.attribution import RunSettings, run_in_database
from touchcredit.schemas import CONVERSIONS, COSTS, CREDITS, REPORT, SchemaError
from touchcredit.sources.database import JdbcDatabase
from touchcredit.sources.exports import ReportExport
from touchcredit.sources.inputs import CatalogInputs, FolderInputs
from touchcredit.sources.stored import KeyedTable, StoredTable
from touchcredit.sources.workspace import (
    materialize,
    scratch_scope,
    get_shared_folder,
    create_small_dataframe,
)

TEXT_KEYS = [
    None,
    "",
    "s",
    "s'",
    "s1 ",
    "é",
    *[f"s{n * 37 % 1000}" for n in range(300)],
]
PREFIXED_KEYS = ["odd one", *[f"session-{n:03d}" for n in range(300)]]
NUMBER_KEYS = [None, *range(-50, 250)]


def test_conform_casts_compatible_types_and_drops_extra_columns(spark):
    schema = (
        "extra int, REVENUE decimal(9,2), conv_time string, conv_date date, user_id long, "
        "conv_id string"
    )
    row = (0, Decimal("1.50"), "10:00:00", datetime.date(2024, 1, 2), 7, "c")
    conformed = CONVERSIONS.conform(create_small_dataframe(spark, [row], schema))
    assert conformed.collect() == [("c", "7", "2024-01-02", "10:00:00", 1.5)]


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    create_small_dataframe(spark, [("1",)], "cost string").write.parquet(
        f"{tmp_path}/session_costs.parquet"
    )
    with pytest.raises(
        SchemaError, match="session_id is missing; cost is string, not double"
    ):
        FolderInputs(spark, tmp_path).read(COSTS)


def test_csv_json_and_catalog_sources_return_same_rows(spark, tmp_path):
    rows = [(' a "b", c', 1.5), ("", None)]
    (tmp_path / "session_costs.csv").write_text(
        'session_id,cost\n" a ""b"", c",1.5\n"",\n'
    )
    lines = [json.dumps(dict(zip(COSTS.columns, row))) for row in rows]
    (tmp_path / "session_costs.json").write_text("\n".join(lines))
    create_df(spark, COSTS, rows).createOrReplaceGlobalTempView(COSTS.name)
    assert_rows_equal(FolderInputs(spark, tmp_path, "csv").costs, rows)
    assert_rows_equal(FolderInputs(spark, tmp_path, "json").costs, rows)
    assert_rows_equal(CatalogInputs(spark, "global_temp").costs, rows)


def test_json_requires_each_column_in_at_least_one_record(spark, tmp_path):
    costs_path = tmp_path / "session_costs.json"
    costs_path.write_text('{"session_id": "a"}\n{"session_id": "b", "price": 1}\n')
    with pytest.raises(SchemaError, match="session_costs: cost is missing"):
        FolderInputs(spark, tmp_path, "json").read(COSTS)
    costs_path.write_text('{"session_id": "a"}\n{"cost": null}\n')
    assert_rows_equal(
        FolderInputs(spark, tmp_path, "json").costs, [("a", None), (None, None)]
    )


def test_csv_is_splittable_unless_multiline(spark, tmp_path):
    costs_path = tmp_path / "session_costs.csv"
    costs_path.write_text("session_id,cost\n" + "a,1\n" * 1_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        partition_sizes = (
            FolderInputs(spark, tmp_path, "csv")
            .costs.groupBy(spark_partition_id())
            .count()
        )
        assert_rows_equal(partition_sizes.agg(count("*"), F.sum("count")), [(4, 1_000)])
    costs_path.write_text('session_id,cost\n"a\nb",1\n')
    assert_rows_equal(
        FolderInputs(spark, tmp_path, "csv", multi_line=True).costs, [("a\nb", 1.0)]
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def files_exist(df):
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(spark.range(3))
        assert files_exist(scoped_df)
    assert files_exist(unscoped_df) and not files_exist(scoped_df)


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path), COSTS)
        table.create(create_df(spark, COSTS, [("a", 1.0)]))
        return table

    def test_repeated_create_and_empty_replace_are_noops(self, spark, table):
        table.create()
        assert not table.replace(create_df(spark, COSTS, []), unless_empty=True)
        assert_rows_equal(table.read(), [("a", 1.0)])

    def test_replace_accepts_query_on_same_table(self, table):
        original_df = table.read()
        table.replace(original_df.withColumn("cost", col("cost") * 2))
        assert_rows_equal(table.read(), [("a", 2.0)])
        assert_rows_equal(original_df, [("a", 1.0)])

    def test_ignores_files_without_commit_marker(self, spark, table):
        uncommitted_path = table.versions.path(table.versions.reserve())
        create_df(spark, COSTS, [("half", 0.0)]).write.parquet(uncommitted_path)
        table.append(create_df(spark, COSTS, [("b", 2.0)]))
        assert_rows_equal(table.read(), [("a", 1.0), ("b", 2.0)])

    def test_tagged_append_is_idempotent(self, spark, table):
        df = create_df(spark, COSTS, [("b", 2.0)])
        assert [table.append(df, tag="monday") for _ in range(2)] == [True, False]
        assert table.read().count() == 2

    def test_deletes_only_versions_written_by_same_instance(
        self, spark, table, tmp_path
    ):
        reopened_table = StoredTable(spark, str(tmp_path), COSTS)
        reopened_table.append(create_df(spark, COSTS, [("b", 2.0)]))
        reopened_table.compact()
        reopened_table.versions.drop_own_superseded()
        assert [version.number for version in reopened_table.versions.committed()] == [
            1,
            3,
        ]
        assert_rows_equal(table.read(), [("a", 1.0), ("b", 2.0)])

    def test_swap_replaces_and_deletes_by_key(self, spark, table):
        def make_costs(*rows):
            return create_df(spark, COSTS, rows)

        table.append(make_costs(("b", 1.0), (None, 1.0)))
        table.swap(
            make_costs(("a", 0.0), (None, 0.0)), make_costs(("a", 2.0), ("a", 3.0))
        )
        table.append(make_costs((None, 4.0)))
        assert table.swap(make_costs(("b", 0.0))) and not table.swap(make_costs())
        assert_rows_equal(table.read(), [("a", 2.0), ("a", 3.0), (None, 4.0)])

    def test_upsert_aggregates_by_key_including_null_keys(self, spark, tmp_path):
        def sum_costs(df):
            return df.groupBy("session_id").agg(F.sum("cost").alias("cost"))

        table = KeyedTable(spark, str(tmp_path), COSTS, sum_costs)
        table.upsert(
            create_df(spark, COSTS, [("a", 1.0), ("a", 1.0), ("b", 1.0), (None, 1.0)])
        )
        table.upsert(create_df(spark, COSTS, [("a", 1.0), (None, 1.0), ("c", 1.0)]))
        assert_rows_equal(
            table.read(), [("a", 3.0), ("b", 1.0), ("c", 1.0), (None, 2.0)]
        )


def test_export_round_trips_names_and_numbers(spark, tmp_path):
    names = [*EDGE_CASE_NAMES, 'a "b", c', "trailing\\"]
    rows = [(name, "2024-01-01", -1e-7, 0.1 + 0.2, 1e21) for name in names]
    rows += [("Search", None, 2.0, -1.0, 1.0)]
    report = with_ratios(create_df(spark, REPORT, rows))
    export = ReportExport(spark, str(tmp_path))
    with open(export.write(report), newline="", encoding="utf-8") as file:
        _, *csv_rows = csv.reader(file)
    assert csv_rows[0] == ["Search", "", "2.0", "-1.0", "1.0", "", "0.5"]
    assert [row[0] for row in csv_rows[1:]] == sorted(name or "" for name in names)
    assert set(export.read(export.path()).collect()) == set(report.collect())


class TestDatabase:
    """JDBC tests against an embedded, in-memory Derby database, which opens no network port."""

    @pytest.fixture
    def url(self):
        return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"

    @pytest.mark.parametrize(
        ("kind", "keys"),
        [("string", TEXT_KEYS), ("string", PREFIXED_KEYS), ("long", NUMBER_KEYS)],
    )
    def test_key_range_partitions_cover_each_row_exactly_once(
        self, spark, url, kind, keys
    ):
        create_small_dataframe(spark, zip(keys), f"id {kind}").write.jdbc(url, "things")
        database = JdbcDatabase(spark, url, connections=4)
        ranges = database.key_ranges("things", database.scan("things").schema["id"])
        df = database.scan("things", ranges)
        assert_rows_equal(df, zip(keys))
        partition_sizes = df.groupBy(spark_partition_id()).count().collect()
        assert (
            len(ranges) <= 4
            and max(size for _, size in partition_sizes) < len(keys) / 2
        )

    def test_run_overwrites_output_tables_and_preserves_edge_case_names(
        self, spark, url, tmp_path
    ):
        edge_case_sessions = [
            make_session(f"o{n}", None, "x y", name)
            for n, name in enumerate(EDGE_CASE_NAMES)
        ]
        inputs = make_inputs(
            spark,
            **SHOP_TABLES
            | {
                "session_sources": SHOP_TABLES["session_sources"] * 2
                + edge_case_sessions
            },
        )
        for name, df in inputs.frames.items():
            df.write.jdbc(url, name)
        create_df(spark, CREDITS, [("old", "s4", 1.0)]).write.jdbc(url, CREDITS.name)

        expected = SHOP_REPORT + [
            (name, "x", 0.0, 0.0, 0.0) for name in EDGE_CASE_NAMES
        ]
        for run_settings in (RunSettings(), RunSettings(start_date="2030-01-01")):
            run_in_database(spark, url, str(tmp_path), run_settings)
            assert_rows_equal(spark.read.jdbc(url, CREDITS.name), SHOP_CREDITS)
            assert_rows_equal(spark.read.jdbc(url, REPORT.name), expected)
