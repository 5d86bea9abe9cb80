"""Tests for zipped shop databases. All archives, including the corrupt ones, are synthetic."""

import io
import sqlite3
import zipfile
from contextlib import closing

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SHOP_TABLES,
    SHOP_CREDITS,
    SHOP_REPORT,
    SPECS,
    assert_rows_equal,
    create_df,
    fetch_sql_rows,
    write_tables,
)
from touchcredit.plans.snapshots import ShopTables
from touchcredit.queries.runs import snapshot_attribution_run
from touchcredit.schemas import ARCHIVES, RUN_INPUTS
from touchcredit.sources.archives import (
    MANIFEST,
    ArchiveInputs,
    read_archive_files,
    unpack_archives,
    select_unpacked_table,
)


def database(tables, *statements):
    """Return a serialized SQLite database with each table's columns in reverse order."""
    with closing(sqlite3.connect(":memory:")) as connection:
        for name, rows in tables.items():
            columns = list(SPECS[name].columns)[::-1]
            connection.execute(f"CREATE TABLE {name} ({', '.join(columns)})")
            insert_sql = f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns))})"
            connection.executemany(insert_sql, [row[::-1] for row in rows])
        for statement in statements:
            connection.execute(statement)
        connection.commit()
        return connection.serialize()


def build_archive(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, data in members.items():
            zip_file.writestr(name, data)
    return buffer.getvalue()


def archives(spark, contents):
    return create_df(
        spark,
        ARCHIVES,
        [(n, f"{n}.zip", content) for n, content in enumerate(contents)],
    )


@pytest.fixture
def shops(spark, tmp_path):
    return ShopTables(spark, str(tmp_path / "shops"))


def test_records_archive_states_and_loads_only_valid_archives(spark, shops):
    valid_db = database(SHOP_TABLES)
    null_counts = (None, None, None)
    valid_zip = build_archive({"a.db": valid_db})
    large_db = database(
        SHOP_TABLES | {"session_costs": [(f"s{n}", 1.0) for n in range(2_500)]}
    )
    db_cases = [
        (
            database(SHOP_TABLES, "ALTER TABLE conversions ADD note"),
            "loaded",
            (7, 4, 5),
        ),
        (database(dict.fromkeys(SHOP_TABLES, [])), "loaded", (0, 0, 0)),
        (large_db, "loaded", (7, 4, 2_500)),
        (valid_db[:18] + b"\x02\x02" + valid_db[20:], "loaded", (7, 4, 5)),
        (b"plain text, and no database at all", "bad_database", null_counts),
        (large_db[:-4_096] + b"\xff" * 4_096, "bad_database", null_counts),
        (database(SHOP_TABLES, "DROP TABLE session_costs"), "bad_schema", null_counts),
        (
            database(SHOP_TABLES, "ALTER TABLE conversions DROP revenue"),
            "bad_schema",
            null_counts,
        ),
    ]
    cases = [
        (build_archive({"a.db": db}), (state, "a.db", *counts))
        for db, state, counts in db_cases
    ]
    cases += [
        (
            build_archive({"about.txt": "", "x/z.db": valid_db, "a.db": b"?"}),
            ("loaded", "x/z.db", 7, 4, 5),
        ),
        (build_archive({"shop.DB": valid_db}), ("no_database", None, *null_counts)),
        (None, ("bad_archive", None, *null_counts)),
        (valid_zip[:-30], ("bad_archive", None, *null_counts)),
        (
            valid_zip[:60] + bytes(20) + valid_zip[80:],
            ("bad_archive", None, *null_counts),
        ),
    ]
    manifest = shops.load(archives(spark, [content for content, _ in cases]))
    manifest = manifest.drop("file_name", "unreadable_values")
    assert_rows_equal(manifest, [(n, *entry) for n, (_, entry) in enumerate(cases)])
    assert [table.read().count() for table in shops.inputs] == [28, 16, 2_515]
    assert shops.rejected().count() == 8
    assert shops.credits.exists() and shops.report.read().isEmpty()


def test_shops_with_overlapping_ids_are_isolated_and_reload_preserves_results(
    spark, shops
):
    contents = [
        build_archive({"a.db": database(t)})
        for t in (SHOP_TABLES, SHOP_TABLES, SHOP_TABLES | {"conversions": []})
    ]
    shops.load(archives(spark, contents))
    shops.attribute()
    shops.load(archives(spark, []))

    assert_rows_equal(
        shops.credits.read(), [(shop, *row) for shop in (0, 1) for row in SHOP_CREDITS]
    )
    report = shops.report.read()
    assert_rows_equal(
        report.filter("archive_id < 2"),
        [(s, *row) for s in (0, 1) for row in SHOP_REPORT],
    )
    assert_rows_equal(
        report.filter("archive_id = 2").groupBy().sum("cost", "ihc"), [(21.0, 0.0)]
    )


def test_archives_are_read_from_files(spark, shops, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "shop.zip").write_bytes(build_archive({"a.db": database(SHOP_TABLES)}))
    (input_dir / "notes.txt").write_text("no archive")
    assert_rows_equal(
        shops.load(read_archive_files(spark, str(input_dir))).select("state"),
        [("loaded",)],
    )


def test_oversized_database_is_rejected_without_affecting_others(spark):
    large_db = database(
        SHOP_TABLES | {"session_costs": [(f"s{n}", 1.0) for n in range(2_500)]}
    )
    contents = [build_archive({"a.db": db}) for db in (database(SHOP_TABLES), large_db)]
    unpacked = unpack_archives(
        archives(spark, contents), max_database_bytes=len(large_db) - 1
    )
    states = select_unpacked_table(unpacked, MANIFEST).select("archive_id", "state")
    assert_rows_equal(states, [(0, "loaded"), (1, "too_large")])
    for spec in RUN_INPUTS:
        assert_rows_equal(
            select_unpacked_table(unpacked, spec).drop("archive_id"),
            SHOP_TABLES[spec.name],
        )


def test_uncastable_values_become_null_and_are_counted(spark, shops):
    flags = ["1", 1.0, "yes", 2**31, 0.5, None]
    costs = ["1.5", 2, "1e2", "free", "3 euros", None]
    tables = {
        "session_sources": [
            (str(n), *[None] * 4, flag, 0, 0) for n, flag in enumerate(flags)
        ],
        "session_costs": [(str(n), cost) for n, cost in enumerate(costs)],
    }
    manifest = shops.load(
        archives(spark, [build_archive({"a.db": database(SHOP_TABLES | tables)})])
    )
    sessions, _, loaded_costs = (table.read().collect() for table in shops.inputs)
    assert [row.holder_engagement for row in sorted(sessions)] == [
        1,
        1,
        None,
        None,
        None,
        None,
    ]
    assert [row.cost for row in sorted(loaded_costs)] == [
        1.5,
        2.0,
        100.0,
        None,
        None,
        None,
    ]
    assert manifest.first().unreadable_values == 5


def test_shop_with_null_flag_is_rejected_without_affecting_others(spark, shops):
    statements = [
        "",
        "UPDATE session_sources SET closer_engagement = NULL WHERE session_id = 's2'",
    ]
    shops.load(
        archives(
            spark,
            [build_archive({"a.db": database(SHOP_TABLES, sql)}) for sql in statements],
        )
    )
    assert_rows_equal(
        shops.attribute().drop("cpo", "roas"), [(0, *row) for row in SHOP_REPORT]
    )
    assert_rows_equal(
        shops.rejected().select("archive_id", "state"), [(1, "null_flag")]
    )


def test_archive_inputs_reads_single_archive_and_requires_database(spark, tmp_path):
    (tmp_path / "shop.zip").write_bytes(build_archive({"a.db": database(SHOP_TABLES)}))
    (tmp_path / "notes.zip").write_bytes(build_archive({"about.txt": ""}))
    assert_rows_equal(
        ArchiveInputs(spark, f"{tmp_path}/shop.zip").costs, SHOP_TABLES["session_costs"]
    )
    with pytest.raises(ValueError, match="no_database"):
        ArchiveInputs(spark, f"{tmp_path}/notes.zip")


def test_snapshot_run_matches_per_shop_runs_on_sample_data(spark, data_dir, tmp_path):
    expected = []
    for row in pq.read_table(f"{data_dir}/source_archives.parquet").to_pylist():
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(row["content"]))
            member = next(name for name in zip_file.namelist() if name.endswith(".db"))
            shop_dir = tmp_path / str(row["archive_id"])
            with closing(
                sqlite3.connect(zip_file.extract(member, shop_dir))
            ) as connection:
                for name in SHOP_TABLES:
                    rows = connection.execute(
                        f"SELECT {', '.join(SPECS[name].columns)} FROM {name}"
                    )
                    write_tables(shop_dir, **{name: rows})
        except (zipfile.BadZipFile, StopIteration, sqlite3.Error):
            continue
        report = fetch_sql_rows(shop_dir, "SELECT * FROM {{attribution_run}}")
        expected += [(row["archive_id"], *report_row) for report_row in report]
    assert_rows_equal(snapshot_attribution_run(spark, data_dir), expected)
