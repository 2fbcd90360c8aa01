"""Test that table writes are atomic and that reloading the same files is idempotent."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from ratebook.sources.tables import CatalogTable, FolderTable, KeyedTable, LoadProgress
from tests.support import Stopped, create_df, settings, tuples

SCHEMA = "source STRING, value BIGINT"


@pytest.fixture
def table(spark, tmp_path) -> FolderTable:
    return FolderTable(spark, str(tmp_path / "table"), SCHEMA)


def put_rows(table, rows, files=None, **options):
    file_names = [(name,) for name in files or {source for source, _ in rows}]
    table.put_files(
        create_df(table.spark, SCHEMA, rows),
        create_df(table.spark, "source STRING", file_names),
        **options,
    )


def test_appends_accumulate_as_plain_parquet(spark, table):
    assert table.read().columns == ["source", "value"] and table.read().isEmpty()
    table.append(create_df(spark, "value BIGINT, source STRING", [(1, "a")]))
    table.append(create_df(spark, SCHEMA, [("a", 1)]))
    assert (
        tuples(table.read())
        == tuples(spark.read.parquet(table.location).drop("load"))
        == [("a", 1), ("a", 1)]
    )


def test_append_is_idempotent_per_load_name(spark, table):
    for value in (1, 2):
        table.append(create_df(spark, SCHEMA, [("a", value)]), load="batch.0")
    assert tuples(table.read()) == [("a", 1)]


def test_uncommitted_writes_are_not_visible(spark, table):
    table.append(create_df(spark, SCHEMA, [("a", 1)]))
    uncommitted_writer = create_df(spark, SCHEMA, [("b", 2)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{table.path}/version=1/load=stopped.0")
    uncommitted_writer.parquet(f"{table.path}/version=2/load=stopped.0")
    assert tuples(table.read()) == [("a", 1)]

    table.append(create_df(spark, SCHEMA, [("b", 3)]), load="stopped")
    table.replace(table.read().filter("value > 1"))
    assert tuples(table.read()) == [("b", 3)]


def test_reloading_files_rewrites_only_when_rows_differ(table, routes):
    put_rows(table, [("a", 1), ("a", 1), ("b", None)])
    put_rows(table, [("b", None), ("c", 3)])
    assert tuples(table.read()) == [("a", 1), ("a", 1), ("b", None), ("c", 3)]
    assert Path(table.location).name == "version=1"

    put_rows(table, [("a", 1)], files=["a", "c"])
    assert tuples(table.read()) == [("a", 1), ("b", None)]


def test_completed_loads_are_not_scanned(table):
    put_rows(table, [("a", 1)], load="first")
    for file in Path(table.location).rglob("*.parquet"):
        # Corrupt the file so that any attempt to scan it fails.
        file.write_bytes(b"no longer Parquet")
    put_rows(table, [("b", 2)], load="second", progress=LoadProgress({"first"}))
    assert table.loads() == {"first", "second"}


def test_first_write_copies_inherited_rows(spark, tmp_path):
    inherited_df = create_df(spark, "source STRING", [("old",)])
    table = FolderTable(spark, str(tmp_path / "table"), SCHEMA, inherited_df)
    assert tuples(table.read()) == [("old", None)]
    table.append(create_df(spark, SCHEMA, [("new", 1)]))
    assert (
        tuples(table.read())
        == tuples(FolderTable(spark, table.path, SCHEMA).read())
        == [("new", 1), ("old", None)]
    )


def test_replacing_a_file_writes_only_its_partition(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "a [table]"), SCHEMA, file_key="source")
    rows = {
        f"2024-0{month}-01_{network}": 0 for month in (4, 5) for network in range(40)
    }
    with settings(spark, {"spark.ratebook.tableBuckets": "4"}):
        put_rows(table, rows.items(), load="first load")
        for value in (1, 2):
            files_before = set(table.read().inputFiles())
            put_rows(table, [("2024-05-01_7", value)])
            files_after = set(table.read().inputFiles())
            assert len({Path(file).parent for file in files_before - files_after}) == 1
            assert len({Path(file).parent for file in files_before & files_after}) == 7
            assert tuples(table.read()) == tuples(
                (rows | {"2024-05-01_7": value}).items()
            )


def test_only_leftover_partitions_are_scanned_after_migration(spark, tmp_path):
    inherited_df = create_df(spark, SCHEMA, [("done", 1), ("half", 1), ("absent", 1)])
    table = FolderTable(spark, str(tmp_path), SCHEMA, inherited_df, file_key="source")
    put_rows(
        table,
        [("half", 2)],
        load="resume",
        progress=LoadProgress((), create_df(spark, "source STRING", [("done",)])),
    )
    completed_files = {
        file: file.read_bytes()
        for file in tmp_path.rglob("leftover=false/**/*.parquet")
    }
    for file in completed_files:
        # Corrupt the file so that any attempt to scan it fails.
        file.write_bytes(b"no longer Parquet")
    put_rows(table, [("absent", 3)], progress=LoadProgress({"resume"}))
    for file, content in completed_files.items():
        file.write_bytes(content)
    assert completed_files and tuples(table.read()) == [
        ("absent", 3),
        ("done", 1),
        ("half", 2),
    ]


@pytest.mark.parametrize("partition_by", [[], ["source"]], ids=["plain", "partitioned"])
def test_catalog_table_recovers_from_interrupted_file_replacement(
    spark, tmp_path, partition_by
):
    table = CatalogTable(
        spark,
        f"default.replaced_{len(partition_by)}",
        SCHEMA,
        str(tmp_path),
        "parquet",
        partition_by,
    )
    assert table.read().isEmpty()
    put_rows(table, [("a", 1)])
    put_rows(table, [("a", 1), ("b", 2)])
    unchanged_files = {file for file in table.read().inputFiles() if "source=b" in file}
    with patch.object(
        DataFrameWriter, "insertInto", side_effect=Stopped
    ), pytest.raises(Stopped):
        put_rows(table, [("a", 5)])
    if not partition_by:
        spark.sql(f"TRUNCATE TABLE {table.name}")
    with pytest.raises(RuntimeError, match="stopped"):
        table.read()

    put_rows(table, [("a", 5)])
    assert tuples(table.read()) == [("a", 5), ("b", 2)] and unchanged_files <= set(
        table.read().inputFiles()
    )
    put_rows(table, [], files=["a"])
    assert tuples(table.read()) == [("b", 2)]


def test_keyed_table_upsert_keeps_latest_row_across_replays_and_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["source"], max_loads=2)
    batches = [[("a", 1), ("b", 1)], [("a", None)], [("c", 3)], [("b", 4)]]
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(create_df(spark, SCHEMA, batches[batch_id]), batch_id)
    assert tuples(table.read()) == [("a", None), ("b", 4), ("c", 3)]
    assert (tmp_path / "table" / "version=2").exists()
