"""Test that each stream matches its batch result despite out-of-order micro-batches and a mid-run restart."""

from __future__ import annotations

import os
import time
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratebook.functions.names import IN_NETWORK
from ratebook.plans.loads import ingest_new_files
from ratebook.queries import sql_fragments as sql
from ratebook.queries import streams
from ratebook.queries.dataset import (
    INSURER,
    TABLE_SCHEMAS,
    stringify_array_columns,
    create_warehouse,
)
from ratebook.sources.tables import FolderTable
from ratebook.streaming import loads, monitors
from ratebook.streaming.runs import stream_landing, stream_table, watch_landing
from tests.brute_force import Expected
from tests.samples import make_simple_in_network_document, write_files
from tests.support import (
    Stopped,
    create_arrow_table,
    assert_same_rows,
    run_sql,
    settings,
    stored,
    tuples,
)


@pytest.fixture
def run_with_a_stop(spark, odd_dir):
    """Run a stream in two micro-batches, failing right after the first write so the restart replays the first batch."""

    def run(table: str, start_stream) -> None:
        def run_until_termination():
            query = start_stream(
                stream_table(
                    spark,
                    f"{odd_dir}/{table}.parquet",
                    TABLE_SCHEMAS[table],
                    files_per_batch=1,
                )
            )
            query.awaitTermination()
            return query

        original_write = FolderTable._write

        def write_then_fail(*args) -> None:
            original_write(*args)
            raise Stopped

        expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
        with patch.object(FolderTable, "_write", write_then_fail), expect_failure:
            run_until_termination()
        assert [
            progress.batchId for progress in run_until_termination().recentProgress
        ] == [0, 1]

    return run


def test_toc_stream_matches_batch(odd_dir, warehouse, run_with_a_stop):
    run_with_a_stop(
        "toc_documents", lambda documents_df: loads.stream_toc(documents_df, warehouse)
    )
    assert_same_rows(
        warehouse.toc.read(), run_sql(odd_dir, streams.STREAM_TOC_INGEST_SQL)
    )
    rejects = run_sql(
        odd_dir,
        f"SELECT url AS file_name FROM toc_documents ANTI JOIN ({sql.VALID_TOCS}) USING (url)",
    )
    assert_same_rows(warehouse.rejects.read().select("file_name"), rejects)


def test_in_network_stream_matches_batch(odd_dir, warehouse, run_with_a_stop):
    run_with_a_stop(
        "in_network_documents",
        lambda files_df: loads.stream_in_network(files_df, warehouse),
    )
    assert_same_rows(warehouse.rates.read(), run_sql(odd_dir, sql.RATE_ROWS))
    assert_same_rows(
        stringify_array_columns(warehouse.providers.read()),
        run_sql(odd_dir, sql.PROVIDER_ROWS),
    )
    file_names = [
        (file["file_name"],) for file in stored(odd_dir, "in_network_documents")
    ]
    assert_same_rows(warehouse.ledger.read().select("fn"), file_names)


def test_allowed_amounts_stream_matches_batch(spark, odd_dir, run_with_a_stop):
    warehouse = create_warehouse(spark, odd_dir, "stored_toc")
    run_with_a_stop(
        "landing_files",
        lambda files_df: loads.stream_allowed_amounts(files_df, warehouse, INSURER),
    )
    expected = Expected(odd_dir)
    assert_same_rows(
        stringify_array_columns(warehouse.amounts.read()),
        expected.ingest_allowed_amounts(),
    )
    failed_df = warehouse.ledger.read().filter("status = 'failed'")
    assert tuples(failed_df.select("file_name", "error")) == tuples(
        expected.bad_files()
    )


def test_landing_stream_reads_by_path_and_shares_ledger_with_batch_load(
    spark, warehouse
):
    def stream_and_get_rates(files: dict) -> list[float]:
        write_files(warehouse.landing_folder, files)
        # This limit fails the query if Spark's binaryFile source reads any file content.
        with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
            loads.stream_in_network(
                stream_landing(warehouse, IN_NETWORK), warehouse
            ).awaitTermination()
        return [
            rate for (rate,) in tuples(warehouse.rates.read().select("negotiated_rate"))
        ]

    initial_files = {
        "a %2B&+_in-network-rates.json.gz": make_simple_in_network_document(1),
        "a_allowed-amounts.json.gz": {},
    }
    assert stream_and_get_rates(initial_files) == [1.0]
    write_files(
        warehouse.landing_folder,
        {"b_in-network-rates.json.gz": make_simple_in_network_document(2)},
    )
    assert ingest_new_files(warehouse, INSURER).count() == 2
    assert stream_and_get_rates(
        {"c_in-network-rates.json.gz": make_simple_in_network_document(3)}
    ) == [1.0, 2.0, 3.0]


def backdate(path: object, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


def test_landing_stream_includes_old_empty_underscore_prefixed_and_repaired_files(
    warehouse,
):
    def stream_and_get_statuses() -> list[tuple]:
        loads.stream_in_network(stream_landing(warehouse), warehouse).awaitTermination()
        monitors.stream_arrivals(
            stream_landing(warehouse), warehouse
        ).awaitTermination()
        return tuples(warehouse.ledger.read().select("fn", "status"))

    write_files(warehouse.landing_folder, {"repaired.gz": b"<html>"})
    assert stream_and_get_statuses() == [("repaired", "failed")]
    valid_files = dict.fromkeys(
        ["old.gz", "_low.gz", "repaired.gz"], make_simple_in_network_document(1)
    )
    backdate(
        f"{write_files(warehouse.landing_folder, valid_files | {'empty.gz': b''})}/old.gz",
        days=40,
    )
    completed = [(name.removesuffix(".gz"), "completed") for name in valid_files]
    assert stream_and_get_statuses() == sorted(
        [("repaired", "failed"), ("empty", "failed"), *completed]
    )
    assert tuples(
        monitors.hourly_arrivals(warehouse).read().groupBy().sum("files", "empty_files")
    ) == [(5, 1)]


def test_table_stream_includes_late_arriving_parquet_file(spark, warehouse, tmp_path):
    (folder := tmp_path / "log").mkdir()
    for days in (0, 40):
        pq.write_table(
            create_arrow_table(
                TABLE_SCHEMAS["landing_files"], [{"file_name": str(days)}]
            ),
            folder / f"{days}.parquet",
        )
        backdate(folder / f"{days}.parquet", days)
        monitors.stream_arrivals(
            stream_table(spark, str(folder), TABLE_SCHEMAS["landing_files"]), warehouse
        ).awaitTermination()
    assert tuples(monitors.hourly_arrivals(warehouse).read().select("files")) == [(2,)]


def test_watch_landing_feeds_previously_defined_stream(warehouse):
    landing_df = stream_landing(warehouse)
    write_files(warehouse.landing_folder, {"late.gz": b""})
    watch_query = watch_landing(warehouse, every="1 hour")
    while not watch_query.lastProgress and not watch_query.awaitTermination(1):
        pass
    watch_query.stop()
    monitors.stream_arrivals(landing_df, warehouse).awaitTermination()
    assert tuples(monitors.hourly_arrivals(warehouse).read().select("empty_files")) == [
        (1,)
    ]


@pytest.mark.parametrize(
    "table, start, result, statement",
    [
        (
            "stored_toc",
            monitors.stream_download_queue,
            monitors.download_queue,
            streams.STREAM_DOWNLOAD_QUEUE_SQL,
        ),
        (
            "ingest_ledger",
            monitors.stream_file_states,
            monitors.file_states,
            streams.STREAM_LEDGER_STATE_SQL,
        ),
        (
            "landing_files",
            monitors.stream_arrivals,
            monitors.hourly_arrivals,
            streams.STREAM_LANDING_ARRIVALS_SQL,
        ),
    ],
    ids=["download_queue", "file_states", "hourly_arrivals"],
)
def test_monitor_streams_match_batch(
    spark, odd_dir, run_with_a_stop, table, start, result, statement
):
    warehouse = create_warehouse(spark, odd_dir, "ingest_ledger")
    run_with_a_stop(table, lambda df: start(df, warehouse))
    assert_same_rows(result(warehouse).read(), run_sql(odd_dir, statement))
