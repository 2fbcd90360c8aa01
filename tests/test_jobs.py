"""Tests for the jobs against a synthetic insurer's folders: outputs, crash recovery and idempotency."""

from __future__ import annotations

import gzip
import hashlib
import json
from datetime import date
from pathlib import Path

import pytest

from ratebook import cli, schemas
from ratebook.functions.names import ALLOWED_AMOUNTS, IN_NETWORK
from ratebook.operators.manifests import read_latest_manifests
from ratebook.operators.selection import DirectStorage
from ratebook.plans import folders, loads, maintenance, price_tables, toc
from ratebook.plans.refresh import monthly_refresh
from ratebook.plans.remote_providers import resolve_remote_provider_references
from ratebook.plans.retention import retire_old_loads
from ratebook.plans.warehouse import Inherited, Layout, Warehouse
from ratebook.quality.documents import check_landing_integrity
from ratebook.queries.loads import reload_catalog_toc
from ratebook.sources.hosts import RetryPolicy, WebHost
from tests import samples
from tests.samples import (
    make_allowed_amounts_document,
    location,
    gzip_document,
    make_simple_in_network_document,
    write_files,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    create_df,
    settings,
    stopping_before_write,
    tuples,
)

RATES_A, RATES_B, BROKEN, DEAD = (
    f"2024-05-01_{name}_in-network-rates.json.gz"
    for name in ("A", "B", "BROKEN", "DEAD")
)
AMOUNTS = "2024-05-01_CAFÉ_allowed-amounts.json.gz"
LOCAL_AMOUNTS = "2024-05-01_CAF_allowed-amounts.json.gz"

REFRESH_REPORT = [
    (IN_NETWORK, RATES_A, "loaded", 3, 2, 1),
    (IN_NETWORK, RATES_B, "loaded", 1, 1, 1),
    (IN_NETWORK, BROKEN, "damaged", 2, 0, 0),
    (IN_NETWORK, DEAD, "failed", 2, 0, 0),
    (ALLOWED_AMOUNTS, LOCAL_AMOUNTS, "loaded", 2, 2, 0),
]


@pytest.fixture
def insurer(tmp_path) -> Path:
    """Create a site with two valid TOC files, the storage they reference, and a manifest."""
    root = tmp_path / "insurer"
    price_files = {
        RATES_A: make_simple_in_network_document(1, 2),
        RATES_B: make_simple_in_network_document(3),
        BROKEN: b"<html>",
    }
    write_files(
        root / "storage" / "2024-05-01",
        price_files | {AMOUNTS: make_allowed_amounts_document(4, 5)},
    )
    documents = {
        "2024-05-01_ACME_index.json": samples.make_toc_document(
            ["1", "2"], map(location, [RATES_A, BROKEN, DEAD]), location(AMOUNTS)
        ),
        "2024-05-01_ZETA_index.json.gz": samples.make_toc_document(
            ["3"], map(location, [RATES_A, RATES_B])
        ),
        "2024-05-01_CUT_index.json": "{",
    }
    site = write_files(root / "site", documents)
    write_files(
        root / "manifests",
        {
            "urls_2024-05-01.txt": "\n".join(
                f"file://{site}/{name}" for name in [*documents, "gone"]
            )
        },
    )
    return root


def run_monthly_refresh(insurer: Path, warehouse: Warehouse):
    host = WebHost(RetryPolicy(attempts=1), schemes=("file",))
    manifest_lines = read_latest_manifests(warehouse.spark, str(insurer / "manifests"))
    return monthly_refresh(
        manifest_lines,
        host,
        host,
        warehouse,
        "Example",
        DirectStorage((insurer / "storage").as_uri()),
    )


def assert_fully_loaded(warehouse: Warehouse) -> None:
    assert warehouse.toc.read().count() == 10
    assert tuples(warehouse.rates.read().select("negotiated_rate")) == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]
    assert (
        tuples(warehouse.providers.read().select("npi_lst")) == [(["1234567893"],)] * 2
    )
    amounts = warehouse.amounts.read().select(
        "parent", "employer", "plan_id", "npi_lst", "allowed_amount"
    )
    assert tuples(amounts) == [
        ("Example", "ACME", "2", ["1234567893"], amount) for amount in (4.0, 5.0)
    ]
    ledger = warehouse.ledger.read()
    assert ledger.filter("status = 'completed'").count() == 3
    assert ledger.select("entry_id").distinct().count() == ledger.count()


def read_folder_contents(folder: str) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in Path(folder).iterdir()}


def test_refresh_recovers_from_crash_before_each_write(insurer, warehouse):
    ledger = warehouse.ledger
    tables = [warehouse.toc, warehouse.downloads, warehouse.providers, warehouse.rates]
    crash_points = [
        *((table, 0) for table in tables),
        (ledger, 1),
        (warehouse.amounts, 0),
        (ledger, 2),
    ]
    for table, prior_writes in crash_points:
        with stopping_before_write(table.path, prior_writes), pytest.raises(Stopped):
            run_monthly_refresh(insurer, warehouse)

    assert_same_rows(run_monthly_refresh(insurer, warehouse), REFRESH_REPORT)
    assert_fully_loaded(warehouse)
    assert Path(warehouse.rates.location).name == "version=1"
    assert {
        reason for (reason,) in tuples(warehouse.rejects.read().select("reason"))
    } == {"missing", "bad_document"}


def test_refresh_into_catalog_tables_can_be_rerun(spark, insurer, tmp_path):
    spark.sql("CREATE SCHEMA prices")
    layout = Layout(
        catalog_schema="prices",
        rates="negotiated",
        landing_folder=str(tmp_path / "downloads"),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), layout)
    for plan_id in ("3", "4"):
        republished_toc = samples.make_toc_document(
            [plan_id], map(location, [RATES_A, RATES_B])
        )
        write_files(
            insurer / "site", {"2024-05-01_ZETA_index.json.gz": republished_toc}
        )
        assert_same_rows(run_monthly_refresh(insurer, warehouse), REFRESH_REPORT)
        assert (
            tuples(
                spark.table("prices.toc").filter("employer = 'ZETA'").select("plan_id")
            )
            == [(plan_id,)] * 2
        )
    assert_fully_loaded(warehouse)
    assert spark.table("prices.negotiated").count() == 3
    assert set(read_folder_contents(layout.landing_folder)) == {
        RATES_A,
        RATES_B,
        BROKEN,
        LOCAL_AMOUNTS,
    }


def test_catalog_reload_leaves_default_schema_unchanged(spark, odd_dir):
    tables_before = spark.catalog.listTables("default")
    assert not reload_catalog_toc(spark, odd_dir).isEmpty()
    assert spark.catalog.listTables("default") == tables_before


def test_individual_cli_commands_match_full_refresh(insurer, warehouse, capsys):
    def run_command(command: str, *options: str) -> dict[str, int]:
        cli.main([command, "--warehouse", warehouse.root, *options])
        output_rows = [
            line.replace("|", " ").split()
            for line in capsys.readouterr().out.splitlines()
            if "|" in line
        ]
        return {status: int(count) for status, count in output_rows[1:]}

    web_options = "--schemes", "file", "--attempts", "1"
    download_args = (
        "download",
        "--storage-url",
        (insurer / "storage").as_uri(),
        *web_options,
    )
    manifest_dir = str(insurer / "manifests")
    assert run_command("load-toc", "--manifests", manifest_dir, *web_options) == {
        "ok": 2,
        "bad_document": 1,
        "missing": 1,
    }
    assert run_command(*download_args) == {"downloaded": 4, "failed": 1}
    assert run_command(*download_args) == {"failed": 1}
    assert run_command("ingest-employer", "--employer", "CM") == {
        "ok": 1,
        "bad_gzip": 1,
    }
    assert run_command("ingest", "--insurer", "Example") == {"ok": 2, "bad_gzip": 1}
    assert_fully_loaded(warehouse)
    assert ("ingest_employer_rates", DEAD, "missing") in tuples(
        warehouse.rejects.read().drop("reported_at")
    )

    for _ in range(2):
        assert run_command("unzip", "--employer", "ACME") == {
            "unzipped": 1,
            "bad_gzip": 1,
            "missing": 1,
        }
    landed_files = read_folder_contents(warehouse.landing_folder)
    assert read_folder_contents(warehouse.unzipped_folder) == {
        RATES_A.removesuffix(".gz"): gzip.decompress(landed_files[RATES_A])
    }
    assert run_command("ingest-unzipped") == {}
    table_overrides = (
        "--ledger",
        "other_ledger",
        "--rates",
        "other_rates",
        "--providers",
        "other_providers",
    )
    assert run_command("ingest-unzipped", *table_overrides) == {"ok": 1}
    assert run_command("archive") == {"archived": 1}
    assert run_command("status") == {"loaded": 3, "waiting": 1, "not_downloaded": 1}

    cli.main(["query", "employer_npi_prices", warehouse.root, "--employer", "ZETA"])
    assert "|1234567893|CPT|00100|1.0|3.0|2|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_cli_lists_and_runs_named_query(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "landing_inventory" in capsys.readouterr().out
    cli.main(
        ["query", "landing_inventory", odd_dir, "--output", str(tmp_path / "result")]
    )
    assert "total_bytes" in spark.read.parquet(str(tmp_path / "result")).columns


def test_corrupt_file_is_retried_after_repair(warehouse):
    write_files(
        warehouse.landing_folder,
        {
            RATES_A: make_simple_in_network_document(1),
            BROKEN: gzip_document(make_simple_in_network_document(2))[:-9],
        },
    )
    loads.ingest_new_files(warehouse, "Example")
    check_landing_integrity(warehouse)
    assert tuples(warehouse.published("files_to_fetch_again")) == [(BROKEN, "corrupt")]

    write_files(warehouse.landing_folder, {BROKEN: make_simple_in_network_document(2)})
    assert tuples(loads.ingest_new_files(warehouse, "Example")) == [
        (BROKEN, "ok", 1, 1)
    ]
    history = (
        warehouse.ledger.read().filter(f"file_name = '{BROKEN}'").orderBy("entry_id")
    )
    assert [(entry.status, entry.error) for entry in history.collect()] == [
        ("failed", "bad_gzip"),
        ("completed", None),
    ]


def test_large_backlog_is_committed_in_batches(spark, tmp_path):
    files = {
        f"{i}_in-network-rates.json.gz": gzip_document(
            make_simple_in_network_document(i)
        )
        for i in range(12)
    }
    stale_providers = create_df(
        spark,
        schemas.PROVIDERS,
        [{"source": name.removesuffix(".gz")} for name in files],
    )
    warehouse = Warehouse(
        spark, str(tmp_path), inherited=Inherited(providers=stale_providers)
    )
    write_files(warehouse.landing_folder, files)
    half_backlog_conf = {
        "spark.ratebook.loadBytes": str(sum(map(len, files.values())) // 2 + 1)
    }
    with settings(spark, half_backlog_conf), stopping_before_write(
        warehouse.rates.path, 1
    ), pytest.raises(Stopped):
        loads.ingest_in_network(warehouse.landed_files(), warehouse)

    assert (
        0
        < loads.ingest_in_network(warehouse.landed_files(), warehouse).count()
        < len(files)
    )
    assert_same_rows(
        warehouse.rates.read().select("negotiated_rate"),
        [(float(i),) for i in range(12)],
    )
    assert tuples(warehouse.providers.read().select("tin_value")) == [
        ("012345678",)
    ] * len(files)
    assert Path(warehouse.providers.location).name == "version=1"


def test_full_load_after_provider_load_adds_only_rates(warehouse):
    write_files(
        warehouse.landing_folder,
        {RATES_A: make_simple_in_network_document(1, 2), BROKEN: b""},
    )
    for job in (
        loads.ingest_provider_references,
        loads.ingest_provider_references,
        loads.ingest_in_network,
    ):
        job(warehouse.landed_files(IN_NETWORK), warehouse)
        assert warehouse.providers.read().count() == 1
    assert warehouse.rates.read().count() == 2
    assert tuples(
        warehouse.rejects.read().select("file_name", "reason").distinct()
    ) == [(BROKEN, "bad_gzip")]


def test_resuming_inherited_load_replaces_or_deletes_uncommitted_rows(spark, tmp_path):
    inherited_rows = [
        {"source": f"{name}.json", "negotiated_rate": 9.0}
        for name in ("done", "done", "half", "bad", "absent")
    ]
    inherited = Inherited(
        rates=create_df(spark, schemas.RATES, inherited_rows),
        providers=create_df(spark, schemas.PROVIDERS, inherited_rows),
        ledger=create_df(
            spark,
            schemas.LEDGER_ENTRIES,
            [
                (7, "done.json", IN_NETWORK, "completed"),
                (8, "half.json", IN_NETWORK, "started"),
            ],
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path), inherited=inherited)
    write_files(
        warehouse.unzipped_folder,
        {
            "done.json": make_simple_in_network_document(1),
            "half.json": make_simple_in_network_document(2),
            "bad.json": "{",
        },
    )

    def resume_load() -> list[tuple]:
        loads.ingest_in_network(warehouse.unzipped_files(), warehouse)
        return tuples(warehouse.rates.read().select("source", "negotiated_rate"))

    for table in (warehouse.rates, warehouse.ledger):
        with stopping_before_write(table.path), pytest.raises(Stopped):
            resume_load()
    committed_rows = [("done.json", 9.0), ("done.json", 9.0), ("half.json", 2.0)]
    assert resume_load() == resume_load() == [("absent.json", 9.0), *committed_rows]
    assert warehouse.providers.read().count() == 4

    write_files(
        warehouse.unzipped_folder, {"absent.json": make_simple_in_network_document(3)}
    )
    assert resume_load() == [("absent.json", 3.0), *committed_rows]
    assert warehouse.ledger.read().filter("entry_id <= 8").count() == 2


def test_republished_toc_replaces_rows_atomically(spark, warehouse):
    def merge_toc(**bodies: dict | None) -> list[tuple]:
        manifest_lines = create_df(
            spark, "manifest_path STRING, line STRING", [("m", url) for url in bodies]
        )
        site = create_df(
            spark,
            "url STRING, body STRING",
            [(url, json.dumps(body)) for url, body in bodies.items()],
        )
        return tuples(
            toc.merge_republished_toc(manifest_lines, site, warehouse).select(
                "filename", "plan_id", "origin"
            )
        )

    original_toc = samples.make_toc_document(["1"], ["n"])
    updated_toc = samples.make_toc_document(["2"], ["n"])
    merge_toc(changed=original_toc, emptied=original_toc, damaged=original_toc)
    updates = {
        "changed": updated_toc,
        "emptied": {},
        "damaged": None,
        "new": updated_toc,
    }
    with stopping_before_write(warehouse.toc.path), pytest.raises(Stopped):
        merge_toc(**updates)
    assert warehouse.toc.read().filter("plan_id = '1'").count() == 3

    assert merge_toc(**updates) == [
        ("changed", "2", "replaced"),
        ("damaged", "1", "stored"),
        ("new", "2", "inserted"),
    ]
    assert merge_toc(**updates) == [
        ("changed", "2", "replaced"),
        ("damaged", "1", "stored"),
        ("new", "2", "replaced"),
    ]


def test_archive_copies_valid_files_once_and_preserves_landing_folder(warehouse):
    valid_files = {
        "_A_allowed-amounts.json.gz": gzip_document(make_allowed_amounts_document(1)),
        "B_allowed-amounts.json.gz": gzip_document({}),
    }
    landed_files = valid_files | {
        "C_allowed-amounts.json.gz": gzip_document(make_allowed_amounts_document("1")),
        RATES_A: gzip_document({}),
    }
    write_files(warehouse.landing_folder, landed_files)

    folders.archive_allowed_amount_files(warehouse)
    mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(warehouse.archive_folder).iterdir()
    }
    assert tuples(warehouse.rejects.read().select("file_name")) == [
        ("C_allowed-amounts.json.gz",)
    ]
    report = folders.archive_allowed_amount_files(warehouse)

    assert_same_rows(
        report.drop("fn"), [("archived", 1), ("archived", 0), ("bad_document", None)]
    )
    assert (
        read_folder_contents(warehouse.archive_folder) == valid_files
        and read_folder_contents(warehouse.landing_folder) == landed_files
    )
    assert mtimes == {file: file.stat().st_mtime_ns for file in mtimes}


def test_unzip_and_archive_write_latest_content_and_retain_superseded_version(
    spark, warehouse
):
    warehouse.toc.append(
        create_df(
            spark, schemas.TOC, [{"employer": "ACME", "location": location(RATES_A)}]
        )
    )
    for price in (1, 2):
        landed_files = {
            RATES_A: gzip_document(make_simple_in_network_document(price)),
            LOCAL_AMOUNTS: gzip_document(make_allowed_amounts_document(price)),
        }
        write_files(warehouse.landing_folder, landed_files)
        reported_sha256 = folders.unzip_employer_files("ACME", warehouse).first().sha256
        folders.archive_allowed_amount_files(warehouse)
        unzipped = Path(
            warehouse.unzipped_folder, RATES_A.removesuffix(".gz")
        ).read_bytes()
        assert (
            unzipped == gzip.decompress(landed_files[RATES_A])
            and reported_sha256 == hashlib.sha256(unzipped).hexdigest()
        )
        assert (
            Path(warehouse.archive_folder, LOCAL_AMOUNTS).read_bytes()
            == landed_files[LOCAL_AMOUNTS]
        )
    (superseded_file,) = Path(warehouse.archive_folder).glob("superseded/*/*")
    assert superseded_file.read_bytes() == gzip_document(
        make_allowed_amounts_document(1)
    )


def test_remote_provider_groups_are_fetched_and_unresolved_files_are_retried(
    warehouse, tmp_path
):
    def make_remote_reference_document(name: str) -> dict:
        references = [{"provider_group_id": 1, "location": (tmp_path / name).as_uri()}]
        return {**make_simple_in_network_document(1), "provider_references": references}

    write_files(
        warehouse.unzipped_folder,
        {
            "a.json": make_remote_reference_document("first"),
            "b.json": make_remote_reference_document("second"),
        },
    )
    host = WebHost(RetryPolicy(attempts=1), schemes=("file",))
    for name in ("first", "second"):
        write_files(
            tmp_path, {name: {"provider_groups": [samples.make_provider_group(name)]}}
        )
        loaded = resolve_remote_provider_references(
            warehouse.unzipped_files(), host, warehouse
        )
        assert tuples(loaded.select("tin_value", "rate_rows")) == [(name, 1)]
    assert warehouse.providers.read().count() == warehouse.rates.read().count() == 2
    assert tuples(warehouse.rejects.read().select("reason")) == [
        ("missing",),
        ("unsupported",),
    ]


def test_retention_recovers_from_crash_between_archive_and_delete(spark, warehouse):
    old_source = "2024-02-01_N"
    latest_source = "2024-03-01_N"
    warehouse.rates.append(
        create_df(
            spark,
            schemas.RATES,
            [{"source": source} for source in (old_source, old_source, latest_source)],
        )
    )
    with stopping_before_write(warehouse.rates.path), pytest.raises(Stopped):
        retire_old_loads(warehouse, date(2024, 4, 1))
    for _ in range(2):
        report = retire_old_loads(warehouse, date(2024, 4, 1))
        assert tuples(report) == [
            ("rates", old_source, "retired", 0, 2),
            ("rates", latest_source, "latest", 1, 0),
        ]


def test_backfill_updates_only_rows_missing_plan_metadata(spark, tmp_path):
    toc_row = {
        "filename": "f",
        "description": "allowed amount file",
        "location": "h/a.gz",
        "plan_id": "7",
        "employer": "E",
    }
    amounts = [
        {"fn": "a"},
        {"fn": "a"},
        {"fn": "a", "entity_type": ""},
        {"fn": "unlisted"},
    ]
    inherited = Inherited(
        toc=create_df(spark, schemas.TOC, [toc_row]),
        amounts=create_df(spark, schemas.AMOUNTS, amounts),
    )
    warehouse = Warehouse(spark, str(tmp_path), inherited=inherited)
    for num_files_missing_metadata in (2, 1):
        assert (
            maintenance.backfill_plan_metadata(warehouse).count()
            == num_files_missing_metadata
        )
        assert_same_rows(
            warehouse.amounts.read().select("fn", "plan_id", "employer"),
            [
                ("a", "7", "E"),
                ("a", "7", "E"),
                ("a", None, None),
                ("unlisted", None, None),
            ],
        )


def test_identifier_repair_is_idempotent_and_quarantines_unrepairable_rows(
    spark, odd_dir, tmp_path
):
    providers = spark.read.parquet(f"{odd_dir}/stored_providers.parquet")
    warehouse = Warehouse(
        spark, str(tmp_path), inherited=Inherited(providers=providers)
    )
    repaired = maintenance.repair_provider_identifiers(warehouse)
    assert_same_rows(
        maintenance.repair_identifiers(repaired).select(providers.columns),
        repaired.select(providers.columns),
    )
    quarantined = warehouse.published("quarantined_providers")
    assert not quarantined.isEmpty()
    assert_same_rows(quarantined, repaired.filter("tin_value IS NULL"))


def test_current_rates_upsert_is_idempotent_and_order_independent(spark, warehouse):
    rates_by_month = {
        2: {"kept": [10.0], "dropped": [5.0]},
        3: {"kept": [8.0]},
        4: {"kept": [13.0, 12.0], "new": [1.0]},
    }
    for month in (3, 4, 2, 3):
        source = f"2024-0{month}-01_N"
        rates = [
            {
                "source": source,
                "provider_reference": month,
                "billing_code_type": "CPT",
                "billing_code": code,
                "negotiated_rate": rate,
            }
            for code, negotiated_rates in rates_by_month[month].items()
            for rate in negotiated_rates
        ]
        providers = create_df(
            spark,
            schemas.PROVIDERS,
            [{"source": source, "provider_group_id": month, "tin_value": "T"}],
        )
        current_rates = price_tables.upsert_current_rates(
            create_df(spark, schemas.RATES, rates), providers, warehouse
        )

    february = date(2024, 2, 1)
    april = date(2024, 4, 1)
    assert_same_rows(
        current_rates.drop("network", "tin_value", "billing_code_type"),
        [
            ("kept", 12.0, april, february, True),
            ("dropped", 5.0, february, february, False),
            ("new", 1.0, april, april, True),
        ],
    )

    other_network_fields = {
        "source": "2024-04-01_OTHER",
        "provider_reference": 3,
        "provider_group_id": 3,
        "tin_value": "T",
    }
    other_network_dfs = (
        create_df(spark, schema, [rates[0] | other_network_fields])
        for schema in (schemas.RATES, schemas.PROVIDERS)
    )
    assert set(current_rates.inputFiles()) < set(
        price_tables.upsert_current_rates(*other_network_dfs, warehouse).inputFiles()
    )
