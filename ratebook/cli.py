"""Command-line interface for running warehouse jobs and named queries."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators.manifests import read_latest_manifests
from ratebook.operators.selection import DirectStorage
from ratebook.plans import downloads, folders, loads
from ratebook.plans.refresh import monthly_refresh
from ratebook.plans.toc import load_toc
from ratebook.plans.warehouse import Layout, Warehouse
from ratebook.quality.tables import reconcile_file_loads
from ratebook.queries.registry import get_all_queries
from ratebook.session import build_session, build_local_session
from ratebook.sources.files import union_batches
from ratebook.sources.hosts import RetryPolicy, WebHost

# A job returns one row per file, with its ``status``.
Job = Callable[[Warehouse, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "query" and options.employer is not None:
        if (
            "employer"
            not in inspect.signature(get_all_queries()[options.name]).parameters
        ):
            parser.error(f"{options.name} takes no --employer")
    if options.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:42}{query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratebook").setLevel(logging.INFO)
    spark = build_local_session() if options.local else build_session()
    if options.command == "query":
        _run_query(spark, options)
    else:
        layout = Layout(
            **{
                field.name: getattr(options, field.name)
                for field in dataclasses.fields(Layout)
            }
        )
        results = options.job(Warehouse(spark, options.warehouse, layout), options)
        results.groupBy("status").count().orderBy("status").show(truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query_kwargs = {} if options.employer is None else {"employer": options.employer}
    result = get_all_queries()[options.name](spark, options.data_dir, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run the full monthly refresh: tables of contents, downloads and loads."""
    host = _build_web_host(options)
    return monthly_refresh(
        _read_manifests(warehouse, options),
        host,
        host,
        warehouse,
        options.insurer,
        options.storage_url,
    )


def _load_toc(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load the tables of contents that the latest manifest lists."""
    return load_toc(
        _read_manifests(warehouse, options), _build_web_host(options), warehouse
    ).outcomes


def _download(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Download the listed price files that are not downloaded yet."""
    jobs = downloads.download_in_network_files, downloads.download_allowed_amount_files
    return union_batches(
        *(job(warehouse, _build_web_host(options), options.storage_url) for job in jobs)
    )


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load all landed price files that are not loaded yet."""
    return loads.ingest_new_files(warehouse, options.insurer)


def _ingest_employer(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load only one employer's landed in-network files."""
    return loads.ingest_employer_rates(options.employer, warehouse)


def _ingest_unzipped(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Load the in-network files of the unzipped folder."""
    return loads.ingest_in_network(warehouse.unzipped_files(), warehouse)


def _unzip(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Decompress one employer's landed in-network files."""
    return folders.unzip_employer_files(options.employer, warehouse)


def _archive(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Copy the readable allowed-amount files to the archive."""
    return folders.archive_allowed_amount_files(warehouse)


def _status(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Count the known files by processing status."""
    return reconcile_file_loads(warehouse).withColumnRenamed("finding", "status")


def _read_manifests(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    try:
        return read_latest_manifests(warehouse.spark, options.manifests)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from None


def _build_web_host(options: argparse.Namespace) -> WebHost:
    return WebHost(
        RetryPolicy(attempts=options.attempts),
        options.connections,
        schemes=tuple(options.schemes.split(",")),
    )


def _parse_storage_url(url: str) -> DirectStorage:
    base_url, _, query = url.partition("?")
    return DirectStorage(base_url, query)


_OPTIONS = {
    "warehouse": {
        "required": True,
        "help": "root folder of the insurer's tables and files",
    },
    "manifests": {
        "required": True,
        "help": "folder of text files that list table-of-contents URLs",
    },
    "insurer": {
        "required": True,
        "help": "name stored as the parent of every allowed amount",
    },
    "employer": {"required": True, "help": "text that the employer's name contains"},
    "storage-url": {
        "type": _parse_storage_url,
        "help": "the insurer's file storage, with its access query if it needs one",
    },
    "attempts": {
        "type": int,
        "default": RetryPolicy.attempts,
        "help": "most requests per file (default: %(default)s)",
    },
    "connections": {
        "type": int,
        "default": WebHost.connections,
        "help": "requests at a time (default: %(default)s)",
    },
    "schemes": {
        "default": ",".join(WebHost.schemes),
        "help": "URL schemes to fetch (default: %(default)s)",
    },
}
_WEB_OPTIONS = "attempts", "connections", "schemes"
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {
    "refresh": (_refresh, ["manifests", "insurer", "storage-url", *_WEB_OPTIONS]),
    "load-toc": (_load_toc, ["manifests", *_WEB_OPTIONS]),
    "download": (_download, ["storage-url", *_WEB_OPTIONS]),
    "ingest": (_ingest, ["insurer"]),
    "ingest-employer": (_ingest_employer, ["employer"]),
    "ingest-unzipped": (_ingest_unzipped, []),
    "unzip": (_unzip, ["employer"]),
    "archive": (_archive, []),
    "status": (_status, []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratebook",
        description="Load, check and analyze health insurers' price-transparency files.",
    )
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine instead of through spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, job_options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        for option in ["warehouse", *job_options]:
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
        layout_group = job_parser.add_argument_group(
            "layout", Layout.__doc__.replace("``", "")
        )
        for field in dataclasses.fields(Layout):
            flag = f"--{field.name.replace('_', '-')}"
            layout_group.add_argument(
                flag, default=field.default, metavar="NAME", help="default: %(default)s"
            )

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a dataset or a warehouse."
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query_parser.add_argument("data_dir", metavar="DATA_DIR")
    query_parser.add_argument(
        "--employer",
        help="for the queries about one employer: text that its name contains",
    )
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    return parser
