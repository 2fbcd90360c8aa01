"""Exactly-once ingestion of price files.

A load reads its files, writes their rows to the tables, and only then records the files in the ledger
under the same load name. After an interruption, the ledger therefore identifies the unfinished files, and
their rows can exist only in table loads missing from the ledger. A normal run never scans existing
rows; a restart scans only those uncommitted loads and any data another system left unfinished.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.elements import has_inline_rate
from ratebook.functions.fields import list_length
from ratebook.functions.names import ALLOWED_AMOUNTS, IN_NETWORK, file_kind
from ratebook.operators.allowed_amounts import (
    attach_plan_metadata,
    flatten_allowed_amounts,
)
from ratebook.operators.in_network import (
    flatten_in_network_rates,
    flatten_inline_rates,
    flatten_provider_references,
    split_records,
)
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.operators.ledger import (
    bad_files,
    get_completed_sources,
    build_ledger_entries,
    get_unfinished_files,
)
from ratebook.operators.selection import get_employer_files
from ratebook.operators.toc import get_latest_plan_per_file
from ratebook.plans.warehouse import Warehouse
from ratebook.session import LOAD_BYTES
from ratebook.sources.documents import (
    MISSING,
    UNSUPPORTED,
    read_allowed_amounts,
    read_in_network,
)
from ratebook.sources.files import union_batches, with_lineage
from ratebook.sources.pieces import is_covered_by_other_chunks
from ratebook.sources.tables import LoadProgress, Table, new_load_name, create_empty_df

log = logging.getLogger(__name__)

RECORD_TOO_LARGE = "record_too_large"


def ingest_in_network(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the in-network files that the ledger does not list as completed; return their outcomes.

    This also resumes a stopped load, even of another system: what is stored of an unfinished file is
    replaced, or removed if the file turns out to be unusable.
    """
    return load_in_network(
        get_unfinished_files(files, warehouse.ledger.read()), warehouse
    )


def ingest_allowed_amounts(
    files: DataFrame, warehouse: Warehouse, insurer: str
) -> DataFrame:
    """Load allowed-amount files with the same semantics as :func:`ingest_in_network`.

    A completed ledger entry marks a file as archived: it is neither loaded nor downloaded again.
    """
    pending = get_unfinished_files(files, warehouse.ledger.read())
    return load_allowed_amounts(pending, warehouse.toc.read(), warehouse, insurer)


def ingest_new_files(warehouse: Warehouse, insurer: str) -> DataFrame:
    """Load all unfinished landed price files of both kinds, and return each file's status and row counts."""
    landed = warehouse.landed_files()
    kind = file_kind(F.col("file_name"))
    results = union_batches(
        ingest_in_network(landed.filter(kind == IN_NETWORK), warehouse),
        ingest_allowed_amounts(
            landed.filter(kind == ALLOWED_AMOUNTS), warehouse, insurer
        ),
    )
    return results.drop("source")


def ingest_employer_rates(employer: str, warehouse: Warehouse) -> DataFrame:
    """Load only the landed in-network files that one employer's plans use; report those that have not landed."""
    employer_files = Lookup(
        get_employer_files(warehouse.toc.read(), employer).select("file_name")
    )
    landed = warehouse.landed_files()
    missing_files = employer_files.rows.join(
        landed.select("file_name"), "file_name", "left_anti"
    )
    warehouse.reject(
        "ingest_employer_rates", missing_files.withColumn("status", F.lit(MISSING))
    )
    return ingest_in_network(
        join_lookup(landed, employer_files, ["file_name"], "left_semi"), warehouse
    )


def ingest_provider_references(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load only the provider groups, for network analyses that do not need prices.

    The files stay unfinished in the ledger, so a later full load still adds their rates.
    """
    pending = get_unfinished_files(files, warehouse.ledger.read())
    documents = read_in_network(
        pending, keep={"provider_references": F.col("provider_references")}
    )
    providers = flatten_provider_references(documents.parts())
    warehouse.providers.put_files(
        providers,
        documents.files.select("source"),
        progress=_read_progress(warehouse.ledger),
    )
    documents.discard_parts()
    warehouse.reject("ingest_provider_references", bad_files(documents.files))
    return documents.files


def load_in_network(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load files known to be unfinished into the provider and rate tables, reading each file once."""
    results = []
    for batch in _split_into_batches(
        files, [warehouse.providers, warehouse.rates], "source", warehouse.ledger
    ):
        documents = read_in_network(batch)
        parts = documents.parts()
        outputs = {
            warehouse.providers: flatten_provider_references(parts),
            warehouse.rates: flatten_in_network_rates(parts, documents.fans_out),
        }
        results.append(
            write_load(documents.files, IN_NETWORK, outputs, "source", warehouse.ledger)
        )
        documents.discard_parts()
    return union_batches(*results)


def load_allowed_amounts(
    files: DataFrame, toc: DataFrame, warehouse: Warehouse, insurer: str
) -> DataFrame:
    """Load files known to be unfinished into the allowed-amount table, with plan metadata from ``toc``."""
    results = []
    for documents in map(
        read_allowed_amounts,
        _split_into_batches(files, [warehouse.amounts], "fn", warehouse.ledger),
    ):
        file_keys = documents.files.select(F.col("source").alias("fn"))
        plans = get_latest_plan_per_file(toc).join(file_keys, "fn", "left_semi")
        outputs = {
            warehouse.amounts: attach_plan_metadata(
                flatten_allowed_amounts(documents.parts(), insurer), plans
            )
        }
        results.append(
            write_load(
                documents.files, ALLOWED_AMOUNTS, outputs, "fn", warehouse.ledger
            )
        )
        documents.discard_parts()
    return union_batches(*results)


def recover_inline_provider_rates(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish rates with inline providers, which the rate table's schema cannot represent."""
    documents = read_in_network(
        files, keep={"in_network": F.filter("in_network", has_inline_rate)}
    )
    return warehouse.publish(
        "inline_provider_rates",
        flatten_inline_rates(documents.parts(with_unsupported=True)),
    )


def split_in_network_documents(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage each top-level array element as a separate JSON record, for jobs that use their own schemas.

    Elements too large for one row are reported as ``<file>#<array>[<position>]``; the rest of the file is staged.
    """
    documents = read_in_network(files, whole_elements=True)
    parts = documents.parts(with_unsupported=True)
    array_cols = "in_network", "provider_references"
    section = F.coalesce(
        *(
            F.when(is_covered_by_other_chunks(name) & (list_length(name) > 0), name)
            for name in array_cols
        )
    )
    oversized = Lookup(
        parts.select("source", section.alias("section"), "position").dropna().distinct()
    )

    element_path = F.format_string("%s#%s[%d]", *oversized.rows.columns)
    rejected_records = oversized.rows.select(
        element_path.alias("file_name"), F.lit(RECORD_TOO_LARGE).alias("status")
    )
    unreadable_files = bad_files(documents.files).filter(F.col("status") != UNSUPPORTED)
    warehouse.reject(
        "split_in_network_documents", unreadable_files.union(rejected_records)
    )
    records = join_lookup(
        split_records(parts), oversized, oversized.rows.columns, "left_anti"
    )
    return warehouse.publish("in_network_records", records)


def write_load(
    file_statuses: DataFrame,
    kind: str,
    outputs: Mapping[Table, DataFrame],
    key_col: str,
    ledger: Table,
) -> DataFrame:
    """Write each table's rows, then append file statuses to the ledger. ``key_col`` is the tables' file key column."""
    load_name = new_load_name()
    progress = _read_progress(ledger)
    for table, df in outputs.items():
        table.put_files(
            df,
            file_statuses.select(F.col("source").alias(key_col)),
            load_name,
            progress,
        )
    ledger.append(
        build_ledger_entries(
            file_statuses.withColumn("kind", F.lit(kind)), ledger.read()
        ),
        load_name,
    )
    log.info("finished load %s of %s files", load_name, kind)
    return file_statuses.select(
        "file_name", "source", "status", "price_rows", "provider_rows"
    )


def _read_progress(ledger: Table) -> LoadProgress:
    return LoadProgress(ledger.loads(), get_completed_sources(ledger.read()))


def _split_into_batches(
    files: DataFrame, target_tables: Iterable[Table], key_col: str, ledger: Table
) -> list[DataFrame]:
    """Hash-partition the files into batches to limit scratch space and the work lost on an interruption.

    With multiple batches, inherited target tables are first copied without any rows from these files, so they are
    rewritten once rather than once per batch.
    """
    total_bytes = (
        files.agg(F.sum("size_bytes")).collect()[0][0]
        if "size_bytes" in files.columns
        else None
    )
    num_batches = math.ceil((total_bytes or 0) / LOAD_BYTES.of(files.sparkSession))
    if num_batches <= 1:
        return [files]
    keyed_files = with_lineage(files)
    for table in target_tables:
        if table.is_only_inherited():
            load_name = new_load_name()
            file_keys = keyed_files.select(F.col("source").alias(key_col))
            table.put_files(
                create_empty_df(table.spark, table.schema),
                file_keys,
                load_name,
                _read_progress(ledger),
            )
            ledger.append(create_empty_df(table.spark, ledger.schema), load_name)
    batch_id = F.pmod(F.xxhash64("source"), F.lit(num_batches))
    return [keyed_files.filter(batch_id == i) for i in range(num_batches)]
