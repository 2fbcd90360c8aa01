"""Read a dataset: a snapshot of one insurer's sites, folders and tables, stored as ``<data_dir>/<name>.parquet``.

Batch queries that need no site snapshot also accept the root of a warehouse with the default layout.
Both are treated as read-only. Jobs that write use a new warehouse in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions.fields import join_codes
from ratebook.functions.names import IN_NETWORK, FILE_SUFFIXES, TOC
from ratebook.operators.selection import DirectStorage
from ratebook.plans.warehouse import Inherited, Warehouse, is_warehouse
from ratebook.scratch import new_scratch_path
from ratebook.sources.storage import literal
from ratebook.streaming.runs import stream_table

# Job parameters used by the predefined queries.
INSURER = "Example Health"
EMPLOYER = "BRIXOL-AIR"
STORAGE = DirectStorage("https://store.payer.example", "access=demo")

TABLE_SCHEMAS = {
    "manifest_lines": schemas.MANIFEST_LINES,
    "toc_documents": schemas.TOC_RESPONSES,
    "payer_files": schemas.HOST_RESPONSES,
    "landing_files": schemas.COMPRESSED_FILES,
    "in_network_documents": schemas.UNZIPPED_FILES,
    "ingest_ledger": schemas.LEDGER_ENTRIES,
    "stored_toc": schemas.TOC,
    "stored_providers": schemas.PROVIDERS,
    "stored_rates": schemas.RATES,
    "stored_amounts": schemas.AMOUNTS,
    "linked_documents": schemas.UNZIPPED_FILES,
    "provider_group_files": schemas.GROUP_RESPONSES,
    "npi_specialties": schemas.SPECIALTIES,
    "claims": schemas.CLAIMS,
    "schema_files": schemas.SCHEMA_FILES,
}

_WAREHOUSE_PARTS = {
    "landing_files": "landed",
    "in_network_documents": "unzipped",
    "ingest_ledger": "ledger",
    "stored_toc": "toc",
    "stored_providers": "providers",
    "stored_rates": "rates",
    "stored_amounts": "amounts",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name in _WAREHOUSE_PARTS and is_warehouse(spark, str(data_dir)):
        return Warehouse(spark, str(data_dir)).part(_WAREHOUSE_PARTS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        literal(_table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [table(spark, data_dir, name) for name in names]


def read_files_of_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """A file frame of the published tables of contents, the unzipped in-network files or the landed allowed amounts."""
    if kind == TOC:
        return table(spark, data_dir, "toc_documents").withColumnRenamed(
            "url", "file_name"
        )
    if kind == IN_NETWORK:
        return table(spark, data_dir, "in_network_documents")
    return table(spark, data_dir, "landing_files").filter(
        F.col("file_name").endswith(FILE_SUFFIXES[kind])
    )


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, _table_path(data_dir, name), TABLE_SCHEMAS[name])


def create_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> Warehouse:
    """Create an isolated warehouse seeded with only the named dataset tables."""
    parts = {
        _WAREHOUSE_PARTS[name]: table(spark, data_dir, name) for name in seed_tables
    }
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), inherited=Inherited(**parts)
    )


def stringify_array_columns(df: DataFrame) -> DataFrame:
    """Convert array columns to ``;``-delimited strings for export to CSV and spreadsheets."""
    return df.withColumns(
        {
            name: join_codes(name)
            for name, dtype in df.dtypes
            if dtype.startswith("array")
        }
    )


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
