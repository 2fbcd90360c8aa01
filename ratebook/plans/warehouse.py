"""Storage layout for one insurer's files and tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook import schemas
from ratebook.functions.names import FILE_SUFFIXES
from ratebook.session import qualify_path
from ratebook.sources import storage
from ratebook.sources.files import list_files, union_batches
from ratebook.sources.tables import CatalogTable, FolderTable, Table, read_table

# Maps each table that grows monthly to the column that identifies a row's source file.
FILE_KEYS = {
    "toc": "filename",
    "providers": "source",
    "rates": "source",
    "amounts": "fn",
}


@dataclass(frozen=True)
class Layout:
    """The names of a warehouse's tables and folders.

    Relative folder paths are resolved against the warehouse root. If ``catalog_schema`` is set (e.g.
    ``main.prices``), tables are catalog tables in ``table_format`` instead of folders under the root.
    """

    toc: str = "toc"
    providers: str = "provider_references"
    rates: str = "in_network_rates"
    amounts: str = "allowed_amounts"
    ledger: str = "ingest_ledger"
    downloads: str = "downloads"
    rejects: str = "rejects"
    landing_folder: str = "landing"
    unzipped_folder: str = "unzipped"
    archive_folder: str = "archive"
    catalog_schema: str | None = None
    table_format: str = "parquet"


@dataclass(frozen=True, eq=False)
class Inherited:
    """Read-only tables and file DataFrames from a legacy system."""

    toc: DataFrame | None = None
    providers: DataFrame | None = None
    rates: DataFrame | None = None
    amounts: DataFrame | None = None
    ledger: DataFrame | None = None
    landed: DataFrame | None = None
    unzipped: DataFrame | None = None


class Warehouse:
    """The tables and folders under one root path. Each is created lazily on first write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout = Layout(),
        inherited: Inherited = Inherited(),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._layout = layout
        self._inherited = inherited

        self.toc = self._table(layout.toc, schemas.TOC, inherited.toc, FILE_KEYS["toc"])
        self.providers = self._table(
            layout.providers,
            schemas.PROVIDERS,
            inherited.providers,
            FILE_KEYS["providers"],
        )
        self.rates = self._table(
            layout.rates, schemas.RATES, inherited.rates, FILE_KEYS["rates"]
        )
        self.amounts = self._table(
            layout.amounts, schemas.AMOUNTS, inherited.amounts, FILE_KEYS["amounts"]
        )
        self.ledger = self._table(layout.ledger, schemas.LEDGER, inherited.ledger)
        self.downloads = self._table(layout.downloads, schemas.DOWNLOADS)
        self.rejects = self._table(layout.rejects, schemas.REJECTS)

        self.landing_folder = self.path(layout.landing_folder)
        self.unzipped_folder = self.path(layout.unzipped_folder)
        self.archive_folder = self.path(layout.archive_folder)

    def path(self, name: str) -> str:
        is_absolute = name.startswith("/") or ":/" in name
        return qualify_path(
            self.spark, name.rstrip("/") if is_absolute else f"{self.root}/{name}"
        )

    def landed_files(self, kind: str | None = None) -> DataFrame:
        """Return the downloaded files from a single directory listing, optionally filtered by ``kind``."""
        files = self._files(self.landing_folder, self._inherited.landed)
        return (
            files
            if kind is None
            else files.filter(F.col("file_name").endswith(FILE_SUFFIXES[kind]))
        )

    def unzipped_files(self) -> DataFrame:
        return self._files(self.unzipped_folder, self._inherited.unzipped)

    def part(self, name: str) -> DataFrame:
        """Return a table's rows or a folder's files, given its field name in :class:`Inherited`."""
        folder_readers = {"landed": self.landed_files, "unzipped": self.unzipped_files}
        return (
            folder_readers[name]()
            if name in folder_readers
            else getattr(self, name).read()
        )

    def archive_table(self, name: str) -> Table:
        """Return the archive table for one of the tables in ``FILE_KEYS``."""
        return self._table(
            f"{getattr(self._layout, name)}_archive",
            getattr(self, name).schema,
            None,
            FILE_KEYS[name],
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a derived table, and return its rows as stored."""
        table = FolderTable(self.spark, self.path(name), df.schema)
        table.replace(df)
        return table.read()

    def published(self, name: str) -> DataFrame:
        """Read the latest version of a derived table."""
        return read_table(self.spark, self.path(name))

    def reject(self, job: str, files: DataFrame, load_id: str | None = None) -> None:
        """Append the ``file_name`` and ``status`` of files that a job could not load to the rejects table."""
        report = files.select(
            F.lit(job).alias("job"),
            "file_name",
            F.col("status").alias("reason"),
            F.current_timestamp().alias("reported_at"),
        )
        self.rejects.append(report, load_id)

    def _table(
        self,
        name: str,
        schema: StructType | str,
        inherited: DataFrame | None = None,
        file_key: str | None = None,
    ) -> Table:
        if self._layout.catalog_schema is None:
            return FolderTable(self.spark, self.path(name), schema, inherited, file_key)
        if inherited is not None:
            raise ValueError(
                "A catalog table cannot inherit rows; name the existing table in the layout instead."
            )
        full_name = f"{self._layout.catalog_schema}.{name}"
        redo_folder = self.path(f"redo/{name}")
        partition_columns = ["date"] if file_key == FILE_KEYS["toc"] else []
        return CatalogTable(
            self.spark,
            full_name,
            schema,
            redo_folder,
            self._layout.table_format,
            partition_columns,
        )

    def _files(self, folder: str, inherited: DataFrame | None) -> DataFrame:
        files = list_files(self.spark, folder)
        return (
            files
            if inherited is None
            else union_batches(files, inherited.join(files, "file_name", "left_anti"))
        )


def is_warehouse(spark: SparkSession, root: str) -> bool:
    """Return whether data has been loaded under ``root`` with the default layout."""
    return any(
        storage.is_folder(storage.build_child_uri(qualify_path(spark, root), name))
        for name in (Layout.toc, Layout.ledger)
    )
