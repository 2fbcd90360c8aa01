"""Output tables for jobs, stored as Parquet folders (the default) or catalog tables."""

from __future__ import annotations

import io
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook import schemas
from ratebook.functions.hashing import fingerprint
from ratebook.functions.names import file_date
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.session import TABLE_BUCKETS, qualify_path
from ratebook.sources import storage

_SUCCESS_MARKER = "_SUCCESS"
_REPLACED_BY_PREFIX = "_replaced-by-"
# Partition column that flags carried-over rows from files whose ingestion never completed.
_LEFTOVER = "leftover"
_APPLIED = "applied"
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class LoadProgress(NamedTuple):
    """Progress recorded in the ledger: ``settled`` loads, which scans can skip, and ``finished`` file keys."""

    settled: Collection[str] = ()
    finished: DataFrame | None = None


def new_load_name() -> str:
    return uuid.uuid4().hex


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    fields = schemas.parsed(schema) if isinstance(schema, str) else schema
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


class Table(ABC):
    """Base class for tables that change only through complete writes, called loads."""

    def __init__(self, spark: SparkSession, schema: StructType | str):
        self.spark = spark
        self.schema = schemas.parsed(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.fieldNames()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written."""
        rows = self._read_except(())
        return create_empty_df(self.spark, self.schema) if rows is None else rows

    def is_only_inherited(self) -> bool:
        """Return whether all rows are still stored externally, in which case the next write must copy them."""
        return False

    def recover(self) -> None:
        """Complete an interrupted write, for table types that can be left partially written."""

    @abstractmethod
    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append rows, creating the table if it does not exist."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""

    @abstractmethod
    def loads(self) -> set[str]:
        """Return the names of the committed loads, if the table tracks them."""

    @abstractmethod
    def _read_except(self, excluded_loads: Collection[str]) -> DataFrame | None:
        """Read all rows outside ``excluded_loads``, or return None if there cannot be any.

        Exclusion is best effort, so the result may also contain rows from those loads.
        """

    @abstractmethod
    def replace_files(
        self,
        rows: DataFrame,
        files: Lookup,
        load: str | None = None,
        progress: LoadProgress = LoadProgress(),
    ) -> None:
        """Delete the rows for ``files`` (a lookup of only the file key column) and insert ``rows`` in one operation."""

    def put_files(
        self,
        rows: DataFrame,
        files: DataFrame,
        load: str | None = None,
        progress: LoadProgress = LoadProgress(),
    ) -> None:
        """Upsert by file key so that the table contains exactly ``rows`` for ``files``.

        ``files`` has only the file key column. New files are appended and unchanged files are skipped, so the
        call is idempotent. Only partitions that contain stale rows for a file are rewritten.
        """
        self.recover()
        if self.is_only_inherited():
            self.replace_files(rows, Lookup(files.distinct()), load, progress)
            return

        keys = files.columns
        candidate_df = self._read_except(progress.settled)
        existing_files = (
            None
            if candidate_df is None
            else Lookup(
                candidate_df.select(*keys).distinct().join(files, keys, "left_semi")
            )
        )
        if existing_files is None or not existing_files.count:
            self.append(rows, load)
            return

        def fingerprint_files(df: DataFrame) -> DataFrame:
            return (
                join_lookup(df, existing_files, keys, "left_semi")
                .groupBy(*keys)
                .agg(fingerprint(self.columns))
            )

        stale_files = Lookup(
            fingerprint_files(candidate_df)
            .subtract(fingerprint_files(rows))
            .select(*keys)
        )
        upsert_df = join_lookup(
            rows, existing_files.rows.subtract(stale_files.rows), keys, "left_anti"
        )
        if stale_files.count:
            self.replace_files(upsert_df, stale_files, load, progress)
        else:
            self.append(upsert_df, load)


class FolderTable(Table):
    """A table stored as plain Parquet under ``<path>/version=<n>/load=<name>.<attempt>/``.

    Each write goes to a new folder and is committed by Spark's ``_SUCCESS`` marker, so partial writes are
    never visible and nothing is renamed or deleted. Appending adds a load to the current version;
    replacing creates a new version. Concurrent writers are not supported.

    If ``file_key`` is set, each load is partitioned by that column's month and hash bucket. Replacing files is
    copy-on-write: the new load carries over the other rows in the affected partitions, and lists those
    partitions in a sidecar manifest.

    ``inherited`` seeds the table with externally stored rows, which are copied on the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        inherited: DataFrame | None = None,
        file_key: str | None = None,
    ):
        super().__init__(spark, schema)
        self.path = qualify_path(spark, path.rstrip("/"))
        self._inherited = inherited
        self._file_key = file_key

    @property
    def location(self) -> str:
        """The folder of the current version. Older versions can be deleted."""
        return _get_version_folder(self.path, _get_current_version(self.path).number)

    def folders(self) -> list[str]:
        """Return the folders containing the current rows, for use by external Parquet readers."""
        return _list_active_folders(self.path)

    def loads(self) -> set[str]:
        return set(_get_current_version(self.path).loads)

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append rows, unless a load with this name is already committed."""
        if self.is_only_inherited():
            self.replace(self.read())
        version, loads = _get_current_version(self.path)
        if load not in loads:
            self._write(rows, max(version, 1), load or new_load_name())

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, _get_current_version(self.path).number + 1, new_load_name())

    def read_files(self, files: Lookup) -> DataFrame:
        """Return the rows for ``files``, scanning only the key column of unrelated partitions."""
        return join_lookup(
            self._partitions_of(files, ())[1], files, files.rows.columns, "left_semi"
        )

    def replace_files(
        self,
        rows: DataFrame,
        files: Lookup,
        load: str | None = None,
        progress: LoadProgress = LoadProgress(),
    ) -> None:
        keys = files.rows.columns
        partitions, existing_df = self._partitions_of(files, progress.settled)
        retained_df = join_lookup(existing_df, files, keys, "left_anti")
        if progress.finished is not None:
            completed_df = progress.finished.toDF(*keys).withColumn(
                _LEFTOVER, F.lit(False)
            )
            retained_df = join_lookup(retained_df, completed_df, keys, "left").fillna(
                {_LEFTOVER: True}
            )
        merged_df = retained_df.unionByName(
            rows.select(*self.columns), allowMissingColumns=True
        )
        self._write(
            merged_df,
            max(_get_current_version(self.path).number, 1),
            load or new_load_name(),
            partitions,
        )

    def is_only_inherited(self) -> bool:
        return self._inherited is not None and not self.loads()

    def _partitions_of(
        self, files: Lookup, settled: Collection[str]
    ) -> tuple[list[str], DataFrame]:
        """Return the partitions containing ``files``, as paths relative to the version folder, and all their rows."""
        if self.is_only_inherited():
            return [], self.read()
        partitions, version_folder = [], self.location
        if (candidate_df := self._read_except(settled)) is not None:
            partition_path = F.regexp_extract("file_path", ".*/(load=.*)/", 1)
            key_paths_df = candidate_df.select(
                *files.rows.columns, "_metadata.file_path"
            ).distinct()
            partitions_df = (
                join_lookup(key_paths_df, files, files.rows.columns, "left_semi")
                .select(partition_path)
                .distinct()
            )
            partitions = [unquote(name) for (name,) in partitions_df.collect()]
        if not partitions:
            return [], create_empty_df(self.spark, self.schema)
        return partitions, _scan_parquet(
            self.spark.read.schema(self.schema),
            [f"{version_folder}/{name}" for name in partitions],
        )

    def _read_except(self, excluded_loads: Collection[str]) -> DataFrame | None:
        if self.is_only_inherited():
            aligned_df = create_empty_df(self.spark, self.schema).unionByName(
                self._inherited, allowMissingColumns=True
            )
            return aligned_df.select(*self.columns)
        folders = _list_active_folders(self.path, settled=excluded_loads)
        return (
            _scan_parquet(self.spark.read.schema(self.schema), folders)
            if folders
            else None
        )

    def _write(
        self,
        rows: DataFrame,
        version: int,
        load: str,
        replaced_partitions: Sequence[str] = (),
    ) -> None:
        folder = _get_version_folder(self.path, version)
        name = f"load={load}.{uuid.uuid4().hex[:8]}"
        if replaced_partitions:
            storage.save_atomically(
                io.BytesIO("\n".join(replaced_partitions).encode()),
                folder,
                _REPLACED_BY_PREFIX + name,
            )

        partition_columns = (
            {_LEFTOVER: F.col(_LEFTOVER).eqNullSafe(True)}
            if _LEFTOVER in rows.columns
            else {}
        )
        if self._file_key is not None:
            # This runs per row, so try a cast first: it parses the common date format much faster than patterns do.
            prefix_date = F.substring_index(self._file_key, "_", 1).try_cast("date")
            partition_columns["month"] = F.trunc(
                F.coalesce(prefix_date, file_date(self._file_key)), "month"
            )
            partition_columns["bucket"] = F.pmod(
                F.xxhash64(self._file_key), F.lit(TABLE_BUCKETS.of(self.spark))
            )
        output_df = rows.select(
            *self.columns,
            *(column.alias(name) for name, column in partition_columns.items()),
        )
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(list(partition_columns)).parquet(f"{folder}/{name}")


class CatalogTable(Table):
    """A Spark catalog table. Loads are not tracked, so each load first scans the table's file key column.

    Rows are replaced with a dynamic partition overwrite if the table is partitioned and no affected partition would
    become empty; otherwise the whole table is overwritten. Plain file formats cannot do this atomically, so the new
    data is first staged in ``redo_folder``, which lets the next write complete an interrupted overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        redo_folder: str,
        table_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, schema)
        self.name = name
        self._format = table_format
        self._partition_by = list(partition_by)
        self._redo = {
            mode: FolderTable(spark, f"{redo_folder}/{mode}", schema)
            for mode in ("static", "dynamic")
        }

    def read(self) -> DataFrame:
        if self._unfinished():
            raise RuntimeError(
                f"An overwrite of {self.name} was stopped; run its load again."
            )
        return super().read()

    def loads(self) -> set[str]:
        return set()

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        self.recover()
        partition_columns = (
            self._partition_columns()
            if self.spark.catalog.tableExists(self.name)
            else self._partition_by
        )
        rows.select(*self.columns).write.saveAsTable(
            self.name, self._format, "append", partition_columns or None
        )

    def replace(self, rows: DataFrame) -> None:
        self.append(create_empty_df(self.spark, self.schema))
        self._overwrite(rows, "static")

    def replace_files(
        self,
        rows: DataFrame,
        files: Lookup,
        load: str | None = None,
        progress: LoadProgress = LoadProgress(),
    ) -> None:
        self.recover()
        existing_df = self.read()
        keys = files.rows.columns
        partition_columns = self._partition_columns()
        merged_df = join_lookup(existing_df, files, keys, "left_anti").unionByName(
            rows.select(*self.columns)
        )
        if partition_columns:
            stale_df = join_lookup(existing_df, files, keys, "left_semi")
            affected_partitions = Lookup(
                stale_df.select(*partition_columns)
                .union(rows.select(*partition_columns))
                .distinct()
            )
            if affected_partitions.rows.subtract(
                merged_df.select(*partition_columns)
            ).isEmpty():
                self._overwrite(
                    join_lookup(
                        merged_df,
                        affected_partitions,
                        partition_columns,
                        nulls_match=True,
                    ),
                    "dynamic",
                )
                return
        self._overwrite(merged_df, "static")

    def recover(self) -> None:
        for mode in self._unfinished():
            previous_mode = self.spark.conf.get(_OVERWRITE_MODE)
            self.spark.conf.set(_OVERWRITE_MODE, mode)
            try:
                ordered_columns = [
                    column.name for column in self.spark.catalog.listColumns(self.name)
                ]
                self._redo[mode].read().select(*ordered_columns).write.insertInto(
                    self.name, overwrite=True
                )
            finally:
                self.spark.conf.set(_OVERWRITE_MODE, previous_mode)
            self._redo[mode].append(create_empty_df(self.spark, self.schema), _APPLIED)

    def _overwrite(self, rows: DataFrame, mode: str) -> None:
        self._redo[mode].replace(rows)
        self.recover()

    def _unfinished(self) -> list[str]:
        return [
            mode
            for mode, redo in self._redo.items()
            if (loads := redo.loads()) and _APPLIED not in loads
        ]

    def _partition_columns(self) -> list[str]:
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]

    def _read_except(self, excluded_loads: Collection[str]) -> DataFrame | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*self.columns)


class KeyedTable:
    """A merge-on-read table with one row per key, for streaming upserts.

    An upsert appends only the changed rows, and reads return the latest row for each key. The changes are
    compacted into a new version once there are more than ``max_loads`` loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_loads: int = 32,
    ):
        self._changes = FolderTable(spark, path, f"{schema}, batch_id BIGINT")
        self._keys = list(keys)
        self._max_loads = max_loads

    def read(self) -> DataFrame:
        return self._newest().drop("batch_id")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or update rows by key. Replaying a batch is idempotent."""
        self._changes.append(
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            f"batch-{batch_id}",
        )
        if len(self._changes.loads()) > self._max_loads:
            self._changes.replace(self._newest())

    def _newest(self) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._changes.columns), "batch_id").alias(
            "newest"
        )
        return (
            self._changes.read().groupBy(*self._keys).agg(latest_row).select("newest.*")
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any folder table, using the schema they were written with."""
    if not (folders := _list_active_folders(qualify_path(spark, path))):
        raise FileNotFoundError(f"There is no finished table at {path}.")
    return _scan_parquet(spark.read, folders)


def _scan_parquet(reader: DataFrameReader, folders: Sequence[str]) -> DataFrame:
    return reader.option("recursiveFileLookup", "true").parquet(
        *map(storage.literal, folders)
    )


def _list_active_folders(path: str, settled: Collection[str] = ()) -> list[str]:
    """List the folders of a table's committed loads, excluding replaced partitions.

    For ``settled`` loads, only the ``leftover=true`` partition is included.
    """
    version, loads = _get_current_version(path)
    version_folder, replaced_partitions = _get_version_folder(path, version), set()
    entry_names = {info.base_name for info in storage.list_entries(version_folder)}
    for manifest in entry_names & {
        _REPLACED_BY_PREFIX + folder.rpartition("/")[2] for folder in loads.values()
    }:
        with storage.open_file(
            storage.build_child_uri(version_folder, manifest)
        ) as stream:
            replaced_partitions |= {
                f"{version_folder}/{partition}"
                for partition in stream.read().decode().split("\n")
            }

    def prune_replaced(folder: str) -> list[str]:
        if not any(
            partition.startswith(f"{folder}/") for partition in replaced_partitions
        ):
            return [] if folder in replaced_partitions else [folder]
        subfolders = (
            f"{folder}/{info.base_name}"
            for info in storage.list_entries(folder)
            if "=" in info.base_name
        )
        return [
            active_folder
            for subfolder in subfolders
            for active_folder in prune_replaced(subfolder)
        ]

    leftover_folders = (
        f"{folder}/{_LEFTOVER}=true"
        for name, folder in loads.items()
        if name in settled
    )
    roots = [
        *(folder for name, folder in loads.items() if name not in settled),
        *filter(storage.is_folder, leftover_folders),
    ]
    return [active_folder for root in roots for active_folder in prune_replaced(root)]


class _TableVersion(NamedTuple):
    number: int
    # Maps each committed load's name to its folder.
    loads: dict[str, str]


def _get_current_version(path: str) -> _TableVersion:
    """Return the latest version of a folder table that has a committed load."""
    for version in sorted(
        map(int, _list_partition_values("version", path)), reverse=True
    ):
        folder = _get_version_folder(path, version)
        attempts = _list_partition_values("load", folder)
        marker_sizes = storage.get_file_sizes(
            folder, [f"load={attempt}/{_SUCCESS_MARKER}" for attempt in attempts]
        )
        committed = [
            attempt
            for attempt, marker_size in zip(attempts, marker_sizes)
            if marker_size is not None
        ]
        if committed:
            return _TableVersion(
                version,
                {
                    attempt.rpartition(".")[0]: f"{folder}/load={attempt}"
                    for attempt in committed
                },
            )
    return _TableVersion(0, {})


def _get_version_folder(path: str, version: int) -> str:
    return f"{path}/version={version}"


def _list_partition_values(name: str, folder: str) -> list[str]:
    """Return the partition values from subfolders named ``<name>=<value>``."""
    subfolders = (
        info.base_name.partition("=")
        for info in storage.list_entries(folder)
        if not info.is_file
    )
    return [value for key, _, value in subfolders if key == name]
